"""Format conversations for training as prefix trees, so that shared first turns are stored once.

Conversations are sorted by their turns. Those that begin alike become
neighbours and form a tree, which is written depth first: each turn once, with
the position ids it has within its conversation and the intervals of earlier
tokens it may attend to, which are its own ancestors.

The template is ``<s>role[INST] text [/INST]`` for a turn to read and
``text</s>`` for one to learn. Where a role or text holds one of these control
strings, a backslash goes behind the first character; reading removes it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablefit.llm.work import written

LEARNED_ROLE = "assistant"
TREE_TOKENS = 32_768
# Trees that a task reads at once: two million tokens, if they have the usual length.
TREES_AT_ONCE = 64
CONTROL = re.compile(r"(<|\[)(\\*)(/?s>|/?INST\])")
ESCAPED = re.compile(r"(<|\[)\\(\\*)(/?s>|/?INST\])")
TURN = re.compile(r"<s>(?P<role>.*?)\[INST\] (?P<read>.*?) \[/INST\]|(?P<learned>.*?)</s>", re.DOTALL)

TREES = ("token_ids array<int>, position_ids array<int>, "
         "turns array<struct<start:int,end:int,learn_start:int,learn_end:int,attends:array<struct<start:int,end:int>>>>, "
         "conversations array<struct<conv_id:long,turn:int>>")


def escaped(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def parts_of_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text, the text, and what stands behind it."""
    if role == LEARNED_ROLE:
        return "", escaped(text), "</s>"
    return f"<s>{escaped(role)}[INST] ", escaped(text), " [/INST]"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of one formatted conversation."""
    return [(LEARNED_ROLE, unescaped(m["learned"])) if m["role"] is None else (unescaped(m["role"]), unescaped(m["read"])) for m in TURN.finditer(formatted)]


@lru_cache(maxsize=2)
def tokenizer_from(description: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(description)
    tokenizer.encode_special_tokens = True
    return tokenizer


class Tree:
    """A prefix tree in the order it is written."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.positions: list[int] = []
        self.turns: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], tokenizer: Tokenizer) -> None:
        shared = 0
        while shared < min(len(self.path), len(turns)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            before, text, behind = (e.ids for e in tokenizer.encode_batch(list(parts_of_turn(*turn)), add_special_tokens=False))
            start = len(self.ids)
            parent = self.turns[self.path[-1][1]] if self.path else None
            position = self.positions[parent["end"] - 1] + 1 if parent else 0
            self.ids += before + text + behind
            self.positions += range(position, position + len(self.ids) - start)
            attends = [dict(i) for i in parent["attends"]] if parent else []
            if attends and attends[-1]["end"] == start:
                attends[-1]["end"] = len(self.ids)
            else:
                attends.append({"start": start, "end": len(self.ids)})
            learn = (start + len(before), start + len(before) + len(text)) if turn[0] == LEARNED_ROLE else (start, start)
            self.path.append((turn, len(self.turns)))
            self.turns.append({"start": start, "end": len(self.ids), "learn_start": learn[0], "learn_end": learn[1], "attends": attends})
        self.conversations.append({"conv_id": conv_id, "turn": self.path[-1][1]})

    def row(self) -> dict:
        return {"token_ids": self.ids, "position_ids": self.positions, "turns": self.turns, "conversations": self.conversations}


def arrow_schema() -> pa.Schema:
    interval = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    turn = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("learn_start", pa.int32()), ("learn_end", pa.int32()), ("attends", pa.list_(interval))])
    return pa.schema([("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("turns", pa.list_(turn)),
                      ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())])))])


def conversation_trees(conversations: DataFrame, tokenizer: str, tree_tokens: int = TREE_TOKENS) -> DataFrame:
    """One row per packed tree of conversations, about ``tree_tokens`` long.

    ``tokenizer`` is the JSON description of a byte-level tokenizer. A null
    role or text is empty. Rows of one conversation are taken in order of
    turn, ties by role and text, repeated rows included; rows without a
    conv_id form one conversation. A tree ends with a whole conversation, so a
    conversation over the limit makes a longer tree, and the turns that two
    trees share stand in both.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    whole = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", filled("role"), filled("text")).alias("said"))
    whole = whole.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    whole = whole.withColumn("path", F.transform("said", lambda turn: F.xxhash64(turn["role"], F.lit(0), turn["text"])))
    near = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "said.role", "said.text")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tree = tokenizer_from(tokenizer), Tree()
        for batch in batches:
            for k in range(batch.num_rows):
                tree.add(batch["conv_id"][k].as_py(), list(zip(batch["role"][k].as_py(), batch["text"][k].as_py())), encoder)
                if len(tree.ids) + len(tree.conversations) >= tree_tokens:
                    yield pa.RecordBatch.from_pylist([tree.row()], arrow_schema())
                    tree = Tree()
        if tree.conversations:
            yield pa.RecordBatch.from_pylist([tree.row()], arrow_schema())

    return near.mapInArrow(grow, TREES)


def written_trees(trees: DataFrame) -> DataFrame:
    """Write the trees and read them back, few at a time, so that a task's memory does not grow with the table."""
    return written(trees, "chat-trees", TREES_AT_ONCE)


def read_conversations(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Read every conversation back from its tree.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline for
    each turn), loss_chars and loss_sha256 (of the texts to learn, in order) and
    formatted_chars.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = tokenizer_from(tokenizer).decode_batch
        for batch in batches:
            for k in range(batch.num_rows):
                ids = batch["token_ids"][k].values.to_numpy()
                turns = batch["turns"][k].as_py()
                learned = [t for t in turns if t["learn_end"] > t["learn_start"]]
                texts = dict(zip((t["learn_start"] for t in learned), map(unescaped, decode([ids[t["learn_start"]:t["learn_end"]].tolist() for t in learned], skip_special_tokens=False))))
                starts = np.array([t["start"] for t in turns])
                digests: dict[int, tuple] = {}
                rows = []
                for conversation in batch["conversations"][k].as_py():
                    last = conversation["turn"]
                    if last not in digests:
                        seen = turns[last]["attends"]
                        formatted = decode([np.concatenate([ids[i["start"]:i["end"]] for i in seen]).tolist()], skip_special_tokens=False)[0]
                        said = read_turns(formatted)
                        own = [t for i in seen for t in range(*np.searchsorted(starts, [i["start"], i["end"]]))]
                        loss = "".join(texts.get(turns[t]["learn_start"], "") for t in own if turns[t]["learn_end"] > turns[t]["learn_start"])
                        digests[last] = (len(said), hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest(),
                                         len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(formatted))
                    rows.append((conversation["conv_id"], *digests[last]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])],
                    ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return trees.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
