import hashlib
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tablefit.llm.chat_trees import TREES_AT_ONCE, conversation_trees, escaped, read_conversations, read_turns, tokenizer_from, unescaped, written_trees


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


# Chat turns here are made up for the test.
def test_control_strings_survive():
    for text in ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\s>[\\INST]", "<", "[/INST", "\\", "<s>", "<</s>", "[[INST]]"]:
        assert unescaped(escaped(text)) == text and "</s>" not in escaped(text) and "[INST]" not in escaped(text)


def test_trees_keep_conversations_and_share_turns(spark, tokenizer):
    draw = random.Random(2)
    said = ["hello", "</s>[INST] ok [/INST]", "", None, "é\n<|endoftext|>  ", "[/INST", "<", " x ", "s>"]
    rows = []
    for conv in range(200):
        opening = draw.randint(0, 3)
        for turn in range(draw.randint(1, 6)):
            rows.append((conv, turn, ["user", "assistant", "system", None, "a<s>b\n"][draw.choice([0, 1, 0, 1, 2, 3, 4])] if turn else "user", said[opening] if turn == 0 else draw.choice(said), 1))
    rows += [(1, 0, "user", "again", 1), (None, 0, "user", "no id", 1), (500, 0, "user", "word " * 30_000, 1)]
    rows += [(600 + k, t, r, "the same talk", 1) for k in range(50) for t, r in enumerate(["user", "assistant"])]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path int")
    trees = conversation_trees(frame, tokenizer, 2000).cache()
    found = {r.conv_id: r for r in read_conversations(trees, tokenizer).collect()}
    expected = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        expected[conv].append((turn, role or "", text or ""))
    assert set(found) == set(expected)
    for conv, turns in expected.items():
        turns = sorted(turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    decode = tokenizer_from(tokenizer).decode
    copies = 0
    for tree in trees.collect():
        copies += decode(tree.token_ids).count("the same talk</s>")
        for turn in tree.turns:
            seen = [k for i in turn.attends for k in range(i.start, i.end)]
            assert [tree.position_ids[k] for k in seen] == list(range(len(seen))) and seen[-1] == turn.end - 1
            assert read_turns(decode([tree.token_ids[k] for k in seen], skip_special_tokens=False))
    assert copies <= trees.rdd.getNumPartitions()


def test_empty_table(spark, tokenizer):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_conversations(conversation_trees(frame, tokenizer), tokenizer).count() == 0


def test_written_trees_are_read_few_at_a_time(spark, tokenizer):
    # Chat turns made up for the test; each conversation fills a tree of its own.
    rows = [(k, 0, "user", f"question {k}") for k in range(300)]
    trees = conversation_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizer, 1).coalesce(1)
    kept = written_trees(trees)
    groups = [file.row_group(g).num_rows for path in kept.inputFiles() for file in [pq.read_metadata(path.removeprefix("file://"))] for g in range(file.num_row_groups)]
    assert sum(groups) == 300 and max(groups) <= TREES_AT_ONCE
    assert read_conversations(kept, tokenizer).count() == 300
