"""Measure how text filters overlap, whatever order they are applied in.

Four filters look at a text alone. The fifth removes repeats, for which all
texts are compared in full: they are range-partitioned by a prefix that grows
where many texts begin alike, and the texts of a prefix are inserted into a
compressed trie whose terminals hold the smallest id. What a row fails becomes
a bit mask. Masks are counted per part of the corpus, and the effect of every
order of the filters follows from these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.work import written

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")

LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
#: Bytes within a UTF-8 character, its first one aside.
CONTINUATIONS = bytes(range(0x80, 0xC0))

FIRST_PREFIX = 16
PREFIX_GROWTH = 8
TRIE_BYTES = 16 << 20


def failed_text_filters(text: bytes | None) -> int:
    """Bits of the filters A to D that a text fails: too short, repetitive, shouting, with symbols of markup or code."""
    text = text or b""
    words = text.split()
    without = lambda some: len(text.translate(None, some))
    failed = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * (len(text) - without(CAPITALS)) > MOST_CAPITALS_PERCENT * without(CONTINUATIONS),
        without(SYMBOLS) < len(text),
    )
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def judged_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = pa.array([failed_text_filters(text.as_py()) for text in batch["text"]], pa.int32())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], batch["part"], masks], ["doc_id", "text_key", "part", "mask"])


class TextTrie:
    """A radix tree of texts: edges hold strings of any length, terminals the smallest id of a text."""

    def __init__(self) -> None:
        self.edges: dict[str, tuple[str, TextTrie]] = {}
        self.least: tuple[int, int] | None = None

    def insert(self, text: str, entry: tuple[int, int]) -> None:
        """``entry`` begins with the id and is kept whole."""
        node, at = self, 0
        while at < len(text):
            label, below = node.edges.get(text[at], (None, None))
            if label is None:
                below = TextTrie()
                node.edges[text[at]] = text[at:], below
                at = len(text)
            elif text.startswith(label, at):
                at += len(label)
            else:
                shared = shared_length(label, text, at)
                middle = TextTrie()
                middle.edges[label[shared]] = label[shared:], below
                node.edges[text[at]] = label[:shared], middle
                below, at = middle, at + shared
            node = below
        node.least = entry if node.least is None else min(node.least, entry)

    def terminals(self) -> Iterator[tuple[int, int]]:
        waiting = [self]
        while waiting:
            node = waiting.pop()
            if node.least is not None:
                yield node.least
            waiting.extend(below for _, below in node.edges.values())


def shared_length(label: str, text: str, at: int) -> int:
    """How many first characters of ``label`` stand in ``text`` from ``at``, by halving."""
    low, high = 1, len(label)
    while high - low > 1:
        middle = (low + high) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle
    return low


def locally_distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text of a batch once, with its smallest id, so that copies are few before the shuffle."""
    for batch in batches:
        if batch.num_rows:
            found = pa.table(batch).group_by(["text", "text_key"]).aggregate([("doc_id", "min")])
            yield from found.select(["doc_id_min", "text_key", "text"]).rename_columns(["doc_id", "text_key", "text"]).to_batches()


def with_prefix_length(texts: DataFrame, most_bytes: int) -> DataFrame:
    """Add prefix_length: as many characters as it takes until texts that begin alike hold ``most_bytes`` at most.

    Equal texts get equal lengths. Only prefixes beyond ``most_bytes`` are
    broadcast, as eight bytes each: at most one for each ``most_bytes`` of text.
    """
    start = F.xxhash64(F.expr("left(text, prefix_length)"))
    texts, length = texts.withColumn("prefix_length", F.lit(FIRST_PREFIX)), FIRST_PREFIX
    while True:
        alike = texts.where(F.col("prefix_length") == length).groupBy(start.alias("start")).agg(F.sum(F.octet_length("text")).alias("bytes"), F.max(F.length("text")).alias("longest"))
        crowded = written(alike.where((F.col("bytes") > most_bytes) & (F.col("longest") > length)).select("start"), "crowded-prefixes")
        if crowded.isEmpty():
            return texts
        grown = F.when(F.col("start").isNotNull() & (F.col("prefix_length") == length), length * PREFIX_GROWTH).otherwise(F.col("prefix_length"))
        texts = texts.join(F.broadcast(crowded), start == F.col("start"), "left").withColumn("prefix_length", grown).drop("start")
        length *= PREFIX_GROWTH


def first_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest id of each text, from rows in which texts with the same prefix follow each other."""
    trie, prefix, found = TextTrie(), None, []
    for batch in batches:
        for doc_id, text_key, text, length in zip(*(column.to_pylist() for column in batch.select(["doc_id", "text_key", "text", "prefix_length"]).columns)):
            if text[:length] != prefix:
                found.extend(trie.terminals())
                trie, prefix = TextTrie(), text[:length]
            trie.insert(text, (doc_id, text_key))
        yield holders(found)
        found = []
    yield holders([*trie.terminals()])


def holders(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([entry[k] for entry in found], pa.int64()) for k in range(2)], ["doc_id", "text_key"])


def first_copies(texts: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """doc_id and text_key of the row with the smallest id of each text (doc_id, text_key, text; none of them null)."""
    distinct = texts.mapInArrow(locally_distinct, "doc_id long, text_key long, text string")
    prefix = F.expr("left(text, prefix_length)")
    ranged = with_prefix_length(distinct, trie_bytes).repartitionByRange(prefix).sortWithinPartitions(prefix)
    return ranged.mapInArrow(first_holders, "doc_id long, text_key long")


def failure_masks(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """What each row of ``docs`` (doc_id, text, source) fails, one bit a filter from A on: doc_id, part, mask."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"))
    judged = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(judged_texts, "doc_id long, text_key long, part string, mask int")
    firsts = first_copies(rows.select("doc_id", "text_key", "text").where("doc_id is not null"), trie_bytes).withColumn("is_first", F.lit(True))
    repeated = F.when(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), REPEATED).otherwise(0)
    return judged.join(firsts, ["doc_id", "text_key"], "left").select("doc_id", "part", (F.col("mask") + repeated).alias("mask"))


COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def order_effects(table: pa.Table) -> pa.Table:
    """All orders of the filters in one part, from its rows, good and toxic rows per mask: at most 32 rows."""
    counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
    counts[:, table["mask"].to_numpy()] = [table[name].to_numpy() for name in ("rows", "good", "toxic")]
    masks, rows, removals = np.arange(1 << len(FILTERS)), [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        earlier = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            fails, gone = masks & own > 0, masks & earlier > 0
            removed, good, toxic = counts[:, fails & ~gone].sum(axis=1).tolist()
            earlier |= own
            removals[letter] += removed
            rows.append(["".join(order), step, int(counts[0, masks & earlier == 0].sum()), removed, int(counts[0, fails & gone].sum()), int(counts[0, own]), good, toxic])
    shapley = [removals[order[step - 1]] for order, step, *_ in rows]
    columns = dict(zip(["filter_order", "step", *COUNTS], [*map(list, zip(*rows)), shapley]))
    return pa.table({"part": pa.array([table["part"][0].as_py()] * len(rows)), **columns}).cast(pa.schema(
        [("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((name, pa.int64()) for name in COUNTS)]))


def filter_interactions(docs: DataFrame, labels: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """What each filter removes at each place of each order, per value of ``source``.

    A row fails A with under 50 words, B if under 65 % of its words differ, C if
    over 5 % of its characters are capitals A-Z, D if it holds any of #$%&*|, and E
    if a row with a smaller doc_id has the same text. Returns part, filter_order,
    step, and the rows kept after the step, removed at it, redundant (failing, but
    removed earlier), failing no other filter, and removed although labelled good
    or as toxic, and shapley: removals by the filter over all 120 orders.

    A null text counts as empty, a null source as the part "". A row without a
    doc_id is never a repeat. Where ``labels`` (doc_id, quality, toxic) repeats a
    doc_id, one row with a 1 is enough. An empty table gives no rows.
    """
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    masks = failure_masks(docs, trie_bytes).join(labels, "doc_id", "left")
    counted = masks.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("rows"), *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("good", "toxic")))
    return counted.groupBy("part").applyInArrow(order_effects, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS))


def corpus_filter_interactions(spark, data_dir: str) -> DataFrame:
    """How the five filters interact in every source of the corpus."""
    return filter_interactions(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
