"""Join documents whose sets of word n-grams are alike, and class them.

MinHash banding proposes pairs: texts meet where all minima of a band agree. The
numbers of bands and rows follow from the similarity and the wanted recall.
Each member of a band's bucket is held against one member as its centre, and
only those unlike it against each other, so a group of thousands of copies
costs one comparison each. Short sketches rule out chance meetings. What is
left falls into small candidate groups, in which all pairs are verified on the
full n-gram sets. Equal texts are joined beforehand and count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.words import full_windows, mixed, window_hashes, words
from tablefit.llm.work import frequent_values, joined_on_uneven_key, written

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.997
MOST_HASHES = 200
SKETCH_MARGIN = 0.17
BLOCK = 512


def band_shape(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows per band) that propose a pair of this similarity with this probability.

    Of all shapes within ``most_hashes``, the one with most rows proposes the
    fewest pairs below it.
    """
    shapes = [(int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows))), rows) for rows in range(1, 30)]
    return max((s for s in shapes if s[0] * s[1] <= most_hashes), key=lambda s: s[1])


def shingles(texts: pa.Array, size: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, n-gram hashes, offsets): a text of fewer words has one n-gram of all its words, an empty one none."""
    for piece in words(texts):
        hashes = piece.hashes()
        starts = full_windows(piece.offsets, size)
        counts = np.maximum(piece.counts - size + 1, 0)
        grams = window_hashes(hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
        short = np.flatnonzero((piece.counts > 0) & (piece.counts < size))
        if len(short):
            own = np.array([window_hashes(hashes[piece.offsets[k] : piece.offsets[k + 1]], int(piece.counts[k]))[0] for k in short], np.uint64)
            grams = np.insert(grams, (np.cumsum(counts) - counts)[short], own)
            counts[short] = 1
        yield piece.rows, grams, np.r_[0, np.cumsum(counts)]


def signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(11).integers(0, 1 << 62, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for own, grams, offsets in shingles(batch["text"], size):
            filled = np.flatnonzero(np.diff(offsets))
            if not len(filled):
                continue
            least = np.stack([np.minimum.reduceat(grams * factor, offsets[filled]) for factor in factors], 1)
            keys = np.zeros((len(filled), bands), np.uint64)
            for k in range(rows):
                keys = mixed(keys + least[:, k::rows] + np.arange(bands, dtype=np.uint64))
            sketch = (mixed(least) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"].slice(own.start, own.stop - own.start).take(pa.array(filled)),
                 pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), bands).cast(pa.list_(pa.int64())),
                 pa.array([row.tobytes() for row in sketch], pa.binary())], ["text_key", "bands", "sketch"])


def components(links: DataFrame) -> DataFrame:
    """The smallest node (root) of each node's connected component, from links (a, b) of numbers.

    Alternates between linking every node's larger and smaller neighbours to
    its smallest one, until nothing changes. No step holds the neighbours of a
    node together.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("root"))
        down = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
        edges = written(down.union(lowest.select("a", F.col("root").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def block_pairs(members: DataFrame, group: str, key: str, block: int) -> DataFrame:
    """Deal the members of each group to blocks of about ``block``, and each block to a task with every other.

    Adds own_block, first and second; a task holds the rows with equal (group,
    first, second).
    """
    blocks = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = members.join(blocks, group).withColumn("own_block", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumn("first", F.least("own_block", "other")).withColumn("second", F.greatest("own_block", "other")).drop("other", "blocks")


def forest(near: np.ndarray) -> np.ndarray:
    """For each item the smallest one it is connected to."""
    label = np.arange(len(near))
    while True:
        lower = np.minimum(label, np.where(near, label, len(near)).min(axis=1, initial=len(near)))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def alike_sketches(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    return ((a == b).mean(axis=-1) - 1 / 256) / (1 - 1 / 256) >= least


def sketches(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def candidate_links(texts: DataFrame, least: float, block: int) -> DataFrame:
    """Pairs (a, b) of text keys that connect all texts alike by bands and sketches."""
    buckets = texts.select("text_key", F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.min_by("text_key", F.xxhash64("text_key", "bucket")).alias("centre")).where("members > 1").select("bucket", "centre")
    met = written(buckets.join(centres, "bucket").where("text_key <> centre"), "buckets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                alike = alike_sketches(sketches(batch["sketch"]), sketches(batch["centre_sketch"]), least)
                yield pa.RecordBatch.from_arrays([batch["text_key"], batch["centre"], pa.array(alike)], ["text_key", "centre", "alike"])

    own = texts.select("text_key", "sketch")
    pairs = met.select("text_key", "centre").distinct().join(own, "text_key").join(own.select(F.col("text_key").alias("centre"), F.col("sketch").alias("centre_sketch")), "centre")
    judged = written(pairs.select("text_key", "centre", "sketch", "centre_sketch").mapInArrow(compare, "text_key long, centre long, alike boolean"), "judged")
    unlike = met.join(judged.where("not alike"), ["text_key", "centre"]).select("bucket", "text_key")
    several = unlike.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("bucket")

    def connect(table: pa.Table) -> pa.Table:
        found, keys, side = sketches(table["sketch"]), table["text_key"].to_numpy(), table["own_block"].to_numpy()
        near = np.zeros((len(keys), len(keys)), bool)
        for k in range(len(keys)):
            near[k] = alike_sketches(found, found[k], least)
        if table["first"][0] != table["second"][0]:
            near &= side[:, None] != side
        return pa.table({"a": keys, "b": keys[forest(near)]})

    rest = block_pairs(unlike.join(several, "bucket"), "bucket", "text_key", block).join(own, "text_key")
    linked = rest.groupBy("bucket", "first", "second").applyInArrow(connect, "a long, b long").where("a <> b")
    return judged.where("alike").select(F.col("text_key").alias("a"), F.col("centre").alias("b")).union(linked)


def common_grams(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share."""
    grams, own, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    item = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    several = held_by[own] > 1
    column, item = (np.cumsum(held_by > 1) - 1)[own[several]], item[several]
    order = np.argsort(column, kind="stable")
    column, item = column[order], item[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [begin, begin + 2048])
        held = np.zeros((len(sets), 2048), np.float32)
        held[item[a:b], column[a:b] - begin] = 1
        shared += held @ held.T
    return shared


def verified(members: DataFrame, size: int, similarity: float, block: int) -> DataFrame:
    """Verify all pairs within candidate groups (text_key, root, copies, text).

    Returns (a, b, links): links of text a to documents with other texts, as
    counted in one task, and a text b that a is connected to there.
    """
    def verify(table: pa.Table) -> pa.Table:
        texts = table["text"].combine_chunks()
        sets = [np.unique(grams[a:b]) for _, grams, offsets in shingles(texts, size) for a, b in zip(offsets[:-1], offsets[1:])]
        shared, sizes = common_grams(sets), np.array([len(s) for s in sets])
        near = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-4
        np.fill_diagonal(near, False)
        side = table["own_block"].to_numpy()
        if table["first"][0] != table["second"][0]:
            near &= side[:, None] != side
        keys = table["text_key"].to_numpy()
        return pa.table({"a": keys, "b": keys[forest(near)], "links": near @ table["copies"].to_numpy().astype(np.int64)})

    return block_pairs(members, "root", "text_key", block).groupBy("root", "first", "second").applyInArrow(verify, "a long, b long, links long")


def near_duplicates(docs: DataFrame, size: int = NGRAM, similarity: float = SIMILARITY, recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """The class of every document, and how many others are linked to it.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word n-grams reaches ``similarity``; classes are what links connect.
    Returns one row per row of ``docs``: doc_id, class_id (the smallest doc_id in
    the class), n_links (other rows with an equal or linked text) and text_key. A
    text shorter than ``size`` words is one n-gram. Equal texts are linked, also
    empty and null ones. Rows without a doc_id get a class_id only from others.
    """
    bands, rows = band_shape(similarity, recall)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    signed = keyed.select("text_key", "text").mapInArrow(lambda batches: signatures(batches, size, bands, rows), "text_key long, bands array<long>, sketch binary")
    texts = written(signed.dropDuplicates(["text_key"]), "signatures")
    candidates = components(candidate_links(texts, similarity - SKETCH_MARGIN, block))
    candidates = candidates.union(candidates.select(F.col("root").alias("node"), "root").distinct())
    copies = written(keyed.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id")), "copies")
    frequent = frequent_values(copies, "text_key", "copies")
    members = candidates.withColumnRenamed("node", "text_key").join(copies, "text_key")
    held = joined_on_uneven_key(keyed.select("text_key", "text"), members, "text_key", frequent).dropDuplicates(["text_key"]).select("text_key", "root", "copies", "text")
    found = written(verified(held, size, similarity, block), "verified")
    classes = components(found.select("a", "b")).withColumnRenamed("node", "text_key")
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "text_key")
    placed = copies.join(classes, "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    first = placed.groupBy("root").agg(F.min("first_id").alias("class_id"))
    by_text = placed.join(first, "root").join(links, "text_key", "left").select("text_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return joined_on_uneven_key(keyed.select("doc_id", "text_key"), written(by_text, "classes"), "text_key", frequent).select("doc_id", "class_id", "n_links", "text_key")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, with its own columns: the one with the smallest doc_id, ties by text."""
    found = near_duplicates(docs)
    chosen = found.groupBy("class_id").agg(F.min_by("text_key", F.struct("doc_id", "text_key")).alias("text_key")).where("class_id is not null")
    chosen = chosen.union(found.where("class_id is null").select("class_id", "text_key").distinct())
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = docs.select(F.struct("*").alias("own"), F.col("doc_id").cast("long").alias("own_id"), F.xxhash64(text).alias("text_key"))
    kept = own.join(chosen, (own.text_key == chosen.text_key) & own.own_id.eqNullSafe(chosen.class_id)).select("own", own.text_key, "own_id")
    return kept.dropDuplicates(["text_key", "own_id"]).select("own.*")


def corpus_near_duplicates(spark, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "class_id", "n_links")
