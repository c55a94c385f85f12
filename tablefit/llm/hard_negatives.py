"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Vectors are packed into leaves by sort-tile-recursion: rows of a label are cut
into slabs along one coordinate, each slab along the next, until a tile fits a
leaf. The least and greatest value of each coordinate in a leaf bound its inner
products with any query. A query visits leaves from the highest bound down,
skips those outside its score window, and stops once the next bound is strictly
below its k-th best score. The result is exact, ties included.

The leaves are a table. Queries pass over it in blocks of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefit.llm.work import written

SCALE = 256
LEAF_ROWS = 128
TILE_ROWS = 1 << 15
TILE_LEAVES = 256
QUERY_BLOCK = 1 << 15
POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
#: Whole numbers up to here are exact as doubles, and their products run through BLAS.
EXACT = 2**53

#: The score of an empty place.
NONE = np.iinfo(np.int64).min

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def str_leaves(vectors: np.ndarray, leaf_rows: int) -> Iterator[np.ndarray]:
    """Row numbers of each leaf; coordinates that vary most are cut first."""
    axes = np.argsort(-vectors.var(axis=0), kind="stable")
    waiting = [(np.arange(len(vectors)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        leaves = -(-len(rows) // leaf_rows)
        if leaves <= 1:
            yield rows
            continue
        left = max(1, len(axes) - depth)
        slabs = int(np.ceil(leaves ** (1 / left) - 1e-9))
        size = leaf_rows * -(-leaves // slabs)
        rows = rows[np.argsort(vectors[rows, axes[min(depth, len(axes) - 1)]], kind="stable")]
        waiting.extend((rows[k : k + size], depth + 1) for k in range(0, len(rows), size))


def packed(batches: Iterator[pa.RecordBatch], leaf_rows: int, tile_rows: int) -> Iterator[pa.RecordBatch]:
    """Leaves of sorted rows, from about ``tile_rows`` at a time; of equal rows, which follow each other, one stays."""
    held, last = [], None
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        if not (rows := sum(b.num_rows for b in held)) or batch is not None and rows < tile_rows:
            continue
        table, held = pa.Table.from_batches(held), []
        numbers = np.c_[table["label"].to_numpy(), table["vec_id"].to_numpy(), table["vector"].combine_chunks().flatten().to_numpy().reshape(rows, -1)]
        new = np.r_[last is None or (numbers[0] != last).any(), (numbers[1:] != numbers[:-1]).any(axis=1)]
        last, numbers = numbers[-1], numbers[new]
        for label in np.unique(numbers[:, 0]):
            own = numbers[numbers[:, 0] == label]
            leaves = [own[members] for members in str_leaves(own[:, 2:], leaf_rows)]
            yield pa.RecordBatch.from_arrays([
                pa.array([int(label)] * len(leaves), pa.int64()), pa.array([leaf[:, 1].tobytes() for leaf in leaves], pa.binary()),
                pa.array([leaf[:, 2:].tobytes() for leaf in leaves], pa.binary())], ["label", "ids", "vectors"])


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the vector in whole numbers, floor(scale * x), of rows that have all three in full."""
    complete = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).where(complete)
    return rows.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x * F.lit(float(scale)))).alias("vector"))


def padded(rows: DataFrame, width: int) -> DataFrame:
    return rows.withColumn("vector", F.expr(f"concat(vector, array_repeat(0L, {width} - size(vector)))"))


def packed_leaves(rows: DataFrame, width: int, leaf_rows: int) -> DataFrame:
    """The tree's leaves. Tasks get ranges of label, first coordinate and id, so a frequent label or vector is divided."""
    order = ["label", F.col("vector")[0], "vec_id"]
    ranged = padded(rows, width).repartitionByRange(*order).sortWithinPartitions(*order, "vector")
    return ranged.mapInArrow(lambda batches: packed(batches, leaf_rows, TILE_ROWS), "label long, ids binary, vectors binary")


class Queries(NamedTuple):
    """What is asked of the tree, an array entry each: own id and label, vector, and both ends of the score window."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Tile:
    """Some leaves of the tree and their bounding boxes."""

    def __init__(self, leaves: pa.RecordBatch, width: int) -> None:
        self.labels = leaves["label"].to_numpy()
        self.ids = [np.frombuffer(ids.as_buffer(), np.int64) for ids in leaves["ids"]]
        self.vectors = [np.frombuffer(vectors.as_buffer(), np.int64).reshape(-1, width) for vectors in leaves["vectors"]]
        self.low, self.high = (np.array([side(v, axis=0) for v in self.vectors]) for side in (np.min, np.max))
        self.largest = max(-int(self.low.min()), int(self.high.max()))

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product that a row of each leaf (column) can have with each vector (row)."""
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        low, high = self.low.astype(vectors.dtype).T, self.high.astype(vectors.dtype).T
        return up @ low + down @ high, up @ high + down @ low

    def search(self, queries: Queries, count: int, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``count`` best rows of each query, by score and then smaller id; where there are fewer, the score is NONE."""
        exact = queries.vectors.shape[1] * self.largest * int(np.abs(queries.vectors).max(initial=0)) < EXACT
        vectors = queries.vectors.astype(np.float64 if exact else np.int64)
        least, most = self.bounds(vectors)
        within = (most >= queries.low[:, None]) & (least <= queries.high[:, None]) & ((queries.labels[:, None] == self.labels) == same_label)
        order = np.argsort(np.where(within, -most, np.inf), axis=1, kind="stable")
        scores, ids = np.full((len(vectors), count), NONE), np.zeros((len(vectors), count), np.int64)
        active = np.arange(len(vectors))
        for step in range(len(self.ids)):
            leaf = order[active, step]
            going = within[active, leaf] & (most[active, leaf] >= scores[active, -1])
            active, leaf = active[going], leaf[going]
            if not len(active):
                break
            by_leaf = np.argsort(leaf, kind="stable")
            for rows in np.split(active[by_leaf], np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
                own = order[rows[0], step]
                found = (vectors[rows] @ self.vectors[own].astype(vectors.dtype).T).astype(np.int64)
                fits = (found >= np.maximum(queries.low[rows], scores[rows, -1])[:, None]) & (found <= queries.high[rows, None])
                fits &= self.ids[own] != queries.ids[rows, None]
                some = fits.any(axis=1)
                rows, found = rows[some], np.where(fits, found, NONE)[some]
                both = np.c_[scores[rows], found], np.c_[ids[rows], np.broadcast_to(self.ids[own], found.shape)]
                best = np.lexsort((both[1], ~both[0]), axis=1)[:, :count]
                scores[rows], ids[rows] = (np.take_along_axis(side, best, axis=1) for side in both)
        return scores, ids


def best_rows(leaves: DataFrame, queries: Queries, count: int, same_label: bool) -> DataFrame:
    """The best rows of each query in the whole table: query (its number), score, id and rank from 1."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, TILE_LEAVES):
                scores, ids = Tile(batch.slice(k, TILE_LEAVES), queries.vectors.shape[1]).search(queries, count, same_label)
                query, _ = found = np.nonzero(scores != NONE)
                yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(scores[found]), pa.array(ids[found])], ["query", "score", "id"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return leaves.mapInArrow(work, "query int, score long, id long").withColumn("rank", rank).where(F.col("rank") <= count)


def block_negatives(leaves: DataFrame, anchors: Queries, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The negatives of a block of anchors, small enough to be sent to every task."""
    best = best_rows(leaves, anchors, positives, True).toArrow()
    anchor, score = best["query"].to_numpy(), best["score"].to_numpy()
    windows = Queries(anchors.ids[anchor], anchors.labels[anchor], anchors.vectors[anchor], -(-least_percent * score // 100), score)
    pairs = pa.table({"query": pa.array(np.arange(len(score), dtype=np.int32)), "anchor_id": windows.ids, "positive_id": best["id"], "positive_score": score})
    found = best_rows(leaves, windows, negatives, False)
    return found.join(F.broadcast(leaves.sparkSession.createDataFrame(pairs)), "query").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(table: DataFrame, anchors: DataFrame, scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
                   leaf_rows: int = LEAF_ROWS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """Rows of another label that score from ``least_percent`` to 100 % of what a positive scores.

    Both tables have vec_id, label and embedding. A score is the inner product
    of vectors in whole numbers, floor(scale * x). An anchor's positives are the
    best-scoring rows of its label, itself aside. For each, the best-scoring
    rows of other labels within the window are returned: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score. Ties go to
    the smaller vec_id. A positive with a negative score has no window.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part. Missing components of shorter vectors count as 0.
    Equal rows count once; rows that share only their vec_id are told apart,
    but none of them is a positive or negative of an anchor with that vec_id.
    Without rows or anchors the result is empty. Scores have to fit 64 bits.
    """
    rows, asked = whole_vectors(table, scale), written(whole_vectors(anchors, scale).distinct(), "anchors")
    width = max(1, *(df.agg(F.max(F.size("vector"))).first()[0] or 0 for df in (rows, asked)))
    leaves = written(packed_leaves(rows, width, leaf_rows), "tree-leaves")
    blocks = -(-asked.count() // query_block)
    asked = padded(asked, width).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))))
    found = []
    for block in range(blocks):
        own = asked.where(F.col("block") == block).toArrow()
        vectors = own["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        queries = Queries(own["vec_id"].to_numpy(), own["label"].to_numpy(), vectors, np.full(len(vectors), NONE + 1), np.full(len(vectors), -NONE - 1))
        found.append(written(block_negatives(leaves, queries, positives, negatives, least_percent), "hard-negatives"))
    return reduce(DataFrame.unionByName, found) if found else table.sparkSession.createDataFrame([], RESULT)
