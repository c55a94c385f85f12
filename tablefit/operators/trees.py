"""Exact decision trees and bagged forests, grown level by level as Spark jobs.

Every level handles all open nodes of all trees at once:

1. rows carry ``(tree_id, path)``; features are unpivoted to ``(tree_id, path,
   feature, value)`` (only the tree's feature subset for a forest);
2. duplicate values are folded into weighted class counts (or target sums) with
   a partial aggregate;
3. :func:`tablefit.operators.ordered.running_totals` gives, per node and
   feature, the statistics of ``x <= t`` for every observed ``t`` without a
   one-task window for big nodes;
4. the best candidate per node is a partial ``min`` over
   ``(score rounded to 10 places, feature position, t)``;
5. rows move to their child. The rows of a forest are kept once, not once per
   tree, with the draws of all trees: each task walks them through the splits
   found so far and merges those that a tree cannot tell apart. Splits too many to send to every task, and rows given
   per tree, are joined on ``(tree_id, path)`` and checkpointed instead.

Nodes are named by their path from the root ('' then 'L' / 'R' per step), so
depth is unlimited. Bootstrap weights make a drawn row count as many times as
it was drawn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablefit.operators.ordered import first_by_order, running_totals
from tablefit.session import checkpoint_dir

# Targets of a node count as equal within this range; a variance from sums of squares is too coarse to tell.
PURE_RANGE = 1e-10
# Nodes with at most this many rows, like ones merged, grow their whole subtree inside one task.
LOCAL_NODE_ROWS = 1 << 16
# A forest of at most this many bytes is sent to every task; a larger one is joined level by level.
SHARED_FOREST_BYTES = 64 << 20
# A task merges like rows of a forest after reading this many.
MERGED_ROWS = 1 << 17
# A level of at most this many nodes is sent to every task. Joined by shuffle, all rows of a node would meet in one task.
SHARED_NODES = 100_000


@dataclass
class Forest:
    """Node table of one or more trees plus what is needed to read it."""

    nodes: DataFrame
    features: list[str]
    task: str
    classes: list[object]


def _class_sums(y: Column, w: Column, n_classes: int) -> list[Column]:
    return [F.sum(F.when(y == k, w).otherwise(F.lit(0))).alias(f"c{k}") for k in range(n_classes)]


def _gini(counts: list[Column], n: Column) -> Column:
    sq = sum(((c / n) * (c / n) for c in counts), F.lit(0.0))
    return F.when(n > 0, 1 - sq).otherwise(F.lit(0.0))


def _sse(s: Column, q: Column, n: Column) -> Column:
    return F.when(n > 0, q - s * s / n).otherwise(F.lit(0.0))


def grow_forest(rows: DataFrame, features: Sequence[str], task: str, classes: Sequence[object] = (), *,
                max_depth: int | None = None, min_samples_split: int = 2,
                subsets: Sequence[Sequence[str]] | None = None, close_pure: bool = True,
                local_rows: int = LOCAL_NODE_ROWS, weights: Column | None = None, shared_bytes: int = SHARED_FOREST_BYTES) -> Forest:
    """Grow exact trees on ``rows (tree_id, w, *features, y)``, or on ``rows (*features, y)`` with ``weights``.

    ``weights`` is an array that counts how often each tree of ``subsets`` drew
    the row, at most 127 times; it may read further columns of ``rows``. It is
    worked out once and kept in one byte per tree.

    ``task`` is 'classification' (``y`` is a class index into ``classes``, Gini
    impurity, majority leaves, ties to the smaller index) or 'regression'
    (``y`` numeric, variance impurity, mean leaves). A node is a leaf when it
    has fewer than ``min_samples_split`` rows, is at ``max_depth``, is pure, or
    has no split with both sides non-empty. Ties between splits go to the
    earlier feature, then the lower threshold. ``subsets`` lists the features
    each tree may use. With ``close_pure=False`` pure nodes are split too.
    Nodes holding at most ``local_rows`` rows, after merging, are finished inside one
    task each (grouped by tree and node), so deep levels cost no extra jobs.
    """
    features = list(features)
    spark = rows.sparkSession
    checkpoint_dir(spark)
    n_cls = len(classes)
    clf = task == "classification"
    y, w = F.col("y"), F.col("w")
    if clf:
        stat_aggs = [F.sum(w).alias("n"), *_class_sums(y, w, n_cls)]
        stat_cols = ["n"] + [f"c{k}" for k in range(n_cls)]
    else:
        stat_aggs = [F.sum(w).alias("n"), F.sum(w * y).alias("s"), F.sum(w * y * y).alias("q")]
        stat_cols = ["n", "s", "q"]
    allowed = None
    if subsets is not None:
        idx = {f: i for i, f in enumerate(features)}
        allowed = F.array(*[F.array(*[F.lit(idx[f]) for f in s]) for s in subsets])

    offset = 0.0
    if not clf:
        offset = float(rows.agg(F.avg("y")).first()[0] or 0.0)
        rows = rows.withColumn("y", F.col("y") - F.lit(offset))
    cells = [F.col(f).cast("double").alias(f) for f in features]
    drawn = None
    if weights is None:
        state = rows.select("tree_id", F.lit("").alias("path"), F.col("w").cast("double").alias("w"), *cells, "y").checkpoint()
    else:
        drawn = rows.select(weights.cast("array<tinyint>").alias("w"), *cells, "y").checkpoint()
        found = SPLITS.empty_table()
        used = [[features.index(f) for f in s] for s in subsets]
        state = _rows_at_depth(drawn, found, used, 0)
    levels = []
    depth = 0
    subset_lists = None
    if subsets is not None:
        idx_of = {f: i for i, f in enumerate(features)}
        subset_lists = [[idx_of[f] for f in s] for s in subsets]
    level_schema = ("tree_id int, path string, depth int, n bigint, is_leaf boolean, fidx int, feature string, "
                    "threshold double, prediction " + ("int" if clf else "double") +
                    ", score double, left_n double, right_n double" +
                    (", l_class int, r_class int" if clf else ""))
    while True:
        node = state.groupBy("tree_id", "path").agg(
            *stat_aggs, F.count(F.lit(1)).alias("held"), *([] if clf else [F.min("y").alias("lowest"), F.max("y").alias("highest")])).checkpoint()
        few_nodes = node.count() <= SHARED_NODES
        small_keys = node.where(F.col("held") <= local_rows).select("tree_id", "path")
        if not small_keys.isEmpty():
            small = state.join(_to_every_task(small_keys, few_nodes), ["tree_id", "path"], "left_semi")
            grown = small.withColumn("_depth", F.lit(depth)).groupBy("tree_id", "path").applyInPandas(
                lambda pdf: _local_subtrees(pdf, features, clf, n_cls, max_depth, min_samples_split, close_pure,
                                            offset, subset_lists), level_schema)
            levels.append(grown.checkpoint())
            node = node.where(F.col("held") > local_rows)
            if node.isEmpty():
                break
        if clf:
            best_class = F.sort_array(F.array(*[F.struct((-F.col(f"c{k}")).alias("neg"), F.lit(k).alias("k"))
                                                for k in range(n_cls)]))[0]["k"]
            n_present = sum((F.when(F.col(f"c{k}") > 0, 1).otherwise(0) for k in range(n_cls)), F.lit(0))
            pure = n_present <= 1
        else:
            pure = F.col("highest") - F.col("lowest") < PURE_RANGE
        closed = (F.col("n") < min_samples_split) | (pure if close_pure else F.lit(False))
        if max_depth is not None and depth >= max_depth:
            closed = F.lit(True)
        node = node.withColumn("_closed", closed)

        long = state.select("tree_id", "path", "w", "y",
                            F.posexplode(F.array(*[F.col(f) for f in features])).alias("fidx", "value"))
        if allowed is not None:
            long = long.where(F.array_contains(F.element_at(allowed, F.col("tree_id") + 1), F.col("fidx")))
        open_nodes = node.where(~F.col("_closed")).select("tree_id", "path")
        long = long.join(_to_every_task(open_nodes, few_nodes), ["tree_id", "path"], "left_semi")
        freq = long.groupBy("tree_id", "path", "fidx", "value").agg(*stat_aggs)
        cum = running_totals(freq, ["tree_id", "path", "fidx"], ["value"], stat_cols)
        totals = node.select("tree_id", "path", *[F.col(c).alias(f"t_{c}") for c in stat_cols])
        cand = cum.join(_to_every_task(totals, few_nodes), ["tree_id", "path"])
        left = {c: F.col(f"{c}_before") + F.col(c) for c in stat_cols}
        right = {c: F.col(f"t_{c}") - left[c] for c in stat_cols}
        if clf:
            imp_l = _gini([left[f"c{k}"] for k in range(n_cls)], left["n"])
            imp_r = _gini([right[f"c{k}"] for k in range(n_cls)], right["n"])
            score = (left["n"] * imp_l + right["n"] * imp_r) / F.col("t_n")
        else:
            score = (_sse(left["s"], left["q"], left["n"]) + _sse(right["s"], right["q"], right["n"])) / F.col("t_n")
        cand = cand.select("tree_id", "path", "fidx", "value", F.round(score, 10).alias("score"),
                           left["n"].alias("left_n"), right["n"].alias("right_n"),
                           *([left[f"c{k}"].alias(f"l{k}") for k in range(n_cls)] +
                             [right[f"c{k}"].alias(f"r{k}") for k in range(n_cls)] if clf else
                             [left["s"].alias("ls"), right["s"].alias("rs")]))
        cand = cand.where((F.col("left_n") > 0) & (F.col("right_n") > 0))
        extra = ([f"l{k}" for k in range(n_cls)] + [f"r{k}" for k in range(n_cls)]) if clf else ["ls", "rs"]
        best = first_by_order(cand, ["tree_id", "path"], [F.col("score"), F.col("fidx"), F.col("value")],
                              ["fidx", "value", "score", "left_n", "right_n", *extra])
        level = node.join(best, ["tree_id", "path"], "left")
        is_leaf = F.col("_closed") | F.col("fidx").isNull()
        fname = F.element_at(F.array(*[F.lit(f) for f in features]), F.col("fidx") + 1)
        pred = best_class if clf else (F.col("s") / F.col("n") + F.lit(offset))
        level = level.select(
            "tree_id", "path", F.lit(depth).alias("depth"), F.col("n").cast("bigint").alias("n"),
            is_leaf.alias("is_leaf"),
            F.when(~is_leaf, F.col("fidx")).alias("fidx"),
            F.when(~is_leaf, fname).alias("feature"),
            F.when(~is_leaf, F.col("value")).alias("threshold"),
            pred.alias("prediction"),
            F.when(~is_leaf, F.col("score")).alias("score"),
            F.when(~is_leaf, F.col("left_n")).alias("left_n"),
            F.when(~is_leaf, F.col("right_n")).alias("right_n"),
            *([F.when(~is_leaf, F.sort_array(F.array(*[F.struct((-F.col(f"{side}{k}")).alias("neg"),
                                                                F.lit(k).alias("k")) for k in range(n_cls)]))[0]["k"])
               .alias(f"{side}_class") for side in ("l", "r")] if clf else []),
        ).checkpoint()
        levels.append(level)
        splits = level.where(~F.col("is_leaf")).select("tree_id", "path", "fidx", "threshold")
        n_splits = splits.count()
        if not n_splits:
            break
        depth += 1
        if drawn is not None:
            if (found.num_rows + n_splits) * (100 + 2 * depth) <= shared_bytes:
                found = pa.concat_tables([found, splits.toArrow().cast(SPLITS)])
                state = _rows_at_depth(drawn, found, used, depth)
                continue
            drawn = None
        moved = state.join(_to_every_task(splits, few_nodes), ["tree_id", "path"])
        xval = F.element_at(F.array(*[F.col(f) for f in features]), F.col("fidx") + 1)
        state = moved.select(
            "tree_id", F.concat(F.col("path"), F.when(xval <= F.col("threshold"), F.lit("L")).otherwise(F.lit("R")))
            .alias("path"), "w", *features, "y").checkpoint()
    nodes = levels[0]
    for lv in levels[1:]:
        nodes = nodes.unionByName(lv)
    return Forest(nodes, features, task, list(classes))


def _to_every_task(nodes: DataFrame, few: bool) -> DataFrame:
    return F.broadcast(nodes) if few else nodes


class _Walk:
    """All trees of a forest as flat arrays: feature, threshold and left child of each node; the right child follows the left."""

    def __init__(self, nodes: pa.Table):
        order = nodes.sort_by([("tree_id", "ascending"), ("depth", "ascending"), ("path", "ascending")])
        inner = ~order["is_leaf"].to_numpy()
        self.trees, self.roots, tree = np.unique(order["tree_id"].to_numpy(), return_index=True, return_inverse=True)
        self.feature = order["fidx"].fill_null(0).to_numpy()
        self.threshold = order["threshold"].fill_null(0.0).to_numpy()
        self.inner = inner
        # Level by level, the children of a tree's inner nodes follow its root in the order of their parents.
        before = np.cumsum(inner) - inner
        self.left = np.where(inner, self.roots[tree] + 1 + 2 * (before - before[self.roots[tree]]), 0)
        self.leaf_path, self.prediction = order["path"].combine_chunks(), order["prediction"].combine_chunks()

    def leaves(self, x: np.ndarray, root: int) -> np.ndarray:
        """The leaf that each row of ``x`` reaches from ``root``."""
        at = np.full(len(x), root)
        moving = np.flatnonzero(self.inner[at])
        while len(moving):
            node = at[moving]
            at[moving] = self.left[node] + ~(x[moving, self.feature[node]] <= self.threshold[node])
            moving = moving[self.inner[at[moving]]]
        return at


SPLITS = pa.schema([("tree_id", pa.int32()), ("path", pa.string()), ("fidx", pa.int32()), ("threshold", pa.float64())])


def _rows_at_depth(drawn: DataFrame, splits: pa.Table, used: Sequence[Sequence[int]], depth: int) -> DataFrame:
    """Rows ``(tree_id, path, w, *features, y)`` at nodes of this depth, from ``drawn (w array, *features, y)`` and all splits above.

    ``used`` lists the features of each tree; the others are NULL. Rows that are
    equal to a tree are merged as far as one task holds them.
    """
    inner = set(zip(splits["tree_id"].to_pylist(), splits["path"].to_pylist()))
    ends = sorted(({(t, "") for t in range(len(used))} | {(t, path + side) for t, path in inner for side in "LR"}) - inner)
    leaves = pa.table([pa.array([t for t, _ in ends], pa.int32()), pa.array([path for _, path in ends], pa.string()),
                       pa.nulls(len(ends), pa.int32()), pa.nulls(len(ends), pa.float64())], schema=SPLITS)
    nodes = pa.concat_tables([splits, leaves])
    walk = _Walk(nodes.append_column("depth", pc.utf8_length(nodes["path"])).append_column("is_leaf", pc.is_null(nodes["fidx"]))
                 .append_column("prediction", pa.nulls(len(nodes), pa.float64())))
    reached = pc.utf8_length(walk.leaf_path).to_numpy() == depth
    kept = drawn.columns[1:]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _gathered(batches, MERGED_ROWS):
            w = _by_tree(rows.column(0))
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in rows.columns[1:-1]])
            for tree, root in zip(walk.trees, walk.roots):
                mine = np.flatnonzero(w[:, tree])
                leaf = walk.leaves(x[mine], root)
                mine, leaf = mine[reached[leaf]], leaf[reached[leaf]]
                names = [kept[f] for f in used[tree]] + ["y"]
                own = pa.table({"leaf": leaf, "w": w[mine, tree].astype(float)} | {c: rows[c].take(pa.array(mine)) for c in names})
                own = own.group_by(["leaf", *names], use_threads=False).aggregate([("w", "sum")]).combine_chunks()
                n = own.num_rows
                if n:
                    cells = [own[c].chunk(0) if c in names else pa.nulls(n, pa.float64()) for c in kept]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(n, tree, np.int32)), walk.leaf_path.take(own["leaf"].chunk(0)), own["w_sum"].chunk(0), *cells],
                                                     ["tree_id", "path", "w", *kept])

    node = StructType.fromDDL("tree_id int, path string, w double")
    return drawn.mapInArrow(place, StructType(node.fields + [StructField(f.name, f.dataType) for f in drawn.schema.fields[1:]]))


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``size`` rows, but for the last."""
    held, n = [], 0
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n and (batch is None or n >= size):
            yield pa.concat_batches(held)
            held, n = [], 0


def _by_tree(draws: pa.Array) -> np.ndarray:
    """Draws of all trees, one row each."""
    return pc.list_flatten(draws).to_numpy(zero_copy_only=False).reshape(len(draws), -1)


def _size(nodes: DataFrame) -> int:
    return nodes.agg(F.sum(F.length("path") * 2 + 100)).first()[0] or 0


def majority(forest: Forest, rows: DataFrame, id_col: str, drawn: Column | None = None, shared_bytes: int = SHARED_FOREST_BYTES) -> DataFrame:
    """The class that most trees give each row, ties to the smaller index: ``(id, prediction, votes)``, with the number of all its votes.

    With ``drawn``, an array that counts how often each tree drew the row, only
    trees that did not draw it vote. Rows without a vote are left out. Tasks count
    the votes of their rows; only of forests above ``shared_bytes`` single votes are shuffled.
    """
    nodes = forest.nodes.select("tree_id", "path", "depth", "is_leaf", "fidx", "threshold", "prediction")
    size = _size(nodes)
    if not size or size > shared_bytes:
        votes = route(forest, rows, id_col, shared_bytes, drawn).groupBy(id_col, "prediction").agg(F.count(F.lit(1)).alias("v"))
        best = votes.groupBy(id_col).agg(F.min(F.struct((-F.col("v")).alias("v"), "prediction")).alias("best"), F.sum("v").alias("votes"))
        return best.select(id_col, "best.prediction", "votes")
    walk = _Walk(nodes.toArrow())
    walk.leaf_path = None
    choice, n_classes, unseen = walk.prediction.to_numpy(), len(forest.classes), drawn is not None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = np.zeros((batch.num_rows, n_classes), np.int64)
            for _, root, mine, x in _for_each_tree(batch, walk, unseen):
                votes[mine, choice[walk.leaves(x, root)]] += 1
            total = votes.sum(axis=1)
            voted = pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes.argmax(axis=1).astype(np.int32)), pa.array(total)], [id_col, "prediction", "votes"])
            yield voted.filter(pa.array(total > 0))

    return _asked(forest, rows, id_col, drawn).mapInArrow(count, f"{id_col} {rows.schema[id_col].dataType.simpleString()}, prediction int, votes long")


def _asked(forest: Forest, rows: DataFrame, id_col: str, drawn: Column | None) -> DataFrame:
    """``(id, draws of each tree or NULL, features)``"""
    draws = F.lit(None) if drawn is None else drawn
    return rows.select(id_col, draws.cast("array<tinyint>").alias("_drawn"), *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(forest.features)])


def route(forest: Forest, rows: DataFrame, id_col: str, shared_bytes: int = SHARED_FOREST_BYTES, drawn: Column | None = None) -> DataFrame:
    """Send every row down every tree to a leaf; ``x <= threshold`` goes left, a missing value right.

    Returns ``(id, tree_id, leaf_path, prediction)``. Every task walks its rows
    through all trees, held as flat arrays; a forest of more than
    ``shared_bytes`` is cut into its upper levels and the subtrees below. A forest
    without nodes gives no rows. With ``drawn``, an array that counts how often
    each tree drew the row, it takes only the trees that did not draw it.
    """
    nodes = forest.nodes.select("tree_id", "path", "depth", "is_leaf", "fidx", "threshold", "prediction")
    size = _size(nodes)
    if size > shared_bytes:
        return _route_by_subtree(forest, rows, id_col, shared_bytes, drawn)
    types = f"{id_col} {rows.schema[id_col].dataType.simpleString()}, tree_id int, leaf_path string, prediction {nodes.schema['prediction'].dataType.simpleString()}"
    if not size:
        return rows.sparkSession.createDataFrame([], types)
    walk, unseen = _Walk(nodes.toArrow()), drawn is not None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, root, mine, x in _for_each_tree(batch, walk, unseen):
                leaf = pa.array(walk.leaves(x, root))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(mine)), pa.array(np.full(len(x), tree, np.int32)), walk.leaf_path.take(leaf), walk.prediction.take(leaf)],
                                                 [id_col, "tree_id", "leaf_path", "prediction"])

    return _asked(forest, rows, id_col, drawn).mapInArrow(score, types)


def _for_each_tree(batch: pa.RecordBatch, walk: _Walk, unseen: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Number and root of each tree, with places and features of the rows it gets: all of them, or with ``unseen`` those it did not draw."""
    x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]])
    draws = _by_tree(batch.column(1)) if unseen and len(x) else None
    every = np.arange(len(x))
    for tree, root in zip(walk.trees, walk.roots):
        mine = every if draws is None else np.flatnonzero(draws[:, tree] == 0)
        yield tree, root, mine, x if draws is None else x[mine]


def _route_by_subtree(forest: Forest, rows: DataFrame, id_col: str, shared_bytes: int, drawn: Column | None) -> DataFrame:
    """:func:`route` for forests of any size: every task walks the upper levels, then rows meet the subtree below their node."""
    checkpoint_dir(rows.sparkSession)
    nodes = forest.nodes.select("tree_id", "path", "depth", "is_leaf", "fidx", "threshold", "prediction")
    sizes = nodes.groupBy("depth").agg(F.sum(F.length("path") * 2 + 100).alias("size")).orderBy("depth").collect()
    cut = max(0, int((np.cumsum([r["size"] for r in sizes]) <= shared_bytes).sum()) - 1)
    # Inner nodes at the cut end the upper walk without a prediction.
    upper = _Walk(nodes.where(F.col("depth") <= cut).withColumn("prediction", F.when(F.col("is_leaf"), F.col("prediction")))
                  .withColumn("is_leaf", F.col("is_leaf") | (F.col("depth") == cut)).toArrow())
    places, unseen = [f"x{i}" for i in range(len(forest.features))], drawn is not None
    answer = f"{id_col} {rows.schema[id_col].dataType.simpleString()}, tree_id int, leaf_path string, prediction {nodes.schema['prediction'].dataType.simpleString()}"

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, root, mine, x in _for_each_tree(batch, upper, unseen):
                leaf = pa.array(upper.leaves(x, root))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(mine)), pa.array(np.full(len(x), tree, np.int32)), upper.leaf_path.take(leaf), upper.prediction.take(leaf), *map(pa.array, x.T)],
                                                 [id_col, "tree_id", "leaf_path", "prediction", *places])

    def finish(arrived: pa.Table, subtree: pa.Table) -> pa.Table:
        arrived = arrived.combine_chunks()
        if arrived.num_rows:
            walk = _Walk(subtree)
            leaf = pa.array(walk.leaves(np.column_stack([arrived[c].to_numpy() for c in places]), walk.roots[0]))
            arrived = arrived.set_column(2, "leaf_path", walk.leaf_path.take(leaf)).set_column(3, "prediction", walk.prediction.take(leaf))
        return arrived.select([id_col, "tree_id", "leaf_path", "prediction"])

    reached = _asked(forest, rows, id_col, drawn).mapInArrow(descend, ", ".join([answer, *[f"{x} double" for x in places]])).checkpoint()
    top = F.substring("path", 1, cut) if cut else F.lit("")
    below = nodes.where(F.col("depth") >= cut).groupBy("tree_id", top.alias("top"))
    ended = reached.where(F.col("prediction").isNotNull()).select(id_col, "tree_id", "leaf_path", "prediction")
    return ended.unionByName(reached.where(F.col("prediction").isNull()).groupBy("tree_id", "leaf_path").cogroup(below).applyInArrow(finish, answer))


def split_share(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per tree and feature, the share of that tree's splits made on the feature."""
    inner = nodes.where(~F.col("is_leaf"))
    per = inner.groupBy("tree_id", "feature").agg(F.count(F.lit(1)).alias("k"))
    tot = inner.groupBy("tree_id").agg(F.count(F.lit(1)).alias("t"))
    return per.join(tot, "tree_id").select("tree_id", "feature", "k", (F.col("k") / F.col("t")).alias("share"))


def tree_expression(nodes: DataFrame, features: Sequence[str], tree_id: int = 0) -> Column:
    """One tree as a nested ``CASE`` expression (model-sized), usable in any projection or stream."""
    rows = {r["path"]: r for r in nodes.where(F.col("tree_id") == tree_id).collect()}

    def build(path: str) -> Column:
        node = rows[path]
        if node["is_leaf"]:
            return F.lit(node["prediction"])
        x = F.col(node["feature"]).cast("double")
        return F.when(x <= F.lit(node["threshold"]), build(path + "L")).otherwise(build(path + "R"))

    return build("")


def _local_subtrees(pdf, features, clf, n_cls, max_depth, min_split, close_pure, offset, allowed_by_tree):
    """Grow the subtree of one small node with NumPy, all nodes of a depth at once; same rules and tie-breaks as the distributed levels."""
    import pandas as pd

    tree_id = int(pdf["tree_id"].iloc[0])
    x, w, y = pdf[list(features)].to_numpy(dtype=float), pdf["w"].to_numpy(dtype=float), pdf["y"].to_numpy()
    allowed = sorted(allowed_by_tree[tree_id]) if allowed_by_tree is not None else range(len(features))
    depth, paths = int(pdf["_depth"].iloc[0]), np.array([pdf["path"].iloc[0]], object)
    names = np.array([*features, None], object)
    node = np.zeros(len(pdf), int)
    out = []
    while len(node):
        # Rows lie in order of their node.
        k = len(paths)
        starts = np.searchsorted(node, np.arange(k))
        n = np.add.reduceat(w, starts)
        if clf:
            sums = w[:, None] * (y[:, None] == np.arange(n_cls))
            prediction = np.add.reduceat(sums, starts).argmax(axis=1)
            pure = (np.add.reduceat(sums, starts) > 0).sum(axis=1) <= 1
        else:
            mean = np.add.reduceat(w * y, starts) / n
            prediction = mean + offset
            pure = np.maximum.reduceat(y, starts) - np.minimum.reduceat(y, starts) < PURE_RANGE
            # Squared errors do not depend on the origin, and sums around the mean are the most precise.
            off = y - mean[node]
            sums = np.column_stack([w, w * off, w * off * off])
        closed = (n < min_split) | (pure & close_pure) | (max_depth is not None and depth >= max_depth)
        best = np.full(k, np.inf)
        chosen, threshold = np.full(k, -1), np.full(k, np.nan)
        left_sums, right_sums = np.full((k, sums.shape[1]), np.nan), np.full((k, sums.shape[1]), np.nan)
        rows = np.flatnonzero(~closed[node])
        for fi in allowed if len(rows) else ():
            order = rows[np.lexsort((x[rows, fi], node[rows]))]
            value, own = x[order, fi], node[order]
            ends = np.flatnonzero(np.r_[(value[1:] != value[:-1]) | (own[1:] != own[:-1]), True])
            total = np.cumsum(sums[order], axis=0)[ends]
            own, value = own[ends], value[ends]
            first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            last = np.r_[first[1:], len(own)] - 1
            length = last - first + 1
            before = np.vstack([np.zeros(sums.shape[1]), total[last[:-1]]])
            left = total - np.repeat(before, length, axis=0)
            right = np.repeat(total[last] - before, length, axis=0) - left
            ln, rn = (left.sum(axis=1), right.sum(axis=1)) if clf else (left[:, 0], right[:, 0])
            with np.errstate(divide="ignore", invalid="ignore"):
                if clf:
                    apart = ln * (1 - ((left / ln[:, None]) ** 2).sum(axis=1)) + rn * (1 - ((right / rn[:, None]) ** 2).sum(axis=1))
                else:
                    apart = left[:, 2] - left[:, 1] ** 2 / ln + right[:, 2] - right[:, 1] ** 2 / rn
            score = np.where((ln > 0) & (rn > 0), np.round(apart / n[own], 10), np.inf)
            lowest = np.minimum.reduceat(score, first)
            # The first of equal scores has the lowest threshold.
            at = np.flatnonzero(score == np.repeat(lowest, length))
            at = at[np.r_[True, own[at[1:]] != own[at[:-1]]]]
            at = at[score[at] < best[own[at]]]
            won = own[at]
            best[won], chosen[won], threshold[won], left_sums[won], right_sums[won] = score[at], fi, value[at], left[at], right[at]
        split = chosen >= 0
        level = {"tree_id": tree_id, "path": paths, "depth": depth, "n": np.round(n).astype(int), "is_leaf": ~split,
                 "fidx": np.where(split, chosen, np.nan), "feature": names[chosen], "threshold": threshold, "prediction": prediction,
                 "score": np.where(split, best, np.nan), "left_n": left_sums.sum(axis=1) if clf else left_sums[:, 0],
                 "right_n": right_sums.sum(axis=1) if clf else right_sums[:, 0]}
        if clf:
            level["l_class"], level["r_class"] = (np.where(split, side.argmax(axis=1), np.nan) for side in (left_sums, right_sums))
        out.append(pd.DataFrame(level))
        # Children of a node are neighbours, the left one first.
        rows = np.flatnonzero(split[node])
        own = node[rows]
        child = 2 * (np.cumsum(split) - 1)[own] + ~(x[rows, chosen[own]] <= threshold[own])
        order = np.argsort(child, kind="stable")
        rows, node = rows[order], child[order]
        x, w, y = x[rows], w[rows], y[rows]
        paths = np.array([path + side for path in paths[split] for side in "LR"], object)
        depth += 1
    return pd.concat(out, ignore_index=True)
