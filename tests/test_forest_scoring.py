"""Forests grown and scored by walking rows through flat trees, against row copies and joins."""

import random

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from tablefit.operators import selection, trees
from tablefit.operators.ordered import running_totals


@pytest.mark.parametrize("task, classes", [("classification", [0, 1, 2]), ("regression", [])])
def test_walk_and_join_reach_the_same_leaves(spark, task, classes):
    draw = random.Random(3)
    rows = [(t, float(draw.randint(1, 3)), draw.random(), float(draw.randint(0, 5)), draw.randint(0, 2)) for t in range(4) for _ in range(150)]
    df = spark.createDataFrame(rows, "tree_id int, w double, a double, b double, y int")
    forest = trees.grow_forest(df, ["a", "b"], task, classes, subsets=[["a", "b"], ["a"], ["b"], ["a", "b"]])
    asked = spark.createDataFrame([(i, None if i % 11 == 0 else draw.random(), float("nan") if i % 13 == 0 else float(i % 6)) for i in range(200)],
                                  "id long, a double, b double")
    walked = sorted(map(tuple, trees.route(forest, asked, "id").collect()))
    assert len(walked) == 800
    for shared_bytes in (0, 6000):
        assert walked == sorted(map(tuple, trees.route(forest, asked, "id", shared_bytes=shared_bytes).collect()))


def test_single_leaf_and_no_nodes(spark):
    df = spark.createDataFrame([(0, 1.0, 1.0, 7.0), (0, 1.0, 2.0, 7.0)], "tree_id int, w double, x double, y double")
    forest = trees.grow_forest(df, ["x"], "regression")
    assert [tuple(r) for r in trees.route(forest, df.limit(1).selectExpr("5L as id", "x"), "id").collect()] == [(5, 0, "", 7.0)]
    forest.nodes = forest.nodes.limit(0)
    assert trees.route(forest, df.selectExpr("5L as id", "x"), "id").isEmpty()


@pytest.mark.parametrize("task, classes", [("classification", [0, 1, 2]), ("regression", [])])
def test_rows_kept_once_grow_the_same_forest_as_copies(spark, task, classes):
    draw = random.Random(5)
    rows = spark.createDataFrame([(i, draw.random(), float(draw.randint(0, 5)), draw.randint(0, 2)) for i in range(200)], "id long, a double, b double, y int")
    subsets = [["a", "b"], ["a"], ["b", "a"]]
    copies = selection.bootstrap_weights(rows, "id", 3, 9).select("tree_id", F.col("weight").alias("w"), "a", "b", "y")
    settings = {"subsets": subsets, "max_depth": 4, "local_rows": 30}
    columns = ["tree_id", "path", "n", "is_leaf", "feature", "threshold", F.round("prediction", 9)]

    def nodes(table, **more):
        return sorted(map(tuple, trees.grow_forest(table, ["a", "b"], task, classes, **settings, **more).nodes.select(*columns).collect()), key=lambda r: r[:2])

    expected = nodes(copies)
    assert {len(r[1]) for r in expected} == {0, 1, 2, 3, 4}
    weights = selection.tree_weights("id", 3, 9)
    assert nodes(rows, weights=weights) == expected
    # Too many splits to share from the second level on.
    assert nodes(rows, weights=weights, shared_bytes=400) == expected


def test_votes_are_counted_where_the_rows_are(spark):
    draw = random.Random(8)
    rows = spark.createDataFrame([(i, draw.random(), float(draw.randint(0, 5)), draw.randint(0, 2)) for i in range(120)], "id long, a double, b double, y int")
    drawn = selection.tree_weights("id", 6, 9)
    forest = trees.grow_forest(rows, ["a", "b"], "classification", [0, 1, 2], subsets=[["a", "b"], ["a"], ["b"]] * 2, weights=drawn)
    seen = {tuple(r) for r in selection.bootstrap_weights(rows, "id", 6, 9).select("tree_id", "id").collect()}
    single = [(r.id, r.tree_id, r.prediction) for r in trees.route(forest, rows, "id").collect()]
    for draws, out in ((None, set()), (drawn, seen)):
        votes = {}
        for i, tree, prediction in single:
            if (tree, i) not in out:
                votes.setdefault(i, []).append(prediction)
        expected = sorted((i, max(range(3), key=lambda k: (v.count(k), -k)), len(v)) for i, v in votes.items())
        counted = trees.majority(forest, rows, "id", draws)
        assert sorted(map(tuple, counted.collect())) == expected
        assert "Exchange" not in counted.select("id")._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, trees.majority(forest, rows, "id", draws, shared_bytes=400).collect())) == expected


def test_equal_rows_of_a_tree_are_merged_before_they_are_sent_on(spark):
    drawn = spark.range(0, 30_000, 1, 2).select(F.array(F.lit(2), F.lit(0)).cast("array<tinyint>").alias("w"), (F.col("id") % 3).cast("double").alias("a"),
                                                F.col("id").cast("double").alias("b"), F.lit(1).alias("y"))
    at_root = trees._rows_at_depth(drawn, trees.SPLITS.empty_table(), [[0], [1]], 0).collect()
    assert len(at_root) == 6 and sum(r.w for r in at_root) == 60_000 and {(r.tree_id, r.path, r.b, r.y) for r in at_root} == {(0, "", None, 1)}


def test_rows_of_a_node_do_not_meet_in_one_task(spark, monkeypatch):
    plans = []

    def watched(freq, *args, **kwargs):
        plans.append(freq._jdf.queryExecution().executedPlan().toString())
        return running_totals(freq, *args, **kwargs)

    monkeypatch.setattr(trees, "running_totals", watched)
    rows = spark.range(60).select(F.lit(0).alias("tree_id"), F.lit(1.0).alias("w"), F.col("id").cast("double").alias("x"), (F.col("id") > 20).cast("int").alias("y"))
    nodes = trees.grow_forest(rows, ["x"], "classification", [0, 1], local_rows=0).nodes
    assert [r.threshold for r in nodes.where("not is_leaf").collect()] == [20.0]
    assert plans and all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)


def test_small_nodes_grow_a_depth_at_a_time(monkeypatch):
    draw = np.random.default_rng(6)
    rows = pd.DataFrame({"tree_id": 0, "path": "", "_depth": 0, "w": 1.0, "a": draw.permutation(4000), "b": draw.permutation(4000), "y": draw.integers(0, 2, 4000)})
    sorts = []
    monkeypatch.setattr(trees.np, "lexsort", lambda keys, sort=np.lexsort: sorts.append(1) or sort(keys))
    nodes = trees._local_subtrees(rows, ["a", "b"], True, 2, None, 2, True, 0.0, None)
    assert nodes["is_leaf"].sum() > 1000 and nodes.loc[nodes["is_leaf"], "n"].sum() == 4000
    # One sort for each feature and depth, not for each node.
    assert 0 < len(sorts) <= 2 * (nodes["depth"].max() + 1)


def test_plan_of_a_large_forest_does_not_grow_with_its_depth(spark):
    # Targets made up so that each split takes off one row: a tree as deep as it has rows.
    df = spark.createDataFrame([(0, 1.0, float(k), 4.0**k) for k in range(24)], "tree_id int, w double, x double, y double")
    forest = trees.grow_forest(df, ["x"], "regression")
    assert forest.nodes.agg(F.max("depth")).first()[0] > 15
    found = trees.route(forest, df.selectExpr("cast(x as long) as id", "x"), "id", shared_bytes=500)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join") < 4
    assert {r.id: r.prediction for r in found.collect()} == pytest.approx({k: 4.0**k for k in range(24)}, rel=1e-3, abs=1e-1)
