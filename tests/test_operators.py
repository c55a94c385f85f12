"""Operators checked on small rows built here, against brute force, NumPy or known answers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators import linear, ordered, selection, trees


def test_running_totals_split_into_ranges_equal_one_window(spark):
    rng = random.Random(7)
    rows = [("hot" if i % 3 else f"g{i % 7}", float(rng.randint(0, 400)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double, id long").withColumn("one", F.lit(1))
    plain = ordered.running_totals(df, ["g"], ["v", "id"], ["one"])
    split = ordered.running_totals(df, ["g"], ["v", "id"], ["one"], max_window_rows=100)
    a = {r["id"]: r["one_before"] for r in plain.collect()}
    b = {r["id"]: r["one_before"] for r in split.collect()}
    assert a == b


@pytest.mark.parametrize("max_rows", [100, 10_000])
def test_exact_quantiles_match_numpy_with_nulls_nan_and_repeats(spark, max_rows):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        g = "hot" if i % 4 else ("cold" if i % 8 else None)
        v = rng.choice([None, float("nan"), float(rng.randint(0, 30)), rng.random() * 100])
        rows.append((g, v))
    rows.append(("single", 5.0))
    df = spark.createDataFrame(rows, "g string, v double").withColumn(
        "v", F.when(F.isnan("v"), None).otherwise(F.col("v")))
    probs = [0.1, 0.25, 0.5, 0.9]
    got = ordered.exact_quantiles(df, ["g"], "v", probs, max_window_rows=max_rows).collect()
    for r in got:
        vals = np.array([v for g, v in rows if g == r["g"] and v is not None and not math.isnan(v)])
        assert r["n"] == len(vals)
        assert r["q"] == pytest.approx(np.quantile(vals, r["p"]), rel=1e-12, abs=1e-12)


def test_linear_descent_equals_row_wise_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3)) * [1.0, 5.0, 0.1] + [0, 10, 0]
    y = x @ [2.0, -0.5, 10.0] + 3 + rng.normal(size=200)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, y double")
    model = linear.fit_linear_regression(df, ["a", "b", "c"], "y", lr=0.05, epochs=300, tol=1e-9, ddof=0)
    z = (x - x.mean(0)) / x.std(0)
    w, b, prev = np.zeros(3), 0.0, None
    for e in range(300):
        err = z @ w + b - y
        loss = np.mean(err ** 2)
        w, b = w - 0.05 * 2 / len(y) * z.T @ err, b - 0.05 * 2 / len(y) * err.sum()
        if prev is not None and abs(loss - prev) < 1e-9:
            break
        prev = loss
    assert model.n_epochs == e + 1
    assert np.allclose(model.weights, w, atol=1e-9) and model.bias == pytest.approx(b, abs=1e-9)


def test_logistic_descent_equals_row_wise_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(150, 2))
    y = (x[:, 0] - x[:, 1] + rng.normal(size=150) > 0).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)],
                               "a double, b double, y double")
    m = linear.fit_logistic(df, ["a", "b"], [F.col("y") == 1], [1], lr=0.1, epochs=40, tol=0.0, ddof=1)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    w, b = np.zeros(2), 0.0
    for _ in range(40):
        p = 1 / (1 + np.exp(-(z @ w + b)))
        w, b = w - 0.1 * z.T @ (p - y) / len(y), b - 0.1 * np.mean(p - y)
    assert np.allclose(m.weights[0], w, atol=1e-10) and m.biases[0] == pytest.approx(b, abs=1e-10)


def _brute_knn(queries, train, k):
    out = {}
    for qid, qv in queries:
        scored = []
        for tid, tv in train:
            shared = [(a - b) ** 2 for a, b in zip(qv, tv) if a is not None and b is not None]
            d = math.sqrt(sum(shared)) if shared else math.inf
            scored.append((round(d, 9) if shared else math.inf, tid))
        out[qid] = [tid for _, tid in sorted(scored)[:k]]
    return out


def test_best_split_equals_brute_force(spark):
    rng = random.Random(4)
    rows = [(0, 1.0, float(rng.randint(0, 9)), float(rng.randint(0, 5)), rng.randint(0, 2)) for _ in range(120)]
    df = spark.createDataFrame(rows, "tree_id int, w double, a double, b double, y int")
    forest = trees.grow_forest(df, ["a", "b"], "classification", [0, 1, 2], max_depth=1, close_pure=False)
    root = forest.nodes.where(F.col("path") == "").first()

    def gini(labels):
        n = len(labels)
        return 1 - sum((labels.count(k) / n) ** 2 for k in range(3)) if n else 0.0

    best = None
    for fi, f in enumerate(["a", "b"]):
        for t in sorted({r[2 + fi] for r in rows}):
            left = [r[4] for r in rows if r[2 + fi] <= t]
            right = [r[4] for r in rows if r[2 + fi] > t]
            if left and right:
                s = round((len(left) * gini(left) + len(right) * gini(right)) / len(rows), 10)
                if best is None or (s, fi, t) < best:
                    best = (s, fi, t)
    assert (root["score"], root["fidx"], root["threshold"]) == best


def test_xor_labels_still_split_without_gain(spark):
    rows = [(0, 1.0, float(a), float(b), a ^ b) for a in (0, 1) for b in (0, 1) for _ in range(5)]
    df = spark.createDataFrame(rows, "tree_id int, w double, a double, b double, y int")
    nodes = trees.grow_forest(df, ["a", "b"], "classification", [0, 1], max_depth=2).nodes
    assert nodes.where(~F.col("is_leaf")).count() == 3


def test_holdout_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "pid")
    a = selection.holdout_split(df, "pid", 0.2, 42)
    b = selection.holdout_split(df.repartition(7), "pid", 0.2, 42)
    c = selection.holdout_split(df, "pid", 0.2, 43)
    sa = {r["pid"] for r in a.where("is_test").collect()}
    assert len(sa) == 200
    assert sa == {r["pid"] for r in b.where("is_test").collect()}
    assert sa != {r["pid"] for r in c.where("is_test").collect()}


def test_contiguous_folds_sizes_and_order(spark):
    df = spark.range(0, 23).withColumnRenamed("id", "pid")
    folds = selection.contiguous_folds(df, "pid", 5, n=None).orderBy("pid").collect()
    sizes = [sum(1 for r in folds if r["fold"] == f) for f in range(5)]
    assert sizes == [5, 5, 5, 4, 4]
    assert [r["fold"] for r in folds] == sorted(r["fold"] for r in folds)
    with pytest.raises(ValueError):
        selection.contiguous_folds(df, "pid", 30)


def test_bootstrap_weights_are_poisson_like(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "rid")
    w = selection.bootstrap_weights(df, "rid", 10, 42)
    per_tree = {r["tree_id"]: r["s"] for r in w.groupBy("tree_id").agg(F.sum("weight").alias("s")).collect()}
    assert all(abs(s - 3000) <= 4 * math.sqrt(3000) for s in per_tree.values())
    zero_share = 1 - w.count() / 30000
    assert abs(zero_share - math.exp(-1)) < 0.03


@pytest.mark.parametrize("task", ["classification", "regression"])
def test_local_subtrees_equal_distributed_levels(spark, task):
    rng = random.Random(11)
    rows = []
    for t in range(3):
        for _ in range(150):
            a, b = float(rng.randint(0, 12)), float(rng.randint(0, 6))
            y = (int(a > 6) + int(b > 3)) if task == "classification" else a * 2.0 + rng.random()
            rows.append((t, float(rng.randint(1, 2)), a, b, y))
    ytype = "int" if task == "classification" else "double"
    df = spark.createDataFrame([(t, w, a, b, int(y) if task == "classification" else y) for t, w, a, b, y in rows],
                               f"tree_id int, w double, a double, b double, y {ytype}")
    classes = [0, 1, 2] if task == "classification" else ()
    cols = ["tree_id", "path", "is_leaf", "fidx", "threshold", "n"]
    local = trees.grow_forest(df, ["a", "b"], task, classes, max_depth=6).nodes
    spread = trees.grow_forest(df, ["a", "b"], task, classes, max_depth=6, local_rows=0).nodes
    assert sorted(tuple(r) for r in local.select(*cols).collect()) == \
        sorted(tuple(r) for r in spread.select(*cols).collect())
    lp = {(r["tree_id"], r["path"]): r["prediction"] for r in local.collect()}
    sp = {(r["tree_id"], r["path"]): r["prediction"] for r in spread.collect()}
    assert lp.keys() == sp.keys()
    for k in lp:
        assert lp[k] == pytest.approx(sp[k], rel=1e-9, abs=1e-9)
