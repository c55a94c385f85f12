"""Training jobs against plain NumPy versions on small tables made up for the tests."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablefit.operators import linear
from tablefit.plans import blooms


def plain_month(rows, month):
    """Accuracy in ``month`` of a logistic model trained on all earlier rows, one row at a time in preparation."""
    train, test = [r for r in rows if r[0].month < month], [r for r in rows if r[0].month == month]
    present = [r[2] for r in train if r[2] is not None and not math.isnan(r[2])]
    median = float(np.median(present))
    number = lambda r: median if r[2] is None or math.isnan(r[2]) else r[2]
    filled = np.array([number(r) for r in train])
    names = sorted({r[3] for r in train if r[3]})
    mode = max(names, key=lambda n: (sum(r[3] == n for r in train), -names.index(n)))
    row = lambda r: [(number(r) - filled.mean()) / filled.std(ddof=1), *[float((r[3] or mode) == n) for n in names]]
    x, y = np.array([row(r) for r in train]), np.array([r[1] for r in train])
    w, b, before = np.zeros(x.shape[1]), 0.0, None
    for _ in range(300):
        p = 1 / (1 + np.exp(-(x @ w + b)))
        loss = -np.mean(y * np.log(p + 1e-12) + (1 - y) * np.log(1 - p + 1e-12))
        w, b = w - 0.1 * x.T @ (p - y) / len(y), b - 0.1 * np.mean(p - y)
        if before is not None and abs(loss - before) < 1e-6:
            break
        before = loss
    return len(train), len(test), np.mean([(np.dot(row(r), w) + b > 0) == (r[1] == 1) for r in test])


def test_clipped_gradients_cut_each_component(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 2))
    y = 30 * x[:, 0] + x[:, 1] + 100
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    model = linear.fit_linear_regression(df, ["a", "b"], "y", lr=0.05, epochs=50, schedule="cosine", clip=5.0)
    z = (x - x.mean(0)) / x.std(0)
    w, b = np.zeros(2), 0.0
    for e in range(50):
        off = z @ w + b - y
        gradient = np.r_[2 * z.T @ off, 2 * off.sum()] / len(y)
        assert model.clipped[e] == (abs(gradient) > 5).sum()
        assert model.losses[e] == pytest.approx(np.mean(off**2))
        step = 0.05 * 0.5 * (1 + math.cos(math.pi * e / 50)) * np.clip(gradient, -5, 5)
        w, b = w - step[:2], b - step[2]
    assert model.weights == pytest.approx(w.tolist())


def test_linear_model_of_two_hundred_columns(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 200))
    names = [f"c{i}" for i in range(200)]
    df = spark.createDataFrame([(*map(float, r), float(r[7])) for r in x], ", ".join(f"{c} double" for c in [*names, "y"]))
    model = linear.fit_linear_regression(df, names, "y", epochs=500)
    assert np.argmax(np.abs(model.weights)) == 7


def test_out_of_bag_accuracy(spark, small_dir):
    row = blooms.out_of_bag_accuracy(spark, small_dir).first()
    assert row["n_voted"] == row["n_rows"] > 0
    assert abs(row["mean_votes"] - 100 / math.e) < 2
    assert row["accuracy"] > 0.8


def test_tasks_of_a_pass_do_not_grow_with_the_rows(spark, monkeypatch):
    df = spark.range(3000).select((F.col("id") % 17).cast("double").alias("x"), (F.col("id") % 5).cast("double").alias("z"), (F.col("id") % 17 + F.col("id") % 3 > 9).alias("y"))
    whole = linear.fit_logistic(df, ["x", "z"], [F.col("y")], [1], epochs=20)
    monkeypatch.setattr(linear, "ROWS_PER_BLOCK", 100)
    blocks = linear.cached_blocks(df, lambda table: table.num_rows, 3000)
    assert blocks.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert blocks.sum() == 3000
    blocks.unpersist()
    parted = linear.fit_logistic(df, ["x", "z"], [F.col("y")], [1], epochs=20)
    assert np.allclose(parted.weights, whole.weights) and np.allclose(parted.losses, whole.losses)


def test_sums_of_a_logistic_pass_take_few_logarithms(monkeypatch):
    draw = np.random.default_rng(4)
    x, y = draw.normal(size=(20_011, 3)), (draw.random((20_011, 2)) < 0.3).astype(float)
    # The second model is sure of itself and often wrong, so many probabilities are next to nothing.
    w, b = np.array([[0.5, -1.0, 0.2], [40.0, -60.0, 90.0]]), np.array([0.1, -3.0])
    p = 1 / (1 + np.exp(-(x @ w.T + b)))
    expected = np.c_[(p - y).T @ x, (p - y).sum(axis=0), np.log(np.where(y == 1, p, 1 - p) + 1e-12).sum(axis=0)]
    taken = []
    monkeypatch.setattr(linear.np, "log", lambda v, log=np.log: taken.append(v.size) or log(v))
    assert linear.cross_entropy_sums(x, y, w, b) == pytest.approx(expected, rel=1e-9)
    assert sum(taken) < y.size / 10
