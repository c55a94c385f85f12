"""Inputs beyond sizes at which numbers, fields or sums used to break."""

import math
import random

import numpy as np
import pyarrow as pa

from tablefit.operators import profile, trees


def test_equal_targets_are_a_leaf_on_both_paths(spark):
    rows = [(0, 1.0, float(k), 50.0 if k < 7 else 10.0 + k) for k in range(12)]
    df = spark.createDataFrame(rows, "tree_id int, w double, x double, y double")
    for local_rows in (0, 100):
        nodes = trees.grow_forest(df, ["x"], "regression", (), max_depth=None, local_rows=local_rows).nodes.collect()
        assert [n.n for n in nodes if n.is_leaf and abs(n.prediction - 50) < 1e-9] == [7]


def test_correlations_of_many_columns(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(60, 120)) + 1e6
    x[:, 1], x[:, 2] = 2 * x[:, 0], 0.1
    names = [f"c{i}" for i in range(120)]
    df = spark.createDataFrame([*map(tuple, x.tolist()), (None, *x[0, 1:].tolist())], ", ".join(f"{c} double" for c in names))
    found = np.array([r["r"] for r in profile.correlation_matrix(df, names).collect()]).reshape(120, 120)
    varied = np.arange(120) != 2
    assert np.allclose(found[varied][:, varied], np.corrcoef(x[:, varied].T), atol=1e-7)
    assert not found[2].any() and not found[:, 2].any()
    assert profile.correlation_matrix(df.limit(1), names).isEmpty()
    assert profile.correlation_matrix(df, []).isEmpty()
