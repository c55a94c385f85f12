"""Repeatable splits, folds, bootstrap weights and parameter draws.

All randomness is a hash of ``(seed, row id)`` (or ``(seed, tree, row id)``),
so results do not depend on row order or partitioning. Ranks come from
:func:`tablefit.operators.ordered.row_positions`, which never sorts a whole
table in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.operators.ordered import row_positions


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def unit_uniform(seed: int, *cols) -> Column:
    """A repeatable uniform number in [0, 1) from the seed and the columns."""
    h = seeded_hash(seed, *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / float(1 << 53)


def holdout_split(df: DataFrame, id_col: str, test_size: float = 0.2, seed: int = 42,
                  flag: str = "is_test") -> DataFrame:
    """Mark exactly ``max(1, floor(test_size * n))`` rows as test rows, chosen by a seeded hash.

    Rows are ranked by ``(hash(seed, id), id)`` and the first ones are test rows.
    Not stratified.
    """
    n = df.count()
    n_test = max(1, int(math.floor(test_size * n)))
    ranked = row_positions(df.withColumn("_h", seeded_hash(seed, id_col)), [], ["_h", id_col], name="_pos")
    return ranked.withColumn(flag, F.col("_pos") < n_test).drop("_h", "_pos")


def contiguous_folds(df: DataFrame, order_col: str, k: int = 5, fold_col: str = "fold",
                     n: int | None = None) -> DataFrame:
    """Assign rows, ordered by ``order_col``, to ``k`` contiguous folds.

    The first ``n mod k`` folds hold one row more than the others. Needs
    ``2 <= k <= n``.
    """
    n = df.count() if n is None else n
    if k < 2 or k > n:
        raise ValueError(f"k must lie in 2..{n}, got {k}")
    q, r = divmod(n, k)
    ranked = row_positions(df, [], [order_col], name="_pos")
    pos = F.col("_pos")
    big = r * (q + 1)
    fold = F.when(pos < big, F.floor(pos / (q + 1))).otherwise(r + F.floor((pos - big) / q))
    return ranked.withColumn(fold_col, fold.cast("int")).drop("_pos")


def poisson_weight(u: Column, max_k: int = 12) -> Column:
    """Poisson(1) draw from a uniform number by inverting the distribution function.

    Exact up to ``max_k`` draws, beyond which the probability is below 1e-9.
    """
    cdf = 0.0
    p = math.exp(-1.0)
    expr = F.lit(max_k)
    bounds = []
    for k in range(max_k):
        cdf += p
        bounds.append((k, cdf))
        p = p / (k + 1)
    for k, c in reversed(bounds):
        expr = F.when(u < F.lit(c), F.lit(k)).otherwise(expr)
    return expr


def bootstrap_weights(df: DataFrame, id_col: str, n_trees: int, seed: int) -> DataFrame:
    """One row per tree and drawn row with its whole-number weight (times drawn); zero weights omitted.

    Each row gets an independent Poisson(1) count per tree from a hash of
    ``(seed, tree, id)``, so a tree's sample has ``n`` rows in expectation and
    the draw needs no shuffle.
    """
    trees = df.select(F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree_id"), "*")
    u = unit_uniform(seed, F.col("tree_id"), F.col(id_col))
    weighted = trees.withColumn("weight", poisson_weight(u).cast("int"))
    return weighted.where(F.col("weight") > 0)


def tree_weights(id_col: str, n_trees: int, seed: int) -> Column:
    """The draws of :func:`bootstrap_weights` as an array: how many times each tree drew the row."""
    numbers = F.transform(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda tree: unit_uniform(seed, tree, F.col(id_col)))
    return F.transform(numbers, lambda u: poisson_weight(u).cast("double"))


def feature_subsets(features: Sequence[str], n_trees: int, size: int, seed: int) -> list[list[str]]:
    """One repeatable feature subset per tree, sorted by name (model-sized, computed on the Spark driver)."""
    import random

    out = []
    for t in range(n_trees):
        rng = random.Random(f"{seed}:{t}")
        out.append(sorted(rng.sample(list(features), size)))
    return out


def draw_values(values: Sequence[object], n_draws: int, seed: int) -> list[object]:
    """``n_draws`` values drawn uniformly with replacement, repeatable from the seed."""
    import random

    rng = random.Random(seed)
    return [values[rng.randrange(len(values))] for _ in range(n_draws)]
