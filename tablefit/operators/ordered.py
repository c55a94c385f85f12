"""Ordered computations that stay distributed when one group is huge.

A running total over a group ordered by a value is normally a window
partitioned by the group, which puts the whole group into one task. Here a
group larger than ``max_window_rows`` is first cut into value ranges with an
approximate-percentile sketch (a bounded, partially aggregated buffer); the
totals of each range are small, their prefix sums give each range an offset,
and the exact running total is finished by a window over one range at a time.
Exact quantiles, global ranks and tree split scans are built on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest group a single window task may hold before it is cut into ranges.
DEFAULT_MAX_WINDOW_ROWS = 500_000
# Accuracy of the sketch that places range cuts.
SKETCH_ACCURACY = 10_000
_MAX_RANGES = 4_096

# Up to this many ranges of all groups together, their cuts are sent to every task.
SHARED_RANGES = 100_000

GROUP_KEY = "_group_key"


def with_group_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a non-null struct of the key columns, so NULL keys join and group as values."""
    if keys:
        return df.withColumn(GROUP_KEY, F.struct(*[F.col(k) for k in keys]))
    return df.withColumn(GROUP_KEY, F.struct(F.lit(0).alias("all")))


def largest_group(df: DataFrame, keys: Sequence[str]) -> int:
    """Row count of the largest group (one small aggregate)."""
    if keys:
        row = df.groupBy(*keys).count().agg(F.max("count")).first()
        return int(row[0] or 0)
    return int(df.count())


def running_totals(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                   sum_cols: Sequence[str], *, max_window_rows: int = DEFAULT_MAX_WINDOW_ROWS,
                   suffix: str = "_before") -> DataFrame:
    """Add, for every column in ``sum_cols``, its sum over earlier rows of the same group.

    Rows are ordered by ``order_cols`` within ``keys``; the first order column
    must be numeric or a timestamp. The added columns are named
    ``{col}{suffix}`` and count only strictly earlier rows, so the first row of
    a group gets 0. Ties in the order columns must not occur (callers compress
    duplicates first or add an id as the last order column).
    """
    keys = list(keys)
    order_cols = list(order_cols)
    biggest = largest_group(df, keys)
    if biggest <= max_window_rows:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
        out = df
        for c in sum_cols:
            out = out.withColumn(f"{c}{suffix}", F.coalesce(F.sum(c).over(w), F.lit(0)))
        return out

    n_ranges = min(_MAX_RANGES, max(2, math.ceil(2 * biggest / max_window_rows)))
    accuracy = max(SKETCH_ACCURACY, 4 * n_ranges)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    first = order_cols[0]
    keyed = with_group_key(df, keys)
    cuts = keyed.groupBy(GROUP_KEY).agg(
        F.percentile_approx(F.col(first), probs, accuracy).alias("_cuts"))
    if (df.select(*keys).distinct().count() if keys else 1) * n_ranges <= SHARED_RANGES:
        # A join by shuffle would bring the rows of a large group together in one task.
        cuts = F.broadcast(cuts)
    ranged = (keyed.join(cuts, GROUP_KEY)
              .withColumn("_range", F.size(F.filter("_cuts", lambda c: c < F.col(first))))
              .drop("_cuts"))
    totals = ranged.groupBy(GROUP_KEY, "_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    w_off = Window.partitionBy(GROUP_KEY).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        GROUP_KEY, "_range",
        *[F.coalesce(F.sum(f"_tot_{c}").over(w_off), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])
    joined = ranged.join(offsets, [GROUP_KEY, "_range"])
    w_in = (Window.partitionBy(GROUP_KEY, "_range").orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1))
    for c in sum_cols:
        joined = joined.withColumn(
            f"{c}{suffix}", F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(w_in), F.lit(0)))
    return joined.drop(GROUP_KEY, "_range", *[f"_off_{c}" for c in sum_cols])


def row_positions(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *,
                  name: str = "position", max_window_rows: int = DEFAULT_MAX_WINDOW_ROWS) -> DataFrame:
    """Add a 0-based position of each row within its group in ``order_cols`` order.

    The order must be total (end it with a unique id). Equivalent to
    ``row_number() - 1`` over the group, without a one-task window for big groups.
    """
    out = running_totals(df.withColumn("_one", F.lit(1)), keys, order_cols, ["_one"],
                         max_window_rows=max_window_rows)
    return out.withColumnRenamed("_one_before", name).drop("_one")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value_col: str, probs: Sequence[float], *,
                    max_window_rows: int = DEFAULT_MAX_WINDOW_ROWS) -> DataFrame:
    """Exact quantiles with linear interpolation at position ``p * (n - 1)``.

    ``df`` holds the group keys and a value column; NULL values are ignored.
    Returns one row per group and probability: the keys, ``p``, ``n`` (present
    values) and ``q``. Duplicate values are first folded into a frequency table
    with a partial aggregate, and positions come from :func:`running_totals`,
    so neither repeated values nor a hot group land in one task.
    """
    keys = list(keys)
    present = df.where(F.col(value_col).isNotNull()).select(*keys, F.col(value_col).alias("_v"))
    freq = present.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    freq = running_totals(freq, keys, ["_v"], ["_cnt"], max_window_rows=max_window_rows)
    sizes = with_group_key(present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")), keys)
    freq = with_group_key(freq, keys).drop(*keys)
    targets = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"))
        for i, p in enumerate(probs)])
    cover = (freq.join(sizes, GROUP_KEY)
             .withColumn("_t", F.explode(targets))
             .withColumn("_pos", F.col("_t.p") * (F.col("n") - 1))
             .withColumn("_lo", F.floor("_pos"))
             .withColumn("_hi", F.ceil("_pos"))
             .withColumn("_first", F.col("_cnt_before"))
             .withColumn("_last", F.col("_cnt_before") + F.col("_cnt") - 1)
             .where(((F.col("_lo") >= F.col("_first")) & (F.col("_lo") <= F.col("_last")))
                    | ((F.col("_hi") >= F.col("_first")) & (F.col("_hi") <= F.col("_last")))))
    lo_hit = (F.col("_lo") >= F.col("_first")) & (F.col("_lo") <= F.col("_last"))
    hi_hit = (F.col("_hi") >= F.col("_first")) & (F.col("_hi") <= F.col("_last"))
    picked = cover.groupBy(GROUP_KEY, F.col("_t.i").alias("_i"), F.col("_t.p").alias("p"), "n").agg(
        F.max(F.when(lo_hit, F.col("_v"))).alias("_vlo"),
        F.max(F.when(hi_hit, F.col("_v"))).alias("_vhi"),
        F.first(F.col("_pos") - F.col("_lo")).alias("_frac"))
    result = picked.select(
        *[F.col(f"{GROUP_KEY}.{k}").alias(k) for k in keys],
        "_i", "p", "n",
        (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("q"))
    return result


def quantile_columns(quantiles: DataFrame, keys: Sequence[str], names: dict[float, str]) -> DataFrame:
    """Pivot the long output of :func:`exact_quantiles` into one column per probability."""
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name)
            for p, name in names.items()]
    return with_group_key(quantiles, keys).groupBy(GROUP_KEY).agg(
        F.first("n").alias("n"), *aggs).select(
        *[F.col(f"{GROUP_KEY}.{k}").alias(k) for k in keys], "n", *names.values())


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value_cols: Sequence[str]) -> DataFrame:
    """Per group, the row that sorts first by ``order``, as a partial aggregate.

    Uses ``min`` over a struct of the order expressions and values, which Spark
    pre-aggregates before the shuffle, so a hot group costs one buffer row.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(c).alias(c) for c in value_cols])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols])
