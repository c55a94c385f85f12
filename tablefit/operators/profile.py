"""Column profiling as Spark aggregates.

Each profile works on a long ``(column_name, value)`` form built with
``unpivot``, so one shuffle serves all columns and the number of Spark jobs
does not grow with the column count. Frequencies are partial aggregates;
quantiles come from :mod:`tablefit.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablefit.functions import clean_text, kind_from_flags, number_or_null, text_is_missing
from tablefit.operators.ordered import (
    GROUP_KEY,
    exact_quantiles,
    first_by_order,
    quantile_columns,
    with_group_key,
)


def numeric_long(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns to ``(*id_cols, column_name, value)``, NaN as NULL."""
    wide = df.select(*id_cols, *[number_or_null(c).alias(c) for c in cols])
    return wide.unpivot(list(id_cols), list(cols), "column_name", "value")


def text_long(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot text columns to ``(*id_cols, column_name, value)`` with cleaned values."""
    wide = df.select(*id_cols, *[clean_text(c).alias(c) for c in cols])
    return wide.unpivot(list(id_cols), list(cols), "column_name", "value")


def value_frequencies(long: DataFrame, keys: Sequence[str] = ("column_name",)) -> DataFrame:
    """``(keys, value, n)`` for present values; a partial aggregate before the shuffle."""
    return (long.where(F.col("value").isNotNull())
            .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")))


def modes(freq: DataFrame, keys: Sequence[str] = ("column_name",)) -> DataFrame:
    """Most frequent value per group; ties go to the smallest value."""
    return first_by_order(freq, keys, [-F.col("n"), F.col("value")], ["value", "n"])


def numeric_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column: kind, counts, mean, median, mode, std, extremes, quartiles, shape.

    Standard deviation is the sample one; skewness and excess kurtosis are the
    population moments, 0.0 when every present value is equal. A column with no
    present value reports its kind as 'float', its missing count and NULLs.
    """
    long = numeric_long(df, cols)
    v = F.col("value")
    n_present, n_not_number, n_not_binary, n_not_whole = (
        F.count(v), F.lit(0), F.count_if(v.isNotNull() & ~v.isin(0.0, 1.0)),
        F.count_if(v.isNotNull() & (v != F.floor(v))))
    stats = long.groupBy("column_name").agg(
        n_present.alias("count"),
        F.count_if(v.isNull()).alias("missing_count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.skewness(v).alias("_skew"),
        F.kurtosis(v).alias("_kurt"),
        kind_from_flags(n_present, n_not_number, n_not_binary, n_not_whole).alias("dtype"))
    quart = quantile_columns(exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75]),
                             ["column_name"], {0.25: "q25", 0.5: "median", 0.75: "q75"}).drop("n")
    mode = modes(value_frequencies(long)).select("column_name", F.col("value").alias("mode"))
    has = F.col("count") > 0
    out = stats.join(quart, "column_name", "left").join(mode, "column_name", "left")
    return out.select(
        "column_name", "dtype",
        F.when(has, F.col("count")).alias("count"),
        "missing_count", "mean", "median", "mode", "std", "min", "max", "q25", "q75",
        F.when(has, F.coalesce("_skew", F.lit(0.0))).alias("skewness"),
        F.when(has, F.coalesce("_kurt", F.lit(0.0))).alias("kurtosis"))


def _wide_column_rows(stats: DataFrame, cols: Sequence[str], fields: dict) -> DataFrame:
    """Turn a one-row aggregate with per-column fields into one row per column."""
    rows = [F.struct(F.lit(c).alias("column_name"),
                     *[F.col(f"_{i}_{name}").alias(name) for name in fields])
            for i, c in enumerate(cols)]
    return stats.select(F.explode(F.array(*rows)).alias("_c")).select("_c.*")


def basic_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column: present count, mean, sample standard deviation, minimum, maximum.

    One aggregate over the wide table (no unpivot), so every partition sends a
    single partial row per column set to the final aggregate.
    """
    cols = list(cols)
    wide = df.select(*[number_or_null(c).alias(f"_{i}") for i, c in enumerate(cols)])
    fields = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    stats = wide.agg(*[fn(f"_{i}").alias(f"_{i}_{name}") for i in range(len(cols)) for name, fn in fields.items()])
    return _wide_column_rows(stats, cols, fields)


def shape_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column: population skewness and excess kurtosis; 0.0 when all present values are equal.

    NULL for a column with no present value. One aggregate over the wide table.
    """
    cols = list(cols)
    wide = df.select(*[number_or_null(c).alias(f"_{i}") for i, c in enumerate(cols)])
    aggs = []
    for i in range(len(cols)):
        v = F.col(f"_{i}")
        flat = F.var_pop(v) == 0
        aggs += [F.count(v).alias(f"_{i}_count"),
                 F.when(F.count(v) > 0, F.when(flat, F.lit(0.0)).otherwise(F.skewness(v))).alias(f"_{i}_skewness"),
                 F.when(F.count(v) > 0, F.when(flat, F.lit(0.0)).otherwise(F.kurtosis(v))).alias(f"_{i}_kurtosis")]
    return _wide_column_rows(wide.agg(*aggs), cols, {"count": None, "skewness": None, "kurtosis": None})


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of each numeric column, linearly interpolated: ``(column_name, p, q)``."""
    long = numeric_long(df, cols)
    return exact_quantiles(long, ["column_name"], "value", probs).select("column_name", "p", "q")


def column_modes(df: DataFrame, number_cols: Sequence[str], text_cols: Sequence[str]) -> DataFrame:
    """Most frequent present value of every column, the smallest on a tie, with its frequency.

    Numbers are compared as doubles, text after cleaning. One row per column;
    a column with no present value has NULL mode and frequency.
    """
    numbers = numeric_long(df, number_cols).select("column_name", F.col("value").alias("number_value"),
                                                  F.lit(None).cast("string").alias("text_value"))
    texts = text_long(df, text_cols).select("column_name", F.lit(None).cast("double").alias("number_value"),
                                            F.col("value").alias("text_value"))
    long = numbers.unionByName(texts)
    present = F.col("number_value").isNotNull() | F.col("text_value").isNotNull()
    freq = (long.where(present).groupBy("column_name", "number_value", "text_value")
            .agg(F.count(F.lit(1)).alias("n")))
    best = first_by_order(freq, ["column_name"], [-F.col("n"), F.col("number_value"), F.col("text_value")],
                          ["number_value", "text_value", "n"])
    names = [(c,) for c in [*number_cols, *text_cols]]
    columns = df.sparkSession.createDataFrame(names, "column_name string")
    return columns.join(best, "column_name", "left").select(
        "column_name", F.col("number_value").alias("number_mode"), F.col("text_value").alias("text_mode"),
        F.col("n").cast("bigint").alias("n"))


def categorical_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column: missing count, exact distinct count of cleaned values, mode."""
    long = text_long(df, cols)
    missing = long.groupBy("column_name").agg(F.count_if(F.col("value").isNull()).alias("missing_count"))
    freq = value_frequencies(long)
    uniq = freq.groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_count"))
    mode = modes(freq).select("column_name", F.col("value").alias("mode"))
    return (missing.join(uniq, "column_name", "left").join(mode, "column_name", "left")
            .select("column_name", "missing_count",
                    F.coalesce("unique_count", F.lit(0)).cast("bigint").alias("unique_count"), "mode"))


def top_values(df: DataFrame, cols: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` most frequent cleaned values of each text column, ties by value."""
    freq = value_frequencies(text_long(df, cols))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (freq.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int"), "value", "n"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per cleaned value of a text column, with one NULL row for missing cells."""
    return df.select(clean_text(col).alias(col)).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def missing_expression(df: DataFrame, col: str):
    """The missing-cell test for a column, chosen by its Spark type."""
    dtype = df.schema[col].dataType.simpleString()
    if dtype == "string":
        return text_is_missing(col)
    if dtype in ("double", "float"):
        return number_or_null(col).isNull()
    return F.col(col).isNull()


def missing_summary(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: missing cells and their share of all rows, in percent.

    Missing means NULL, NaN, or text whose cleaned form is a missing token.
    One aggregate over the table, then a small unpivot.
    """
    cols = list(cols or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(missing_expression(df, c)).alias(c) for c in cols])
    long = counts.unpivot(["_rows"], cols, "column_name", "missing_count")
    return long.select(
        "column_name", F.col("missing_count").cast("bigint").alias("missing_count"),
        F.when(F.col("_rows") > 0, 100.0 * F.col("missing_count") / F.col("_rows"))
        .otherwise(F.lit(0.0)).alias("missing_pct"))


def iqr_fences(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, fences ``q1 - 1.5 IQR`` and ``q3 + 1.5 IQR`` and outlier counts per column.

    Columns whose present values are all 0 or 1 are skipped. With fewer than four
    present values there are no fences and no outliers.
    """
    long = numeric_long(df, cols)
    fences = _fences(long)
    counted = long.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name")
    outliers = counted.groupBy("column_name").agg(
        F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("n_outliers"))
    return (fences.join(outliers, "column_name", "left")
            .select("column_name", "q1", "q3", "lower", "upper",
                    F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers")))


def _fences(long: DataFrame) -> DataFrame:
    v = F.col("value")
    kinds = long.groupBy("column_name").agg(
        F.count(v).alias("_n"), F.count_if(v.isNotNull() & ~v.isin(0.0, 1.0)).alias("_nb"))
    profiled = kinds.where(~((F.col("_n") > 0) & (F.col("_nb") == 0))).select("column_name", "_n")
    quart = quantile_columns(exact_quantiles(long, ["column_name"], "value", [0.25, 0.75]),
                             ["column_name"], {0.25: "q1", 0.75: "q3"}).drop("n")
    enough = F.col("_n") >= 4
    iqr = F.col("q3") - F.col("q1")
    return profiled.join(quart, "column_name", "left").select(
        "column_name",
        F.when(enough, F.col("q1")).alias("q1"),
        F.when(enough, F.col("q3")).alias("q3"),
        F.when(enough, F.col("q1") - 1.5 * iqr).alias("lower"),
        F.when(enough, F.col("q3") + 1.5 * iqr).alias("upper"))


def outlier_rows(df: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Every ``(id, column, value)`` strictly outside its column's IQR fences.

    The fence table has one row per profiled column, so broadcasting it is safe.
    """
    long = numeric_long(df, cols, [id_col])
    fences = _fences(numeric_long(df, cols)).where(F.col("lower").isNotNull())
    joined = long.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name")
    return (joined.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
            .select(id_col, "column_name", "value"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r of every ordered column pair over rows where all columns are present.

    The products of all centred columns are summed in one pass over the rows,
    whatever the number of columns; only their square matrix reaches the Spark
    driver. A constant column gives 0.0, on the diagonal too. Fewer than two
    complete rows give no rows.
    """
    from tablefit.operators.linear import cross_products

    cols, schema = list(cols), "col_a string, col_b string, r double"
    complete = df.select(*[number_or_null(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)]).dropna(how="any")
    some = complete.first() if cols else None
    if some is None:
        return df.sparkSession.createDataFrame([], schema)
    # Differences to one of the rows are exactly zero in a constant column.
    shifted = complete.select(*[(F.col(c) - F.lit(some[c])).alias(c) for c in complete.columns])
    n, *means = shifted.agg(F.count(F.lit(1)), *[F.avg(c) for c in shifted.columns]).first()
    if n < 2:
        return df.sparkSession.createDataFrame([], schema)
    products = cross_products(shifted.select(*[(F.col(c) - F.lit(m)).alias(c) for c, m in zip(shifted.columns, means)]))
    spread = np.sqrt(np.diag(products))
    constant = (spread == 0)[:, None] | (spread == 0)
    r = np.where(constant, 0.0, products / np.where(constant, 1.0, np.outer(spread, spread)))
    np.fill_diagonal(r, np.where(spread == 0, 0.0, 1.0))
    return df.sparkSession.createDataFrame([(a, b, float(r[i, j])) for i, a in enumerate(cols) for j, b in enumerate(cols)], schema)


def top_correlations(matrix: DataFrame, cols: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Upper-triangle pairs with ``|r| >= threshold``, strongest first (rounded to 4 places)."""
    pos = {c: i for i, c in enumerate(cols)}
    position = F.create_map(*[x for c, i in pos.items() for x in (F.lit(c), F.lit(i))])
    ranked = (matrix.withColumn("_pa", position[F.col("col_a")])
              .withColumn("_pb", position[F.col("col_b")])
              .where((F.col("_pa") < F.col("_pb")) & (F.abs("r") >= threshold)))
    w = Window.orderBy(F.desc(F.round(F.abs("r"), 4)), "_pa", "_pb")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "col_a", "col_b", "r")


def grouped_numeric_summary(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per group of ``key`` (NULL is a group): count, mean, interpolated median, sample std."""
    vals = df.select(F.col(key), number_or_null(value).alias("_v"))
    stats = with_group_key(vals.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("_v").alias("count"),
        F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std")), [key])
    med = with_group_key(
        quantile_columns(exact_quantiles(vals, [key], "_v", [0.5]), [key], {0.5: "median"}), [key])
    return stats.join(med.select(GROUP_KEY, "median"), GROUP_KEY, "left").drop(GROUP_KEY)
