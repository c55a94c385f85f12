"""Whole-table profiling report as one tidy DataFrame.

Sections: shape, column kinds, numeric profiles, categorical profiles with top
values, outlier fences, strong correlations and the missing summary. Each
section is an aggregate over the table (no job count grows with the rows), and
they are stacked into ``(section, column_name, metric, value_text,
value_number)`` so the report can be written as one table or one JSON document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.operators import profile
from tablefit.operators.kinds import NUMERIC_TYPES, column_kinds

REPORT_SCHEMA = "section string, column_name string, metric string, value_text string, value_number double"


def _long(df: DataFrame, section: str, key: str, metrics: list[str], text: bool = False) -> DataFrame:
    parts = []
    for m in metrics:
        v = F.col(m)
        parts.append(df.select(F.lit(section).alias("section"), F.col(key).cast("string").alias("column_name"),
                               F.lit(m).alias("metric"),
                               (v.cast("string") if text else F.lit(None).cast("string")).alias("value_text"),
                               (F.lit(None).cast("double") if text else v.cast("double")).alias("value_number")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def eda_report(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Profile every column of ``df`` (except ``exclude``) into one tidy report table."""
    cols = [c for c in df.columns if c not in exclude]
    kinds = column_kinds(df, cols).collect()
    n_rows = kinds[0]["n_rows"] if kinds else df.count()
    types = {c: df.schema[c].dataType.simpleString() for c in cols}
    numeric = [c for c in cols if types[c] in NUMERIC_TYPES]
    text = [c for c in cols if types[c] == "string"]
    spark = df.sparkSession
    shape = spark.createDataFrame([("shape", None, "n_rows", None, float(n_rows)),
                                   ("shape", None, "n_columns", None, float(len(cols)))], REPORT_SCHEMA)
    kind_rows = spark.createDataFrame([("column_types", r["column_name"], "kind", r["kind"], None) for r in kinds],
                                      REPORT_SCHEMA)
    sections = [shape, kind_rows]
    if numeric:
        prof = profile.numeric_profile(df, numeric)
        sections.append(_long(prof, "numeric_profile", "column_name",
                              ["count", "missing_count", "mean", "median", "mode", "std", "min", "max", "q25", "q75",
                               "skewness", "kurtosis"]))
        fences = profile.iqr_fences(df, numeric)
        sections.append(_long(fences, "outliers", "column_name", ["lower", "upper", "n_outliers"]))
        matrix = profile.correlation_matrix(df, numeric)
        top = profile.top_correlations(matrix, numeric, 0.5).select(
            F.concat_ws(" ~ ", "col_a", "col_b").alias("pair"), "r", "rank")
        sections.append(_long(top, "top_correlations", "pair", ["r", "rank"]))
    if text:
        cat = profile.categorical_profile(df, text)
        sections.append(_long(cat, "categorical_profile", "column_name", ["missing_count", "unique_count"]))
        sections.append(_long(cat, "categorical_profile", "column_name", ["mode"], text=True))
        tops = profile.top_values(df, text, 5).select(
            "column_name", F.concat(F.lit("top_"), F.col("rank").cast("string")).alias("metric"), "value", "n")
        sections.append(tops.select(F.lit("top_values").alias("section"), "column_name", "metric",
                                    F.col("value").alias("value_text"), F.col("n").cast("double").alias("value_number")))
    miss = profile.missing_summary(df, cols)
    sections.append(_long(miss, "missing_summary", "column_name", ["missing_count", "missing_pct"]))
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def report_json(report: DataFrame) -> DataFrame:
    """The report as one JSON document (one row, one string), grouped by section."""
    per = report.groupBy("section").agg(F.collect_list(F.struct("column_name", "metric", "value_text",
                                                                "value_number")).alias("entries"))
    return per.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("section", "entries")))).alias("report"))
