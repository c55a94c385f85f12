"""Typed loads: turn text cells into a table whose column types follow inferred kinds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.functions import clean_text
from tablefit.operators.kinds import column_kinds, kind_type


def infer_kinds(df: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    """Kind of each column, from one aggregate over all rows (a few values reach the Spark driver)."""
    return {r["column_name"]: r["kind"] for r in column_kinds(df, cols).collect()}


def typed_table(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str],
                kinds: dict[str, str]) -> DataFrame:
    """Cleaned cells cast to the Spark type of their column's kind, kind kept in the field metadata.

    A column of whole numbers that holds one beyond 64 bits is stored as double.
    """
    whole = [c for c in cols if kinds[c] == "int"]
    largest = df.agg(*[F.max(F.abs(clean_text(c).try_cast("double"))).alias(c) for c in whole]).first() if whole else {}
    out = []
    for c in cols:
        k = kinds[c]
        cleaned = clean_text(c)
        value = cleaned if k == "str" else cleaned.try_cast("double").cast("double" if k == "int" and largest[c] >= 2.0**63 else kind_type(k))
        out.append(value.alias(c, metadata={"kind": k}))
    return df.select(*id_cols, *out)


def typed_cells(df: DataFrame, id_col: str, cols: Sequence[str], kinds: dict[str, str]) -> DataFrame:
    """Long form ``(id, column_name, kind, text_value, number_value)`` of cleaned cells."""
    kind_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(kinds[c]))])
    long = df.select(id_col, *[clean_text(c).alias(c) for c in cols]).unpivot(
        [id_col], list(cols), "column_name", "text_value")
    kind = kind_map[F.col("column_name")]
    return long.select(
        id_col, "column_name", kind.alias("kind"), "text_value",
        F.when(kind != "str", F.col("text_value").try_cast("double")).alias("number_value"))


def write_typed(df: DataFrame, path: str) -> None:
    """Write a typed table as Parquet; the kinds travel in the schema metadata."""
    df.write.mode("overwrite").parquet(path)
