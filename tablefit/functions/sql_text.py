"""The cleaning rules spelled as DuckDB SQL, for reference queries that check the jobs."""

from __future__ import annotations

MISSING_TOKENS_SQL = "('', '?', 'NA', 'N/A', 'nan', 'NaN')"


def strip_sql(col: str) -> str:
    """White space, then double quotes, stripped from both ends."""
    return (f"regexp_replace(regexp_replace({col}, '^[\\t\\n\\v\\f\\r ]+|[\\t\\n\\v\\f\\r ]+$', '', 'g'), "
            f"'^\"+|\"+$', '', 'g')")


def clean_sql(col: str) -> str:
    """The cleaned text, NULL when missing."""
    s = strip_sql(col)
    return f"(CASE WHEN {s} IN {MISSING_TOKENS_SQL} THEN NULL ELSE {s} END)"


def num_sql(col: str) -> str:
    """A number as double with NaN as NULL.

    NaN is recognised by its text form: DuckDB may fold ``isnan`` to false from
    Parquet column statistics that do not record NaN.
    """
    return f"(CASE WHEN lower(CAST({col} AS VARCHAR)) = 'nan' THEN NULL ELSE CAST({col} AS DOUBLE) END)"


PLAIN_NUMBER_SQL = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
