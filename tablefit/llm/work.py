"""Tables that a job writes for itself, and joins on keys that a few values dominate."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.session import scratch_path

FREQUENT_SHARE = 1000


def written(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a new folder that all executors share, and read it back.

    Finished tasks survive the loss of an executor, and later steps start from
    the files. Spark reads up to 4,096 rows of a row group at once, so tables of
    very long rows need groups of ``group_rows`` rows at most.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequent_values(counts: DataFrame, key: str, count: str) -> DataFrame:
    """The values of ``key`` that at least a thousandth of all rows have, by their ``count``: a thousand at most."""
    total = counts.agg(F.sum(count)).first()[0] or 0
    return written(counts.where(F.col(count) >= max(2, -(-total // FREQUENT_SHARE))).select(key), "frequent-values")


def joined_on_uneven_key(rows: DataFrame, by_key: DataFrame, key: str, frequent: DataFrame | None = None) -> DataFrame:
    """Inner join of ``rows`` with ``by_key``, which holds each value of ``key`` once.

    Rows with a frequent value (see ``frequent_values``) are joined by broadcast
    and stay where they are. Only the others are shuffled.
    """
    if frequent is None:
        frequent = frequent_values(rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows_of_key")), key, "rows_of_key")
    frequent = F.broadcast(frequent)
    hot = F.broadcast(by_key.join(frequent, key, "left_semi"))
    return rows.join(hot, key).unionByName(rows.join(frequent, key, "left_anti").join(by_key, key))
