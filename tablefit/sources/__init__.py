"""Table sources: Parquet tables by name, CSV text carried in a column, typed loads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``{data_dir}/{name}.parquet``.

    A table whose files give fewer input splits than the cluster's default
    parallelism (a small file with one row group) is spread round-robin over
    that many partitions, so per-row work uses every core. Large tables already
    have far more splits and are read as they are. With a ``schema`` the table
    is read by those column names and types, whatever else its files hold.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(os.path.join(data_dir, f"{name}.parquet"))
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        df = df.repartition(slots)
    return df
