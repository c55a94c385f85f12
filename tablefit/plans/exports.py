"""Jobs over raw CSV exports that arrive in blocks (``export_files``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.functions import clean_text, is_plain_number, kind_from_flags
from tablefit.session import scratch_path
from tablefit.sources import read_table
from tablefit.sources.csv_files import csv_file_cells, csv_file_records


def write_exports(blocks: DataFrame, path: str) -> None:
    """Join the blocks (file_id, block_no, content) of each export and write it as one CSV file, in a folder ``file_id=...``.

    Blocks end anywhere. The lines of a block are numbered from the line feeds
    before it, so a line that several blocks hold is put together by its number.
    """
    parts = blocks.select("file_id", "block_no", F.split("content", "\n", -1).alias("parts"))
    before = Window.partitionBy("file_id").orderBy("block_no").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.select("file_id", "block_no", (F.size("parts") - 1).alias("breaks"))
    first = first.select("file_id", "block_no", F.coalesce(F.sum("breaks").over(before), F.lit(0)).alias("first_line"))
    pieces = parts.join(first, ["file_id", "block_no"]).select("file_id", "block_no", "first_line", F.posexplode("parts").alias("at", "piece"))
    lines = pieces.groupBy("file_id", (F.col("first_line") + F.col("at")).alias("line")).agg(F.sort_array(F.collect_list(F.struct("block_no", "piece"))).alias("pieces"))
    lines = lines.select("file_id", "line", F.array_join("pieces.piece", "").alias("value"))
    lines.repartition("file_id").sortWithinPartitions("file_id", "line").select("file_id", "value").write.partitionBy("file_id").text(path)


def typed_cells_by_file(cells: DataFrame) -> DataFrame:
    """Clean the cells and give each column of each file the kind that all its values allow."""
    cleaned = cells.withColumn("text_value", clean_text("value")).withColumn("is_number", is_plain_number(F.col("text_value")))
    cleaned = cleaned.withColumn("number", F.when(F.col("is_number"), F.col("text_value").try_cast("double")))
    kinds = cleaned.groupBy("file", "column_no").agg(kind_from_flags(
        F.count("text_value"), F.count_if(F.col("text_value").isNotNull() & ~F.col("is_number")),
        F.count_if(~F.col("number").isin(0.0, 1.0)), F.count_if(F.col("number") % 1 != 0)).alias("kind"))
    return cleaned.join(kinds, ["file", "column_no"]).select(
        "file", "record_no", "column_no", "column_name", "kind", "text_value", F.when(F.col("kind") != "str", F.col("number")).alias("number_value"))


def loaded_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every export as a CSV file, read the files back in parallel and load them as typed cells.

    The loaded cells lie in one folder per file. Files without data records are
    listed in the table ``failed`` beside it and stop no other.
    """
    folder = scratch_path(spark, f"exports-{uuid.uuid4().hex}")
    write_exports(read_table(spark, data_dir, "export_files"), f"{folder}/csv")
    csv_file_records(spark, f"{folder}/csv", "file_id").write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    typed = typed_cells_by_file(csv_file_cells(records)).withColumn("file_id", F.col("file").cast("long")).drop("file")
    typed.repartition("file_id", F.col("record_no") % 64).write.partitionBy("file_id").parquet(f"{folder}/loaded")
    counts = records.groupBy(F.col("file").cast("long").alias("file_id")).agg(F.max("record_no").alias("n_records"))
    counts.where("n_records < 1").select("file_id", F.lit("no data records").alias("reason")).write.parquet(f"{folder}/failed")
    names = ["file_id", "record_no", "column_no", "column_name", "kind", "text_value", "number_value"]
    return spark.read.schema(typed.schema).parquet(f"{folder}/loaded").select(names)
