"""Prepare the documents table for training: quality rules, deduplication, decontamination, secret removal, packing.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablefit.llm.benchmark_leaks import without_leaks
from tablefit.llm.line_quality import without_boilerplate
from tablefit.llm.near_duplicates import without_near_duplicates
from tablefit.llm.secret_scan import labelled_findings, train, without_secrets
from tablefit.llm.sequence_packing import packed_sequences
from tablefit.llm.work import written


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return without_boilerplate(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return without_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def secret_scans(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return without_secrets(docs, train(written(labelled_findings(docs), "findings")))


def sequence_packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return packed_sequences(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_scans),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
