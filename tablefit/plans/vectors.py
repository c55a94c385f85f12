"""Checks of labelled vectors before a classifier is trained on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.operators import neighbors, pivots
from tablefit.sources import read_table

NEIGHBOURS = 5


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled vectors with the label that most of their five nearest neighbours hold; suspect where it is another one.

    Missing, infinite and absent elements are left out of the distance. Rows
    without a label or without any element are neither judged nor neighbours.
    A row without neighbours has no neighbour label and is not suspect.
    """
    df = read_table(spark, data_dir, "embeddings").where(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    width = df.agg(F.max(F.size("embedding"))).first()[0] or 0
    elements = [F.get("embedding", F.lit(i)).cast("double") for i in range(width)]
    dims = [f"e{i}" for i in range(width)]
    finite = F.exists("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    rows = df.where(finite).select("vec_id", "label", *[F.when(F.abs(e) < float("inf"), e).alias(d) for d, e in zip(dims, elements)])
    # One more than needed, as a row is its own nearest neighbour.
    near = pivots.nearest_rows(rows, rows, "vec_id", "vec_id", dims, NEIGHBOURS + 1, keep=["label"])
    others = near.where((F.col("query_id") != F.col("train_id")) & F.col("distance").isNotNull()).groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("rank", "label"))), 1, NEIGHBOURS).alias("others"))
    votes = neighbors.vote(others.select("query_id", F.explode("others.label").alias("neighbour_label")), "neighbour_label")
    return rows.select("vec_id", "label").join(votes.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").select(
        "vec_id", "label", "neighbour_label", F.coalesce("votes", F.lit(0)).cast("int").alias("votes"),
        F.coalesce(F.col("neighbour_label") != F.col("label"), F.lit(False)).alias("suspect"))


SUSPECT_LABELS_SQL = """
WITH e AS (
    SELECT vec_id, label, unnest(embedding)::DOUBLE AS v, generate_subscripts(embedding, 1) AS place
    FROM embeddings WHERE label IS NOT NULL
), kept AS (SELECT * FROM e WHERE isfinite(v)),
pairs AS (
    SELECT a.vec_id, b.vec_id AS other, any_value(b.label) AS label, round(sqrt(sum((a.v - b.v) ** 2)), 9) AS distance
    FROM kept a JOIN kept b ON a.place = b.place AND a.vec_id <> b.vec_id GROUP BY 1, 2
), near AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, other) <= 5),
votes AS (SELECT vec_id, label AS neighbour_label, count(*) AS votes FROM near GROUP BY 1, 2
          QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY count(*) DESC, label) = 1)
SELECT r.vec_id, r.label, neighbour_label, coalesce(votes, 0)::INTEGER AS votes, coalesce(neighbour_label <> r.label, false) AS suspect
FROM (SELECT DISTINCT vec_id, label FROM kept) r LEFT JOIN votes USING (vec_id)
"""
