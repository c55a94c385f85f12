"""Find the passenger behind each handwritten boarding entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions import clean_text, number_or_null
from tablefit.functions.sql_text import clean_sql, num_sql
from tablefit.operators.pivots import ROUND_PLACES, rows_within
from tablefit.sources import read_table

NUMBERS = ["age", "pclass", "fare"]
TEXTS = ["name", "sex", "ticket", "embarked"]
# Entries this far from a passenger describe somebody else. Below 2, at most one text differs.
TOO_FAR = 2


def _described(df: DataFrame, id_col: str) -> DataFrame:
    cells = [number_or_null(c).cast("double").alias(c) for c in NUMBERS] + [clean_text(c).alias(c) for c in TEXTS]
    return df.select(id_col, *cells)


def boarding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest passenger of each boarding entry, and how many are near enough to be meant.

    The distance adds up differences of numbers and 1 for each unequal text,
    over the columns present on both sides. As at most one text may differ, two
    rows with name and ticket must agree on one of them, which two equality
    joins find. Rows without a name or ticket are searched around pivots.
    """
    entries = _described(read_table(spark, data_dir, "boarding_list"), "entry_id")
    # Repeated ids may carry different cells, so the whole entry is the key.
    entries = entries.withColumn("entry", F.struct(*entries.columns))
    asked = entries.drop("entry_id").distinct()
    people = _described(read_table(spark, data_dir, "passengers"), "passenger_id")
    named = F.col("name").isNotNull() & F.col("ticket").isNotNull()

    e, p = asked.where(named).alias("e"), people.where(named).alias("p")
    apart = sum((F.coalesce(F.abs(F.col(f"e.{c}") - F.col(f"p.{c}")), F.lit(0.0)) for c in NUMBERS), F.lit(0.0))
    apart = sum((F.coalesce((F.col(f"e.{c}") != F.col(f"p.{c}")).cast("int"), F.lit(0)) for c in TEXTS), apart)
    same_name, same_ticket = F.col("e.name") == F.col("p.name"), F.col("e.ticket") == F.col("p.ticket")
    pairs = [e.join(p, on).select("entry", "passenger_id", apart.alias("distance")) for on in (same_name, same_ticket & ~same_name)]
    for some, others in ((asked.where(~named), people), (asked.where(named), people.where(~named))):
        if not some.isEmpty() and not others.isEmpty():
            pairs.append(rows_within(some, others, "entry", "passenger_id", NUMBERS, TOO_FAR, texts=TEXTS, metric="l1").toDF("entry", "passenger_id", "distance"))
    near = pairs[0]
    for more in pairs[1:]:
        near = near.union(more)
    near = near.withColumn("distance", F.round("distance", ROUND_PLACES)).where(F.col("distance") < TOO_FAR)
    best = near.groupBy("entry").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("distance", "passenger_id")).alias("best"))
    return entries.join(best, "entry", "left").select(
        "entry_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_candidates"), "best.passenger_id", "best.distance")


def _matches_sql() -> str:
    cells = ", ".join([f"{num_sql(c)} AS {c}" for c in NUMBERS] + [f"{clean_sql(c)} AS {c}" for c in TEXTS])
    apart = " + ".join([f"coalesce(abs(e.{c} - p.{c}), 0)" for c in NUMBERS] + [f"coalesce(CAST(e.{c} <> p.{c} AS INTEGER), 0)" for c in TEXTS])
    shared = " OR ".join(f"(e.{c} IS NOT NULL AND p.{c} IS NOT NULL)" for c in NUMBERS + TEXTS)
    return f"""
WITH e AS (SELECT row_number() OVER () AS line, entry_id, {cells} FROM boarding_list),
p AS (SELECT passenger_id, {cells} FROM passengers),
near AS (SELECT line, passenger_id, round({apart}, 9) AS distance FROM e JOIN p ON {shared})
SELECT entry_id, count(n.distance) AS n_candidates, arg_min(n.passenger_id, (n.distance, n.passenger_id)) AS passenger_id, min(n.distance) AS distance
FROM e LEFT JOIN (SELECT * FROM near WHERE distance < {TOO_FAR}) n USING (line) GROUP BY line, entry_id
"""


BOARDING_MATCHES_SQL = _matches_sql()
