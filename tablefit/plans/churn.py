"""Jobs over subscription snapshots (``churn_records``): cleaning, profiles, fills, encodings.

Every function takes a SparkSession and the folder holding the tables and
returns a DataFrame. Constants ending in ``_SQL`` state the same result as
DuckDB SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions import clean_text, number_or_null
from tablefit.functions.sql_text import PLAIN_NUMBER_SQL, clean_sql, num_sql
from tablefit.operators import features, kinds, profile
from tablefit.operators.ordered import GROUP_KEY, first_by_order, with_group_key
from tablefit.sources import read_table

TABLE = "churn_records"
TEXT_COLUMNS = ["city", "plan", "device", "payment_status"]
NUMERIC_COLUMNS = ["age", "years_experience", "monthly_spend", "support_tickets", "churned", "lifetime_value"]
MEDIAN_FILL_COLUMNS = ["age", "years_experience", "monthly_spend", "support_tickets", "lifetime_value"]
MODE_FILL_COLUMNS = ["city", "plan", "device"]
APPROX_COLUMNS = ["age", "monthly_spend", "lifetime_value"]
APPROX_PERCENTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def cleaned_snapshot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value spellings become NULL; text loses padding and stray quotes; NaN spend is NULL."""
    df = snapshots(spark, data_dir)
    return df.select("customer_id", "captured_at", *[clean_text(c).alias(c) for c in TEXT_COLUMNS],
                     number_or_null("monthly_spend").alias("monthly_spend"))


CLEANED_SNAPSHOT_CELLS_SQL = f"""
SELECT customer_id, captured_at, {clean_sql('city')} AS city, {clean_sql('plan')} AS plan,
       {clean_sql('device')} AS device, {clean_sql('payment_status')} AS payment_status,
       {num_sql('monthly_spend')} AS monthly_spend
FROM churn_records
"""


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cleaned city value, missing cities in one NULL row."""
    return profile.value_counts(snapshots(spark, data_dir), "city")


CITY_COUNTS_SQL = f"SELECT {clean_sql('city')} AS city, count(*) AS n FROM churn_records GROUP BY 1"


def snapshot_missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column and their share of rows, over every delivered row."""
    return profile.missing_summary(snapshots(spark, data_dir))


_ALL_COLUMNS = ["customer_id", "captured_at", "loaded_at", "age", "years_experience", "monthly_spend",
                "support_tickets", "city", "plan", "device", "payment_status", "churned", "lifetime_value"]


def _missing_sql(c: str) -> str:
    if c in TEXT_COLUMNS:
        return f"{clean_sql(c)} IS NULL"
    if c in ("monthly_spend", "lifetime_value"):
        return f"{num_sql(c)} IS NULL"
    return f"{c} IS NULL"


SNAPSHOT_MISSING_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing_sql(c)}) AS BIGINT) AS missing_count, "
    f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {_missing_sql(c)}) / count(*) ELSE 0.0 END "
    f"AS missing_pct FROM churn_records" for c in _ALL_COLUMNS)


def snapshot_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, counts, centre, spread, extremes, quartiles and shape of each numeric column."""
    return profile.numeric_profile(snapshots(spark, data_dir), NUMERIC_COLUMNS)


_NUM_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {num_sql(c)} AS value FROM churn_records" for c in NUMERIC_COLUMNS)

SNAPSHOT_NUMERIC_PROFILE_SQL = f"""
WITH long AS ({_NUM_LONG_SQL}),
freq AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
md AS (SELECT column_name, arg_min(value, (-n, value)) AS mode FROM freq GROUP BY 1),
st AS (
  SELECT column_name,
         count(value) AS cnt, count(*) - count(value) AS missing_count,
         avg(value) AS mean, stddev_samp(value) AS std, min(value) AS mn, max(value) AS mx,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q25,
         quantile_cont(value, 0.75) AS q75,
         count(*) FILTER (WHERE value IS NOT NULL AND value NOT IN (0, 1)) AS nb,
         count(*) FILTER (WHERE value IS NOT NULL AND value <> floor(value)) AS nw
  FROM long GROUP BY 1),
mom AS (
  SELECT l.column_name, avg(power(value - s.mean, 2)) AS m2, avg(power(value - s.mean, 3)) AS m3,
         avg(power(value - s.mean, 4)) AS m4
  FROM long l JOIN st s USING (column_name) WHERE value IS NOT NULL GROUP BY 1)
SELECT s.column_name,
       CASE WHEN cnt = 0 THEN 'float' WHEN nb = 0 THEN 'bool' WHEN nw = 0 THEN 'int' ELSE 'float' END AS dtype,
       CASE WHEN cnt > 0 THEN cnt END AS count, missing_count, mean, median, md.mode, std,
       mn AS min, mx AS max, q25, q75,
       CASE WHEN cnt > 0 THEN CASE WHEN m2 = 0 THEN 0.0 ELSE m3 / power(m2, 1.5) END END AS skewness,
       CASE WHEN cnt > 0 THEN CASE WHEN m2 = 0 THEN 0.0 ELSE m4 / (m2 * m2) - 3 END END AS kurtosis
FROM st s LEFT JOIN md USING (column_name) LEFT JOIN mom USING (column_name)
"""


def snapshot_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count, exact distinct count and most frequent value of each text column."""
    return profile.categorical_profile(snapshots(spark, data_dir), TEXT_COLUMNS)


_TEXT_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {clean_sql(c)} AS value FROM churn_records" for c in TEXT_COLUMNS)

SNAPSHOT_TEXT_PROFILE_SQL = f"""
WITH long AS ({_TEXT_LONG_SQL}),
freq AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
agg AS (SELECT column_name, count(*) AS unique_count, arg_min(value, (-n, value)) AS mode FROM freq GROUP BY 1)
SELECT m.column_name, m.missing_count, coalesce(a.unique_count, 0) AS unique_count, a.mode
FROM (SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS missing_count FROM long GROUP BY 1) m
LEFT JOIN agg a USING (column_name)
"""


def snapshot_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent cleaned values per text column, ties by value."""
    return profile.top_values(snapshots(spark, data_dir), TEXT_COLUMNS, 5)


SNAPSHOT_TOP_VALUES_SQL = f"""
WITH long AS ({_TEXT_LONG_SQL}),
freq AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER)
             AS rank, value, n FROM freq)
SELECT * FROM r WHERE rank <= 5
"""


def snapshot_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts and each column's kind."""
    df = snapshots(spark, data_dir)
    k = kinds.column_kinds(df)
    return k.select("column_name", "position", "kind", "n_rows", F.lit(len(df.columns)).alias("n_columns"))


def _kind_sql(c: str) -> str:
    if c in ("captured_at", "loaded_at"):
        return "'other'"
    v = f"CAST({clean_sql(c)} AS DOUBLE)" if c in TEXT_COLUMNS else num_sql(c)
    nonnum = "0"
    if c in TEXT_COLUMNS:
        nonnum = (f"count(*) FILTER (WHERE {clean_sql(c)} IS NOT NULL AND NOT regexp_matches({clean_sql(c)}, "
                  f"{PLAIN_NUMBER_SQL}))")
        v = f"TRY_CAST({clean_sql(c)} AS DOUBLE)"
    return (f"CASE WHEN {nonnum} > 0 THEN 'str' WHEN count({v}) = 0 THEN 'float' "
            f"WHEN count(*) FILTER (WHERE {v} NOT IN (0, 1)) = 0 THEN 'bool' "
            f"WHEN count(*) FILTER (WHERE {v} <> floor({v})) = 0 THEN 'int' ELSE 'float' END")


SNAPSHOT_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, {_kind_sql(c)} AS kind, count(*) AS n_rows, "
    f"13 AS n_columns FROM churn_records" for i, c in enumerate(_ALL_COLUMNS))


def city_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned city: labelled rows, Gini impurity of the churn label, lifetime-value variance."""
    df = snapshots(spark, data_dir).select(
        clean_text("city").alias("city"), "churned", number_or_null("lifetime_value").alias("ltv"))
    per_label = df.where(F.col("churned").isNotNull()).groupBy("city", "churned").agg(
        F.count(F.lit(1)).alias("k"))
    gini = with_group_key(per_label.groupBy("city").agg(
        F.sum("k").alias("n_labelled"), F.sum(F.col("k").cast("double") * F.col("k")).alias("sq")), ["city"])
    var = with_group_key(df.groupBy("city").agg(F.var_pop("ltv").alias("ltv_variance")), ["city"])
    out = var.join(gini.drop("city"), GROUP_KEY, "left")
    n = F.coalesce(F.col("n_labelled"), F.lit(0))
    return out.select(
        "city", n.cast("bigint").alias("n_labelled"),
        F.when(n > 0, 1.0 - F.col("sq") / (n.cast("double") * n)).otherwise(F.lit(0.0)).alias("gini"),
        F.coalesce("ltv_variance", F.lit(0.0)).alias("ltv_variance"))


CITY_IMPURITY_SQL = f"""
WITH c AS (SELECT {clean_sql('city')} AS city, churned, {num_sql('lifetime_value')} AS ltv FROM churn_records),
lab AS (SELECT city, churned, count(*) AS k FROM c WHERE churned IS NOT NULL GROUP BY 1, 2),
g AS (SELECT city, sum(k) AS n, sum(k * k) AS sq FROM lab GROUP BY 1),
v AS (SELECT city, var_pop(ltv) AS ltv_variance FROM c GROUP BY 1)
SELECT v.city, CAST(coalesce(g.n, 0) AS BIGINT) AS n_labelled,
       CASE WHEN coalesce(g.n, 0) > 0 THEN 1.0 - g.sq / (g.n * g.n) ELSE 0.0 END AS gini,
       coalesce(v.ltv_variance, 0.0) AS ltv_variance
FROM v LEFT JOIN g ON v.city IS NOT DISTINCT FROM g.city
"""


def city_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned city (a hot, skewed key): rows, spend count, mean, median, std and churn rate.

    The median is exact; the hot city is split into value ranges so no task
    sorts all of its rows.
    """
    df = snapshots(spark, data_dir).select(clean_text("city").alias("city"), "monthly_spend", "churned")
    spend = profile.grouped_numeric_summary(df, "city", "monthly_spend")
    churn = with_group_key(df.groupBy("city").agg(F.avg("churned").alias("churn_rate")), ["city"])
    spend = with_group_key(spend, ["city"])
    return spend.join(churn.drop("city"), GROUP_KEY).select(
        "city", "n_rows", F.col("count").alias("spend_count"), F.col("mean").alias("spend_mean"),
        F.col("median").alias("spend_median"), F.col("std").alias("spend_std"), "churn_rate")


CITY_SPEND_PROFILE_SQL = f"""
WITH c AS (SELECT {clean_sql('city')} AS city, {num_sql('monthly_spend')} AS s, churned FROM churn_records)
SELECT city, count(*) AS n_rows, count(s) AS spend_count, avg(s) AS spend_mean,
       quantile_cont(s, 0.5) AS spend_median, stddev_samp(s) AS spend_std, avg(churned) AS churn_rate
FROM c GROUP BY city
"""


def city_plan_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common cleaned plan per cleaned city, with its count; ties to the smallest plan."""
    df = snapshots(spark, data_dir).select(clean_text("city").alias("city"), clean_text("plan").alias("plan"))
    base = with_group_key(df.groupBy("city").agg(F.count("plan").alias("n_plans")), ["city"])
    freq = df.where(F.col("plan").isNotNull()).groupBy("city", "plan").agg(F.count(F.lit(1)).alias("n"))
    best = with_group_key(first_by_order(freq, ["city"], [-F.col("n"), F.col("plan")], ["plan", "n"]), ["city"])
    return base.join(best.drop("city"), GROUP_KEY, "left").select(
        "city", "n_plans", F.col("plan").alias("plan_mode"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("mode_count"))


CITY_PLAN_MODE_SQL = f"""
WITH c AS (SELECT {clean_sql('city')} AS city, {clean_sql('plan')} AS plan FROM churn_records),
f AS (SELECT city, plan, count(*) AS n FROM c WHERE plan IS NOT NULL GROUP BY 1, 2),
m AS (SELECT city, arg_min(plan, (-n, plan)) AS plan_mode, max(n) AS mode_count FROM f GROUP BY 1),
b AS (SELECT city, count(plan) AS n_plans FROM c GROUP BY 1)
SELECT b.city, b.n_plans, m.plan_mode, CAST(coalesce(m.mode_count, 0) AS BIGINT) AS mode_count
FROM b LEFT JOIN m ON b.city IS NOT DISTINCT FROM m.city
"""


def median_filled_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric snapshot columns with gaps filled by each column's exact interpolated median."""
    df = snapshots(spark, data_dir)
    fills = features.fit_median(df, MEDIAN_FILL_COLUMNS)
    return fills.transform(df.select("customer_id", "captured_at", *MEDIAN_FILL_COLUMNS))


MEDIAN_FILLED_NUMBERS_SQL = "WITH m AS (SELECT " + ", ".join(
    f"quantile_cont({num_sql(c)}, 0.5) AS m_{c}" for c in MEDIAN_FILL_COLUMNS) + " FROM churn_records) SELECT customer_id, captured_at, " + \
    ", ".join(f"coalesce({num_sql('r.' + c)}, m.m_{c}) AS {c}" for c in MEDIAN_FILL_COLUMNS) + \
    " FROM churn_records r CROSS JOIN m"


def mode_filled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned city, plan and device with gaps filled by each column's most frequent value."""
    df = snapshots(spark, data_dir)
    fills = features.fit_mode(df, MODE_FILL_COLUMNS)
    return fills.transform(df.select("customer_id", "captured_at", *MODE_FILL_COLUMNS), text=True)


MODE_FILLED_TEXT_SQL = "WITH " + ", ".join(
    f"f_{c} AS (SELECT arg_min(v, (-n, v)) AS m FROM (SELECT {clean_sql(c)} AS v, count(*) AS n "
    f"FROM churn_records WHERE {clean_sql(c)} IS NOT NULL GROUP BY 1))" for c in MODE_FILL_COLUMNS) + \
    " SELECT customer_id, captured_at, " + ", ".join(
        f"coalesce({clean_sql(c)}, (SELECT m FROM f_{c})) AS {c}" for c in MODE_FILL_COLUMNS) + " FROM churn_records"


def device_plan_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form one-hot indicators of cleaned device and plan, one per category, none dropped."""
    df = snapshots(spark, data_dir)
    return features.one_hot_long(df, ["customer_id", "captured_at"], ["device", "plan"])


DEVICE_PLAN_INDICATORS_SQL = f"""
WITH long AS (
  SELECT customer_id, captured_at, 'device' AS column_name, {clean_sql('device')} AS value FROM churn_records
  UNION ALL
  SELECT customer_id, captured_at, 'plan', {clean_sql('plan')} FROM churn_records),
cats AS (SELECT DISTINCT column_name, value AS category FROM long WHERE value IS NOT NULL)
SELECT customer_id, captured_at, column_name || '_' || category AS feature,
       CASE WHEN value = category THEN 1.0 ELSE 0.0 END AS value
FROM long JOIN cats USING (column_name)
"""


def approximate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of age, spend and lifetime value from a mergeable sketch, rank error 1%.

    ``percentile_approx`` keeps a bounded summary per column, merged across
    partitions, so the cost stays one pass whatever the table size.
    """
    df = snapshots(spark, data_dir)
    long = profile.numeric_long(df, APPROX_COLUMNS)
    agg = long.groupBy("column_name").agg(
        F.percentile_approx("value", APPROX_PERCENTILES, 1000).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_PERCENTILES]).alias("percentile"),
                         F.col("_q").alias("value"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in APPROX_PERCENTILES]).alias("percentile"),
                         F.coalesce(F.col("_q"), F.array_repeat(F.lit(None).cast("double"),
                                                                len(APPROX_PERCENTILES))).alias("value"))
    return agg.select("column_name", F.explode(pairs).alias("_x")).select(
        "column_name", F.col("_x.percentile").alias("percentile"), F.col("_x.value").alias("value"))


LOGISTIC_FEATURES = ["age", "years_experience", "monthly_spend", "support_tickets"]


def _logistic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablefit.operators.linear import complete_rows
    return complete_rows(snapshots(spark, data_dir), LOGISTIC_FEATURES + ["churned"])


def _churn_logistic(spark: SparkSession, data_dir: str):
    from tablefit.operators.linear import fit_logistic
    rows = _logistic_rows(spark, data_dir)
    return fit_logistic(rows, LOGISTIC_FEATURES, [F.col("churned") == 1], [1], lr=0.1, epochs=1000, tol=1e-6,
                        ddof=1)


def churn_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logistic model of churn by full-batch gradient descent: weights, bias and epochs run."""
    m = _churn_logistic(spark, data_dir)
    rows = [(t, w, m.n_epochs[0]) for t, w in list(zip(m.features, m.weights[0])) + [("bias", m.biases[0])]]
    return spark.createDataFrame(rows, "term string, weight double, n_epochs int")


def churn_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss per epoch of the churn logistic model under a step-decay rate (halved every 100 epochs)."""
    from tablefit.operators.linear import fit_logistic
    rows = _logistic_rows(spark, data_dir)
    m = fit_logistic(rows, LOGISTIC_FEATURES, [F.col("churned") == 1], [1], lr=0.1, epochs=300, tol=1e-6,
                     schedule="step", drop=0.5, epochs_drop=100, ddof=1)
    data = [(e, m.rates[e], loss) for e, loss in enumerate(m.losses[0])]
    return spark.createDataFrame(data, "epoch int, lr double, loss double")
