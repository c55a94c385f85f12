"""Jobs over neighbourhood statistics (``housing_tracts``): scaling, outliers, correlations, regression."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefit.functions import number_or_null
from tablefit.functions.sql_text import num_sql
from tablefit.operators import features, linear, neighbors, profile, selection, trees
from tablefit.session import scratch_path
from tablefit.sources import read_table

TABLE = "housing_tracts"
FEATURES = ["crime_rate", "zoned_share", "industry_share", "on_river", "nox", "rooms", "old_homes_share",
            "work_distance", "highway_access", "tax_rate", "pupil_teacher", "low_status_share"]
TARGET = "median_value"
NUMERIC = FEATURES + [TARGET]


def tracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _as_double(df: DataFrame) -> DataFrame:
    return df.select("tract_id", *[number_or_null(c).alias(c) for c in FEATURES])


def mean_filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract features with gaps filled by each column's mean; fails if a column has no value."""
    df = tracts(spark, data_dir)
    return features.fit_mean(df, FEATURES).transform(_as_double(df))


MEAN_FILLED_FEATURES_SQL = ("WITH m AS (SELECT " + ", ".join(f"avg({num_sql(c)}) AS m_{c}" for c in FEATURES) +
                            " FROM housing_tracts) SELECT tract_id, " +
                            ", ".join(f"coalesce({num_sql('t.' + c)}, m.m_{c}) AS {c}" for c in FEATURES) +
                            " FROM housing_tracts t CROSS JOIN m")


def standardised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract features as ``(x - mean) / sample deviation``; NULL and NaN stay NULL."""
    df = tracts(spark, data_dir)
    return features.fit_standard(df, FEATURES, ddof=1).transform(_as_double(df))


def _scale_sql(center: str, scale: str, inverse: bool = False) -> str:
    cols = []
    for c in FEATURES:
        x = num_sql("t." + c)
        if inverse:
            cols.append(f"(({x} - s.c_{c}) / s.s_{c}) * s.r_{c} + s.c_{c} AS {c}")
        else:
            cols.append(f"({x} - s.c_{c}) / s.s_{c} AS {c}")
    stats = ", ".join(
        f"{center.format(x=num_sql(c))} AS c_{c}, "
        f"CASE WHEN coalesce({scale.format(x=num_sql(c))}, 0) < 1e-8 THEN 1.0 ELSE {scale.format(x=num_sql(c))} END "
        f"AS s_{c}, {scale.format(x=num_sql(c))} AS r_{c}"
        for c in FEATURES)
    return (f"WITH s AS (SELECT {stats} FROM housing_tracts) SELECT tract_id, {', '.join(cols)} "
            f"FROM housing_tracts t CROSS JOIN s")


STANDARDISED_FEATURES_SQL = _scale_sql("avg({x})", "stddev_samp({x})")


def standardised_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise, then map back with the same statistics; returns the inputs as doubles."""
    df = tracts(spark, data_dir)
    scaling = features.fit_standard(df, FEATURES, ddof=1)
    return scaling.inverse(scaling.transform(_as_double(df)))


STANDARDISED_ROUND_TRIP_SQL = ("SELECT tract_id, " + ", ".join(f"{num_sql(c)} AS {c}" for c in FEATURES) +
                               " FROM housing_tracts")


def rescaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tract features as ``(x - min) / (max - min)``; a constant column maps to 0."""
    df = tracts(spark, data_dir)
    return features.fit_minmax(df, FEATURES).transform(_as_double(df))


RESCALED_FEATURES_SQL = _scale_sql("min({x})", "(max({x}) - min({x}))")


def rescaled_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale, then map back with the raw range."""
    df = tracts(spark, data_dir)
    scaling = features.fit_minmax(df, FEATURES)
    return scaling.inverse(scaling.transform(_as_double(df)), use_raw=True)


RESCALED_ROUND_TRIP_SQL = _scale_sql("min({x})", "(max({x}) - min({x}))", inverse=True)


def tract_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, IQR fences and outlier counts of every non-binary numeric tract column."""
    return profile.iqr_fences(tracts(spark, data_dir), NUMERIC)


_LONG_SQL = " UNION ALL ".join(
    f"SELECT tract_id, '{c}' AS column_name, {num_sql(c)} AS value FROM housing_tracts" for c in NUMERIC)
_FENCES_SQL = f"""
long AS ({_LONG_SQL}),
st AS (SELECT column_name, count(value) AS n,
              count(*) FILTER (WHERE value IS NOT NULL AND value NOT IN (0, 1)) AS nb,
              quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM long GROUP BY 1),
f AS (SELECT column_name, CASE WHEN n >= 4 THEN q1 END AS q1, CASE WHEN n >= 4 THEN q3 END AS q3,
             CASE WHEN n >= 4 THEN q1 - 1.5 * (q3 - q1) END AS lower,
             CASE WHEN n >= 4 THEN q3 + 1.5 * (q3 - q1) END AS upper
      FROM st WHERE NOT (n > 0 AND nb = 0))
"""

TRACT_FENCES_SQL = "WITH " + _FENCES_SQL + """
SELECT f.column_name, f.q1, f.q3, f.lower, f.upper,
       CAST(count(*) FILTER (WHERE l.value < f.lower OR l.value > f.upper) AS BIGINT) AS n_outliers
FROM f JOIN long l USING (column_name) GROUP BY ALL
"""


def tract_basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present count, mean, sample deviation and extremes of every numeric tract column."""
    return profile.basic_stats(tracts(spark, data_dir), NUMERIC)


TRACT_BASIC_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({num_sql(c)}) AS count, avg({num_sql(c)}) AS mean, "
    f"stddev_samp({num_sql(c)}) AS std, min({num_sql(c)}) AS min, max({num_sql(c)}) AS max FROM housing_tracts"
    for c in NUMERIC)

# Probabilities reported by the tract quantile job: extremes, deciles 1 and 9, quartiles and median.
QUANTILE_PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def tract_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quantiles of every numeric tract column at fixed probabilities."""
    return profile.column_quantiles(tracts(spark, data_dir), NUMERIC, QUANTILE_PROBS)


TRACT_QUANTILES_SQL = f"WITH long AS ({_LONG_SQL}) " + " UNION ALL ".join(
    f"SELECT column_name, CAST({p} AS DOUBLE) AS p, quantile_cont(value, {p}) AS q "
    f"FROM long WHERE value IS NOT NULL GROUP BY column_name" for p in QUANTILE_PROBS)


def tract_shape_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness and excess kurtosis of every numeric tract column."""
    return profile.shape_moments(tracts(spark, data_dir), NUMERIC)


TRACT_SHAPE_MOMENTS_SQL = f"""
WITH long AS ({_LONG_SQL}),
st AS (SELECT column_name, count(value) AS count, avg(value) AS mean FROM long GROUP BY 1),
mom AS (SELECT column_name, avg(power(value - mean, 2)) AS m2, avg(power(value - mean, 3)) AS m3,
               avg(power(value - mean, 4)) AS m4
        FROM long JOIN st USING (column_name) WHERE value IS NOT NULL GROUP BY 1)
SELECT column_name, count,
       CASE WHEN count > 0 THEN CASE WHEN m2 = 0 THEN 0.0 ELSE m3 / power(m2, 1.5) END END AS skewness,
       CASE WHEN count > 0 THEN CASE WHEN m2 = 0 THEN 0.0 ELSE m4 / (m2 * m2) - 3 END END AS kurtosis
FROM st LEFT JOIN mom USING (column_name)
"""


def tract_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tract value strictly outside its column's IQR fences."""
    return profile.outlier_rows(tracts(spark, data_dir), "tract_id", NUMERIC)


TRACT_OUTLIERS_SQL = "WITH " + _FENCES_SQL + """
SELECT l.tract_id, l.column_name, l.value FROM long l JOIN f USING (column_name)
WHERE l.value < f.lower OR l.value > f.upper
"""


def tract_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric tract columns over complete rows."""
    return profile.correlation_matrix(tracts(spark, data_dir), NUMERIC)


_COMPLETE_SQL = ("SELECT " + ", ".join(f"{num_sql(c)} AS {c}" for c in NUMERIC) + " FROM housing_tracts WHERE " +
                 " AND ".join(f"{num_sql(c)} IS NOT NULL" for c in NUMERIC))
_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS pa, {j} AS pb, "
    f"CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN 0.0 "
    + ("ELSE 1.0 END" if a == b else f"ELSE covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END")
    + " AS r FROM c HAVING count(*) >= 2"
    for i, a in enumerate(NUMERIC) for j, b in enumerate(NUMERIC))

TRACT_CORRELATIONS_SQL = f"WITH c AS ({_COMPLETE_SQL}) SELECT col_a, col_b, r FROM ({_PAIRS_SQL})"


def strongest_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-triangle column pairs with ``|r| >= 0.5``, strongest first."""
    matrix = profile.correlation_matrix(tracts(spark, data_dir), NUMERIC)
    return profile.top_correlations(matrix, NUMERIC, 0.5)


STRONGEST_CORRELATIONS_SQL = f"""
WITH c AS ({_COMPLETE_SQL}), m AS ({_PAIRS_SQL})
SELECT CAST(row_number() OVER (ORDER BY round(abs(r), 4) DESC, pa, pb) AS INTEGER) AS rank, col_a, col_b, r
FROM m WHERE pa < pb AND abs(r) >= 0.5
"""


def _linear_model(spark: SparkSession, data_dir: str) -> linear.LinearModel:
    df = linear.complete_rows(tracts(spark, data_dir), NUMERIC)
    return linear.fit_linear_regression(df, FEATURES, TARGET, lr=0.01, epochs=1000, tol=1e-6, ddof=0)


def linear_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model of median value by gradient descent on standardised features: weights and epochs run."""
    model = _linear_model(spark, data_dir)
    rows = [(t, w, model.n_epochs) for t, w in model.terms()]
    return spark.createDataFrame(rows, "term string, weight double, n_epochs int")


def clipped_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every epoch of a linear value model with clipped gradients and a cosine rate; the fitted terms are written out.

    Clipping keeps the first steps small while the bias is still far from the
    mean value, and the falling rate settles the weights.
    """
    df = linear.complete_rows(tracts(spark, data_dir), NUMERIC)
    model = linear.fit_linear_regression(df, FEATURES, TARGET, lr=0.05, epochs=1000, schedule="cosine", clip=5.0)
    spark.createDataFrame(model.terms(), "term string, weight double").write.parquet(
        scratch_path(spark, f"clipped-value-model-{uuid.uuid4().hex}"))
    return spark.createDataFrame(list(zip(range(model.n_epochs), model.rates, model.losses, model.clipped)),
                                 "epoch int, lr double, loss double, n_clipped int")


def linear_value_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted median value of every tract with all features present."""
    model = _linear_model(spark, data_dir)
    df = linear.complete_rows(tracts(spark, data_dir), FEATURES)
    return df.select("tract_id", model.prediction().alias("predicted"))


def linear_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by normalised absolute weight of the linear model."""
    model = _linear_model(spark, data_dir)
    total = sum(abs(w) for w in model.weights)
    rows = [(i, f, (abs(w) / total) if total > 0 else 0.0) for i, (f, w) in enumerate(zip(model.features,
                                                                                           model.weights))]
    df = spark.createDataFrame(rows, "pos int, feature string, importance double")
    w = Window.orderBy(F.desc(F.round("importance", 4)), "pos")
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def _knn_value_scores(spark: SparkSession, data_dir: str, ks: list[int]) -> dict[int, float]:
    """Negative validation MSE of KNN value prediction for each k, from one neighbour search."""
    df = tracts(spark, data_dir)
    train = df.where(F.col("tract_id") % 5 != 0)
    valid = df.where(F.col("tract_id") % 5 == 0)
    kmax = max(ks)
    nn = neighbors.nearest_neighbours(valid, train, "tract_id", "tract_id", FEATURES, kmax, train_extra=[TARGET])
    truth = valid.select(F.col("tract_id").alias("query_id"), F.col(TARGET).alias("_y"))
    w = Window.partitionBy("query_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    running = nn.withColumn("_mean", F.avg(TARGET).over(w))
    last = F.max("rank").over(Window.partitionBy("query_id"))
    ranked = running.withColumn("_last", last)
    per_k = ranked.select("query_id", F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.lit(k).alias("r"))
                                                           for k in ks])).alias("_k"), "rank", "_last", "_mean")
    per_k = per_k.where(F.col("rank") == F.least(F.col("_k.k"), F.col("_last"))).select(
        "query_id", F.col("_k.k").alias("rank"), "_mean")
    scored = per_k.join(truth, "query_id")
    out = {}
    errs = scored.groupBy("rank").agg(F.avg((F.col("_mean") - F.col("_y")) ** 2).alias("mse"),
                                      F.count(F.lit(1)).alias("n")).collect()
    by_rank = {r["rank"]: (r["mse"], r["n"]) for r in errs}
    for k in ks:
        out[k] = -by_rank[k][0] if k in by_rank else None
    return out


def tract_knn_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median value of every tenth tract as the mean of its five nearest other tracts (unscaled features)."""
    df = tracts(spark, data_dir)
    queries = df.where(F.col("tract_id") % 10 == 0)
    train = df.where(F.col("tract_id") % 10 != 0)
    nn = neighbors.nearest_neighbours(queries, train, "tract_id", "tract_id", FEATURES, 5, train_extra=[TARGET])
    return nn.groupBy(F.col("query_id").alias("tract_id")).agg(F.avg(TARGET).alias("predicted"))


def _tract_pairs_sql(query_cond: str, train_cond: str) -> str:
    terms = " + ".join(f"coalesce(power({num_sql('q.' + c)} - {num_sql('t.' + c)}, 2), 0)" for c in FEATURES)
    shared = " + ".join(f"CASE WHEN {num_sql('q.' + c)} IS NOT NULL AND {num_sql('t.' + c)} IS NOT NULL "
                        f"THEN 1 ELSE 0 END" for c in FEATURES)
    return (f"SELECT q.tract_id AS qid, t.tract_id AS tid, t.median_value AS y, sqrt({terms}) AS d, "
            f"{shared} AS sh FROM housing_tracts q CROSS JOIN housing_tracts t WHERE {query_cond} AND {train_cond}")


TRACT_KNN_VALUES_SQL = (
    "WITH p AS (" + _tract_pairs_sql("q.tract_id % 10 = 0", "t.tract_id % 10 <> 0") + "), "
    "r AS (SELECT qid, y, row_number() OVER (PARTITION BY qid ORDER BY CASE WHEN sh > 0 THEN 0 ELSE 1 END, "
    "round(d, 9), tid) AS rk FROM p) SELECT qid AS tract_id, avg(y) AS predicted FROM r WHERE rk <= 5 GROUP BY 1")


def _best_flags(scores: list[float]) -> list[bool]:
    best, best_i = None, None
    for i, s in enumerate(scores):
        if s is not None and (best is None or s > best):
            best, best_i = s, i
    return [i == best_i for i in range(len(scores))]


GRID_KS = [1, 3, 5, 7, 9]


def knn_value_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour count of a tract value predictor chosen on a fixed validation set (every fifth tract)."""
    scores = _knn_value_scores(spark, data_dir, GRID_KS)
    vals = [scores[k] for k in GRID_KS]
    flags = _best_flags(vals)
    return spark.createDataFrame([(k, s, b) for k, s, b in zip(GRID_KS, vals, flags)],
                                 "k int, score double, is_best boolean")


KNN_VALUE_GRID_SQL = (
    "WITH p AS (" + _tract_pairs_sql("q.tract_id % 5 = 0", "t.tract_id % 5 <> 0") + "), "
    "r AS (SELECT qid, y, row_number() OVER (PARTITION BY qid ORDER BY CASE WHEN sh > 0 THEN 0 ELSE 1 END, "
    "round(d, 9), tid) AS rk FROM p WHERE true), "
    "ks AS (SELECT unnest([1, 3, 5, 7, 9]) AS k), "
    "pred AS (SELECT ks.k, r.qid, avg(r.y) AS yhat FROM r JOIN ks ON r.rk <= ks.k GROUP BY 1, 2), "
    "sc AS (SELECT k, -avg(power(yhat - h.median_value, 2)) AS score FROM pred JOIN housing_tracts h "
    "ON h.tract_id = pred.qid GROUP BY 1) "
    "SELECT CAST(k AS INTEGER) AS k, score, score = (SELECT max(score) FROM sc) "
    "AND k = (SELECT min(k) FROM sc WHERE score = (SELECT max(score) FROM sc)) AS is_best FROM sc")


def knn_value_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour count from ten draws of k in 1..15 (seed 42), scored on the fixed validation set."""
    draws = selection.draw_values(list(range(1, 16)), 10, 42)
    scores = _knn_value_scores(spark, data_dir, sorted(set(draws)))
    vals = [scores[k] for k in draws]
    flags = _best_flags(vals)
    return spark.createDataFrame([(i + 1, k, s, b) for i, (k, s, b) in enumerate(zip(draws, vals, flags))],
                                 "draw int, k int, score double, is_best boolean")


def _tract_rows(df: DataFrame) -> DataFrame:
    return df.select(F.lit(0).alias("tree_id"), F.lit(1.0).alias("w"), *FEATURES,
                     F.col(TARGET).cast("double").alias("y"))


def tract_value_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-three variance tree of median value on exact observed thresholds, one row per node."""
    rows = linear.complete_rows(tracts(spark, data_dir), NUMERIC)
    forest = trees.grow_forest(_tract_rows(rows), FEATURES, "regression", max_depth=3)
    return forest.nodes.select("path", "depth", "n", "is_leaf", "feature", "threshold",
                               F.col("prediction").alias("value"))


def _tract_forest(spark: SparkSession, data_dir: str) -> trees.Forest:
    df = tracts(spark, data_dir)
    train = linear.complete_rows(df.where(F.col("tract_id") % 5 != 0), NUMERIC)
    n_trees, seed = 100, 42
    subsets = selection.feature_subsets(FEATURES, n_trees, len(FEATURES) // 3, seed)
    rows = train.select("tract_id", *FEATURES, F.col(TARGET).cast("double").alias("y"))
    return trees.grow_forest(rows, FEATURES, "regression", subsets=subsets, weights=selection.tree_weights("tract_id", n_trees, seed))


def tract_value_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median value of every fifth tract as the mean of 100 bagged exact regression trees (seed 42)."""
    forest = _tract_forest(spark, data_dir)
    scored = linear.complete_rows(tracts(spark, data_dir).where(F.col("tract_id") % 5 == 0), FEATURES)
    routed = trees.route(forest, scored, "tract_id")
    return routed.groupBy("tract_id").agg(F.avg("prediction").alias("predicted"))


def tract_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importance of the tract forest: per-tree split shares, summed and renormalised."""
    forest = _tract_forest(spark, data_dir)
    shares = trees.split_share(forest.nodes, FEATURES).groupBy("feature").agg(F.sum("share").alias("s"))
    got = {r["feature"]: r["s"] for r in shares.collect()}
    total = sum(got.values())
    rows = [(f, (got.get(f, 0.0) / total) if total else 0.0) for f in FEATURES]
    return spark.createDataFrame(rows, "feature string, importance double")
