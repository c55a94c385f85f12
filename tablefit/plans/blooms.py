"""Jobs over flower specimens (``blooms``): quantiles, fills, Bayes, logistic, bootstrap samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.functions import number_or_null
from tablefit.functions.sql_text import num_sql
from tablefit.operators import bayes, features, linear, neighbors, selection, trees
from tablefit.operators.ordered import GROUP_KEY, exact_quantiles, first_by_order, quantile_columns, with_group_key
from tablefit.operators.profile import numeric_long
from tablefit.session import scratch_path
from tablefit.sources import read_table

TABLE = "blooms"
MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
LABEL = "species"
CUTOFF = "2026-01-01 00:00:00+00:00"


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def labelled_complete(df: DataFrame) -> DataFrame:
    """Specimens with a species and all four measures present."""
    return linear.complete_rows(df.where(F.col(LABEL).isNotNull()), MEASURES)


def unlabelled_complete(df: DataFrame) -> DataFrame:
    """Specimens without a species and with all four measures present."""
    return linear.complete_rows(df.where(F.col(LABEL).isNull()), MEASURES)


def species_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p10, quartiles, median and p90 of each measure per species (NULL species is a group)."""
    long = numeric_long(specimens(spark, data_dir), MEASURES, [LABEL]).withColumnRenamed("column_name", "measure")
    keys = [LABEL, "measure"]
    base = with_group_key(long.groupBy(*keys).agg(F.count("value").alias("n")), keys)
    names = {0.1: "p10", 0.25: "q25", 0.5: "median", 0.75: "q75", 0.9: "p90"}
    q = with_group_key(quantile_columns(exact_quantiles(long, keys, "value", list(names)), keys, names), keys)
    return base.join(q.select(GROUP_KEY, *names.values()), GROUP_KEY, "left").select(
        LABEL, "measure", "n", *names.values())


SPECIES_MEASURE_QUANTILES_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT species, '{m}' AS measure, {num_sql(m)} AS v FROM blooms" for m in MEASURES) + """)
SELECT species, measure, count(v) AS n, quantile_cont(v, 0.1) AS p10, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, quantile_cont(v, 0.9) AS p90
FROM long GROUP BY 1, 2
"""


def later_specimens_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill values learned on specimens before 2026 and applied to later specimens."""
    df = specimens(spark, data_dir)
    cutoff = F.to_timestamp(F.lit(CUTOFF))
    fills = features.fit_median(df.where(F.col("collected_at") < cutoff), MEASURES)
    later = df.where(F.col("collected_at") >= cutoff).select("specimen_id", *MEASURES)
    return fills.transform(later)


LATER_SPECIMENS_FILLED_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"quantile_cont({num_sql(c)}, 0.5) AS m_{c}" for c in MEASURES) +
    " FROM blooms WHERE collected_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') SELECT specimen_id, " +
    ", ".join(f"coalesce({num_sql('b.' + c)}, m.m_{c}) AS {c}" for c in MEASURES) +
    " FROM blooms b CROSS JOIN m WHERE collected_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'")


def _bayes(spark: SparkSession, data_dir: str) -> bayes.GaussianBayes:
    return bayes.fit_gaussian_bayes(labelled_complete(specimens(spark, data_dir)), MEASURES, LABEL)


def species_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes of species: class counts and priors, feature means and variances."""
    m = _bayes(spark, data_dir)
    rows = [(c, f, n, p, mu[i], var[i]) for c, n, p, mu, var in zip(m.classes, m.counts, m.priors, m.means,
                                                                     m.variances)
            for i, f in enumerate(m.features)]
    return spark.createDataFrame(rows, "species string, feature string, n bigint, prior double, mean double, "
                                       "variance double")


SPECIES_BAYES_MODEL_SQL = "WITH t AS (SELECT * FROM blooms WHERE species IS NOT NULL AND " + " AND ".join(
    f"{num_sql(m)} IS NOT NULL" for m in MEASURES) + ") " + " UNION ALL ".join(
    f"SELECT species, '{m}' AS feature, count(*) AS n, count(*) / (SELECT count(*) FROM t) AS prior, "
    f"avg({m}) AS mean, var_pop({m}) + 1e-9 AS variance FROM t GROUP BY species" for m in MEASURES)


def species_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species of unlabelled specimens by the largest naive Bayes score."""
    model = _bayes(spark, data_dir)
    q = unlabelled_complete(specimens(spark, data_dir)).select("specimen_id", *MEASURES)
    return model.predict(q, "species", "score").select("specimen_id", "species", "score")


def _bayes_predict_sql() -> str:
    pdf = " + ".join(
        f"ln(exp(-power(q.{m} - mm.mean_{m}, 2) / (2 * mm.var_{m})) / sqrt(2 * pi() * mm.var_{m}) + 1e-12)"
        for m in MEASURES)
    stats = ", ".join(f"avg({m}) AS mean_{m}, var_pop({m}) + 1e-9 AS var_{m}" for m in MEASURES)
    complete = " AND ".join(f"{num_sql(m)} IS NOT NULL" for m in MEASURES)
    return (f"WITH t AS (SELECT * FROM blooms WHERE species IS NOT NULL AND {complete}), "
            f"mm AS (SELECT species, ln(count(*) / (SELECT count(*) FROM t)) AS lp, {stats} FROM t GROUP BY 1), "
            f"q AS (SELECT * FROM blooms WHERE species IS NULL AND {complete}), "
            f"s AS (SELECT q.specimen_id, mm.species, mm.lp + {pdf} AS score FROM q CROSS JOIN mm) "
            f"SELECT specimen_id, arg_min(species, (-score, species)) AS species, max(score) AS score "
            f"FROM s GROUP BY 1")


SPECIES_BAYES_PREDICTIONS_SQL = _bayes_predict_sql()


def _ovr(spark: SparkSession, data_dir: str) -> linear.LogisticModels:
    train = labelled_complete(specimens(spark, data_dir))
    classes = [r[0] for r in train.select(LABEL).distinct().orderBy(LABEL).collect()]
    targets = [F.col(LABEL) == F.lit(c) for c in classes]
    return linear.fit_logistic(train, MEASURES, targets, classes, lr=0.1, epochs=1000, tol=1e-6, ddof=1)


def species_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-versus-rest logistic models of species: weights per measure and bias, epochs run per model."""
    m = _ovr(spark, data_dir)
    rows = [(c, t, w, m.n_epochs[j]) for j, c in enumerate(m.classes)
            for t, w in list(zip(m.features, m.weights[j])) + [("bias", m.biases[j])]]
    return spark.createDataFrame(rows, "species string, term string, weight double, n_epochs int")


def species_logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species of unlabelled specimens from normalised one-versus-rest probabilities."""
    m = _ovr(spark, data_dir)
    q = unlabelled_complete(specimens(spark, data_dir))
    sig = m.scores()
    total = sum(sig[1:], sig[0])
    denom = F.when(total == 0, F.lit(1.0)).otherwise(total)
    cands = F.array(*[F.struct((-(s / denom)).alias("neg"), F.lit(j).alias("j"), F.lit(c).alias("c"))
                      for j, (s, c) in enumerate(zip(sig, m.classes))])
    best = F.sort_array(cands)[0]
    return q.select("specimen_id", best.alias("_b")).select(
        "specimen_id", F.col("_b.c").alias("species"), (-F.col("_b.neg")).alias("probability"))


def species_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap weights and one feature subset per tree for a ten-tree species forest, seed 42."""
    df = specimens(spark, data_dir).where(F.col(LABEL).isNotNull()).select("specimen_id")
    n_trees, seed = 10, 42
    subsets = selection.feature_subsets(MEASURES, n_trees, 2, seed)
    table = F.array(*[F.array(*[F.lit(f) for f in s]) for s in subsets])
    drawn = selection.bootstrap_weights(df, "specimen_id", n_trees, seed)
    return drawn.select(F.col("tree_id").cast("int"), "specimen_id", "weight",
                        F.element_at(table, F.col("tree_id") + 1).alias("features"))


def _species_rows(df: DataFrame, classes: list[str]) -> DataFrame:
    """Rows for tree growing: tree 0, weight 1, the measures and the species index."""
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(LABEL)) - 1
    return df.select(F.lit(0).alias("tree_id"), F.lit(1.0).alias("w"), *MEASURES, idx.cast("int").alias("y"))


def _species_classes(df: DataFrame) -> list[str]:
    return [r[0] for r in df.select(LABEL).distinct().orderBy(LABEL).collect()]


def _species_tree(spark: SparkSession, data_dir: str) -> trees.Forest:
    train = labelled_complete(specimens(spark, data_dir))
    classes = _species_classes(train)
    return trees.grow_forest(_species_rows(train, classes), MEASURES, "classification", classes, max_depth=3)


def _class_name(classes: list[str], col: str):
    return F.element_at(F.array(*[F.lit(c) for c in classes]), F.col(col) + 1)


def species_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-three Gini tree of species on exact observed thresholds, one row per node."""
    forest = _species_tree(spark, data_dir)
    return forest.nodes.select("path", "depth", "n", "is_leaf", "feature", "threshold",
                               _class_name(forest.classes, "prediction").alias("prediction"))


def species_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single threshold split with the least size-weighted Gini impurity of species."""
    train = labelled_complete(specimens(spark, data_dir))
    classes = _species_classes(train)
    forest = trees.grow_forest(_species_rows(train, classes), MEASURES, "classification", classes, max_depth=1,
                               close_pure=False)
    root = forest.nodes.where((F.col("path") == "") & ~F.col("is_leaf"))
    return root.select("feature", "threshold", "score", F.col("left_n").cast("bigint").alias("left_n"),
                       F.col("right_n").cast("bigint").alias("right_n"),
                       _class_name(classes, "l_class").alias("left_class"),
                       _class_name(classes, "r_class").alias("right_class"))


def species_tree_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every specimen with all measures present, routed to its leaf of the species tree."""
    forest = _species_tree(spark, data_dir)
    rows = linear.complete_rows(specimens(spark, data_dir), MEASURES)
    routed = trees.route(forest, rows, "specimen_id")
    return routed.select("specimen_id", "leaf_path", _class_name(forest.classes, "prediction").alias("species"))


def species_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measure's share of the species tree's splits (split counts); no rows for a single leaf."""
    forest = _species_tree(spark, data_dir)
    counts = {r["feature"]: r["k"] for r in forest.nodes.where(~F.col("is_leaf")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("k")).collect()}
    total = sum(counts.values())
    rows = [(f, counts.get(f, 0), counts.get(f, 0) / total) for f in MEASURES] if total else []
    return spark.createDataFrame(rows, "feature string, n_splits bigint, importance double")


FOREST_TREES = 100


def _species_forest(train: DataFrame) -> tuple[trees.Forest, Column]:
    """A bagged forest of exact Gini trees (seed 42), and how often each tree drew a training row."""
    classes = _species_classes(train)
    subsets = selection.feature_subsets(MEASURES, FOREST_TREES, 2, 42)
    drawn = selection.tree_weights("specimen_id", FOREST_TREES, 42)
    idx = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col(LABEL)) - 1
    rows = train.select("specimen_id", *MEASURES, idx.cast("int").alias("y"))
    forest = trees.grow_forest(rows, MEASURES, "classification", classes, subsets=subsets, weights=drawn)
    return forest, drawn


def _most_votes(forest: trees.Forest, rows: DataFrame, drawn: Column | None = None) -> DataFrame:
    """The species that most trees vote for, ties to the smallest name, with the number of the specimen's votes."""
    return trees.majority(forest, rows, "specimen_id", drawn).select(
        "specimen_id", _class_name(forest.classes, "prediction").alias("species"), "votes")


def later_species_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species of later specimens by hard vote of a 100-tree bagged forest of exact Gini trees."""
    df = specimens(spark, data_dir)
    cutoff = F.to_timestamp(F.lit(CUTOFF))
    forest, _ = _species_forest(labelled_complete(df.where(F.col("collected_at") < cutoff)))
    scored = linear.complete_rows(df.where(F.col("collected_at") >= cutoff), MEASURES)
    return _most_votes(forest, scored).select("specimen_id", "species")


def out_of_bag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the species forest where each training specimen is judged only by trees that did not draw it.

    Checks the forest without giving up rows for a hold-out. No training rows
    give counts of 0 and no accuracy.
    """
    df = specimens(spark, data_dir)
    train = labelled_complete(df.where(F.col("collected_at") < F.to_timestamp(F.lit(CUTOFF)))).select("specimen_id", *MEASURES, LABEL)
    result = "n_rows bigint, n_voted bigint, mean_votes double, accuracy double"
    if train.isEmpty():
        return spark.createDataFrame([(0, 0, None, None)], result)
    forest, drawn = _species_forest(train)
    judged = train.select("specimen_id", F.col(LABEL).alias("own")).join(_most_votes(forest, train, drawn), "specimen_id", "left")
    return judged.agg(F.count(F.lit(1)).alias("n_rows"), F.count("votes").alias("n_voted"),
                      (F.coalesce(F.sum("votes"), F.lit(0)) / F.count(F.lit(1))).alias("mean_votes"),
                      F.avg((F.col("species") == F.col("own")).cast("double")).alias("accuracy"))


def _unlabelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNull())


def _labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNotNull())


def specimen_pairs_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled-labelled specimen pairs within Euclidean distance 0.3 over shared measures."""
    df = specimens(spark, data_dir)
    return neighbors.distance_join(_unlabelled(df), _labelled(df), "specimen_id", "specimen_id", MEASURES, 0.3, "l2")


def specimen_pairs_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled-labelled specimen pairs within Manhattan distance 0.5 over shared measures."""
    df = specimens(spark, data_dir)
    return neighbors.distance_join(_unlabelled(df), _labelled(df), "specimen_id", "specimen_id", MEASURES, 0.5, "l1")


def _pairs_sql(metric: str, threshold: float) -> str:
    terms = []
    for m in MEASURES:
        a, b = num_sql(f"q.{m}"), num_sql(f"t.{m}")
        diff = f"power({a} - {b}, 2)" if metric == "l2" else f"abs({a} - {b})"
        terms.append(f"coalesce({diff}, 0)")
    shared = " + ".join(f"CASE WHEN {num_sql(f'q.{m}')} IS NOT NULL AND {num_sql(f't.{m}')} IS NOT NULL "
                        f"THEN 1 ELSE 0 END" for m in MEASURES)
    total = " + ".join(terms)
    dist = f"sqrt({total})" if metric == "l2" else f"({total})"
    return (f"SELECT * FROM (SELECT q.specimen_id AS query_id, t.specimen_id AS train_id, {dist} AS distance, "
            f"{shared} AS shared FROM blooms q CROSS JOIN blooms t WHERE q.species IS NULL AND t.species IS NOT NULL)")


SPECIMEN_PAIRS_EUCLIDEAN_SQL = ("SELECT query_id, train_id, distance FROM (" + _pairs_sql("l2", 0.3) +
                                ") WHERE shared > 0 AND round(distance, 9) <= 0.3")
SPECIMEN_PAIRS_MANHATTAN_SQL = ("SELECT query_id, train_id, distance FROM (" + _pairs_sql("l1", 0.5) +
                                ") WHERE shared > 0 AND round(distance, 9) <= 0.5")


def unlabelled_nearest_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest labelled specimens of every unlabelled specimen, exact."""
    df = specimens(spark, data_dir)
    return neighbors.nearest_neighbours(_unlabelled(df), _labelled(df), "specimen_id", "specimen_id", MEASURES, 5)


UNLABELLED_NEAREST_FIVE_SQL = (
    "SELECT query_id, CAST(rank AS INTEGER) AS rank, train_id, distance FROM (SELECT query_id, train_id, "
    "CASE WHEN shared > 0 THEN distance END AS distance, row_number() OVER (PARTITION BY query_id ORDER BY "
    "CASE WHEN shared > 0 THEN 0 ELSE 1 END, round(distance, 9), train_id) AS rank FROM (" +
    _pairs_sql("l2", 0) + ")) WHERE rank <= 5")


def unlabelled_knn_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species of every unlabelled specimen by vote of its five nearest labelled specimens."""
    df = specimens(spark, data_dir)
    nn = neighbors.nearest_neighbours(_unlabelled(df), _labelled(df), "specimen_id", "specimen_id", MEASURES, 5,
                                      train_extra=[LABEL])
    votes = neighbors.vote(nn, LABEL)
    queries = _unlabelled(df).select("specimen_id")
    return queries.join(votes.withColumnRenamed("query_id", "specimen_id"), "specimen_id", "left").select(
        "specimen_id", F.col(LABEL).alias("species"), F.col("votes").cast("int").alias("votes"))


UNLABELLED_KNN_SPECIES_SQL = (
    "WITH nn AS (" + UNLABELLED_NEAREST_FIVE_SQL + "), v AS (SELECT nn.query_id, b.species, count(*) AS votes "
    "FROM nn JOIN blooms b ON b.specimen_id = nn.train_id GROUP BY 1, 2), "
    "best AS (SELECT query_id, arg_min(species, (-votes, species)) AS species, max(votes) AS votes FROM v GROUP BY 1) "
    "SELECT q.specimen_id, best.species, CAST(best.votes AS INTEGER) AS votes FROM blooms q "
    "LEFT JOIN best ON best.query_id = q.specimen_id WHERE q.species IS NULL")


def unlabelled_approx_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species votes from approximate neighbours found in one probe of adjacent grid cells."""
    df = specimens(spark, data_dir)
    nn = neighbors.approximate_neighbours(_unlabelled(df), _labelled(df), "specimen_id", "specimen_id", MEASURES, 5,
                                          train_extra=[LABEL])
    votes = neighbors.vote(nn, LABEL)
    queries = _unlabelled(df).select("specimen_id")
    return queries.join(votes.withColumnRenamed("query_id", "specimen_id"), "specimen_id", "left").select(
        "specimen_id", F.col(LABEL).alias("species"), F.col("votes").cast("int").alias("votes"))


def knn_filled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing measures filled with the mean of the five nearest complete specimens."""
    df = specimens(spark, data_dir)
    donors = linear.complete_rows(df, MEASURES)
    incomplete = df.join(donors.select("specimen_id"), "specimen_id", "left_anti")
    donor_vals = donors.select("specimen_id", *[F.col(m).alias(f"d_{m}") for m in MEASURES])
    nn = neighbors.nearest_neighbours(incomplete, donor_vals.withColumnRenamed("specimen_id", "sid")
                                      .select("sid", *[F.col(f"d_{m}").alias(m) for m in MEASURES],
                                              *[F.col(f"d_{m}") for m in MEASURES]),
                                      "specimen_id", "sid", MEASURES, 5,
                                      train_extra=[f"d_{m}" for m in MEASURES])
    means = nn.groupBy("query_id").agg(*[F.avg(f"d_{m}").alias(f"f_{m}") for m in MEASURES])
    filled = incomplete.join(means.withColumnRenamed("query_id", "specimen_id"), "specimen_id", "left").select(
        "specimen_id", *[F.coalesce(number_or_null(m), F.col(f"f_{m}")).alias(m) for m in MEASURES])
    return donors.select("specimen_id", *[number_or_null(m).alias(m) for m in MEASURES]).unionByName(filled)


def _species_fold_scores(spark: SparkSession, data_dir: str, ks: list[int]) -> dict[int, list[float]]:
    """Accuracy per fold of a KNN species vote for each k, five contiguous folds by specimen_id."""
    rows = labelled_complete(specimens(spark, data_dir)).select("specimen_id", *MEASURES, LABEL)
    folded = selection.contiguous_folds(rows, "specimen_id", 5).checkpoint()
    kmax = max(ks)
    per_fold = []
    for f in range(5):
        valid = folded.where(F.col("fold") == f)
        train = folded.where(F.col("fold") != f)
        nn = neighbors.nearest_neighbours(valid, train, "specimen_id", "specimen_id", MEASURES, kmax,
                                          train_extra=[LABEL])
        per_fold.append(nn.withColumn("fold", F.lit(f)))
    nn = per_fold[0]
    for part in per_fold[1:]:
        nn = nn.unionByName(part)
    expanded = nn.select("fold", "query_id", "rank", LABEL,
                         F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")).where(F.col("rank") <= F.col("k"))
    counts = expanded.groupBy("fold", "k", "query_id", LABEL).agg(F.count(F.lit(1)).alias("v"))
    pred = first_by_order(counts, ["fold", "k", "query_id"], [-F.col("v"), F.col(LABEL)], [LABEL])
    truth = folded.select(F.col("specimen_id").alias("query_id"), F.col(LABEL).alias("_truth"))
    acc = pred.join(truth, "query_id").groupBy("fold", "k").agg(
        F.avg((F.col(LABEL) == F.col("_truth")).cast("double")).alias("acc")).collect()
    out = {k: [0.0] * 5 for k in ks}
    for r in acc:
        out[r["k"]][r["fold"]] = r["acc"]
    return out


def _summary(scores: list[float]) -> tuple[float, float]:
    mean = sum(scores) / len(scores)
    return mean, (sum((s - mean) ** 2 for s in scores) / len(scores)) ** 0.5


def species_knn_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated choice of k in 3, 5, 7 for a KNN species vote.

    The chosen setting is refitted on all rows and written out: for a neighbour
    vote that is the whole labelled table with the chosen k.
    """
    ks = [3, 5, 7]
    folds = _species_fold_scores(spark, data_dir, ks)
    stats = [(k, *_summary(folds[k]), folds[k]) for k in ks]
    best = None
    flags = []
    for _, mean, _, _ in stats:
        flags.append(best is None or mean > best)
        if best is None or mean > best:
            best = mean
    winner = max(i for i, f in enumerate(flags) if f)
    labelled_complete(specimens(spark, data_dir)).select("specimen_id", *MEASURES, LABEL, F.lit(ks[winner]).alias("k")).write.parquet(
        scratch_path(spark, f"species-neighbours-{uuid.uuid4().hex}"))
    return spark.createDataFrame([(k, m, s, fs, i == winner) for i, (k, m, s, fs) in enumerate(stats)],
                                 "k int, mean_score double, std_score double, fold_scores array<double>, "
                                 "is_best boolean")


def species_knn_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated k for a KNN species vote from ten draws of k in 1..15 (seed 42)."""
    draws = selection.draw_values(list(range(1, 16)), 10, 42)
    folds = _species_fold_scores(spark, data_dir, sorted(set(draws)))
    rows = []
    best, winner = None, None
    for i, k in enumerate(draws):
        mean, std = _summary(folds[k])
        if best is None or mean > best:
            best, winner = mean, i
        rows.append((i + 1, k, mean, std))
    return spark.createDataFrame([(d, k, m, s, i == winner) for i, (d, k, m, s) in enumerate(rows)],
                                 "draw int, k int, mean_score double, std_score double, is_best boolean")
