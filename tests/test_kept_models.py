"""Models that are stored and loaded again, and comparisons of a caller's own models."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablefit.operators.candidates import FamilyCandidate, compare_candidates
from tablefit.session import checkpoint_dir

SETTINGS = {"logistic": {"lr": 0.1, "max_iters": 200}, "knn": {"k": 3}, "tree": {"max_depth": 3}, "forest": {"n_estimators": 5, "max_depth": None}, "naive_bayes": {}}


@pytest.fixture(scope="module")
def meals(spark):
    """A table made up for the tests: the dish follows from hunger and season, with gaps and one column without any value."""
    draw = np.random.default_rng(2)
    rows = []
    for k in range(240):
        hunger, season = float(draw.normal(5, 2)), ["winter", " summer ", '"spring"'][k % 3]
        dish = "soup" if season == "winter" else "roast" if hunger > 5 else "salad"
        rows.append((k, None if k % 17 == 0 else hunger, "NA" if k % 19 == 0 else season, str(k % 7), None, None if k == 5 else dish))
    checkpoint_dir(spark)
    return spark.createDataFrame(rows, "id long, hunger double, season string, guests string, blank string, dish string").cache()


def test_best_candidate_is_fitted_on_all_rows(meals):
    rows = meals.select("id", F.coalesce("hunger", F.lit(0.0)).alias("y"), F.col("guests").cast("double").alias("guests"), (F.col("id") % 3).alias("fold"))
    _, predict = compare_candidates(rows, ["guests"], [FamilyCandidate("tree", {"max_depth": 2}, "regression")], "regression")
    assert predict(rows.select("id", "guests")).count() == 240
    assert compare_candidates(rows, ["guests"], [FamilyCandidate("knn", {"k": 0}, "regression")], "regression")[1] is None
