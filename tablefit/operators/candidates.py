"""Cross-validated comparison of a caller's own list of models.

A candidate is any object with a ``name``, its ``params`` as text, and
``fit(train, features)``, which learns from ``train (id, y, features)`` and
returns a function from ``rows (id, features)`` to ``(id, pred)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from statistics import fmean, pstdev
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.operators.automl import CONCURRENT_FITS
from tablefit.operators.kept_models import fit_family

Predictor = Callable[[DataFrame], DataFrame]


class Candidate(Protocol):
    name: str
    params: str

    def fit(self, train: DataFrame, features: list[str]) -> Predictor: ...


@dataclass(frozen=True)
class FamilyCandidate:
    """One setting of a built-in model family; for classes, y is the position in ``classes``."""

    name: str
    settings: dict
    task: str
    classes: Sequence[object] = ()

    @property
    def params(self) -> str:
        return ",".join(f"{k}={v}" for k, v in self.settings.items())

    def fit(self, train: DataFrame, features: list[str]) -> Predictor:
        return fit_family(self.name, self.settings, self.task, train, features, self.classes).predict


def compare_candidates(folds: DataFrame, features: list[str], candidates: Sequence[Candidate], task: str) -> tuple[list[tuple], Predictor | None]:
    """Score each candidate on every fold of ``folds (id, y, fold, features)``, trained on the others.

    The score is accuracy, or the negative mean squared error. Returns, in the
    order given, (position from 1, name, params, mean score, its population
    deviation, failed, is_best), and the best candidate fitted on all rows. A
    candidate that raises an error on any fold has failed and stops no other;
    if all have, there is no best one. Of equal ones the first is best.
    """
    right = (F.col("pred") == F.col("y")).cast("double") if task == "classification" else -(F.col("pred") - F.col("y")) ** 2

    def score(candidate: Candidate, fold: int) -> float:
        held = folds.where(F.col("fold") == fold)
        predict = candidate.fit(folds.where(F.col("fold") != fold).drop("fold"), features)
        return predict(held.select("id", *features)).join(held.select("id", "y"), "id").agg(F.avg(right)).first()[0]

    numbers = [r[0] for r in folds.select("fold").distinct().orderBy("fold").collect()]
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        running = [[pool.submit(score, candidate, fold) for fold in numbers] for candidate in candidates]
        scores = [None if any(f.exception() for f in own) else [f.result() for f in own] for own in running]
    means = [None if own is None or None in own else fmean(own) for own in scores]
    best = max((k for k, mean in enumerate(means) if mean is not None), key=lambda k: means[k], default=None)
    results = [(k + 1, c.name, c.params, mean, None if mean is None else pstdev(scores[k]), mean is None, k == best) for k, (c, mean) in enumerate(zip(candidates, means))]
    return results, None if best is None else candidates[best].fit(folds.drop("fold"), features)
