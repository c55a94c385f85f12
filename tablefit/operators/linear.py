"""Linear and logistic models trained by full-batch gradient descent.

Linear regression: the gradient and the mean squared error of every epoch are
functions of ``X'X``, ``X'y``, ``y'y`` and the sums of the standardised design,
so **one** Spark aggregate determines every epoch; the loop runs on a
``d x d`` matrix on the Spark driver.

Logistic regression has no such summary. Each epoch is one Spark pass that
sums gradients and losses over cached NumPy blocks; only
the weight vector travels to the tasks and only ``d + 2`` numbers per model
come back. Several binary models (one-vs-rest classes) advance in the same
pass.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.functions import number_or_null
from tablefit.operators.features import Scaling

# Rows per cached block used by the logistic passes.
ROWS_PER_BLOCK = 100_000
# Probabilities worked on at once, so that what is made of them stays in the processor's cache.
CACHED_SCORES = 32768
# One logarithm is taken of the product of this many probabilities; each is at least 1e-12, so it cannot vanish.
LOG_FACTORS = 16


def rate_at(epoch: int, lr: float, schedule: str = "constant", drop: float = 0.5, epochs_drop: int = 100,
            epochs: int = 1000) -> float:
    """Learning rate of an epoch: constant, step decay ``lr * drop ** (e // epochs_drop)`` or cosine."""
    if schedule == "step":
        return lr * drop ** (epoch // epochs_drop)
    if schedule == "cosine":
        return lr * 0.5 * (1 + math.cos(math.pi * epoch / epochs))
    return lr


@dataclass(frozen=True)
class LinearModel:
    """Weights on the standardised scale, bias, the standardising statistics and the training curve."""

    features: list[str]
    weights: list[float]
    bias: float
    scaling: Scaling
    n_epochs: int
    losses: list[float] = field(default_factory=list)
    rates: list[float] = field(default_factory=list)
    clipped: list[int] = field(default_factory=list)

    def prediction(self) -> Column:
        """``sum(weight * standardised feature) + bias`` as one expression."""
        z = F.lit(self.bias)
        scaled = self.scaling.expressions()
        for f, w in zip(self.features, self.weights):
            z = z + F.lit(w) * scaled[f]
        return z

    def terms(self) -> list[tuple[str, float]]:
        return list(zip(self.features, self.weights)) + [("bias", self.bias)]


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is present (NULL and NaN are missing)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & number_or_null(c).isNotNull()
    return df.where(cond)


def fit_scaling(df: DataFrame, cols: Sequence[str], ddof: int) -> Scaling:
    from tablefit.operators.features import fit_standard
    return fit_standard(df, cols, ddof=ddof)


def cross_products(df: DataFrame) -> np.ndarray:
    """``X'X`` of the columns of ``df``, all present doubles: summed per task, then by cell, whatever the width."""
    d = len(df.columns)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(d * d)), pa.array(total.ravel())], ["cell", "value"])

    total = np.zeros(d * d)
    for cell, value in df.mapInArrow(partial, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    return total.reshape(d, d)


def squared_error_descent(products: np.ndarray, y_mean: float, lr: float, epochs: int, tol: float = 1e-6, schedule: str = "constant", drop: float = 0.5,
                          epochs_drop: int = 100, clip: float | None = None) -> tuple[np.ndarray, float, list[float], list[float], list[int]]:
    """All epochs of :func:`fit_linear_regression` from the products of ``(features, centred target, one)``.

    Returns the weights, the bias for the centred target, and the loss, rate and clipped components of each epoch.
    """
    d = len(products) - 2
    a, c, s = products[:d, :d], products[:d, d], products[:d, d + 1]
    yy, sy, n = products[d, d], products[d, d + 1], products[d + 1, d + 1]
    w = np.zeros(d)
    beta = -y_mean
    losses, rates, clipped = [], [], []
    prev = None
    for e in range(epochs):
        rate = rate_at(e, lr, schedule, drop, epochs_drop, epochs)
        loss = (w @ a @ w + 2 * beta * (s @ w) - 2 * (w @ c) + n * beta * beta - 2 * beta * sy + yy) / n
        gw = (2.0 / n) * (a @ w + beta * s - c)
        gb = (2.0 / n) * (s @ w + n * beta - sy)
        if clip is not None:
            clipped.append(int((np.abs(gw) > clip).sum() + (abs(gb) > clip)))
            gw, gb = np.clip(gw, -clip, clip), np.clip(gb, -clip, clip)
        w = w - rate * gw
        beta = beta - rate * gb
        losses.append(float(loss))
        rates.append(rate)
        if prev is not None and abs(loss - prev) < tol:
            break
        prev = loss
    return w, beta, losses, rates, clipped


def fit_linear_regression(df: DataFrame, features: Sequence[str], target: str, *, lr: float = 0.01,
                          epochs: int = 1000, tol: float = 1e-6, schedule: str = "constant",
                          drop: float = 0.5, epochs_drop: int = 100, ddof: int = 0,
                          clip: float | None = None) -> LinearModel:
    """Gradient descent on mean squared error over standardised features, from zero.

    Per epoch ``e``: ``err = Xw + b - y``; ``loss_e = mean(err^2)`` (before the
    update); ``w -= rate (2/n) X'err``; ``b -= rate (2/n) sum(err)``. Stops after
    the update of an epoch ``e > 0`` whose loss moved by less than ``tol``.
    With ``clip`` each component of the gradient is first cut to the range from
    ``-clip`` to ``clip``; ``clipped`` counts those cut in each epoch.
    Rows must be complete; the target is centred before the moments are taken.
    """
    features = list(features)
    scaling = fit_scaling(df, features, ddof)
    y_mean = df.agg(F.avg(number_or_null(target))).first()[0]
    if y_mean is None:
        raise ValueError("no complete rows to fit")
    scaled = scaling.expressions()
    xs = [scaled[f].alias(f"_x{i}") for i, f in enumerate(features)]
    design = df.select(*xs, (number_or_null(target) - F.lit(y_mean)).alias("_y"))
    products = cross_products(design.withColumn("_one", F.lit(1.0)))
    w, beta, losses, rates, clipped = squared_error_descent(products, float(y_mean), lr, epochs, tol, schedule, drop, epochs_drop, clip)
    return LinearModel(features, [float(x) for x in w], float(beta + y_mean), scaling, len(losses), losses, rates, clipped)


@dataclass(frozen=True)
class LogisticModels:
    """One or more binary logistic models sharing standardised features."""

    features: list[str]
    classes: list[object]
    weights: list[list[float]]
    biases: list[float]
    scaling: Scaling
    n_epochs: list[int]
    losses: list[list[float]]
    rates: list[float]

    def scores(self) -> list[Column]:
        """The sigmoid of each model as an expression."""
        scaled = self.scaling.expressions()
        out = []
        for w, b in zip(self.weights, self.biases):
            z = F.lit(b)
            for f, wf in zip(self.features, w):
                z = z + F.lit(wf) * scaled[f]
            out.append(1.0 / (1.0 + F.exp(-z)))
        return out


def cached_blocks(rows: DataFrame, build: Callable[[pa.Table], object], n_rows: int) -> RDD:
    """What ``build`` makes of the rows of each block, kept for many passes; their number grows with the rows.

    There are no more partitions than cores, however many blocks they hold, so
    a pass starts and reports as many tasks over a large table as over a small one.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                n += batch.num_rows
            if n and (batch is None or n >= ROWS_PER_BLOCK):
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(build(pa.Table.from_batches(held)))], pa.binary())], ["block"])
                held, n = [], 0

    cores = rows.sparkSession.sparkContext.defaultParallelism
    dealt = rows.repartition(max(1, min(cores, math.ceil(n_rows / ROWS_PER_BLOCK))))
    return dealt.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row[0])).persist(StorageLevel.MEMORY_AND_DISK)


def cross_entropy_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per model (a row of ``w``): the summed gradients of weights and bias, and the summed log likelihood."""
    total = np.zeros((len(w), w.shape[1] + 2))
    step = max(1, CACHED_SCORES // len(w))
    for start in range(0, len(x), step):
        rows, label = x[start:start + step], y[start:start + step].T
        p = w @ rows.T
        p += b[:, None]
        np.exp(np.negative(p, out=p), out=p)
        p += 1.0
        np.reciprocal(p, out=p)
        r = p - label
        total[:, :-2] += r @ rows
        total[:, -2] += r.sum(axis=1)
        # The probability of the label: p for 1, 1 - p for 0.
        likely = np.abs(1 - label - p) + 1e-12
        whole = likely.shape[1] // LOG_FACTORS * LOG_FACTORS
        total[:, -1] += np.log(likely[:, :whole].reshape(len(w), LOG_FACTORS, -1).prod(axis=1)).sum(axis=1) + np.log(likely[:, whole:]).sum(axis=1)
    return total


def cross_entropy_descent(sums: Callable[[np.ndarray, np.ndarray], np.ndarray], n_rows: int, d: int, lrs: list[float], limits: list[int],
                          tol: float = 1e-6, l2: float = 0.0, schedule: str = "constant", drop: float = 0.5, epochs_drop: int = 100) -> tuple:
    """All epochs of :func:`fit_logistic`; ``sums`` gives :func:`cross_entropy_sums` over all rows.

    Returns weights, biases, epochs run and losses of each model, and the rates of the first.
    """
    k = len(lrs)
    w, b, active = np.zeros((k, d)), np.zeros(k), np.ones(k, dtype=bool)
    prev, ran, losses, rates = [None] * k, [0] * k, [[] for _ in range(k)], []
    for e in range(max(limits)):
        active &= np.array(limits) > e
        if not active.any():
            break
        rate = [rate_at(e, lrs[j], schedule, drop, epochs_drop, limits[j]) for j in range(k)]
        rates.append(rate[0])
        tot = sums(w.copy(), b.copy())
        grad_w = tot[:, :d] / n_rows + l2 * w
        grad_b = tot[:, d] / n_rows
        loss = -tot[:, d + 1] / n_rows + 0.5 * l2 * (w * w).sum(axis=1)
        for j in np.flatnonzero(active):
            w[j] -= rate[j] * grad_w[j]
            b[j] -= rate[j] * grad_b[j]
            losses[j].append(float(loss[j]))
            ran[j] = e + 1
            if prev[j] is not None and abs(loss[j] - prev[j]) < tol:
                active[j] = False
            prev[j] = loss[j]
    return w, b, ran, losses, rates


def fit_logistic(df: DataFrame, features: Sequence[str], targets: Sequence[Column], classes: Sequence[object], *,
                 lr: float | Sequence[float] = 0.1, epochs: int | Sequence[int] = 1000, tol: float = 1e-6, l2: float = 0.0,
                 schedule: str = "constant", drop: float = 0.5, epochs_drop: int = 100,
                 ddof: int | None = 1) -> LogisticModels:
    """Binary logistic models by gradient descent from zero, one per target column.

    Loss is the mean cross-entropy with 1e-12 inside the logs plus
    ``0.5 * l2 * |w|^2``, taken before the update; ``w -= rate (X'(p - y) / n + l2 w)``,
    ``b -= rate mean(p - y)``. Each model stops on its own after the update of
    an epoch ``e > 0`` whose loss moved by less than ``tol``; the pass goes on
    while any model is still running. Without ``ddof`` the features are taken as
    they are, not standardised. ``lr`` and ``epochs`` may differ by model;
    the rates returned are those of the first.
    """
    features = list(features)
    scaling = Scaling(dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0)) if ddof is None else fit_scaling(df, features, ddof)
    scaled = scaling.expressions()
    k = len(targets)
    design = df.select(*[scaled[f].alias(f"_x{i}") for i, f in enumerate(features)],
                       *[t.cast("double").alias(f"_y{j}") for j, t in enumerate(targets)])
    n_rows = design.count()
    if n_rows == 0:
        raise ValueError("no rows to fit")
    d = len(features)

    def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        cells = np.column_stack([c.to_numpy() for c in table.columns])
        return cells[:, :d].copy(), cells[:, d:].copy()

    lrs, limits = np.broadcast_to(lr, k).tolist(), np.broadcast_to(epochs, k).tolist()

    def descend(sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple:
        return cross_entropy_descent(sums, n_rows, d, lrs, limits, tol, l2, schedule, drop, epochs_drop)

    blocks = cached_blocks(design, columns, n_rows)
    try:
        if n_rows <= ROWS_PER_BLOCK:
            # A single block needs no job per epoch: its task runs them all.
            w, b, ran, losses, rates = blocks.map(lambda block: descend(lambda w, b: cross_entropy_sums(*block, w, b))).first()
        else:
            w, b, ran, losses, rates = descend(lambda w, b: blocks.map(lambda block: cross_entropy_sums(*block, w, b)).reduce(add))
    finally:
        blocks.unpersist()
    return LogisticModels(features, list(classes), [list(map(float, r)) for r in w], [float(x) for x in b],
                          scaling, ran, losses, rates)
