"""Score documents for several categories of harmful text with a chain of linear models.

The categories are predicted one after the other. Each model sees which telling
words a document has, and what the earlier models said about it. For training,
what the earlier models say comes from folds that they were not fitted on, as
they will meet unseen documents later.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.words import letters_only, words

CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1", "toxic_and_low_quality": "toxic = 1 and quality = 0"}
TRAINING_DOCUMENTS = 10_000
TELLING_WORDS = 192
LEAST_DOCUMENTS = 4
FOLDS = 3
LEAST_PROBABILITY = 0.25


@dataclass
class Chain:
    """For each category: weights of the telling words, of the earlier categories and of a constant; and from which probability it holds."""

    names: list[str]
    vocabulary: np.ndarray
    weights: list[np.ndarray]
    thresholds: list[float]


def word_sets(batches: Iterator[pa.RecordBatch], fold: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The rows of each piece, with the row and hash of each distinct word."""
    for batch in batches:
        for piece in words(batch["text"], fold=fold):
            rows, hashes = piece.row, piece.hashes()
            order = np.lexsort([hashes, rows])
            rows, hashes = rows[order], hashes[order]
            first = np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])] if len(rows) else np.zeros(0, bool)
            yield batch.slice(piece.rows.start, piece.rows.stop - piece.rows.start), rows[first], hashes[first]


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def with_earlier(features: np.ndarray, earlier: list[np.ndarray]) -> np.ndarray:
    """Features, log odds of the earlier categories and a constant."""
    odds = [np.log(np.clip(p, 1e-4, 1 - 1e-4) / np.clip(1 - p, 1e-4, 1 - 1e-4)) for p in earlier]
    return np.column_stack([features, *odds, np.ones(len(features))])


def logistic(features: np.ndarray, target: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a penalised logistic regression by Newton's method; the last column is the constant."""
    weights = np.zeros(features.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = probability(features @ weights)
        slope = features.T @ (target - p) - ridge * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def best_threshold(p: np.ndarray, target: np.ndarray) -> float:
    """The probability from which on a positive answer gives the highest F1 score.

    At least ``LEAST_PROBABILITY``, as the best score of a model that has learnt
    nothing is to say yes to all; over 1 if there are no positive documents.
    """
    if not target.any():
        return 2.0
    order = np.argsort(-p)
    hits = np.cumsum(target[order])
    score = 2 * hits / (np.arange(1, len(p) + 1) + max(target.sum(), 1))
    score[np.r_[p[order][1:] == p[order][:-1], False]] = 0
    best = int(np.argmax(score))
    following = p[order][best + 1] if best + 1 < len(p) else 0.0
    return max(LEAST_PROBABILITY, float((p[order][best] + following) / 2))


def telling_words(rows: np.ndarray, hashes: np.ndarray, targets: np.ndarray, most: int) -> np.ndarray:
    """The words whose documents differ most from the rest in some category, by a signed-root likelihood ratio."""
    vocabulary, own = np.unique(hashes, return_inverse=True)
    total = np.bincount(own, minlength=len(vocabulary))
    score = np.zeros(len(vocabulary))
    for target in targets.T:
        share = np.clip(target.mean(), 1e-6, 1 - 1e-6)
        inside = np.bincount(own, weights=target[rows], minlength=len(vocabulary))
        rate = np.clip(inside / np.maximum(total, 1), 1e-9, 1 - 1e-9)
        score = np.maximum(score, inside * np.log(rate / share) + (total - inside) * np.log((1 - rate) / (1 - share)))
    score[total < LEAST_DOCUMENTS] = 0
    return np.sort(vocabulary[np.argsort(-score, kind="stable")[:most]][np.sort(-score, kind="stable")[:most] < -5])


def presence(rows: np.ndarray, hashes: np.ndarray, count: int, vocabulary: np.ndarray) -> np.ndarray:
    result = np.zeros((count, len(vocabulary)))
    if len(vocabulary) and len(hashes):
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[at] == hashes
        result[rows[known], at[known]] = 1
    return result


def fitted_chain(names: list[str], targets: np.ndarray, rows: np.ndarray, hashes: np.ndarray) -> Chain:
    """Fit the chain to labelled documents; ``targets`` has a column for each category."""
    vocabulary = telling_words(rows, hashes, targets, TELLING_WORDS) if len(hashes) else np.zeros(0, np.uint64)
    features = presence(rows, hashes, len(targets), vocabulary)
    fold = np.arange(len(targets)) % FOLDS
    chain, unseen = Chain(names, vocabulary, [], []), []
    for target in targets.T:
        inputs = with_earlier(features, unseen)
        chain.weights.append(logistic(inputs, target) if target.any() else np.r_[np.zeros(inputs.shape[1] - 1), -30.0])
        guess = np.zeros(len(targets))
        for k in range(FOLDS):
            rest = fold != k
            if rest.any() and target[rest].any():
                guess[~rest] = probability(inputs[~rest] @ logistic(inputs[rest], target[rest]))
        chain.thresholds.append(best_threshold(guess, target))
        unseen.append(guess)
    return chain


def chain_probabilities(chain: Chain, features: np.ndarray) -> list[np.ndarray]:
    found: list[np.ndarray] = []
    for weights in chain.weights:
        found.append(probability(with_earlier(features, found) @ weights))
    return found


def train(docs: DataFrame, labels: DataFrame, categories: Mapping[str, str] = CATEGORIES, training_documents: int = TRAINING_DOCUMENTS) -> Chain:
    """Fit a chain to about ``training_documents`` labelled documents, chosen by a hash of doc_id.

    ``categories`` has an SQL condition on the columns of ``labels`` for each
    name, in the order of the chain. A document labelled more than once is in
    a category if one of its labels says so; a null label says nothing.
    """
    marks = labels.select("doc_id", *[F.coalesce(F.expr(rule), F.lit(False)).cast("int").alias(f"category_{k}") for k, rule in enumerate(categories.values())])
    share = min(1.0, training_documents / max(1, marks.count()))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < int(share * 1_000_003) + 1).where("doc_id is not null")
    chosen = chosen.groupBy("doc_id").agg(*[F.max(c).alias(c) for c in marks.columns[1:]])
    columns, fold = marks.columns[1:], letters_only()

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, rows, hashes in word_sets(batches, fold):
            ends = np.searchsorted(rows, np.arange(own.num_rows + 1))
            packed = [hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([own["doc_id"], *[own[c] for c in columns], pa.array(packed, pa.binary())], ["doc_id", *columns, "words"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", *columns)
    sample = sample.mapInArrow(compact, f"doc_id long, {', '.join(f'{c} int' for c in columns)}, words binary").toPandas()
    sample = sample.sort_values(["doc_id", "words"], ignore_index=True)
    found = [np.frombuffer(w, np.uint64) for w in sample["words"]]
    return fitted_chain(list(categories), sample[columns].to_numpy(float), np.repeat(np.arange(len(found)), [len(w) for w in found]).astype(int), np.concatenate([np.zeros(0, np.uint64), *found]))


def scored(docs: DataFrame, chain: Chain) -> DataFrame:
    """For every document: doc_id, and per category its probability and whether it holds. A null text has no words."""
    fold = letters_only()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, rows, hashes in word_sets(batches, fold):
            found = chain_probabilities(chain, presence(rows, hashes, own.num_rows, chain.vocabulary))
            columns = [column for p, least in zip(found, chain.thresholds) for column in (pa.array(p >= least), pa.array(p))]
            yield pa.RecordBatch.from_arrays([own["doc_id"], *columns], ["doc_id", *[n for name in chain.names for n in (name, f"{name}_probability")]])

    schema = ", ".join(["doc_id long", *[f"{name} boolean, {name}_probability double" for name in chain.names]])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(score, schema)


def corpus_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = scored(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return found.select("doc_id", "toxic", "toxic_probability", "low_quality", "low_quality_probability", "toxic_and_low_quality", "toxic_and_low_quality_probability")
