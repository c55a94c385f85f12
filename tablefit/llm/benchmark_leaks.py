"""Find training documents that hold items of a benchmark.

The items form an inverted index with BM25 weights, stored in blocks of items
with the largest weight of each word per block. Every passage of every document
is a query. A block is looked into only where its largest weights could lift
an item over the threshold (block-max pruning), so most passages touch no item.
What is retrieved counts as a leak when word sequences of both the item's
question and its answer stand in the document there.

A score is the part of an item's own BM25 weight that the passage covers, so
one threshold serves short and long items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.words import letters_only, window_hashes, words

K1, B = 1.2, 0.75
BLOCK_ITEMS = 4
CELL_WORDS = 32
PART_WORDS = 48
THRESHOLD = 0.5
LEAST_OVERLAP = 0.5
NGRAM = 3
SLICE_BYTES = 16 << 20
LEAKS = "doc_id long, item_id long, first_word long, score double, question_overlap double, answer_overlap double"


@dataclass
class Index:
    """Parts of items by number, and for each word the blocks that hold it."""

    vocabulary: np.ndarray
    common: np.ndarray
    common_bound: float
    posting_starts: np.ndarray
    posting_blocks: np.ndarray
    posting_bounds: np.ndarray
    part_starts: np.ndarray
    part_words: np.ndarray
    part_weights: np.ndarray
    part_item: np.ndarray
    item_ids: list[int | None]
    questions: list[np.ndarray]
    answers: list[np.ndarray]


def sequences(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``NGRAM`` words, or of the whole if it is shorter."""
    return np.unique(window_hashes(hashes, max(1, min(NGRAM, len(hashes)))))


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence or line is the answer; an item with only one has its last third as the answer."""
    body = text.rstrip(" \t\r\n.!?")
    cut = max(body.rfind(mark) for mark in (". ", ".\n", "? ", "?\n", "! ", "!\n", "\n"))
    if cut > 0 and len(body[cut + 1 :].split()) >= NGRAM:
        return body[: cut + 1], body[cut + 1 :]
    found = body.split()
    answer = -(-len(found) // 3)
    return " ".join(found[: len(found) - answer]), " ".join(found[len(found) - answer :])


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    found: list[np.ndarray] = []
    for piece in words(pa.array(texts, pa.string()), fold=letters_only()):
        found += np.split(piece.hashes(), piece.offsets[1:-1])
    return found


def common_words(spread: np.ndarray, words_: np.ndarray, part: np.ndarray, weights: np.ndarray, most: float) -> tuple[np.ndarray, float]:
    """The words in most blocks that together give no part of an item more than ``most``, and what they can give.

    An item over a threshold above that has other words too, so the postings
    of these need no look.
    """
    place = np.empty(len(spread), np.int64)
    place[np.argsort(-spread, kind="stable")] = np.arange(len(spread))
    bound = lambda count: float(np.bincount(part, weights * (place[words_] < count), minlength=1).max())
    low, high = 0, int((spread > 8).sum())
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if bound(middle) <= most else (low, middle - 1)
    return place < low, bound(low)


def built_index(items: list[tuple[int | None, str]], threshold: float = THRESHOLD) -> Index:
    """Index items of at least one word. Long items are indexed in parts, so that a passage can cover one."""
    items = [(item, text) for item, text in items if text]
    hashes = word_hashes([text for _, text in items])
    items, hashes = [i for i, h in zip(items, hashes) if len(h)], [h for h in hashes if len(h)]
    halves = [question_and_answer(text) for _, text in items]
    parts, part_item = [], []
    for k, found in enumerate(hashes):
        for part in np.array_split(found, -(-len(found) // PART_WORDS)):
            parts.append(part)
            part_item.append(k)
    lengths = np.array([len(p) for p in parts], float)
    distinct = [np.unique(p, return_counts=True) for p in parts]
    vocabulary, own = np.unique(np.concatenate([np.zeros(0, np.uint64), *[d for d, _ in distinct]]), return_inverse=True)
    part = np.repeat(np.arange(len(parts)), [len(d) for d, _ in distinct]).astype(int)
    times = np.concatenate([np.zeros(0), *[c for _, c in distinct]])
    held_by = np.bincount(own, minlength=len(vocabulary))
    rarity = np.log(1 + (len(parts) - held_by + 0.5) / (held_by + 0.5))
    weights = rarity[own] * times * (K1 + 1) / (times + K1 * (1 - B + B * (lengths / max(lengths.mean() if len(lengths) else 1, 1))[part]))
    weights /= np.bincount(part, weights, minlength=len(parts))[part]
    blocks = part // BLOCK_ITEMS
    order = np.lexsort([blocks, own])
    first = np.flatnonzero(np.r_[True, (np.diff(own[order]) != 0) | (np.diff(blocks[order]) != 0)]) if len(own) else np.zeros(0, int)
    word, block = own[order][first], blocks[order][first]
    bounds = np.maximum.reduceat(weights[order], first) if len(own) else np.zeros(0)
    spread = np.bincount(word, minlength=len(vocabulary))
    common, common_bound = common_words(spread, own, part, weights, threshold / 2)
    return Index(vocabulary, common, common_bound, np.r_[0, np.cumsum(spread)], block, bounds, np.r_[0, np.cumsum([len(d) for d, _ in distinct])].astype(int), own, weights,
                 np.array(part_item, int), [item for item, _ in items], [sequences(h) for h in word_hashes([q for q, _ in halves])], [sequences(h) for h in word_hashes([a for _, a in halves])])


def retrieved(index: Index, passage: np.ndarray, word: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float]]:
    """(passage, item part, score) from the threshold on; ``passage`` and ``word`` list the distinct words of each passage, sorted."""
    rare = ~index.common[word]
    own, which = passage[rare], word[rare]
    count = index.posting_starts[which + 1] - index.posting_starts[which]
    at = np.arange(count.sum()) + np.repeat(index.posting_starts[which] - (np.cumsum(count) - count), count)
    blocks = int(index.part_item.size) // BLOCK_ITEMS + 1
    keys, places = np.unique(np.repeat(own, count) * blocks + index.posting_blocks[at], return_inverse=True)
    bound = np.bincount(places, index.posting_bounds[at], minlength=len(keys))
    for key in keys[bound + index.common_bound >= threshold - 1e-9]:
        here, block = divmod(int(key), blocks)
        held = word[slice(*np.searchsorted(passage, [here, here + 1]))]
        for part in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(index.part_item))):
            own = slice(index.part_starts[part], index.part_starts[part + 1])
            score = float(index.part_weights[own][np.isin(index.part_words[own], held, assume_unique=True)].sum())
            if score >= threshold:
                yield here, part, score


def overlap(wanted: np.ndarray, found: np.ndarray) -> float:
    return float(np.isin(wanted, found).mean()) if len(wanted) else 1.0


def leaks_in(index: Index, batches: Iterator[pa.RecordBatch], threshold: float, least_overlap: float) -> Iterator[pa.RecordBatch]:
    fold = letters_only()
    for batch in batches:
        for piece in words(batch["text"], fold=fold):
            hashes, row = piece.hashes(), piece.row
            if not len(hashes) or not len(index.vocabulary):
                continue
            # A passage is two neighbouring cells of one document; each cell takes part in two.
            cells = np.maximum(-(-piece.counts // CELL_WORDS), 1)
            first_passage = np.r_[0, np.cumsum(cells + 1)]
            cell = first_passage[row] + (np.arange(len(row)) - piece.offsets[row]) // CELL_WORDS
            at = np.minimum(np.searchsorted(index.vocabulary, hashes), len(index.vocabulary) - 1)
            known = index.vocabulary[at] == hashes
            pairs = cell[known] * len(index.vocabulary) + at[known]
            passage, word = np.divmod(np.unique(np.r_[pairs, pairs + len(index.vocabulary)]), len(index.vocabulary))
            best: dict[tuple[int, int], tuple] = {}
            for here, part, score in retrieved(index, passage, word, threshold):
                own = int(np.searchsorted(first_passage, here, "right")) - 1
                item = int(index.part_item[part])
                begin = piece.offsets[own] + (here - first_passage[own] - 1) * CELL_WORDS
                reach = len(index.questions[item]) + len(index.answers[item]) + 2 * NGRAM
                low, high = max(begin - reach, piece.offsets[own]), min(begin + 2 * CELL_WORDS + reach, piece.offsets[own + 1])
                near = window_hashes(hashes[low:high], NGRAM)
                near = near if min(len(index.questions[item]), len(index.answers[item])) > 1 else np.concatenate([near, *[window_hashes(hashes[low:high], k) for k in range(1, NGRAM)]])
                question, answer = overlap(index.questions[item], near), overlap(index.answers[item], near)
                if min(question, answer) >= least_overlap and score > best.get((own, item), (0, 0))[1]:
                    best[own, item] = (max(int(begin - piece.offsets[own]), 0), score, question, answer)
            if best:
                ids = batch["doc_id"].slice(piece.rows.start, piece.rows.stop - piece.rows.start)
                rows = [(ids[own].as_py(), index.item_ids[item], *found) for (own, item), found in best.items()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k < 3 else pa.float64()) for k, c in enumerate(zip(*rows))], [c.split()[0] for c in LEAKS.split(", ")])


def leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Returns doc_id, item_id, first_word (of the passage found best), score and
    the shares of the question's and the answer's word sequences found there.
    Letter case and punctuation don't count. Null and empty texts hold and match
    nothing. A benchmark over ``SLICE_BYTES`` is searched in slices of about that
    size, each an index with word weights of its own, so what the tasks receive
    stays bounded.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    slices = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for k in range(slices):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).orderBy("item_id", "text").collect()
        index = built_index([(r.item_id, r.text) for r in own], threshold)
        part = texts.mapInArrow(lambda batches, index=index: leaks_in(index, batches, threshold, least_overlap), LEAKS)
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; those without an id are looked at by their text alone."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(F.xxhash64("doc_id", text).alias("doc_id"), "text")
    found = leaks(keyed, benchmark).select(F.col("doc_id").alias("leaking")).distinct()
    kept = docs.select(F.struct("*").alias("own"), F.xxhash64("doc_id", text).alias("key")).join(found, F.col("key") == F.col("leaking"), "left_anti")
    return kept.select("own.*")


def corpus_leaks(spark, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
