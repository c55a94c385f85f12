"""Store a tokenised corpus as grammar-compressed shards that can be read at any place.

Documents are written in order of doc_id, each followed by an end mark. Within
a shard, frequent pairs of neighbouring ids are replaced by new symbols, again
and again (Re-Pair). The shard keeps the pair behind each symbol and how many
ids it stands for, so a reader can skip to a place and expand only what it
needs. Pairs never cross the end of a document.

A shard is one row of a Parquet table with these columns: part and number (its
place in the order), doc_ids, n_tokens (per document, with the end mark),
symbols (unsigned 32-bit integers), symbol_starts (per document), rules (the two
symbols of each new one) and rule_tokens. New symbols count up from FIRST_RULE.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.token_cache import encoder_from
from tablefit.llm.work import written

END = 0
FIRST_RULE = 1 << 24
SHARD_TOKENS = 1 << 20
LEAST_PAIRS = 64

SHARDS = ("part int, number int, doc_ids array<long>, n_tokens array<long>, symbols binary, symbol_starts array<long>, "
          "rules binary, rule_tokens binary")


def frequent_pairs(symbols: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the places ``at``, those where a pair begins that begins at ``least`` of them; with the code and count of each."""
    codes = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
    slots = ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)
    often = (np.bincount(slots, minlength=1 << 18) >= least)[slots]
    at, codes = at[often], codes[often]
    _, own, total = np.unique(codes, return_inverse=True, return_counts=True)
    counts = total[own]
    return at[counts >= least], codes[counts >= least], counts[counts >= least]


def compressed(symbols: np.ndarray, least: int = LEAST_PAIRS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols after replacement, the pair behind each new symbol, and the ids each stands for.

    Each round replaces every pair found at least ``least`` times. Where two
    such pairs overlap, the more frequent one goes first, and of equal ones every
    second. Rounds end when no pair is found so often. A pair that was rare stays
    rare, so a round looks only at frequent pairs left over and at new symbols.
    """
    symbols, rules, tokens = symbols.astype(np.uint32), np.zeros((0, 2), np.uint32), np.zeros(0, np.int64)
    maybe = np.ones(len(symbols), bool)
    while True:
        at = np.flatnonzero(maybe[:-1] & (symbols[:-1] != END) & (symbols[1:] != END))
        at, codes, counts = frequent_pairs(symbols, at, least)
        if not len(at):
            return symbols, rules, tokens
        meets = np.diff(at) == 1
        highest = (counts >= np.r_[0, counts[:-1] * meets]) & (counts >= np.r_[counts[1:] * meets, 0])
        places, codes = at[highest], codes[highest]
        first = np.r_[True, np.diff(places) > 1]
        every_second = (places - places[first][np.cumsum(first) - 1]) % 2 == 0
        chosen, codes = places[every_second], codes[every_second]
        made, own = np.unique(codes, return_inverse=True)
        pairs = np.stack([made >> np.uint64(32), made & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        lengths = np.where(pairs >= FIRST_RULE, np.r_[tokens, 0][np.where(pairs >= FIRST_RULE, pairs - np.uint32(FIRST_RULE), 0)], 1)
        symbols[chosen] = (FIRST_RULE + len(rules) + own).astype(np.uint32)
        maybe, keep = np.zeros(len(symbols), bool), np.ones(len(symbols), bool)
        maybe[at], maybe[chosen], maybe[np.maximum(chosen, 1) - 1] = True, True, True
        # The symbol before a new one may itself be the second half of a pair just replaced.
        maybe[np.maximum(chosen, 2) - 2] = True
        keep[chosen + 1] = False
        symbols, maybe, rules, tokens = symbols[keep], maybe[keep], np.r_[rules, pairs], np.r_[tokens, lengths.sum(1)]


def expanded(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    while (new := symbols >= FIRST_RULE).any():
        at = np.cumsum(1 + new) - 1 - new
        result = np.empty(len(symbols) + int(new.sum()), np.uint32)
        result[at[~new]] = symbols[~new]
        pairs = rules[symbols[new] - np.uint32(FIRST_RULE)]
        result[at[new]], result[at[new] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = result
    return symbols


def tokens_between(shard: dict, first: int, last: int) -> np.ndarray:
    """The ids ``first`` to ``last`` (not included) of a shard, expanding no other symbols."""
    symbols = np.frombuffer(shard["symbols"], "<u4")
    rules, sizes = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), np.frombuffer(shard["rule_tokens"], "<i8")
    new = symbols >= FIRST_RULE
    lengths = np.ones(len(symbols), np.int64)
    lengths[new] = sizes[symbols[new] - np.uint32(FIRST_RULE)]
    ends = np.cumsum(lengths)
    a, b = np.searchsorted(ends, first, "right"), np.searchsorted(ends, last, "left") + 1
    skipped = first - int(ends[a - 1] if a else 0)
    return expanded(symbols[a:b], rules)[skipped : skipped + last - first]


def shard_row(part: int, number: int, ids: list, lengths: list[np.ndarray], tokens: list[np.ndarray]) -> pa.RecordBatch:
    all_ids, counts = np.concatenate(tokens), np.concatenate(lengths)
    symbols, rules, sizes = compressed(all_ids)
    ends = np.flatnonzero(symbols == END)
    own_ends = np.cumsum(np.bincount(np.repeat(np.arange(len(counts)), counts)[all_ids == END], minlength=len(counts)))
    starts = np.r_[0, ends[own_ends[:-1] - 1] + 1]
    columns = [part, number, [i for some in ids for i in some], counts.tolist(), symbols.astype("<u4").tobytes(), starts.tolist(), rules.astype("<u4").tobytes(), sizes.astype("<i8").tobytes()]
    kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds)], [c.split()[0] for c in SHARDS.split(", ")])


def token_shards(docs: DataFrame, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode and compress all documents; one row per shard of about ``shard_tokens`` ids.

    ``tokenizer`` is the JSON description of a byte-level tokenizer. A null text
    is empty. Documents without an id come first; equal ids stay apart, in order
    of text. A document over the limit makes a longer shard.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = encoder_from(tokenizer), TaskContext.get().partitionId(), 0
        ids, lengths, tokens, held = [], [], [], 0
        for batch in batches:
            for rows, found, offsets in encoder.encode(batch["text"]):
                marked = np.insert(found, offsets[1:], END).astype(np.uint32)
                offsets = offsets + np.arange(len(offsets))
                first = 0
                while first < len(offsets) - 1:
                    last = int(np.searchsorted(offsets, offsets[first] + shard_tokens - held, "left"))
                    last = min(max(last, first + 1), len(offsets) - 1)
                    ids.append(batch["doc_id"].slice(rows.start + first, last - first).to_pylist())
                    lengths.append(np.diff(offsets[first : last + 1]))
                    tokens.append(marked[offsets[first] : offsets[last]])
                    held, first = held + int(offsets[last] - offsets[first]), last
                    if held >= shard_tokens:
                        yield shard_row(part, number, ids, lengths, tokens)
                        ids, lengths, tokens, held, number = [], [], [], 0, number + 1
        if ids:
            yield shard_row(part, number, ids, lengths, tokens)

    return ordered.mapInArrow(encode, SHARDS)


def document_tokens(shards: DataFrame) -> DataFrame:
    """Read the shards back: doc_id, start (ids before the document), n_tokens and the CRC-32 of its ids as little-endian 32-bit integers."""
    totals = shards.select("part", "number", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n).alias("tokens"))
    parts = totals.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    parts = parts.select("part", F.expr("sum(tokens) over (order by part) - tokens").alias("before_part"))
    places = totals.select("part", "number", F.expr("sum(tokens) over (partition by part order by number) - tokens").alias("before")).join(parts, "part")
    placed = shards.join(places.select("part", "number", (F.col("before") + F.col("before_part")).alias("start")), ["part", "number"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rules = np.frombuffer(batch["rules"][k].as_py(), "<u4").reshape(-1, 2)
                ids = memoryview(expanded(np.frombuffer(batch["symbols"][k].as_py(), "<u4"), rules).astype("<u4")).cast("B")
                counts = batch["n_tokens"][k].values.to_numpy()
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[4 * (end - n) : 4 * end]) for end, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][k].values, pa.array(batch["start"][k].as_py() + ends - counts, pa.int64()), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.select("symbols", "rules", "doc_ids", "n_tokens", "start").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_description(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def corpus_tokens(spark, data_dir: str) -> DataFrame:
    """Write the tokens of all documents as compressed shards, and list what the shards hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return document_tokens(written(token_shards(docs, tokenizer_description()), "token-shards"))
