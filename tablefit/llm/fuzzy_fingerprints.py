"""Class documents whose SimHash fingerprints differ in at most two bits.

The 23-bit Golay code is perfect: every 23-bit value lies within three bits of
exactly one of its 4,096 codewords. A value's nearby codewords are those that
it or a value one bit away decodes to, at most six. Two values that differ in
two bits have a value between them, so they share a nearby codeword.

A fingerprint is cut into three segments. Of two that differ in two bits, some
segment is equal, and the next one shares a nearby codeword. The value of one
segment together with a nearby codeword of the next therefore is a key on which
all fingerprints to be linked meet. Those that meet are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablefit.llm.near_duplicates import components
from tablefit.llm.work import joined_on_uneven_key, written

SHINGLE = 3
HASH_SEED = 42
MOST_BITS = 2
MOST_MEMBERS = 256
HASHES_AT_ONCE = 1 << 18

#: The generator x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the Golay code, and its length in bits.
GENERATOR, CODE_BITS, CHECK_BITS = 0b110001110101, 23, 11
#: First bit and number of bits of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: bytes | None, size: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles: a bit is 1 if it is set in over half of their hashes.

    Letters A-Z count as lower case. A text of fewer than ``size`` words has one
    shingle, a text without words the fingerprint 0.
    """
    words = (text or b"").lower().split()
    shingles = zip(*(words[k:] for k in range(size))) if len(words) >= size else [words][: len(words)]
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    total, ones = 0, np.zeros(64, np.int64)
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), "<u8")):
        total += len(some)
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id and print, the fingerprint as a signed number, of every row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(text.as_py(), size) for text in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(work, "doc_id long, print long")


def remainders(values: np.ndarray) -> np.ndarray:
    """What each 23-bit value leaves when divided by the generator; 0 for codewords."""
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        values = values ^ ((values >> bit & 1) * (GENERATOR << bit - CHECK_BITS))
    return values


def nearby_differences() -> np.ndarray:
    """For each remainder, what tells a value from its nearby codewords: six columns, repeated where there is but one."""
    single = np.r_[0, 1 << np.arange(CODE_BITS)]
    errors = np.unique((single[:, None, None] ^ single[:, None] ^ single).ravel())
    errors = errors[np.bitwise_count(errors) <= 3]
    nearest = np.zeros(1 << CHECK_BITS, np.int64)
    nearest[remainders(errors)] = errors
    around = np.sort(nearest[np.arange(1 << CHECK_BITS)[:, None] ^ remainders(single)] ^ single, axis=1)
    return np.array([np.resize(np.unique(row), 6) for row in around])


NEARBY = nearby_differences()


def nearby_codewords(values: np.ndarray) -> np.ndarray:
    """The numbers (0 to 4,095) of the six nearby codewords of each value; all equal where there is but one."""
    return (values[:, None] ^ NEARBY[remainders(values)]) >> CHECK_BITS


def meeting_keys(prints: np.ndarray) -> np.ndarray:
    """The 18 keys of each fingerprint, some of them equal."""
    parts = [(prints >> np.uint64(first) & np.uint64((1 << bits) - 1)).astype(np.int64) for first, bits in SEGMENTS]
    return np.concatenate([(k << 22 | parts[k])[:, None] << 12 | nearby_codewords(parts[(k + 1) % 3]) for k in range(3)], axis=1)


def keyed(prints: DataFrame) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["print"].to_numpy()
            keys = np.sort(meeting_keys(own.view(np.uint64)), axis=1)
            new = np.c_[np.ones(len(own), bool), keys[:, 1:] != keys[:, :-1]]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, new.sum(axis=1))), pa.array(keys[new])], ["print", "key"])

    return prints.select("print").mapInArrow(work, "print long, key long")


def linked_members(groups: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all members of each row of ``groups`` that links connect."""
    near = np.bitwise_count(groups[:, :, None] ^ groups[:, None, :]) <= most_bits
    label = np.broadcast_to(np.arange(groups.shape[1]), groups.shape)
    while True:
        lower = np.where(near, label[:, None, :], groups.shape[1]).min(axis=2)
        lower = np.take_along_axis(lower, lower, axis=1)
        if (lower == label).all():
            break
        label = lower
    other = label != np.arange(groups.shape[1])
    return groups[other], np.take_along_axis(groups, label, axis=1)[other]


def links_within(groups: DataFrame, most_bits: int) -> DataFrame:
    """Verify the fingerprints that met (members, a list a row)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["members"]
            prints, offsets = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            sizes = np.diff(offsets)
            for size in np.unique(sizes):
                begins = offsets[:-1][sizes == size]
                step = max(1, (1 << 22) // int(size) ** 2)
                for k in range(0, len(begins), step):
                    a, b = linked_members(prints[begins[k : k + step, None] + np.arange(size)], most_bits)
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return groups.select("members").mapInArrow(work, "a long, b long")


def links_by_middle(prints: DataFrame) -> DataFrame:
    """Connect fingerprints two bits apart through the values between them.

    Each goes to itself and to the 64 values one bit away. At most 65 meet at a
    value, and all of them are linked, so the work grows in proportion to the
    fingerprints however close they lie.
    """
    flips = F.expr("transform(sequence(0, 64), k -> if(k = 64, 0L, shiftleft(1L, k)))")
    met = prints.select("print", F.explode(flips).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("middle"))
    met = met.groupBy("middle").agg(F.sort_array(F.collect_list("print")).alias("members")).where("size(members) > 1")
    return met.select(F.explode(F.expr("slice(members, 2, 64)")).alias("a"), F.col("members")[0].alias("b"))


def fuzzy_classes(docs: DataFrame, size: int = SHINGLE, most_members: int = MOST_MEMBERS) -> DataFrame:
    """The fingerprint of every document, and the class that links connect it to.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id in the class. Null texts and
    texts without words have the fingerprint 0 and are linked like any other.
    Rows without a doc_id get a component_id only from others. An empty table
    gives an empty result. Fingerprints that meet in groups beyond
    ``most_members`` are linked through the values between them instead of
    being held against each other.
    """
    rows = written(fingerprints(docs, size), "fingerprints")
    prints = rows.groupBy("print").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"))
    keys = written(keyed(prints), "fingerprint-keys")
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
    met = written(keys.join(sizes, "key"), "fingerprints-met")
    few = met.where(F.col("met") <= most_members).groupBy("key").agg(F.sort_array(F.collect_list("print")).alias("members"))
    many = met.where(F.col("met") > most_members).select("print").distinct()
    links = links_within(few.select("members").distinct(), MOST_BITS).union(links_by_middle(many))
    placed = prints.join(components(links).withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    placed = written(placed, "fingerprint-classes")
    first = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = joined_on_uneven_key(placed.select("print", "copies", "root"), first, "root")
    return joined_on_uneven_key(rows, classes.select("print", "component_id"), "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def corpus_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return fuzzy_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
