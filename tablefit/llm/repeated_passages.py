"""Remove passages that an earlier document already holds, word window by word window.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. The hashes
are counted across all documents, and each window that also starts in a
document with a smaller id is marked. Marked windows that touch or overlap
merge into maximal intervals of words to remove.

Each task first settles the windows repeated among its own rows, so a passage
that a large part of the corpus shares sends one window per task and not one
per document. The rest is shuffled as packed blocks, one row for each task and
range of hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefit.llm.words import full_windows, mixed, split_rows, text_bytes, window_hashes, words

WINDOW = 13
GROUP_BYTES = 12 << 20
NO_ID = np.iinfo(np.int64).max

BLOCKS = "bucket int, ids binary, sums binary, counts binary, steps binary, hashes binary"
MARKS = "part int, ids binary, sums binary, counts binary, steps binary"
RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<first:int,last:int>>, kept_text string"


def planes(values: np.ndarray) -> bytes:
    """The bytes of all values, lowest first, so that the zeros of small values lie together."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(data: bytes, kind: type, width: int | None = None) -> np.ndarray:
    size = np.dtype(kind).itemsize
    rows = np.frombuffer(data, np.uint8).reshape(width or size, -1).T
    full = np.zeros((len(rows), size), np.uint8)
    full[:, : rows.shape[1]] = rows
    return full.view(kind).ravel()


def packed(ids: np.ndarray, sums: np.ndarray, docs: np.ndarray, at: np.ndarray) -> tuple[bytes, ...]:
    """Window positions ``at`` of the documents ``docs`` (ascending), with each document's id and checksum once."""
    first = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
    steps = np.diff(at, prepend=0)
    steps[first] = at[first]
    used, counts = docs[first], np.diff(np.r_[first, len(docs)])
    return planes(np.diff(ids[used], prepend=0)), planes(sums[used]), planes(counts.astype(np.uint32)), planes(steps.astype(np.uint32))


def unpacked(ids: bytes, sums: bytes, counts: bytes, steps: bytes) -> tuple[np.ndarray, ...]:
    counts = from_planes(counts, np.uint32).astype(np.int64)
    at = np.cumsum(from_planes(steps, np.uint32).astype(np.int64))
    before = np.cumsum(counts) - counts
    at -= np.repeat(np.where(before > 0, at[before - 1], 0), counts)
    return np.cumsum(from_planes(ids, np.int64)), from_planes(sums, np.uint32), counts, at


def joined(blocks: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(column) for column in zip(*blocks))


def checksums(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    return np.fromiter((zlib.crc32(view[a:b]) for a, b in zip(offsets[:-1], offsets[1:])), np.uint32, len(offsets) - 1)


def document_ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)


def hashed_blocks(batches: Iterator[pa.RecordBatch], size: int, bits: int) -> Iterator[pa.RecordBatch]:
    """Packed windows by the leading bits of their hash; windows settled here come without hashes."""
    for batch in batches:
        batch = batch.sort_by([("doc_id", "ascending")])
        all_ids = document_ids(batch["doc_id"])
        for piece in words(batch["text"]):
            ids = all_ids[piece.rows]
            row_bytes = np.diff(text_bytes(batch["text"].slice(piece.rows.start, len(ids)))[1])
            sums = checksums(piece.data, np.r_[0, np.cumsum(row_bytes)])
            starts = full_windows(piece.offsets, size)
            if not len(starts):
                continue
            docs = piece.row[starts]
            at = starts - piece.offsets[docs]
            hashes = window_hashes(piece.hashes(), size)[starts]
            order = np.argsort(hashes, kind="stable")
            ordered = hashes[order]
            first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
            least = np.repeat(ids[docs[order[first]]], np.diff(np.r_[first, len(ordered)]))
            settled = np.zeros(len(order), bool)
            settled[order] = ids[docs[order]] > least
            rows = []
            if settled.any():
                rows.append((int(mixed(hashes[:1])[0] >> np.uint64(64 - bits)), *packed(ids, sums, docs[settled], at[settled]), None))
            open_ = np.flatnonzero(~settled)
            bucket = (hashes[open_] >> np.uint64(64 - bits)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            open_, bucket = open_[order], bucket[order]
            cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(bucket) else []
            for a, b in zip(cuts[:-1], cuts[1:]):
                which = open_[a:b]
                kept = np.ascontiguousarray(hashes[which].view(np.uint8).reshape(-1, 8)[:, :7].T).tobytes()
                rows.append((int(bucket[a]), *packed(ids, sums, docs[which], at[which]), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32(), *[pa.binary()] * 5])],
                ["bucket", "ids", "sums", "counts", "steps", "hashes"])


def document_keys(ids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return mixed(mixed(ids.astype(np.uint64)) + sums)


def marked_windows(table: pa.Table, parts: int) -> pa.Table:
    """The windows of one range of hashes that a document with a smaller id also holds, packed by part of the documents."""
    rows = table.to_pylist()
    found = [unpacked(r["ids"], r["sums"], r["counts"], r["steps"]) for r in rows if r["hashes"] is None]
    open_ = [r for r in rows if r["hashes"] is not None]
    if open_:
        ids, sums, counts, at = joined([unpacked(r["ids"], r["sums"], r["counts"], r["steps"]) for r in open_])
        hashes = np.concatenate([from_planes(r["hashes"], np.uint64, 7) for r in open_])
        docs = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        own = ids[docs[order]]
        marked = np.zeros(len(order), bool)
        marked[order] = own > np.repeat(np.minimum.reduceat(own, first), np.diff(np.r_[first, len(own)]))
        docs, at = docs[marked], at[marked]
        first = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.zeros(0, int)
        found.append((ids[docs[first]], sums[docs[first]], np.diff(np.r_[first, len(docs)]) if len(docs) else first, at))
    result = []
    if found:
        ids, sums, counts, at = joined(found)
        part = (document_keys(ids, sums) % np.uint64(parts)).astype(np.int32)
        docs = np.repeat(np.arange(len(ids)), counts)
        order = np.argsort(part[docs], kind="stable")
        docs, at = docs[order], at[order]
        part = part[docs]
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else []
        result = [(int(part[a]), *packed(ids, sums, docs[a:b], at[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
    names = ["part", "ids", "sums", "counts", "steps"]
    columns = list(zip(*result)) or [[]] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, [pa.int32(), *[pa.binary()] * 4])], names=names)


def kept_words(texts: pa.Table, marks: pa.Table, size: int) -> Iterator[pa.RecordBatch]:
    """Each document of one part with its marked windows merged into intervals and taken out."""
    column = texts["text"].combine_chunks()
    data, offsets = text_bytes(column)
    keys = document_keys(document_ids(texts["doc_id"].combine_chunks()), checksums(data[offsets[0]:], offsets - offsets[0]))
    distinct, own = np.unique(keys, return_inverse=True)
    marked, at = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if marks.num_rows:
        ids, sums, counts, at = joined([unpacked(r["ids"], r["sums"], r["counts"], r["steps"]) for r in marks.to_pylist()])
        marked = np.repeat(np.searchsorted(distinct, document_keys(ids, sums)), counts)
        order = np.argsort(marked, kind="stable")
        marked, at = marked[order], at[order]
    begins = np.searchsorted(marked, np.arange(len(distinct) + 1))
    for piece in words(column):
        own_rows = own[piece.rows]
        low, high = begins[own_rows], begins[own_rows + 1]
        count = high - low
        index = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        starts = at[index] + np.repeat(piece.offsets[:-1], count)
        n = len(piece.starts)
        cover = np.bincount(starts, minlength=n + size + 1)[: n + size + 1]
        cover[size:] -= np.bincount(starts, minlength=n + size + 1)[: n + 1]
        gone = np.cumsum(cover)[:n] > 0
        row = piece.row
        edge = np.r_[True, row[1:] != row[:-1]] if n else np.zeros(0, bool)
        enters = np.flatnonzero(gone & (edge | ~np.r_[False, gone[:-1]])) if n else np.zeros(0, int)
        leaves = np.flatnonzero(gone & (np.r_[edge[1:], True] | ~np.r_[gone[1:], False])) if n else enters
        first, last = enters - piece.offsets[row[enters]], leaves - piece.offsets[row[leaves]]
        removed = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(enters, piece.offsets), pa.int32()),
            pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["first", "last"]))
        yield pa.RecordBatch.from_arrays(
            [texts["doc_id"].combine_chunks().slice(piece.rows.start, len(own_rows)).cast(pa.int64()), pa.array(piece.counts, pa.int64()),
             pa.array(np.bincount(row[gone], minlength=len(own_rows)), pa.int64()), removed, spaced(piece, ~gone)],
            ["doc_id", "n_words", "n_removed", "removed", "kept_text"])


def spaced(piece, keep: np.ndarray) -> pa.Array:
    """The kept words of each row, with one space between them."""
    row = piece.row[keep]
    starts, ends = piece.starts[keep], piece.ends[keep]
    follows = np.r_[row[1:] == row[:-1], False] if len(row) else np.zeros(0, bool)
    data = piece.data.copy()
    data[ends[follows]] = 32
    level = np.zeros(len(data) + 2, np.int8)
    level[starts] += 1
    level[ends + follows] -= 1
    data = data[np.cumsum(level[:-2], dtype=np.int8) > 0]
    lengths = np.bincount(row, weights=ends - starts + follows, minlength=len(piece.offsets) - 1)
    offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes()))


def without_repeated_passages(docs: DataFrame, size: int = WINDOW, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Take out of each document every word that lies in a window an earlier document also holds.

    Windows are judged on the texts as given, not on what removal leaves.
    Returns doc_id, n_words, n_removed, removed (maximal intervals of word
    numbers, from 0, both ends included) and kept_text (words joined by one
    space). A null text has no words. Rows without a doc_id count as later than
    all others and not as repeats of each other. Rows that repeat both id and
    text are treated alike. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(slots, -(-total // group_bytes))
    bits = max(1, int(np.ceil(np.log2(parts))))
    blocks = docs.mapInArrow(lambda batches: hashed_blocks(batches, size, bits), BLOCKS)
    marks = blocks.groupBy("bucket").applyInArrow(lambda table: marked_windows(table, parts), MARKS)

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for rows in split_rows(offsets):
                own = batch.slice(rows.start, rows.stop - rows.start)
                sums = checksums(data, offsets[rows.start : rows.stop + 1])
                part = document_keys(document_ids(own["doc_id"]), sums) % np.uint64(parts)
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), own["doc_id"], own["text"]], ["part", "doc_id", "text"])

    texts = docs.mapInArrow(numbered, "part int, doc_id long, text string")

    def apart(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                            ("removed", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("kept_text", pa.string())])
        batches = [pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(b.columns, schema)], schema=schema) for b in kept_words(left, right, size)] if left.num_rows else []
        return pa.Table.from_batches(batches, schema)

    return texts.groupBy("part").cogroup(marks.groupBy("part")).applyInArrow(apart, RESULT)


def repeated_passage_removal(spark, data_dir: str) -> DataFrame:
    """Words kept of every document once passages of earlier documents are gone, as counts and a digest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
