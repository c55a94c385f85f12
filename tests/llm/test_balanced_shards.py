import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablefit.llm.balanced_shards import balanced_cuts, sharded, smallest_capacity


def best_by_hand(sizes, shards):
    """Least possible largest shard, by trying every cut."""
    best = {0: 0}
    for k in range(shards):
        best = {end: min(max(most, sum(sizes[start:end])) for start, most in best.items() if start <= end) for end in range(len(sizes) + 1)}
    return best[len(sizes)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=12), st.integers(1, 5))
def test_capacity_is_least_and_kept(sizes, shards):
    sizes = np.array(sizes, np.int64)
    cuts = balanced_cuts(sizes, shards)
    assert len(cuts) == shards + 1 and cuts[0] == 0 and cuts[-1] == len(sizes) and (np.diff(cuts) >= 0).all()
    largest = max(sizes[a:b].sum() for a, b in zip(cuts[:-1], cuts[1:]))
    assert largest == best_by_hand(list(sizes), shards) == smallest_capacity(sizes, shards)


def test_rows_are_placed_once_and_evenly(spark):
    rows = [(k, f"text {k % 900} é" * (k % 7), k) for k in range(3000)] + [(k, "hot" * 9, 0) for k in range(5000, 5800)] + [(1, None, 0), (1, None, 0), (None, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    placed = sharded(docs, 6).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size, r.text_crc32) for r in placed) == sorted(
        (d is None, d or 0, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t, _ in rows)
    slots, texts, sizes = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in placed:
        slots[r.shard].append(r.slot)
        texts[r.size, r.text_crc32].add(r.shard)
        sizes[r.shard] += r.size
    assert all(sorted(found) == list(range(len(found))) for found in slots.values()) and set(slots) == set(range(6))
    assert all(len(found) == 1 for found in texts.values())
    assert max(sizes.values()) <= 1.25 * sum(sizes.values()) / 6


def test_empty_table(spark):
    assert sharded(spark.createDataFrame([], "doc_id long, text string")).count() == 0
