from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablefit.llm.sequence_packing import best_fit, packed_sequences


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 64), max_size=80))
def test_bins_hold_their_pieces_side_by_side(lengths):
    lengths = np.array(lengths, np.int64)
    bins, offsets, sizes = best_fit(lengths, (16, 32, 64), 4)
    for own in range(len(sizes)):
        inside = sorted((offsets[k], lengths[k]) for k in np.flatnonzero(bins == own))
        ends = np.cumsum([length for _, length in inside])
        assert [start for start, _ in inside] == [0, *ends[:-1]]
        assert sizes[own] == min(size for size in (16, 32, 64) if size >= ends[-1])


def test_many_pieces_fill_their_bins():
    lengths = np.random.default_rng(1).integers(1, 3000, 5000)
    _, _, sizes = best_fit(lengths)
    assert lengths.sum() / sizes.sum() > 0.99


def test_documents_are_covered_once(spark):
    rows = [(k, "é" * (k * 37 % 900), k) for k in range(400)] + [(1, None, 0), (1, None, 0), (None, "x", 0), (999, "y" * 10_001, 0)]
    placed = packed_sequences(spark.createDataFrame(rows, "doc_id long, text string, length int"), capacities=(500, 1000), group_pieces=100).collect()
    covered, room = defaultdict(list), defaultdict(list)
    for r in placed:
        covered[r.doc_id].append((r.piece, r.start, r.length))
        room[r.sequence, r.capacity].append((r.offset, r.length))
    for doc, text, _ in rows:
        if doc not in (1, None):
            pieces = sorted(covered[doc])
            assert [p[0] for p in pieces] == list(range(len(pieces)))
            assert sum(p[2] for p in pieces) == len((text or "").encode()) + 1
            assert all(a[1] + a[2] == b[1] for a, b in zip(pieces, pieces[1:]))
    assert len(covered[1]) == 3 and len(covered[None]) == 1
    assert len({sequence for sequence, _ in room}) == len(room)
    for (_, capacity), inside in room.items():
        assert capacity in (500, 1000) and sum(length for _, length in inside) <= capacity


def test_empty_table(spark):
    assert packed_sequences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
