import random

import numpy as np
import pytest

from tablefit.llm.hard_negatives import RESULT, Queries, Tile, hard_negatives, str_leaves


def by_hand(rows, anchors):
    def whole(vector):
        return None if vector is None or any(x is None or not np.isfinite(x) for x in vector) else [int(np.floor(256 * x)) for x in vector]

    rows, anchors = ({(i, label, tuple(whole(v))) for i, label, v in some if i is not None and label is not None and whole(v) is not None} for some in (rows, anchors))
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor, label, vector in anchors:
        scored = sorted((-score(vector, v), i, other == label) for i, other, v in rows if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2]][:5]:
            window = [s for s in scored if not s[2] and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            found += [(anchor, positive_id, k, i, -positive, -s) for k, (s, i, _) in enumerate(window[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("leaf_rows, query_block", [(128, 1 << 15), (4, 3)])
def test_all_negatives_by_hand(spark, leaf_rows, query_block):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(3, 6))
    rows = [(int(k), int(k % 3), (centres[k % 3] + draw.normal(size=6) * draw.choice([0.2, 1])).round(2).tolist()) for k in range(400)]
    rows += [(1000 + k, k % 4, rows[0][2]) for k in range(150)] + [(2000 + k, 1, [0.0] * 6) for k in range(5)] + rows[:40]
    rows += [(None, 1, [1.0] * 6), (3000, None, [1.0] * 6), (3001, 1, None), (3002, 1, [float("nan")] * 6), (3003, 1, [1.0, None]), (3004, 1, [float("inf")]), (3005, 1, [2.0, 1.0]), (3006, 0, []), (-1, 2, rows[0][2]), (7, 2, rows[1][2])]
    random.Random(1).shuffle(rows)
    anchors = [r for r in rows if r[0] is not None and r[0] % 50 == 0]
    schema = "vec_id long, label int, embedding array<double>, query int, id long"
    table, asked = (spark.createDataFrame([(*r, 0, 0) for r in some], schema) for some in (rows, anchors))
    found = hard_negatives(table, asked, leaf_rows=leaf_rows, query_block=query_block)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, anchors)


def test_huge_components_stay_exact():
    import pyarrow as pa
    vectors = np.array([[2**30, 1], [2**30, 2], [2**30, 0]], np.int64)
    tile = Tile(pa.RecordBatch.from_arrays([pa.array([1]), pa.array([np.arange(3).tobytes()]), pa.array([vectors.tobytes()])], ["label", "ids", "vectors"]), 2)
    asked = Queries(np.array([9]), np.array([1]), np.array([[2**31, 1]]), np.array([-2**62]), np.array([2**62]))
    scores, ids = tile.search(asked, 2, True)
    assert ids.tolist() == [[1, 0]] and scores.tolist() == [[2**61 + 2, 2**61 + 1]]


def test_leaves_hold_each_row_once():
    vectors = np.random.default_rng(1).integers(0, 9, (1000, 3))
    leaves = [*str_leaves(vectors, 16)]
    assert sorted(np.concatenate(leaves)) == list(range(1000)) and max(map(len, leaves)) <= 16 and len(leaves) <= 80


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    row = spark.createDataFrame([(1, 1, [1.0])], empty.schema)
    for table, anchors in [(empty, empty), (empty, row), (row, empty), (row, row)]:
        found = hard_negatives(table, anchors)
        assert found.count() == 0 and found.columns == [c.split()[0] for c in RESULT.split(", ")]
