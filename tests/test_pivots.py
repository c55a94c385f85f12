"""Neighbour search around pivots against brute force over all pairs."""

import math
import random

import pytest

from tablefit.operators import pivots


def distance(a, b, metric):
    both = [(x, y) for x, y in zip(a, b) if x is not None and y is not None]
    if not both:
        return math.inf
    steps = [float(x != y) if isinstance(x, str) else abs(x - y) for x, y in both]
    return round(math.sqrt(sum(s * s for s in steps)) if metric == "l2" else sum(steps), 9)


def rows_around(centres, n, width, texts, missing, seed):
    """Made-up rows: points close to a few centres, some cells missing, every tenth row a copy of an earlier one."""
    draw = random.Random(seed)
    middle = [[draw.uniform(-50, 50) for _ in range(width)] for _ in range(centres)]
    rows = []
    for i in range(n):
        if i % 10 == 9:
            rows.append((i, *rows[draw.randrange(len(rows))][1:]))
            continue
        at = draw.randrange(centres)
        numbers = [None if draw.random() < missing else x + draw.gauss(0, 1) for x in middle[at]]
        words = [None if draw.random() < missing else draw.choice("abc") + str(at % 3) for _ in range(texts)]
        rows.append((i, *numbers, *words))
    rows[0] = (0, *[None] * (width + texts))
    return rows


def as_table(spark, rows, width, texts):
    dims, words = [f"d{k}" for k in range(width)], [f"t{k}" for k in range(texts)]
    return spark.createDataFrame(rows, ", ".join(["id long", *[f"{d} double" for d in dims], *[f"{t} string" for t in words]])), dims, words


@pytest.mark.parametrize("width, texts, missing, metric", [(40, 0, 0.0, "l2"), (100, 0, 0.01, "l2"), (3, 3, 0.1, "l1"), (0, 4, 0.1, "l2")])
def test_nearest_rows_equal_brute_force(spark, width, texts, missing, metric):
    rows = rows_around(8, 700, width, texts, missing, width)
    df, dims, words = as_table(spark, rows, width, texts)
    found = {}
    for r in pivots.nearest_rows(df.where("id < 100"), df.where("id >= 100 or id = 0"), "id", "id", dims, 3, texts=words, metric=metric, block=64).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], math.inf if r["distance"] is None else r["distance"], r["train_id"]))
    known = [rows[0], *rows[100:]]
    for query in rows[:100]:
        best = sorted((distance(query[1:], r[1:], metric), r[0]) for r in known)[:3]
        got = sorted(found[query[0]])
        assert [(rank, i) for rank, _, i in got] == [(n + 1, i) for n, (_, i) in enumerate(best)]
        assert [d for _, d, _ in got] == pytest.approx([d for d, _ in best], abs=2e-9)


@pytest.mark.parametrize("metric", ["l1", "l2"])
def test_rows_within_a_distance_equal_brute_force(spark, metric):
    rows = rows_around(5, 600, 2, 2, 0.1, 4)
    df, dims, words = as_table(spark, rows, 2, 2)
    found = {(r["query_id"], r["train_id"]) for r in pivots.rows_within(df.where("id < 80"), df.where("id >= 80"), "id", "id", dims, 1.5, texts=words, metric=metric).collect()}
    assert found == {(q[0], r[0]) for q in rows[:80] for r in rows[80:] if distance(q[1:], r[1:], metric) <= 1.5}


def test_far_cells_are_skipped(spark):
    df, dims, _ = as_table(spark, rows_around(8, 2000, 40, 0, 0.0, 1)[1:], 40, 0)
    known = pivots._known(df, "id", dims, [], []).checkpoint()
    cells = pivots._Cells(known, "l2", 256)
    asked = known.selectExpr("train_id as query_id", "point", "12.0D as reach")
    compared = cells.visits(asked, None).join(cells.rows.groupBy("cell", "part").count(), ["cell", "part"]).agg({"count": "sum"}).first()[0]
    assert compared < 0.5 * 1999 ** 2


def test_copies_and_empty_tables(spark):
    df = spark.createDataFrame([(i, 1.0, "a") for i in range(3000)] + [(5000, 2.0, "b")], "id long, x double, t string")
    found = pivots.nearest_rows(df, df, "id", "id", ["x"], 2, texts=["t"], keep=["t"], block=50)
    assert found.where("query_id < 3000").selectExpr("count(*)", "count_if(train_id = rank - 1 and distance = 0 and t = 'a')").first() == (6000, 6000)
    assert pivots.nearest_rows(df, df.where("id < 0"), "id", "id", ["x"], 2).isEmpty()
    assert pivots.nearest_rows(df.where("id < 0"), df, "id", "id", ["x"], 2).isEmpty()
    assert pivots.rows_within(df, df.where("id < 0"), "id", "id", ["x"], 1.0).isEmpty()


def test_infinite_numbers_are_far_from_finite_ones(spark):
    df = spark.createDataFrame([(i, float(i), 0.0) for i in range(300)] + [(900, math.inf, 0.0)], "id long, x double, y double")
    found = pivots.nearest_rows(df, df, "id", "id", ["x", "y"], 1, block=40)
    assert found.where("query_id = train_id and distance = 0").count() == 301


def test_a_query_is_sent_to_few_cells_where_nothing_can_be_skipped(spark):
    df, dims, _ = as_table(spark, rows_around(1, 2000, 40, 0, 0.0, 3)[1:], 40, 0)
    known = pivots._known(df, "id", dims, [], []).checkpoint()
    visits = pivots._Cells(known, "l2", 1000).visits(known.selectExpr("train_id as query_id", "point", "1e9D as reach"), None)
    assert visits.count() <= 3 * 1999


def test_each_cell_answers_a_query_once(spark):
    df, dims, _ = as_table(spark, rows_around(1, 1000, 12, 0, 0.0, 5)[1:], 12, 0)
    known = pivots._known(df, "id", dims, [], []).checkpoint()
    cells = pivots._Cells(known, "l2", 500)
    asked = known.where("train_id < 100").selectExpr("train_id as query_id", "point", "1e9D as reach")
    assert cells.compare(cells.visits(asked, None), 15).count() <= 3 * 15 * 99
