import random

import numpy as np
import pytest

from tablefit.llm.benchmark_leaks import BLOCK_ITEMS, built_index, leaks, retrieved, without_leaks


def phrase(draw, n, kind="w"):
    return " ".join(draw.choice(["the", "of", *[f"{kind}{draw.randint(0, 400)}"] * 3]) for _ in range(n))


def test_pruned_retrieval_matches_full_scoring():
    draw = random.Random(8)
    index = built_index([(k, phrase(draw, draw.randint(5, 120))) for k in range(90)], 0.3)
    passages = [np.unique(np.array([draw.randrange(len(index.vocabulary)) for _ in range(60)])) for _ in range(60)]
    passages += [np.unique(index.part_words[index.part_starts[k] : index.part_starts[k + 1]][::2]) for k in range(40)]
    expected = set()
    for p, held in enumerate(passages):
        for part in range(len(index.part_item)):
            own = slice(index.part_starts[part], index.part_starts[part + 1])
            if index.part_weights[own][np.isin(index.part_words[own], held)].sum() >= 0.3:
                expected.add((p, part))
    found = {(p, part) for p, part, _ in retrieved(index, np.repeat(np.arange(len(passages)), [len(p) for p in passages]), np.concatenate(passages), 0.3)}
    assert found == expected and len(expected) > 20 and BLOCK_ITEMS > 1


def test_items_are_found_wherever_they_stand(spark):
    draw = random.Random(9)
    items = [(k, f"{phrase(draw, n, 'q')}? {phrase(draw, 6, 'a')}.") for k, n in enumerate([12, 25, 40, 60, 200] * 6)]
    rows, planted = [], set()
    for k in range(120):
        text = phrase(draw, draw.randint(0, 400))
        if k % 3 == 0:
            item, own = items[k // 3 % len(items)]
            text = f"{text}\n{own.upper() if k % 2 else own} {phrase(draw, draw.randint(0, 90))}"
            planted.add((k, item))
        elif k % 3 == 1:
            text += " " + items[k // 3 % len(items)][1].split("?")[1]
        rows.append((k, text, 0))
    rows += [(500, None, 0), (501, "", 0), (None, items[0][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (900, None), (901, ""), (None, "...")], "item_id long, text string")
    found = leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted | {(None, 0)}
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {doc for doc, _ in planted} - {None}


@pytest.mark.parametrize("rows", [([], [(1, "a b c d")]), ([(1, "a b c d")], [])])
def test_empty_tables(spark, rows):
    docs, items = spark.createDataFrame(rows[0], "doc_id long, text string"), spark.createDataFrame(rows[1], "item_id long, text string")
    assert leaks(docs, items).count() == 0
