import random
import re

import pytest

from tablefit.llm.near_duplicates import band_shape, components, near_duplicates, without_near_duplicates


def grams(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def by_hand(rows):
    """(class, links) of each row from all pairs."""
    sets = [grams(text) for _, text in rows]
    near = lambda a, b: (rows[a][1] or "") == (rows[b][1] or "") or (sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    links = [[b for b in range(len(rows)) if b != a and near(a, b)] for a in range(len(rows))]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[k], *[root[b] for b in links[k]]]) for k in range(len(rows))]
    ids = lambda k: min((rows[b][0] for b in range(len(rows)) if root[b] == root[k] and rows[b][0] is not None), default=None)
    return sorted(((rows[k][0], ids(k), len(links[k])) for k in range(len(rows))), key=str)


@pytest.mark.parametrize("block", [512, 8])
def test_classes_and_links_match_all_pairs(spark, block):
    draw = random.Random(3)
    word = lambda: f"w{draw.randint(0, 5000)}"
    notice = [word() for _ in range(40)]
    texts = []
    for size, copies in [(80, 30), (200, 6), (30, 4), (7, 3)]:
        base = [word() for _ in range(size)]
        for _ in range(copies):
            own = list(base)
            for _ in range(draw.randint(0, size // 70)):
                own[draw.randrange(size)] = word()
            texts.append(" ".join(own))
    texts += [" ".join([word() for _ in range(40)] + notice) for _ in range(30)]
    texts += ["a b", "a  b", "a b c", None, "", "x", "x"] + [texts[0]] * 5
    rows = [(3 * k + 5, text) for k, text in enumerate(texts)] + [(None, "a row without an id and a text of its own"), (5, texts[0])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, root int")
    found = near_duplicates(docs, block=block).collect()
    assert sorted([(r.doc_id, r.class_id, r.n_links) for r in found], key=str) == by_hand(rows)
    kept = without_near_duplicates(docs)
    classes = {c for _, c, _ in by_hand(rows)}
    assert sorted([r.doc_id for r in kept.collect()], key=str) == sorted(classes, key=str) and kept.columns == docs.columns


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(500, 500 + k) for k in range(1, 90)] + [(7, 3), (3, 7), (9, 9)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(101, 141)}, **{500 + k: 500 for k in range(1, 90)}, 7: 3}


def test_bands_reach_the_recall():
    for similarity in (0.7, 0.8, 0.9):
        bands, rows = band_shape(similarity, 0.99)
        assert 1 - (1 - similarity**rows) ** bands >= 0.99 and bands * rows <= 200


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0 and without_near_duplicates(docs).count() == 0
