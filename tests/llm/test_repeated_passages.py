import hashlib
import random
import re
from collections import defaultdict

from tablefit.llm.repeated_passages import without_repeated_passages


def by_hand(rows, size):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = defaultdict(lambda: float("inf"))
    rank = [float("inf") if doc is None else doc for doc, _ in rows]
    for own, found in zip(rank, split):
        for k in range(len(found) - size + 1):
            window = tuple(found[k : k + size])
            first[window] = min(first[window], own)
    result = []
    for (doc, _), own, found in zip(rows, rank, split):
        gone = set()
        for k in range(len(found) - size + 1):
            if first[tuple(found[k : k + size])] < own:
                gone.update(range(k, k + size))
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        result.append((doc, len(found), len(gone), kept))
    return sorted(result, key=str)


def test_removal_matches_brute_force(spark):
    draw = random.Random(5)
    passage = " ".join(f"p{k}" for k in range(40))
    rows = [(k, "  ".join(draw.choice("abé") for _ in range(draw.randint(0, 60)))) for k in range(60)]
    rows += [(100 + k, f"own{k} start {passage}\n end{k}") for k in range(50)]
    rows += [(7, rows[3][1]), (3, rows[3][1]), (3, "another text under a known id " * 4), (None, passage), (None, passage), (900, None), (901, ""), (902, "\t\n"), (903, "x" * 5000)]
    docs = spark.createDataFrame([(d, t, 1, 2) for d, t in rows], "doc_id long, text string, part int, bucket int").repartition(5)
    found = without_repeated_passages(docs, size=5).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found], key=str) == by_hand(rows, 5)
    for row in found:
        assert row.n_removed == sum(i.last - i.first + 1 for i in row.removed)
        assert all(a.last + 1 < b.first for a, b in zip(row.removed, row.removed[1:]))


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
