import random
from collections import defaultdict
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablefit.llm.filter_audit import COUNTS, TextTrie, filter_interactions


def fails(rows, k):
    doc_id, text, _ = rows[k]
    text = text or ""
    words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {letter for letter, yes in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text), "E": doc_id is not None and any((t or "") == text and i is not None and i < doc_id for i, t, _ in rows)}.items() if yes}


def by_hand(rows, labels):
    """Apply every order to the rows, one filter after the other."""
    parts = defaultdict(list)
    for k, (doc_id, _, source) in enumerate(rows):
        own = [label for label in labels if label[0] == doc_id and doc_id is not None]
        parts[source or ""].append((fails(rows, k), any(q == 1 for _, q, _ in own), any(t == 1 for _, _, t in own)))
    found = {}
    for part, members in parts.items():
        total = defaultdict(int)
        for order in permutations("ABCDE"):
            left = members
            for step, letter in enumerate(order, 1):
                removed = [m for m in left if letter in m[0]]
                left = [m for m in left if letter not in m[0]]
                failing = sum(letter in m[0] for m in members)
                found[part, "".join(order), step] = [len(left), len(removed), failing - len(removed), sum(m[0] == {letter} for m in members), sum(m[1] for m in removed), sum(m[2] for m in removed)]
                total[letter] += len(removed)
        for (p, order, step), values in found.items():
            if p == part:
                values.append(total[order[step - 1]])
    return found


@pytest.mark.parametrize("trie_bytes", [1 << 24, 400])
def test_every_order_by_hand(spark, trie_bytes):
    draw = random.Random(2)
    start = "The same first words of many texts, longer than any first prefix could be. " * 3
    sentence = lambda n, spread: " ".join(f"w{draw.randint(0, spread)}" for _ in range(n))
    texts = [sentence(draw.choice([5, 60, 80]), draw.choice([30, 9000])) + draw.choice(["", "", " #", " SHOUTED WORDS IN CAPITALS AND MORE"]) for _ in range(50)]
    texts += [start + sentence(40, 9000) for _ in range(20)] + [start, start[:-1], None, "", "é" * 40, "word " * 20_000]
    rows = [(3 * k + 1, text, draw.choice(["web", "books", None])) for k, text in enumerate(texts)]
    rows += [(500 + k, draw.choice(texts), draw.choice(["web", ""])) for k in range(60)] + [(1, texts[0], "web"), (None, texts[1], "web"), (None, "alone", "new"), (4, texts[5], "web")]
    labels = [(k, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for k in range(0, 560, 2)] + [(4, 1, 0), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, mask int").repartition(5)
    found = filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), trie_bytes).collect()
    expected = by_hand(rows, labels)
    assert len(found) == len(expected) and {(r.part, r.filter_order, r.step): [r[name] for name in COUNTS] for r in found} == expected


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.text("aab", max_size=8), st.integers(0, 99)), max_size=30))
def test_trie_keeps_the_smallest_id_of_each_text(entries):
    trie, least = TextTrie(), {}
    for text, number in entries:
        trie.insert(text, (number, 0))
        least[text] = min(number, least.get(text, number))
    assert sorted(number for number, _ in trie.terminals()) == sorted(least.values())


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(docs, labels).count() == 0
