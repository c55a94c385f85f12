import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tablefit.llm.fuzzy_fingerprints import fingerprint, fuzzy_classes, links_by_middle, meeting_keys


def print_by_hand(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def classes_by_hand(rows):
    """The smallest id reachable from each row, from all pairs."""
    prints = [print_by_hand(text) for _, text in rows]
    root = list(range(len(rows)))
    changed = True
    while changed:
        lower = [min(root[b] for b in range(len(rows)) if (prints[a] ^ prints[b]).bit_count() <= 2) for a in range(len(rows))]
        changed, root = lower != root, lower
    first = lambda k: min((i for (i, _), r in zip(rows, root) if r == root[k] and i is not None), default=None)
    return sorted(((rows[k][0], f"{prints[k]:016x}", first(k)) for k in range(len(rows))), key=str)


@given(st.integers(0, 2**64 - 1), st.integers(0, 63), st.integers(0, 63))
def test_prints_two_bits_apart_share_a_key(value, first, second):
    keys = meeting_keys(np.array([value, value ^ 1 << first, value ^ (1 << first | 1 << second)], np.uint64))
    assert set(keys[0]) & set(keys[1]) and set(keys[0]) & set(keys[2])
    assert keys.shape == (3, 18)


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "a b c", "É é Ünïcode  words\tÀ", "x " * 500, "long " + "w" * 100_000])
def test_fingerprint_by_hand(text):
    assert fingerprint(None if text is None else text.encode()) == print_by_hand(text)


@pytest.mark.parametrize("most_members", [256, 2])
def test_classes_match_all_pairs(spark, most_members):
    draw = random.Random(5)
    texts = []
    for size in (900, 700, 400, 300):
        base = [f"w{draw.randint(0, 9999)}" for _ in range(size)]
        for _ in range(25):
            texts.append(" ".join(base))
            base[draw.randrange(size)] = f"w{draw.randint(0, 9999)}"
    rows = [(5 * k + 9, text) for k, text in enumerate(texts)]
    rows += [(3, None), (4, ""), (None, " "), (None, "a row without an id of its own"), (9, texts[0]), (2000, texts[40].upper())] + [(3000 + k, "hot") for k in range(60)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, print int")
    found = fuzzy_classes(docs, most_members=most_members)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    expected = classes_by_hand(rows)
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert len({c for _, _, c in expected}) < len({p for _, p, _ in expected})


def test_links_by_middle_connect_all_within_two_bits(spark):
    draw = random.Random(1)
    values = [0] + [1 << draw.randrange(63) | 1 << draw.randrange(63) for _ in range(60)]
    links = {tuple(r) for r in links_by_middle(spark.createDataFrame([(v,) for v in set(values)], "print long")).collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in links) and {a for a, _ in links} | {0} == set(values)


def test_empty_table(spark):
    assert fuzzy_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
