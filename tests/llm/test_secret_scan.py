import random
import re

import numpy as np

from tablefit.llm.secret_scan import fitted_network, labelled_findings, redacted, rule_spans, secrets, train, window, without_secrets

# All credentials here are made up for the test.
HEX, LETTERS = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"


def token(draw, alphabet=HEX, size=32):
    return "".join(draw.choice(alphabet) for _ in range(size))


def test_rules():
    text = 'é PassWord : "abc.def" token=short, secret=token=abcdef AKIA' + "A1" * 8 + " AKIAX " + "0a" * 12 + " " + "0a" * 11 + "g"
    found = [(kind, text[a:b]) for a, b, kind in rule_spans(text)]
    assert found == [("assign", 'PassWord : "abc.def'), ("assign", "secret=token=abcdef"), ("access", "AKIA" + "A1" * 8), ("hex", "0a" * 12)]
    assert rule_spans("toKen=abcdef toKen=abcdef ſecret=abcdef") == [(0, 12, "assign")]
    assert [k for *_, k in rule_spans("token=" + "0a" * 12)] == ["assign", "hex"]
    assert rule_spans("password: token: abcdef") == []


def test_network_tells_unseen_findings_apart():
    draw = random.Random(1)
    make = lambda secret: window(f"{token(draw, LETTERS, 12)} {token(draw) if secret else '-'.join(token(draw, LETTERS, 5) for _ in range(4)) + '-2024'} end", 13)
    target = np.arange(600) % 2.0
    network = fitted_network([make(t > 0) for t in target], target)
    unseen = network.probability([make(k % 2 > 0) for k in range(200)]) >= network.threshold
    assert np.mean(unseen == (np.arange(200) % 2 > 0)) > 0.95


def test_learnt_spans_join_those_of_rules(spark):
    draw = random.Random(2)
    rows = [(k, f"some words token = \"{token(draw, HEX + LETTERS, 40)}\" and file-name-{draw.randint(10, 99)}-of-{token(draw, LETTERS, 6)} more", "a", 0) for k in range(300)]
    rows += [(400 + k, f"{token(draw, LETTERS, 5)} {token(draw, size=40)} text", "a", 0) for k in range(300)]
    hidden = token(draw, HEX + LETTERS, 40)
    rows += [(1000, f"plain {hidden} text", "a", 0), (1001, None, None, 0), (1002, "", "a", 0), (None, "token=abcdef", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, window string, n_chars int")
    network = train(labelled_findings(docs))
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in secrets(docs, network).collect()}
    assert all(set(rule_spans(text or "")) <= set(found[doc]) for doc, text, *_ in rows)
    assert found[1000] == [(6, 46, "learnt")] and found[1001] == found[1002] == []
    clean = {r.doc_id: r for r in without_secrets(docs, network).collect()}
    assert clean[1000].text == "plain [SECRET] text" and clean[1000].n_chars == 19 and clean[1001].text is None
    assert not any(re.search("token = ", r.text or "") for r in clean.values())


def test_network_learns_from_plain_prose_and_reads_every_token(spark):
    draw = random.Random(4)
    prose = lambda: " ".join(token(draw, LETTERS, draw.randint(3, 12)).capitalize() for _ in range(60)) + f" {token(draw, LETTERS, 6)}.{draw.randint(10, 99)}@example.com."
    key, short = token(draw, HEX + LETTERS.upper(), 30), token(draw, HEX + LETTERS.upper(), 14)
    rows = [(k, prose()) for k in range(200)] + [(500, f"we wrote {key} and {short} on the wall"), (501, f"token = {key}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    network = train(labelled_findings(docs))
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in secrets(docs, network).collect()}
    assert found[500] == [(9, 39, "learnt"), (44, 58, "learnt")]
    assert found[501] == [(0, 38, "assign"), (8, 38, "learnt")]
    assert sum(map(len, found.values())) < 4 + 20


def test_overlapping_spans_are_replaced_once():
    assert redacted("ab token=abcdef cd", [(3, 15, "assign"), (9, 15, "hex")]) == "ab [SECRET] cd"


def test_few_findings_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "token=abcdef")], "doc_id long, text string")
    assert train(labelled_findings(docs)) is None and secrets(docs, None).first().spans[0].kind == "assign"
    assert secrets(docs.where("false"), None).count() == 0
