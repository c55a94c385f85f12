import random
import re

from tablefit.llm import line_quality
from tablefit.llm.line_quality import judged, without_boilerplate

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words, seen, repeated = WORD.findall(text), {}, 0
    for k in range(len(words) - 4):
        seen.setdefault(tuple(words[k : k + 5]), []).append(k)
    covered = {k + i for at in seen.values() if len(at) > 1 for k in at for i in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_brute_force(spark):
    draw = random.Random(3)
    texts = ["\n".join(" ".join(draw.choice(["a", "b", "é#", "𝄞", "c|d"]) for _ in range(draw.randint(0, 9))) for _ in range(draw.randint(0, 12))) for _ in range(150)]
    texts += [None, "", " ", "\n\n", "\x0b\x0c a \r\n a \r", "one two three four", "x" * 100_000, "same words again and " * 4000, "\x1fa b c d"]
    rows = [(k, text, None if k % 9 == 0 else "host", 0) for k, text in enumerate(texts)] + [(1, texts[1], "host", 0)] * 2
    found = judged(spark.createDataFrame(rows, "doc_id long, text string, source string, key int")).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = measured(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row.base_failed and row.kept)


def test_shared_lines_go_and_copies_stay(spark):
    notice = "All rights reserved by the owner of this page and its 12 partners"
    own = lambda k, n: " ".join(f"w{chr(97 + i % 26)}{chr(97 + k % 26)}{chr(97 + k // 26)}{chr(97 + i // 26)}" for i in range(n))
    rows = [(k, f"{own(k, 20 + 6 * k)}\n{notice}", "a") for k in range(60)]
    rows += [(100 + k, f"{own(k, 4)}\n{notice}\n{notice}", "a") for k in range(5)]
    rows += [(200 + k, own(999, 50) + "\n" + own(998, 40), "a") for k in range(80)]
    rows += [(300, own(3, 30) + f"\n{notice}", "b")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, n_chars long")
    kept = {r.doc_id: r for r in without_boilerplate(docs).collect()}
    assert set(kept) == {r[0] for r in rows} - set(range(100, 105))
    assert all(kept[k].text == own(k, 20 + 6 * k) and kept[k].n_chars == len(kept[k].text) for k in range(60))
    assert kept[200].text == own(999, 50) + "\n" + own(998, 40) and notice in kept[300].text


def page(k):
    return " ".join(f"{chr(97 + k // 676)}{chr(97 + k // 26 % 26)}{chr(97 + k % 26)}{chr(97 + i)}" for i in range(20))


def test_notice_on_pages_of_one_length_goes(spark):
    rows = [(k, f"{page(k)}\nAll rights reserved by the owner", "a") for k in range(40)]
    kept = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {k: page(k) for k in range(40)}


def test_common_sentences_stay(spark):
    rows = [(k, f"{page(k)}\nAnd.", "small") for k in range(40)]
    rows += [(k, f"{page(k)}\nThis is how it went" if k < 1040 else page(k), "large") for k in range(1000, 6000)]
    kept = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {k: text for k, text, _ in rows}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judged(docs).count() == 0 and without_boilerplate(docs).columns == docs.columns
    assert line_quality.MIN_WORDS == 10
