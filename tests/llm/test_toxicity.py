import random

from tablefit.llm.toxicity import scored, train


# The insults and labels are made up for the test.
def test_unseen_documents_are_told_apart(spark):
    draw = random.Random(6)
    plain, rude, junk = [f"w{k}" for k in range(300)], ["oaf", "twit", "nitwit", "dolt"], ["buy", "now", "cheap"]
    rows, labels, truth = [], [], {}
    for k in range(1200):
        toxic, poor = draw.random() < 0.2, draw.random() < 0.2
        text = [draw.choice(plain) for _ in range(draw.randint(20, 200))]
        for _ in range(3):
            if toxic:
                text.insert(draw.randrange(len(text)), draw.choice(rude).upper() + ",")
            if poor:
                text.insert(draw.randrange(len(text)), draw.choice(junk))
        rows.append((k, " ".join(text), 0))
        truth[k] = toxic
        if k % 2:
            labels.append((k, int(not poor), int(toxic)))
    labels += [(1, None, None), (None, 1, 1), (5000, 1, 1)]
    rows += [(2000, None, 0), (2001, "", 0), (None, "oaf", 0), (2, rows[2][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = scored(docs, train(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    assert len(found) == len(rows)
    unseen = [(r.toxic, truth[r.doc_id]) for r in found if r.doc_id in truth and r.doc_id % 2 == 0]
    assert sum(a == b for a, b in unseen) / len(unseen) > 0.98
    assert not any(r.toxic for r in found if r.doc_id in (2000, 2001))


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.toxic for r in scored(docs, train(docs, labels)).collect()] == [False]
    assert scored(docs.where("false"), train(docs, labels)).count() == 0
