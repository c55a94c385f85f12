"""All stages of the corpus pipeline in turn, over a few documents."""

import random

import corpus_pipeline


def test_each_stage_acts_and_clean_documents_stay(spark, tmp_path):
    draw = random.Random(12)

    def prose(n):
        return " ".join("".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 7))) for _ in range(n)) + "."

    question, copied = prose(40), prose(80)
    texts = {k: prose(70) for k in range(10)}
    # The password is made up for the test.
    texts |= {10: copied, 11: copied, 12: f"{prose(30)} {question} {prose(30)}", 13: "too short", 14: None, 15: f"{prose(60)} password = made4up5word6"}
    columns = "doc_id long, text string, lang string, source string, n_chars long, piece string, length string"
    spark.createDataFrame([(k, t, "en", "web", len(t or ""), "x", None) for k, t in texts.items()], columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = {r["doc_id"]: r["length"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(packed.keys() & {10, 11}) == 1
    assert packed.keys() - {10, 11} == {*range(10), 15}
    assert all(packed[k] == len(texts[k]) + 1 for k in range(10))
    assert packed[15] != len(texts[15]) + 1
