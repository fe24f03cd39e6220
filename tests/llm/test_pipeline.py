"""Documents followed through every stage of the corpus pipeline. All texts and credentials are made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_through_all_stages(spark, scratch):
    rng = random.Random(9)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(60))
    texts = {i: prose() for i in range(10, 40)}
    secret = prose()
    texts |= {1: None, 2: "", 3: "too short", 4: "again " * 80, 50: texts[10], 51: texts[10] + " end", 60: f"{secret} password = hunter22 {secret[::-1]}"}
    rows = [(i, t, "en", "one", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + [rows[5]], SCHEMA)
    docs.write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")

    found = corpus_pipeline.run(spark, scratch).collect()
    # Rejected: null, empty, short and repetitive texts. Copies of 10 go; a repeated row stays with its twin.
    expected = {i: t for i, t in texts.items() if 10 <= i < 40} | {60: f"{secret} [assign] {secret[::-1]}"}
    assert {r.doc_id: r.text for r in found} == expected
    assert len(found) == len(expected) + 1
    assert all(r.n_pieces == len(r.pieces) > 0 for r in found)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(scratch + "/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(scratch + "/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
