"""The corpus pipeline on small documents made up for the test."""

import random

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_keep_clean_documents(spark, tmp_path):
    rng = random.Random(6)

    def text(n=60):
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n))

    clean = [(i, text(), "en", f"s{i % 3}") for i in range(60)]
    item = text(20)
    near = clean[3][1].rsplit(" ", 1)[0] + " other"
    added = [(100, clean[0][1], "en", "s0"), (101, near, "en", "s1"), (102, text() + " " + item, "en", "s1"),
             (103, "12 34", "en", "s2"), (104, None, None, None)]
    rows = [(*r, len(r[1] or "")) for r in clean + added]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = [{103, 104}, {0}, {101}, {102}]
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for (name, stage), gone in zip(corpus_pipeline.STAGES, left):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == COLUMNS, name
        before, after = ({r.doc_id for r in d.select("doc_id").collect()} for d in (docs, kept))
        assert before - after == gone, name
        docs = kept
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= set(range(1, 60)) | {100} and all(1 <= r.copies <= 3 for r in mixed)
