"""The corpus pipeline keeps the columns of its documents. Texts are made up for the test; "grumbold" stands for an insult."""

import random

import corpus_pipeline


def test_stages_keep_all_columns(spark, tmp_path):
    rng = random.Random(9)

    def text():
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40)) + "."

    clean, toxic = [text() for _ in range(120)], [text().replace(" ", " grumbold ", 3) for _ in range(60)]
    rows = [(i, t, f"s{i % 2}", f"score {i}", i * 10, f"target {i}", i) for i, t in enumerate([*clean, *toxic, clean[0], clean[1] + " End.", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score string, size long, target string, document long")
    marks = [(i, 1, int(120 <= i < 180)) for i in range(180)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    known = {r[0]: r for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        found = docs.collect()
        assert found and all(tuple(r) == known[r.doc_id] for r in found), name
        docs = spark.createDataFrame([tuple(r) for r in found], docs.schema)
        assert not any(120 <= r.doc_id < 180 for r in found), name
    ids = {r.doc_id for r in found}
    assert ids == set(range(120))
