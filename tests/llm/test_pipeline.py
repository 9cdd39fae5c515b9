"""The corpus pipeline from end to end on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, workdir):
    rng = random.Random(1)
    text = lambda: " ".join("".join(rng.choices("the ing and ou th er wh ly".split(), k=rng.randint(1, 4))) for _ in range(80)) + "."
    item, copy = text(), text()
    # The token is made up for the test.
    rows = [(i, text(), "en", "s", 1) for i in range(60)] + [(100, "123", None, "s", 1), (101, None, None, "s", 1), (102, copy, "en", "s", 1), (103, copy, "en", "s", 1),
            (104, copy, "en", "s", 1), (104, copy, "en", "s", 1), (105, text() + " " + item, "en", "s", 1), (106, text() + ' token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"', "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, workdir)
        assert out.columns == docs.columns, name
        out.write.parquet(f"{workdir}/{name}")
        docs = spark.read.parquet(f"{workdir}/{name}")
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(kept) == [*range(60), 102, 106] and kept[106].endswith('token = "[secret]"')
    assert docs.count() == corpus_pipeline.run(spark, workdir).where("restored").count() == 62
