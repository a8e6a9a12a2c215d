"""The corpus pipeline from documents to token ids. All texts are made up for the test."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_texts_and_gives_them_back(spark, tmp_path):
    rng = random.Random(8)
    words = {"en": "the of and water house green river stone walking under light morning".split(),
             "de": "der und nicht wasser haus gruen fluss stein gehen unter licht morgen".split()}
    texts = [(i, " ".join(rng.choices(words[lang], k=60)) + f" {i}", lang) for i in range(400) for lang in [("en", "de")[i % 2]]]
    item = " ".join(rng.choices(words["en"], k=30))
    odd = [(400, texts[0][1], "en"), (400, texts[0][1], "en"), (401, None, "en"), (402, "", None), (403, texts[2][1] + " " + item, "en"),
           (404, texts[4][1][::-1], "en"), (None, texts[6][1] + " mail me@example.com " + " ".join(rng.choices(words["en"], k=40)), None)]
    docs = spark.createDataFrame([(*r, "s", "clash") for r in texts + odd], "doc_id long, text string, lang string, source string, component string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, frame in (("all", docs), ("none", docs.where("false"))):
        frame.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.read.parquet(f"{tmp_path}/benchmark.parquet").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    got = [(r["doc_id"], r["text"]) for r in corpus_pipeline.run(spark, f"{tmp_path}/all").collect()]
    clean = {(i, t) for i, t, _ in texts}
    assert len(clean & set(got)) >= 0.98 * len(clean)
    assert not {400, 401, 402, 403} & {i for i, _ in got}
    assert not any("me@example.com" in t or item in t for _, t in got)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
