"""What the filtering stages of the corpus pipeline keep. All texts and the password are made up for the tests."""

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, n_chars int"


def test_filters_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    words = lambda name, count: " ".join(f"{name}{i}" for i in range(count))
    item = words("question", 20)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(1, words("river", 80)), (2, words("river", 80) + " more"), (3, words("hill", 30) + " " + item + " end"),
             (4, words("lake", 30) + " password = hunter2hunter2 end"), (5, None), (6, ""), (None, words("river", 80))]
    docs = spark.createDataFrame([(i, text, len(text or "")) for i, text in texts], SCHEMA)
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_contaminated, corpus_pipeline.mask_secrets):
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "n_chars"]
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {1, 4, 5, 6, None}
    assert kept[1].text == texts[0][1] and kept[5].text is None and kept[6].text == ""
    assert "hunter2" not in kept[4].text and kept[4].text.startswith("lake0 lake1") and kept[4].n_chars == len(kept[4].text)
