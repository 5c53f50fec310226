"""The pipeline's stages keep the documents' columns and take effect."""

from __future__ import annotations

import corpus_pipeline


def test_stages_follow_each_other(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert 0 < docs.count() <= before
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.schema == first.schema
    assert docs.where("taken > 3 * size").isEmpty()


def test_copies_and_quotes_without_an_id_go(spark, texts, tmp_path):
    # Made-up documents: a row delivered twice, copies without an id and a quoted benchmark item without an id.
    quoted = texts[81][6000:8000]
    rows = [(i, texts[i], "xx") for i in range(10, 40)] + [(20, texts[20], "xx"), (None, texts[21], "xx"), (None, texts[21], None), (None, quoted, None)]
    spark.createDataFrame([(1, quoted)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for stage in (corpus_pipeline.keep_identified, corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_contaminated):
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "test")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(i, texts[i]) for i in range(10, 40)]
