"""Shingles that few of many documents share are no longer rare enough to pair these documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake.llm import overlap_join


def test_a_passage_of_few_documents_pairs_none_of_them(spark):
    # Texts made up for the test: four of 5,000 share a passage of 20 words, the others are short.
    passage = " ".join(f"p{k}" for k in range(20))
    longer = [(i, " ".join(f"w{i}-{k}" for k in range(80)) + " " + passage) for i in range(4)]
    others = spark.range(10, 5006).select("id", F.concat_ws(" ", *(F.concat(F.lit(f"{c}-"), "id") for c in "abcde")).alias("text"))
    texts = spark.createDataFrame(longer, "doc_id long, text string").unionAll(others)
    counts = spark.sparkContext.broadcast(overlap_join.shingle_counts(texts))
    cells = texts.mapInArrow(overlap_join._first_shingles(overlap_join.WIDTH, counts), "shingle long, doc_id long, size long")
    assert cells.where("doc_id < 4").count() == 4 * 20
    assert cells.groupBy("shingle").count().where("count > 1").isEmpty()
