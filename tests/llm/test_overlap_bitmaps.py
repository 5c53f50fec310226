"""Bitmaps of shingle sets rule out pairs that are not similar, and no others."""

from __future__ import annotations

from orderlake.llm import overlap_join


def test_bitmaps_rule_out_only_pairs_that_are_not_similar(spark):
    # Texts made up for the test: the first one with the last words replaced.  104 words have 100 shingles.
    words = [f"w{k}" for k in range(104)]
    changed = {1: 0, 2: 5, 3: 11, 4: 12, 5: 40, 6: 60}
    docs = [(i, " ".join(words[: 104 - n] + [f"x{i}-{k}" for k in range(n)])) for i, n in changed.items()]
    texts = spark.createDataFrame(docs, "doc_id long, text string")
    pairs = spark.createDataFrame([(1, i) for i in changed if i > 1], "a long, b long")
    left = {row.b for row in overlap_join._not_ruled_out(pairs, texts, "bigint").collect()}
    similar = {row.b for row in overlap_join._similar(pairs, texts, "bigint").collect()}
    # Of 100 shingles in each, 89 are shared by the third text and 88 by the fourth.
    assert similar == {2, 3}
    assert similar <= left and not left & {5, 6}
