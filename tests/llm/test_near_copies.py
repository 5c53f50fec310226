"""Many copies of one text that differ too much from each other are not all compared."""

from __future__ import annotations

import random

from orderlake.llm import overlap_join


def test_copies_with_many_words_of_their_own_pair_with_none(spark):
    # Texts made up for the test: 104 words have 100 shingles, and three changed words replace 15 of them.
    rng = random.Random(8)
    words = [f"w{k}" for k in range(104)]

    def copy(i: int, changed: int) -> str:
        places = rng.sample(range(4, 100, 6), changed)
        return " ".join(f"x{i}-{k}" if k in places else word for k, word in enumerate(words))

    schema = "shingle long, doc_id long, size long, most long"
    no_groups = spark.createDataFrame([], "node long, component long")

    def still_open(changes: list[int]) -> set[int]:
        texts = spark.createDataFrame([(i, copy(i, n)) for i, n in enumerate(changes)], "doc_id long, text string")
        counts = spark.sparkContext.broadcast(overlap_join.shingle_counts(texts))
        cells = texts.mapInArrow(overlap_join._first_shingles(overlap_join.WIDTH, counts), schema)
        return {row.doc_id for row in overlap_join._open_cells(cells, no_groups).select("doc_id").distinct().collect()}

    assert still_open([3] * 50) == set()
    # Two texts with one changed word each share 90 of 110 shingles.
    assert still_open([3] * 50 + [1, 1]) == {50, 51}
