"""Removes passages that an earlier document already has.

The suffixes of all documents, one per word, form a suffix tree in which every
passage found twice is an inner node.  The tree is kept as tables and only as
far as needed.  Its first level groups suffixes by a prefix of half a passage.
To find the prefixes that matter, each document names, for every stretch of
the passage length, the prefix with the least hash inside: equal passages name
equal prefixes, and a prefix that only one document names leads to no repeat.
Only stretches with a shared prefix are followed to the second level, whose
nodes are as deep as a passage; the smallest document below such a node keeps
the passage.  Edges are labelled by 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import split_by_ids, stored, word_array
from orderlake.llm.words import Words, blocks, kept_texts, least_ahead, mix, runs, split_words

WINDOW = 50


def _windows(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all passages inside texts, the prefix each names, and the hashes of all prefixes."""
    prefixes = runs(hashes, length // 2)
    named = least_ahead(prefixes, length - length // 2 + 1)
    first = np.flatnonzero(words.room()[: len(named)] >= length)
    return first, named[first], prefixes


def _marks(length: int):
    """Per text: a 128-bit hash of its word sequence and the prefixes that it names."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = split_words(batch["text"])
            hashes, row = words.hashes(), words.text_of_word()
            place = (np.arange(len(row)) - words.first[row]).astype(np.uint64)
            sums = []
            for k in (1, 2):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + mix(place * np.uint64(2) + np.uint64(k))))])
                sums.append((total[words.first[1:]] - total[words.first[:-1]]).view(np.int64))
            first, named, _ = _windows(words, hashes, length)
            of = row[first]
            new = np.ones(len(of), bool)
            new[1:] = (named[1:] != named[:-1]) | (of[1:] != of[:-1])
            offsets = np.concatenate([[0], np.cumsum(np.bincount(of[new], minlength=batch.num_rows))])
            prefixes = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(named[new].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(words.counts >= length), *map(pa.array, sums), prefixes],
                ["doc_id", "long", "sum1", "sum2", "prefixes"],
            )

    return mark


def _deep_nodes(length: int):
    """The passages that name a shared prefix, by the two edges that lead to them."""

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = split_words(batch["text"])
            first, named, prefixes = _windows(words, words.hashes(), length)
            shared = np.unique(batch["prefixes"].flatten().to_numpy()).view(np.uint64)
            first = first[np.isin(named, shared)]
            row = np.searchsorted(words.first, first, "right") - 1
            edges = prefixes[first], prefixes[first + length - length // 2]
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array(e.view(np.int64)) for e in edges),
                    *(batch[c].take(pa.array(row)) for c in ("doc_id", "version")),
                    pa.array((first - words.first[row]).astype(np.int32)),
                ],
                ["edge1", "edge2", "doc_id", "version", "at"],
            )

    return descend


def _without_passages(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            words = split_words(batch["text"])
            starts = batch["starts"]
            first = starts.flatten().to_numpy() + np.repeat(words.first[:-1], starts.value_lengths().to_numpy())
            edges = np.zeros(len(words.start) + 1, np.int32)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + length, -1)
            kept = pc.if_else(pc.is_valid(batch["text"]), kept_texts(words, np.cumsum(edges[:-1]) == 0), None)
            yield pa.RecordBatch.from_arrays([kept, batch["text"], batch["row"]], ["text", "old_text", "row"])

    return remove


def remove_repeats(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """The documents without the passages that a document of smaller `doc_id` has.

    A passage is `length` (an even number) consecutive words of one document,
    compared as they are.  Every word inside such a passage goes, with the white
    space behind it; all passages are judged on the texts as given.  Returns all
    rows and columns of `docs` with the remaining `text`, and `old_text`.  Null
    texts stay null.  Rows of the same `doc_id` don't remove each other's words;
    their passages count as one document's, also if the texts differ.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.drop("old_text")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    marks = stored(
        texts.mapInArrow(_marks(length), f"doc_id {key}, long boolean, sum1 long, sum2 long, prefixes array<long>").where("long"), "repeats"
    )
    # Of equal texts the first stands for all; nothing is left of the others.
    firsts = marks.groupBy("sum1", "sum2").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    copies = marks.select("doc_id").join(firsts, "doc_id", "left_anti").distinct()
    named = marks.join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("prefixes").alias("prefix"))
    shared = named.groupBy("prefix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    branches = stored(
        named.join(shared.select("prefix"), "prefix").groupBy("doc_id").agg(F.collect_set("prefix").alias("prefixes")), "repeats"
    )
    # Only documents with a shared prefix are read on; the row keeps their other columns apart.
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"))
    # Rows of one `doc_id` may have different texts, each with passages of its own.
    followed = split_by_ids(rows, branches)[0].join(branches, "doc_id").withColumn("version", F.xxhash64("text"))
    followed = stored(followed, "repeats")

    passages = followed.select("doc_id", "version", "text", "prefixes").mapInArrow(
        _deep_nodes(length), f"edge1 long, edge2 long, doc_id {key}, version long, at int"
    )
    nodes = passages.groupBy("edge1", "edge2").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    # A table of its own lets Spark split the passages of a hot node among tasks.
    later = passages.join(stored(nodes, "repeats"), ["edge1", "edge2"]).where("doc_id > owner")
    starts = stored(later.groupBy("doc_id").agg(F.collect_set(F.struct("version", "at")).alias("starts")), "repeats")
    own = F.transform(F.filter("starts", lambda s: s["version"] == F.col("version")), lambda s: s["at"]).alias("starts")

    row_type = rows.schema["row"].dataType.simpleString()
    cut = followed.join(starts, "doc_id").select("text", own, "row").mapInArrow(_without_passages(length), f"text string, old_text string, row {row_type}")
    others = split_by_ids(rows, copies.unionByName(starts.select("doc_id")))[1]
    # Other rows of such a `doc_id` are too short for a passage.
    left = F.when(F.size(word_array(F.col("text"))) < length, F.col("text")).otherwise("")
    emptied = split_by_ids(rows, copies)[0].select(left.alias("text"), F.col("text").alias("old_text"), "row")
    kept = others.select("text", F.col("text").alias("old_text"), "row").unionByName(emptied).unionByName(cut)
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return kept.select(*columns, "old_text")
