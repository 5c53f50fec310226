"""Links documents whose word shingles overlap, by a sparse matrix product.

Documents and shingles form a sparse matrix of zeros and ones, and the product
with its transpose tells which documents share shingles.  Only part of it is
needed.  With the shingles of all documents in one order, rare ones first, two
documents that are similar enough share one of their first fifth.  So the
matrix keeps these first shingles only and is multiplied column by column.  The
later the first shared shingle comes in a document, the fewer can follow, so
each cell also has the largest size that a similar document can have there.

Large groups of near copies would fill the product with pairs.  Therefore each
document is first paired with one document of each of its columns alone, the one
with the fewest rare shingles, which most copies are near to.  The full product
leaves out pairs that these links connect already, and cells that fit no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.tables import split_by_ids, stored
from orderlake.llm.words import blocks, mix, runs, split_words

WIDTH = 5

#: Two sets are similar if their intersection is at least this many percent of their union.
PERCENT = 80

#: Shingles are counted by so many remainders of their hashes, whatever the number of documents,
#: and the counters are added up in parts of so many.
COUNTERS, PART = 1 << 20, 1 << 12

#: 64-bit words in the bitmap of a set.
BITMAP = 32


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of the distinct shingles of each text, in this order."""
    words = split_words(texts, lower=True)
    hashes, room, row = words.hashes(), words.room(), words.text_of_word()
    first = np.flatnonzero(room >= width)
    rows, found = [row[first]], [runs(hashes, width)[first]]
    for few in range(1, width):
        short = np.flatnonzero(words.counts == few)
        rows.append(short)
        found.append(runs(hashes, few)[words.first[short]])
    rows, found = np.concatenate(rows), np.concatenate(found)
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
    return rows[new], found[new]


def _set_marks(width: int):
    """Size and 128-bit hash of each text's set."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows, found = _shingles(batch["text"], width)
            sums = [np.zeros(batch.num_rows, np.uint64) for _ in range(2)]
            for k, total in enumerate(sums):
                np.add.at(total, rows, mix(found + np.uint64(k)))
            sizes = np.bincount(rows, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums)], ["doc_id", "n_shingles", "sum1", "sum2"]
            )

    return mark


def _counters(width: int):
    """How many shingles of some texts fall on each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in blocks(batches, "text"):
            total += np.bincount((_shingles(batch["text"], width)[1] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        parts = pa.ListArray.from_arrays(pa.array(np.arange(0, COUNTERS + 1, PART), pa.int32()), pa.array(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(COUNTERS // PART)), parts], ["part", "counts"])

    return count


def _added_up(counters: pa.Table) -> pa.Table:
    """One part of the counters of all texts."""
    total = sum(counts.values.to_numpy() for counts in counters["counts"])
    return pa.table({"part": counters["part"][:1], "counts": pa.array([total], pa.list_(pa.int64()))})


def shingle_counts(texts: DataFrame, width: int = WIDTH) -> np.ndarray:
    """About how often the shingles of each remainder occur, by which rare ones are told from frequent ones.

    Shingles share counters, so a count is too high by about as much for all of them.
    """
    schema = "part long, counts array<long>"
    parts = texts.mapInArrow(_counters(width), schema).groupBy("part").applyInArrow(_added_up, schema).toArrow().sort_by("part")
    return np.concatenate([np.zeros(0, np.int64), *(counts.values.to_numpy() for counts in parts["counts"])])


def _first_shingles(width: int, counts: Broadcast):
    """Of each set the shingles that a similar set must share one of, rare ones first.

    `most` is the largest size of a similar set if this is the first shingle that both have.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows, found = _shingles(batch["text"], width)
            often = counts.value[(found % np.uint64(COUNTERS)).astype(np.int64)]
            order = np.lexsort((found, often, rows))
            rows, found = rows[order], found[order]
            sizes = np.bincount(rows, minlength=batch.num_rows)
            place = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
            # A similar set has at least PERCENT of this one's shingles.
            first = place <= sizes[rows] - -(-sizes[rows] * PERCENT // 100)
            rows, place = rows[first], place[first]
            most = (100 + PERCENT) * (sizes[rows] - place) // PERCENT - sizes[rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[first].view(np.int64)), batch["doc_id"].take(pa.array(rows)), pa.array(sizes[rows]), pa.array(most)],
                ["shingle", "doc_id", "size", "most"],
            )

    return choose


def _bitmaps(width: int):
    """Size of each text's set and a bitmap in which each of its shingles sets one bit."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows, found = _shingles(batch["text"], width)
            at = np.unique(rows * (64 * BITMAP) + (mix(found) % np.uint64(64 * BITMAP)).astype(np.int64))
            word, first = np.unique(at // 64, return_index=True)
            bits = np.zeros(batch.num_rows * BITMAP, np.uint64)
            if len(at):
                bits[word] = np.bitwise_or.reduceat(np.uint64(1) << (at % 64).astype(np.uint64), first)
            offsets = np.arange(batch.num_rows + 1) * BITMAP
            bitmaps = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(bits.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.bincount(rows, minlength=batch.num_rows)), bitmaps], ["doc_id", "size", "bits"])

    return draw


def _whole_sets(width: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows, found = _shingles(batch["text"], width)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=batch.num_rows))])
            sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sets], ["doc_id", "shingles"])

    return collect


def _fit(a: str, b: str) -> Column:
    """Whether two cells of a column can hold the first shingle that similar sets share."""
    return (F.col(f"{a}.size") <= F.col(f"{b}.most")) & (F.col(f"{b}.size") <= F.col(f"{a}.most"))


def _open_cells(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """The cells that may fit one of another group in their column, with their `group`."""
    grouped = cells.join(groups, cells["doc_id"] == groups["node"], "left").select(
        "shingle", "doc_id", "size", "most", F.coalesce("component", "doc_id").alias("group")
    )
    # Of two cells that fit, that of the smaller set fits its own size as well.
    smallest = grouped.where("size <= most").groupBy("shingle").agg(F.min("size").alias("smallest"))
    fitting = stored(grouped.join(smallest, "shingle").where("smallest <= most").drop("smallest"), "overlap")
    mixed = fitting.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return stored(fitting.join(mixed.select("shingle"), "shingle"), "overlap")


def _of_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of all documents in some pairs."""
    return split_by_ids(texts, stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "overlap"))[0]


def _not_ruled_out(pairs: DataFrame, texts: DataFrame, key: str) -> DataFrame:
    """The pairs `a`, `b` that may be similar by their bitmaps.

    Each bit that only one of two sets has stands for a shingle, at least, that the other lacks.
    """
    bitmaps = stored(_of_pairs(pairs, texts).mapInArrow(_bitmaps(WIDTH), f"doc_id {key}, size long, bits array<long>"), "overlap")
    of = lambda name: bitmaps.select(F.col("doc_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("bits").alias(f"bits_{name}"))
    word = lambda name, k: F.get(f"bits_{name}", F.lit(k))
    lacking = lambda one, other: sum(F.bit_count(word(one, k).bitwiseAND(F.bitwise_not(word(other, k)))) for k in range(BITMAP))
    most = F.least(F.col("size_a") - lacking("a", "b"), F.col("size_b") - lacking("b", "a"))
    may_be = (100 + PERCENT) * most >= PERCENT * (F.col("size_a") + F.col("size_b"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(may_be).select("a", "b").distinct()


def _similar(pairs: DataFrame, texts: DataFrame, key: str) -> DataFrame:
    """The pairs `a`, `b` whose whole sets are similar.

    Most pairs are not, and go by their bitmaps, so few whole sets are moved.
    """
    pairs = stored(_not_ruled_out(pairs, texts, key), "overlap")
    sets = stored(_of_pairs(pairs, texts).mapInArrow(_whole_sets(WIDTH), f"doc_id {key}, shingles array<long>"), "overlap")
    of = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"of_{name}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    whole = F.size("of_a") + F.size("of_b") - both
    return pairs.join(of("a"), "a").join(of("b"), "b").where(100 * both >= PERCENT * whole).select("a", "b")


def link_overlapping(docs: DataFrame) -> DataFrame:
    """Each document's `n_shingles` and `component_id`, the smallest document that links lead to.

    A document's set holds the distinct runs of `WIDTH` words between white
    space, A-Z lower-cased; with fewer words, the whole text as one.  Two
    documents are linked if their intersection is at least `PERCENT` percent of
    their union.  Documents without words are linked with nothing.  Rows of one
    `doc_id` are one document and should have equal texts; each is returned.
    Rows without a `doc_id` link nothing: they get the group of documents with
    an equal set, or null.
    """
    context = docs.sparkSession.sparkContext
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    marks = stored(texts.mapInArrow(_set_marks(WIDTH), f"doc_id {key}, n_shingles long, sum1 long, sum2 long"), "overlap")
    # Documents of equal sets are one class, named by the first of them.
    classes = marks.where("n_shingles > 0").groupBy("sum1", "sum2", "n_shingles").agg(F.min("doc_id").alias("class"))
    # A table of its own lets Spark split the members of a large class among tasks.
    members = stored(marks.join(stored(classes, "overlap"), ["sum1", "sum2", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("class")), "overlap")
    different = split_by_ids(texts.where("doc_id IS NOT NULL"), members.where("doc_id != class").distinct())[1]

    counts = context.broadcast(shingle_counts(different))

    # The matrix without columns of a single document.
    # Dealt out once by column, the cells serve both the count and the join.
    schema = f"shingle long, doc_id {key}, size long, most long"
    cells = different.mapInArrow(_first_shingles(WIDTH, counts), schema).repartition("shingle")
    central = F.min(F.struct(F.col("size") / F.col("most"), "doc_id", "size", "most")).alias("central")
    columns = cells.groupBy("shingle").agg(central, F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    cells = stored(cells.join(columns.where("first < last").select("shingle", "central"), "shingle"), "overlap")

    to_central = cells.alias("cell").where((F.col("central.doc_id") != F.col("cell.doc_id")) & _fit("central", "cell"))
    pairs = to_central.select(F.col("central.doc_id").alias("a"), F.col("cell.doc_id").alias("b")).distinct()
    links = stored(_similar(stored(pairs, "overlap"), different, key), "overlap")

    open_cells = _open_cells(cells, components(links))
    left, right = open_cells.alias("l"), open_cells.alias("r")
    apart = left.join(right, (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.doc_id") < F.col("r.doc_id")) & (F.col("l.group") != F.col("r.group")) & _fit("l", "r"))
    pairs = apart.select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct()
    links = links.unionByName(_similar(stored(pairs, "overlap"), different, key))

    found = components(links)
    return members.join(found, members["class"] == found["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class").alias("component_id")
    )
