"""Links documents whose SimHash fingerprints differ in few bits.

The bits of a fingerprint are cut into segments that form a ring.  If two
fingerprints differ in fewer bits than there are segments, then from one of the
segments on every chain of j segments has fewer than j differing bits: the
first agrees, the first two differ in one bit at most, and so on.  Fingerprints
meet by two such segments, with each bit of the second turned once, and those
that fail on the longer chains go before all bits are compared.

Near copies by the thousand crowd these meeting places.  There each
fingerprint names all points within half the distance instead: two
fingerprints name a common point exactly if they are near enough, and a point
is near to a bounded number of fingerprints.  So the work per document has a
bound, however large its group is, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.tables import stored
from orderlake.llm.words import Words, blocks, split_words

WIDTH = 4
SEED = 42

#: Fingerprints with up to so many differing bits are linked; an even number.
DISTANCE = 4
SEGMENTS = DISTANCE + 1

#: A meeting place with more fingerprints than this is crowded: naming all near points costs less than comparing.
CROWD = 256

#: Bits are counted in lanes of 16, so at most this many hashes at a time.
_LANE = (1 << 16) - 1


def _joined(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words with one blank behind each, and where each starts and ends there."""
    size = words.end - words.start
    end = np.cumsum(size + 1) - 1
    data = np.full(end[-1] + 1 if len(end) else 0, 0x20, np.uint8)
    shift = np.repeat(end - words.end, size)
    at = np.arange(len(shift)) + np.repeat(words.start - (np.cumsum(size) - size), size)
    data[at + shift] = words.data[at]
    return data, end - size, end


def _majority_bits(hashes: np.ndarray, row: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the number whose bits are set in over half of the text's hashes."""
    sizes = np.bincount(row, minlength=texts)
    place = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
    parts = np.flatnonzero(place % _LANE == 0)
    found = np.zeros(texts, np.uint64)
    if not len(parts):
        return found
    for k in range(16):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & np.uint64(0x0001000100010001), parts)
        for lane in range(0, 64, 16):
            count = np.bincount(row[parts], ((lanes >> np.uint64(lane)) & np.uint64(_LANE)).astype(np.float64), texts)
            found |= (2 * count > sizes).astype(np.uint64) << np.uint64(k + lane)
    return found


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        words = split_words(batch["text"], lower=True)
        data, start, end = _joined(words)
        # Runs of WIDTH words, and the whole of texts with fewer.
        first = np.flatnonzero((words.room() >= WIDTH) | (np.arange(len(start)) == np.repeat(words.first[:-1], words.counts)))
        row = words.text_of_word()[first]
        last = np.minimum(first + WIDTH, words.first[1:][row]) - 1
        view = memoryview(data)
        hashes = [xxhash.xxh64_intdigest(view[a:b], SEED) for a, b in zip(start[first].tolist(), end[last].tolist())]
        found = _majority_bits(np.array(hashes, np.uint64), row, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _segment(number: int) -> range:
    number %= SEGMENTS
    return range(64 * number // SEGMENTS, 64 * (number + 1) // SEGMENTS)


def _chain(start: int, length: int) -> int:
    """The bits of so many consecutive segments."""
    return _signed(sum(1 << bit for k in range(length) for bit in _segment(start + k)))


def _places(bits: Column, turned: bool) -> Column:
    """Where a fingerprint meets others: the first segment of a chain and the bits of two segments.

    With `turned`, also with each bit of the second segment turned.
    """
    places = []
    for start in range(SEGMENTS):
        for turn in [0, *(1 << bit for bit in _segment(start + 1))] if turned else [0]:
            met = bits.bitwiseXOR(F.lit(_signed(turn))).bitwiseAND(F.lit(_chain(start, 2)))
            places.append(F.struct(F.lit(start).alias("start"), met.alias("met")))
    return F.array(*places)


def _all_chains_hold(differing: Column, start: Column) -> Column:
    """Whether chains of three and more segments from `start` on have fewer differing bits than segments."""
    holds = F.lit(True)
    for length in range(3, SEGMENTS + 1):
        chain = F.get(F.array(*[F.lit(_chain(k, length)) for k in range(SEGMENTS)]), start)
        holds = holds & (F.bit_count(differing.bitwiseAND(chain)) < length)
    return holds


def _grouped(fingerprints: DataFrame, links: DataFrame, node: str) -> DataFrame:
    """The fingerprints with the `group` that their `node` belongs to by these links."""
    found = components(links)
    group = F.coalesce("component", node).alias("group")
    columns = [c for c in fingerprints.columns if c != "group"]
    return stored(fingerprints.join(found, fingerprints[node] == found["node"], "left").select(*columns, group), "fingerprints")


def _links_to_lowest(fingerprints: DataFrame) -> DataFrame:
    """Pairs `a`, `b` of each fingerprint in `bits` and the lowest one that it meets, if they are near."""
    met = fingerprints.select("bits", F.explode(_places(F.col("bits"), False)).alias("place"))
    lowest = stored(met.groupBy("place").agg(F.min("bits").alias("a"), F.max("bits").alias("last")).where("a < last").drop("last"), "fingerprints")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("bits"))) <= DISTANCE
    return met.join(lowest, "place").where((F.col("a") < F.col("bits")) & near).select("a", F.col("bits").alias("b")).distinct()


def _links_of_groups(fingerprints: DataFrame) -> DataFrame:
    """Pairs `a`, `b` that connect all groups which have fingerprints near each other."""
    places = lambda turned: fingerprints.select("bits", "group", F.explode(_places(F.col("bits"), turned)).alias("place")).select("place.*", "bits", "group")
    resting, seeking = places(False), places(True)
    crowded = stored(resting.groupBy("start", "met").count().where(F.col("count") > CROWD).select("start", "met"), "fingerprints")
    calm = resting.join(crowded, ["start", "met"], "left_anti").select("start", "met", F.col("bits").alias("other"), F.col("group").alias("b"))
    near = _all_chains_hold(F.col("bits").bitwiseXOR(F.col("other")), F.col("start"))
    # A fingerprint seeks dozens of places, so these rows outgrow the table that Spark judges them by: they must not be broadcast.
    pairs = calm.hint("merge").join(seeking.hint("merge"), ["start", "met"]).where((F.col("group") != F.col("b")) & near).select(F.col("group").alias("a"), "b")

    in_crowd = stored(seeking.join(crowded, ["start", "met"], "left_semi").select("bits", "group").distinct(), "fingerprints")
    # Bit 64 stands for turning none.
    turn = lambda bit: F.expr(f"IF({bit} < 64, shiftleft(1L, {bit}), 0L)")
    points = in_crowd.select("*", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("i"))
    points = points.select("*", F.explode(F.sequence(F.least(F.col("i") + 1, F.lit(64)), F.lit(64))).alias("j"))
    points = points.select("group", F.col("bits").bitwiseXOR(turn("i")).bitwiseXOR(turn("j")).alias("point"))
    # Fingerprints that share a point are all near each other; there are at most as many as points near one fingerprint.
    shared = points.distinct().select(F.min("group").over(Window.partitionBy("point")).alias("a"), F.col("group").alias("b"))
    return pairs.unionByName(shared.where("a != b")).distinct()


def link_near_fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's `fingerprint` and `component_id`, the smallest document that links lead to.

    A bit of the fingerprint is set if it is in over half the XXH64 hashes of
    the text's runs of `WIDTH` words, repeats included.  Words lie between white
    space, A-Z is lower-cased; with fewer words, all of them are one run.  Null
    texts and texts without words have a fingerprint of zeros, which is linked
    like any other.  Documents are linked if up to `DISTANCE` bits differ.  Rows
    without a `doc_id` link others, but don't name a group; one of only such
    rows is null.  Repeated rows are returned as often as they occur, and other
    columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    marks = stored(texts.mapInArrow(_fingerprint, f"doc_id {key}, bits long"), "fingerprints")
    distinct = stored(marks.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprints")
    # Most near copies meet the lowest of them at once, which leaves few pairs to look for.
    grouped = _grouped(distinct, _links_to_lowest(distinct), "bits")
    grouped = _grouped(grouped, _links_of_groups(grouped), "group")
    names = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    # A table of its own lets Spark split the documents of a common fingerprint among tasks.
    named = stored(grouped.join(names, "group").select("bits", "component_id"), "fingerprints")
    return marks.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
