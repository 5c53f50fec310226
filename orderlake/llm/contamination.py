"""Finds passages of benchmark items inside documents.

The search is Wu and Manber's multi-pattern search with words as symbols.  A
test string is a window of consecutive words of an item.  For each length of
test string, a table says for every pair of words how far its last occurrence
lies from the end of any test string.  A search position whose last two words
are in no test string can jump by almost the whole length; only where they end
a test string, the strings in the bucket of that pair are compared with the
text.  Many positions are moved at once with numpy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import ALPHANUMERIC, Words, blocks, mix, split_words

WINDOW = 13

#: Bytes of item texts that one search loads; larger sets are searched in several passes.
ITEMS_BYTES = 32 << 20

_STRETCH = 256  # windows that one moving position covers
_SLOTS = 1 << 20


class _Strings:
    """Test strings of one length with their shift table and suffix buckets."""

    def __init__(self, length: int, strings: dict[bytes, set[str]]):
        self.length, self.block = length, min(2, length)
        self.shift = np.full(_SLOTS, length - self.block + 1, np.int16)
        self.buckets: dict[int, dict[bytes, set[str]]] = defaultdict(dict)
        words = split_words(pa.array([s.decode() for s in strings], pa.string()), ALPHANUMERIC)
        for last in range(self.block - 1, length):
            slot = self.slots(words, words.first[:-1] + last)
            np.minimum.at(self.shift, slot, length - 1 - last)
        for (string, items), place in zip(strings.items(), slot.tolist()):
            self.buckets[place][string] = items

    def slots(self, words: Words, last: np.ndarray) -> np.ndarray:
        """Table places of the blocks that end at these words."""
        out = words.hashes(last)
        if self.block == 2:
            out = mix(out + mix(words.hashes(last - 1)))
        return (out % np.uint64(_SLOTS)).astype(np.int64)

    def search(self, words: Words) -> Iterator[tuple[int, set[str]]]:
        """First word and items of each occurrence."""
        # Ends of windows, cut into stretches that are searched side by side.
        ends, windows = words.first[:-1] + self.length - 1, words.counts - self.length + 1
        pieces = np.maximum(-(-windows // _STRETCH), 0)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = np.repeat(ends, pieces) + nth * _STRETCH
        stop = np.minimum(at + _STRETCH, np.repeat(words.first[1:], pieces))
        while len(at):
            slot = self.slots(words, at)
            jump = self.shift[slot]
            for i in np.flatnonzero(jump == 0):
                first = int(at[i]) - self.length + 1
                text = b" ".join(words.word(k) for k in range(first, first + self.length))
                if (items := self.buckets[int(slot[i])].get(text)) is not None:
                    yield first, items
            at = at + np.maximum(jump, 1)
            left = at < stop
            at, stop = at[left], stop[left]


def _test_strings(items: list[tuple[str | None, str | None]], window: int) -> list[_Strings]:
    found: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    words = split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
    for (item, _), a, b in zip(items, words.first, words.first[1:]):
        own = [words.word(k) for k in range(a, b)]
        length = min(window, len(own))
        for k in range(len(own) - length + 1 if own else 0):
            found[length][b" ".join(own[k : k + length])] |= {item} - {None}
    return [_Strings(length, strings) for length, strings in sorted(found.items())]


def _searcher(items: Broadcast, window: int, kept: list[str]):
    """Adds the occurrences of these items to each batch's `spans` and `items`."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = _test_strings(items.value, window)
        for batch in blocks(batches, "text"):
            words = split_words(batch["text"], ALPHANUMERIC, lower=True)
            spans, found = batch["spans"].to_pylist(), [set(x) for x in batch["items"].to_pylist()]
            for test in tests:
                for first, ids in test.search(words):
                    row = int(np.searchsorted(words.first, first, "right")) - 1
                    start = first - int(words.first[row])
                    spans[row].append({"first": start, "after": start + test.length})
                    found[row] |= ids
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c] for c in kept),
                    pa.array(words.counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64())]))),
                    pa.array([sorted(x) for x in found], pa.list_(pa.string())),
                ],
                [*kept, "n_words", "spans", "items"],
            )

    return search


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    with A-Z lower-cased.  A passage is `window` consecutive words of an item,
    or the whole item if it has fewer.  Returns `doc_id`, `n_words`, `n_hit`
    (words inside an occurrence) and `items` (sorted ids, as text, of the items
    with an occurrence).  Null and empty texts have no words; items without
    words occur nowhere; an item without an id still counts for `n_hit`, and
    items of the same id count as one.  Each document row is judged for itself.

    Benchmarks are small beside a corpus.  One of over `ITEMS_BYTES` is cut by
    item into parts that are searched one after the other.
    """
    items = items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = size // ITEMS_BYTES + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    key = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    spans_type = "array<struct<first:long,after:long>>"

    out = docs.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        F.array().cast(spans_type).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for k in range(parts):
        # All but the last pass hand the text on to the next.
        text = ["text"] if k < parts - 1 else []
        own = [tuple(r) for r in items.where(part == k).collect()]
        schema = ", ".join([key, *(f"{t} string" for t in text), f"n_words long, spans {spans_type}, items array<string>"])
        out = out.mapInArrow(_searcher(docs.sparkSession.sparkContext.broadcast(own), window, ["doc_id", *text]), schema)
    # The spans in order of their first words; each adds what lies behind those before it.
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("after")),
        lambda done, s: F.struct(
            (done.n + F.greatest(s.after - F.greatest(s.first, done.after), F.lit(0))).alias("n"),
            F.greatest(s.after, done.after).alias("after"),
        ),
        lambda done: done.n,
    )
    return out.select("doc_id", "n_words", covered.alias("n_hit"), F.array_sort("items").alias("items"))
