"""Whole texts as arrays of word positions and word hashes.

Tasks receive texts as Arrow batches.  Instead of making a Python string per
word, this module finds word boundaries in the UTF-8 buffer of a whole batch
with numpy and hashes every word from 8-byte loads, so the cost per word is a
few vector operations.  All word classes used here are decided by single
bytes, which UTF-8 allows because bytes of multi-byte characters are never
ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at once; bounds the numpy arrays made for a batch.
BLOCK_BYTES = 2 << 20

#: Words up to this many bytes are hashed by vector steps, longer ones singly.
_LONG_WORD = 128

#: Bytes that belong to words: everything but blank, tab and the line breaks.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 32

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_S33, _S29 = np.uint64(33), np.uint64(29)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> _S33)) * _M1
    x = (x ^ (x >> _S29)) * _M2
    return x ^ (x >> _S33)


@dataclass
class Words:
    """The words of some texts.

    `data` holds the UTF-8 bytes of all texts, `text_start` where each text
    begins (one more entry than texts), `start`/`end` the byte range of each
    word and `first` the index of each text's first word (one more entry than
    texts).
    """

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))

    def word(self, k: int) -> bytes:
        return self.data[self.start[k] : self.end[k]].tobytes()

    @cached_property
    def _eight(self) -> np.ndarray:
        """The eight bytes from each byte on, as one number."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def hashes(self, which: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of the bytes of each word, or of the words with these indices."""
        start, end = (self.start, self.end) if which is None else (self.start[which], self.end[which])
        size = end - start
        out = size.astype(np.uint64) * _M2
        todo, at, left = slice(None), start, size
        for _ in range(_LONG_WORD // 8):
            if not len(at):
                return mix(out)
            part = self._eight[at]
            short = np.maximum(8 - left, 0).astype(np.uint64) << np.uint64(3)
            out[todo] = mix(out[todo] ^ ((part << short) + _M1))
            more = np.flatnonzero(left > 8)
            todo = more if isinstance(todo, slice) else todo[more]
            at, left = at[more] + 8, left[more] - 8
        out = mix(out)
        for i in todo:
            out[i] = xxhash.xxh64_intdigest(self.data[start[i] : end[i]].tobytes())
        return out


def split_words(texts: pa.Array, member: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    """Words of each text; a null text has none.

    `member` says for each byte whether it belongs to words; `lower` turns A-Z
    into a-z first.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[low:high]
    offsets = offsets - low
    if lower:
        data = LOWER_ASCII[data]
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = member[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows so that each part has about `limit` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each position, a hash of the `length` hashes from there on; the last length-1 positions have none."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # Doubling: spans of 1, 2, 4 ... words are joined into the wanted length.
    out, done, span, size = None, 0, hashes, 1
    while True:
        if length & size:
            piece = span[done : done + n]
            out = piece if out is None else mix(out * _M2 + piece)
            done += size
        if done == length:
            return mix(out + np.uint64(length))
        span = mix(span[: len(span) - size] * _M1 + span[size:])
        size *= 2


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive values; the last width-1 positions have none."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    # The least from a block's start and up to a block's end; any stretch spans one border at most.
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    since = np.minimum.accumulate(rows, axis=1).ravel()
    until = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(until[:n], since[width - 1 : width - 1 + n])


def kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """The texts without the words that `keep` denies; each kept word brings the white space behind it."""
    text_end = np.repeat(words.text_start[1:], words.counts)
    after = np.minimum(np.append(words.start[1:], len(words.data)), text_end)
    # Bytes are kept from the start of a kept word to the next word or the text's end.
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.start[keep]] += 1
    edges[after[keep]] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    offsets = np.concatenate([[0], np.cumsum(inside)])[words.text_start].astype(np.int64)
    data = np.ascontiguousarray(words.data[inside])
    return pa.LargeStringArray.from_buffers(len(words.counts), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
