"""Token counts of whole texts under a tokenizer file, without token ids.

A vocabulary's merges never cross ASCII white space, so the number of tokens
of a text is the sum over its white-space-separated pieces.  Each task finds
the distinct pieces of its texts, asks the tokenizer library once for each new
one, joins the counts back to the pieces of every document and sums them.  A
corpus repeats its words so often that this encodes a small part of the text,
and nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import Words, blocks, split_words

#: Pieces whose counts a task remembers; when full, it starts anew.
KNOWN_PIECES = 1_000_000

_BLOCK = 16 << 20


class _PieceCounts:
    """Counts of pieces, asked of the tokenizer once while remembered."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        self.pieces, self.counts = pa.array([], pa.large_string()), np.zeros(0, np.int64)

    def __call__(self, pieces: pa.Array) -> np.ndarray:
        at = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(at.is_null())
        if len(self.pieces) + len(new) > KNOWN_PIECES:
            self.forget()
            at, new = pc.index_in(pieces, value_set=self.pieces), pieces
        encoded = self.tokenizer.encode_batch_fast(new.to_pylist(), add_special_tokens=False)
        counts = np.fromiter((len(e) for e in encoded), np.int64, len(new))
        out = np.empty(len(pieces), np.int64)
        known = at.is_valid().to_numpy(zero_copy_only=False)
        out[known] = self.counts[at.drop_null().to_numpy()]
        out[~known] = counts
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.counts = np.concatenate([self.counts, counts])
        return out


def _pieces(words: Words) -> pa.Array:
    """Every word with the white space behind it, as a view of the text."""
    offsets = np.append(words.start, len(words.data)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(words.start), pa.py_buffer(offsets), pa.py_buffer(words.data))


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Bytes and tokens of each row's whole `text`.

    `tokenizer_json` is the content of a tokenizer file of the `tokenizers`
    library whose pre-tokenizer splits at white space.  Special strings inside
    texts count as that library counts them by default; no special tokens are
    added.  A null or empty text has 0 bytes and 0 tokens.  Repeated rows are
    counted each for itself; other columns are ignored.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _PieceCounts(source.value)
        for batch in blocks(batches, "text", _BLOCK):
            words = split_words(batch["text"])
            total = np.zeros(len(words.start) + 1, np.int64)
            if len(words.start):
                coded = _pieces(words).dictionary_encode()
                np.cumsum(counts(coded.dictionary)[coded.indices.to_numpy()], out=total[1:])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(words.text_start)), pa.array(np.diff(total[words.first]))],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long"
    )
