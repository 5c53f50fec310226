"""Language identification by naive Bayes over hashed character trigrams.

Training counts the trigrams of all labelled texts per language in one pass;
each task adds up its own counts first, so what is shuffled is a small fixed
table per task.  The table of log-probabilities has one row per language and
`BUCKETS` columns; it is sent to the tasks, which score whole batches of texts
with numpy.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.words import blocks

#: Columns of the log-probability table.
BUCKETS = 1 << 14

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray  # language x bucket


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the trigrams of all texts, where each text's begin, and which texts have a letter.

    Letters are lower-cased and anything else counts as a blank, as do the
    places before and after a text.  Trigrams around a blank middle say nothing
    about a language and get the extra bucket `BUCKETS`.
    """
    texts = pc.binary_join_element_wise("", pc.fill_null(pc.utf8_lower(texts), ""), " ", " ")
    sizes = pc.utf8_length(texts).to_numpy()
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[points]
    points = np.where(letter, points, np.uint32(32))
    first = np.concatenate([[0], np.cumsum(sizes)])
    before = np.concatenate([[np.uint32(32)], points[:-1]])
    after = np.concatenate([points[1:], [np.uint32(32)]])
    hashed = (before * np.uint32(0x9E3779B1)) ^ (points * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    hashed = ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(18)
    n_letters = np.concatenate([[0], np.cumsum(letter)])
    return np.where(letter, hashed, np.uint32(BUCKETS)), first, np.diff(n_letters[first]) > 0


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of (`text`, `lang`) that have both.

    Every distinct `lang` becomes a language, so the table grows with the
    number of labels, not with the rows.  Without rows the model knows no
    language and finds every text undetermined.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in blocks(batches, "text"):
            buckets, first, _ = _trigrams(batch["text"])
            coded = batch["lang"].dictionary_encode()
            languages = coded.dictionary.to_pylist()
            row = np.repeat(coded.indices.to_numpy(), np.diff(first)).astype(np.int64)
            counts = np.bincount(row * (BUCKETS + 1) + buckets, minlength=len(languages) * (BUCKETS + 1))
            texts = np.bincount(coded.indices.to_numpy(), minlength=len(languages))
            for i, language in enumerate(languages):
                one = counts[i * (BUCKETS + 1) : (i + 1) * (BUCKETS + 1)]
                one[BUCKETS] = texts[i]  # the last place holds the number of texts
                found[language] = found.get(language, 0) + one
        for language, counts in found.items():
            bucket = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(bucket), pa.string()), pa.array(bucket.astype(np.int32)), pa.array(counts[bucket])],
                ["lang", "bucket", "n"],
            )

    rows = (
        labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
        .where("text IS NOT NULL AND lang IS NOT NULL")
        .mapInArrow(count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts[np.searchsorted(languages, rows["lang"]) if len(rows) else [], rows["bucket"].astype(int)] = rows["n"]
    texts, grams = counts[:, BUCKETS], counts[:, :BUCKETS] + 0.5
    return LanguageModel(
        languages,
        np.log(texts / max(texts.sum(), 1)),
        np.log(grams / grams.sum(axis=1, keepdims=True)),
    )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row's `doc_id`, most probable language `lang_pred` and its probability `score`.

    Only `text` is looked at, all of it.  A null text or one without a letter
    gets `und` and score 0.  Of equally probable languages the first in code
    point order wins.  Repeated rows are scored each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        table = np.concatenate([known.log_probability, np.zeros((len(known.languages), 1))], axis=1)
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in blocks(batches, "text"):
            buckets, first, has_letter = _trigrams(batch["text"])
            best = np.full(batch.num_rows, len(known.languages))
            probability = np.zeros(batch.num_rows)
            if known.languages:
                # No text is empty here: each carries the blanks around it.
                sums = np.stack([np.add.reduceat(row[buckets], first[:-1]) for row in table], axis=1) + known.log_prior
                best = np.where(has_letter, sums.argmax(axis=1), best)
                share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                probability = np.where(has_letter, share, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names[best], pa.string()), pa.array(probability)],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        score, f"doc_id {kind}, lang_pred string, score double"
    )


def fold(key: str = "doc_id"):
    """A row's fold, 0 to 2, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3
