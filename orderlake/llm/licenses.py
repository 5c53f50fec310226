"""Finds out which licences texts are under, by conditional compression.

Parts of a text that speak of licences or rights are compressed with each licence's
wording as a raw zstandard dictionary.  The more bytes a licence saves, the closer
the part is to it.  The licences are then compared word by word, closest first: one
is named if a telling passage of its text is there without a difference, or if the
part states its name as the licence.  If none is, the closest one is given as similar.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.licence_texts import LICENCES, Licence
from orderlake.llm.words import blocks

#: What a part of a text must contain to be compared.
SIGNS = (
    r"(?i)licen[cs]|rights\s+reserved|redistribution|permission\s+(?:is|to)|written\s+permission|unencumbered|creative\s+commons"
    r"|\b(?:[al]?gpl|mpl|cc0|cc.by)"
)

#: Least share that a similar licence saves of the bytes that the usual phrases leave of a part.
LEAST_SAVED = 0.25

#: Words kept on each side of a sign, more than any telling passage has.
AROUND = 40

#: What is looked at before a name, in characters, to see if it is stated or turned down.
BEFORE = 300

#: Phrases that state a licence, whichever it is.
_PHRASES = ("This project is licensed under the terms of the {}.", "Released under the {}, version", "SPDX-License-Identifier: {}")

# Marks of comments and quotes before a line.
_MARKS = re.compile(r"(?://+|#+|/?\*+/?|--+>?|;+|%+|<!--+|>+|dnl\b|rem\b)[ \t]*", re.I)
_SENTENCE_END = re.compile(r"\n\s*\n|(?<=[.!?])\s+(?=[A-Z])")
_SIGN = re.compile(SIGNS)
_WORD = re.compile(r"\w+")
_TURNED_DOWN = re.compile(r"\b(?:not|never|no longer|isn t|aren t|wasn t|cannot|nor|instead of|rather than)(?! only\b)(?:(?! but\b) \w+){0,7} ?$")
_STATED = re.compile(r"^(?:the |gnu )*$|\b(?:under|licen[cs]e[sd]?|identifier|terms of)\b")
_IDENTIFIED = re.compile(r"\b(?:under|licen[cs]e[sd]?|identifier)(?: the)?(?: [^.]{1,60} (?:or|and))? $")


def _words(text: str) -> str:
    return " ".join(_WORD.findall(text.lower()))


_PASSAGES = [re.compile("|".join(rf"\b{_words(p)}\b" for p in licence.passages) or "(?!)") for licence in LICENCES]
_NAMES = [re.compile(rf"\b(?:{'|'.join(licence.patterns) or '(?!)'})\b") for licence in LICENCES]
_IDENTIFIERS = [re.compile(rf"\b{_words(licence.name)}\b") for licence in LICENCES]


@lru_cache(maxsize=1)
def _compressors() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    """Compressors that know nothing, only the usual phrases, and the wording of each licence within them."""

    def knowing(*texts: str) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(" ".join(texts).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=9, write_content_size=False, dict_data=known)

    def wording(licence: Licence) -> zstandard.ZstdCompressor:
        named = (phrase.format(title) for phrase in _PHRASES for title in (*licence.titles, licence.name))
        return knowing(*licence.passages, licence.rest, *named)

    phrases = knowing(*(phrase.format("License") for phrase in _PHRASES))
    return zstandard.ZstdCompressor(level=9, write_content_size=False), phrases, [wording(licence) for licence in LICENCES]


def _parts(sentence: str) -> Iterator[str]:
    """The words around the signs in a sentence; near ones in one part."""
    starts = [word.start() for word in re.finditer(r"\S+", sentence)]
    low = high = 0
    for sign in _SIGN.finditer(sentence):
        word = bisect_right(starts, sign.start())
        if word - AROUND > high:
            if high:
                yield sentence[starts[low] : starts[high]]
            low = word - AROUND
        high = min(word + AROUND, len(starts) - 1)
    yield sentence[starts[low] :] if high == len(starts) - 1 else sentence[starts[low] : starts[high]]


def _stated(k: int, words: str) -> bool | None:
    """Whether the words put a work under licence number k: None if they don't name it, False if they turn it down."""
    if _PASSAGES[k].search(words):
        return True
    answer = None
    for names, stated in ((_NAMES[k], _STATED), (_IDENTIFIERS[k], _IDENTIFIED)):
        for name in names.finditer(words):
            before = words[max(name.start() - BEFORE, 0) : name.start()]
            if _TURNED_DOWN.search(before):
                answer = False
            elif stated.search(before):
                return True
    return answer


def _compare(part: str) -> tuple[frozenset[str], frozenset[str]]:
    alone, phrases, given = _compressors()
    data = " ".join(part.split()).encode("utf-8", "replace")
    size = len(alone.compress(data))
    ranked = sorted((len(compressor.compress(data)), k) for k, compressor in enumerate(given))
    words = _words(part)
    answers = {k: _stated(k, words) for left, k in ranked if left < size}
    named = frozenset(LICENCES[k].name for k, answer in answers.items() if answer)
    least, closest = ranked[0]
    usual = min(size, len(phrases.compress(data)))
    if named or False in answers.values() or usual - least < LEAST_SAVED * usual:
        return named, frozenset()
    return named, frozenset([LICENCES[closest].name])


_compare_short = lru_cache(maxsize=10_000)(_compare)


def _sentences(text: str) -> list[str]:
    """The text without comment marks, cut at blank lines and the ends of sentences."""
    lines = (line.strip() for line in text.split("\n"))
    return _SENTENCE_END.split("\n".join(line[m.end() :] if (m := _MARKS.match(line)) else line for line in lines))


def find_licences(sentence: str) -> tuple[frozenset[str], frozenset[str]]:
    """The licences that a sentence states, and without any the one whose wording is close to it.

    Lines without a full stop, as in lists, may be sentences of their own, so
    they are also compared one by one.
    """
    lines = [line for line in sentence.split("\n") if _SIGN.search(line)] if "\n" in sentence else []
    parts = {part for own in (sentence, *lines) if _SIGN.search(own) for part in _parts(own)}
    found = [_compare_short(part) if len(part) < 2_000 else _compare(part) for part in parts]
    named = frozenset().union(*(names for names, _ in found))
    return named, frozenset() if named else frozenset().union(*(names for _, names in found))


def scan_text(text: str) -> tuple[int, list[str], list[str]]:
    """The number of sentences compared, the licences stated and those that are only similar."""
    found = [find_licences(sentence) for sentence in _sentences(text) if _SIGN.search(sentence)]
    stated = Counter(name for names, _ in found for name in names)
    similar = {name for _, names in found for name in names} - stated.keys()
    # The three-clause text is the two-clause text and one sentence more.
    if stated["BSD-2-Clause"] <= stated["BSD-3-Clause"]:
        del stated["BSD-2-Clause"]
    return len(found), sorted(stated), sorted(similar)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences stated in each row's whole `text`.

    Returns `doc_id`, `n_notices` (sentences compared), `licenses` (those that the
    text states) and `similar` (those whose wording is only close to a sentence),
    both sorted and without repeats.  Licences that a text turns down ("not under
    the ...") are in neither.  Null and empty texts state none; repeated rows are
    scanned each for itself.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = [(0, [], [])] * batch.num_rows
            with_sign = pc.fill_null(pc.match_substring_regex(batch["text"], SIGNS), False)
            for row in pc.indices_nonzero(with_sign).to_pylist():
                found[row] = scan_text(batch["text"][row].as_py())
            counts, stated, similar = zip(*found) if found else ((), (), ())
            texts = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(stated, texts), pa.array(similar, texts)],
                ["doc_id", "n_notices", "licenses", "similar"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, n_notices long, licenses array<string>, similar array<string>"
    )
