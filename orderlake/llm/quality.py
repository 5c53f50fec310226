"""Quality rules: repetition and distance to what each language usually looks like.

Every document gets two histograms, of its characters by class and of its
words: one bin per common word and one for all others.  The corpus gives one
reference of each kind per language.  A document passes if both histograms lie
near those of one language by the Jensen-Shannon distance.  Too few characters
say nothing and aren't compared; few words may lie farther away, as they vary
more by chance.  All of it is built-in column functions.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored, word_array

#: Classes that the characters of words fall into; all others are small ASCII letters.
CLASSES = {
    "capitals": "[A-Z]+",
    "non-ASCII letters": r"[\p{L}&&[^\x00-\x7F]]+",
    "digits": "[0-9]+",
    "stops": r"[.,;:!?'\"()-]+",
    "other": r"[^\p{L}0-9\x20\x09-\x0D.,;:!?'\"()-]+",
}

#: The most frequent words of English, French, German and Spanish.
COMMON_WORDS = """
a and are as be by for from in is it of on or that the this to was with
au dans de des du en est et la le les pas pour que qui sur un une
auf das dem den der die ein im ist mit nicht sich und von zu
con del el las los no para por se su una y
""".split()

SYMBOLS = r"[#*$%&|<>]+"

#: Stands for all words that aren't common, where those are named by their hashes.
OTHER_WORDS = 0

#: Least characters that a comparison needs.
LEAST_CHARACTERS = 200

#: Largest distances to the nearest language, of characters and of words.
FAR_CHARACTERS, FAR_WORDS = 0.35, 0.25

#: With fewer words than this the largest distance of words grows, by the square root as their chance variation does.
FEW_WORDS = 125

#: A language needs so many characters in the corpus to be a reference.
LEAST_REFERENCE = 10_000


def repeated_words(hashes: str, width: int = 8) -> list[tuple[str, Column]]:
    """Steps that count words inside windows of `width` words found twice or more in a text.

    `hashes` names a column with the hashes of a text's words.  Each step is a
    column that the next ones use; the last is `n_repeat_words`.
    """
    window = lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width)))
    whole = F.greatest(F.size(hashes) - width + 1, F.lit(0))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda x, i: F.coalesce(F.get("placed", i)["h"] == x["h"], F.lit(False))
    twice = F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).alias("last")),
        lambda done, i: F.struct((done["n"] + F.least(i - done["last"], F.lit(width))).alias("n"), i.alias("last")),
        lambda done: done["n"],
    )
    return [
        ("windows", F.slice(F.transform(hashes, window), F.lit(1), whole)),
        ("placed", F.when(repeats, placed)),
        ("starts", F.array_sort(F.transform(twice, lambda x: x["i"]))),
        ("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))),
    ]


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every row's whole `text`.

    `characters` counts the characters of each class, `common` each common word
    of the document, named by its hash, and the `OTHER_WORDS`.  A null text is
    like an empty one.
    """
    without = lambda pattern: F.length(F.regexp_replace("text", pattern, ""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\r\x0b\f"))) > 0)
    out = docs.select("doc_id", "lang", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    out = out.withColumn("words", word_array(F.col("text"))).withColumn("lines", lines)
    out = out.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    out = out.withColumn("found", F.filter("hashes", lambda h: h.isin([F.xxhash64(F.lit(w)) for w in COMMON_WORDS])))
    for name, step in repeated_words("hashes"):
        out = out.withColumn(name, step)
    for i, pattern in enumerate(CLASSES.values()):
        out = out.withColumn(f"class{i}", F.length("text") - without(pattern))
    out = out.withColumn("word_chars", F.length(F.array_join("words", "")))
    classes = [F.col(f"class{i}") for i in range(len(CLASSES))]
    bin_of = lambda word, n: F.struct(word.alias("word"), n.cast("double").alias("n"))
    count = lambda h: bin_of(h, F.size("found") - F.size(F.array_remove("found", h)))
    others = bin_of(F.lit(OTHER_WORDS).cast("long"), F.size("hashes") - F.size("found"))
    return out.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        (F.length("text") - without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.array(F.col("word_chars") - sum(classes, F.lit(0)), *classes).cast("array<double>").alias("characters"),
        F.concat(F.transform(F.array_distinct("found"), count), F.array(others)).alias("common"),
    )


def language_references(measured: DataFrame) -> dict[str, tuple[list[float], dict[int, float]]]:
    """Shares of the character classes and of the words per language, over all rows given."""
    labelled = measured.where("lang IS NOT NULL")
    classes = labelled.groupBy("lang").agg(*(F.sum(F.col("characters")[i]) for i in range(len(CLASSES) + 1)))
    words = labelled.select("lang", F.inline("common")).groupBy("lang", "word").agg(F.sum("n").alias("n"))
    common: dict[str, dict[int, float]] = {}
    for lang, word, n in words.toLocalIterator():
        common.setdefault(lang, {})[word] = n
    share = lambda n, counts: n / sum(counts)
    return {
        lang: ([share(n, counts) for n in counts], {w: share(n, common[lang].values()) for w, n in common[lang].items()})
        for lang, *counts in classes.toLocalIterator()
        if sum(counts) >= LEAST_REFERENCE
    }


def _term(p: Column, q: Column) -> Column:
    """What one bin adds to the Jensen-Shannon divergence, in bits."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (part(p) + part(q)) / 2


def _has_common_words(words: dict[int, float]) -> bool:
    """Whether a text without any common word is far from a language with these shares."""
    others = words[OTHER_WORDS]
    of_others = others * log2(2 * others / (1 + others)) if others else 0.0
    return (log2(2 / (1 + others)) + of_others + 1 - others) / 2 > FAR_WORDS**2


def nearest_language(references: dict[str, tuple[list[float], dict[int, float]]]) -> Column:
    """The nearest reference's Jensen-Shannon distances of `characters` and `common`, and how far off it is.

    `off` is the larger distance as a share of its limit.  A distance is null
    for too short a text, and all is null without references.  Languages that
    hardly use the common words would also be near to any list of rare words, so
    only documents with their label or without one are compared with them.
    """
    distance = lambda divergence: F.sqrt(F.greatest(divergence, F.lit(0.0)))
    limit = FAR_WORDS * F.sqrt(F.greatest(FEW_WORDS / F.greatest("n_words", F.lit(1)), F.lit(1.0)))
    found = [F.lit(None).cast("struct<off:double,by_class:double,by_word:double>")]
    for lang, (classes, words) in references.items():
        shares = [F.col("characters")[i] / F.col("word_chars") for i in range(len(classes))]
        divergence = sum((_term(p, F.lit(q)) for p, q in zip(shares, classes)), F.lit(0.0))
        by_class = F.when(F.col("word_chars") >= LEAST_CHARACTERS, distance(divergence))
        usual = F.create_map(*(F.lit(x) for pair in words.items() for x in pair))
        share = lambda x: F.coalesce(F.try_element_at(usual, x["word"]), F.lit(0.0))
        # A word that the document lacks adds half its share: all halves, less those of the words that it has.
        terms = F.transform("common", lambda x: _term(x["n"] / F.col("n_words"), share(x)) - share(x) / 2)
        by_word = F.when(F.col("n_words") > 0, distance(F.aggregate(terms, F.lit(0.5), lambda n, x: n + x)))
        off = F.greatest(by_class / FAR_CHARACTERS, by_word / limit)
        both = F.struct(off.alias("off"), by_class.alias("by_class"), by_word.alias("by_word"))
        found.append(both if _has_common_words(words) else F.when(F.coalesce(F.col("lang") == lang, F.lit(True)), both))
    return F.array_min(F.array(*found))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Quality measures of every document and whether to keep it.

    `base_failed` marks documents of under 20 words or with over 30% of their
    words in repeated windows.  The others are kept if some language is near
    in both histograms; the distances are those to the nearest.  References come
    from all documents with a `lang` that pass the base rules; without one to
    compare with, nothing is far.  Null and empty texts fail the base rules; repeated rows are judged
    each for itself.
    """
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = stored(text_measures(docs).withColumn("base_failed", base_failed), "quality")
    nearest = nearest_language(language_references(measured.where("NOT base_failed")))
    near = F.coalesce(F.col("nearest.off") <= 1, F.lit(True))
    return measured.withColumn("nearest", nearest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"),
        F.col("nearest.by_class").alias("class_distance"), F.col("nearest.by_word").alias("word_distance"),
    )
