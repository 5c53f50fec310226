"""Corpus operators against plain Python versions over small made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.contamination import find_contamination
from orderlake.llm.language import fit_language_model, predict_language
from orderlake.llm.mixing import mix_sources
from orderlake.llm.overlap_join import link_overlapping
from orderlake.llm.quality import judge_quality
from orderlake.llm.repeats import remove_repeats
from orderlake.llm.tokens import count_tokens
from orderlake.llm.urls import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_quality_measures_equal_plain_counts(docs, texts):
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_rejects_symbols_and_keeps_prose(spark):
    # Made-up prose and the same with made-up junk behind every word.
    rng = random.Random(3)
    nouns = [a + b for a in ("cat", "river", "house", "sun", "garden", "letter") for b in ("", "s", "er", "ing", "ly", "side", "man", "work")]
    prose = [" ".join(f"the {rng.choice(nouns)} is in {rng.choice(nouns)} and" for _ in range(20)) for _ in range(100)]
    junk = [" ".join(f"{w}###$$$%%%" for w in text.split()) for text in prose[:3]]
    rows = [(i, text, "en") for i, text in enumerate(prose + junk)]
    found = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == {100, 101, 102}


def test_quality_rejects_lists_of_rare_words_and_keeps_every_language(spark):
    # Made-up texts: English-like prose, lists of its nouns, and prose of a language without any listed word.
    rng = random.Random(4)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(4, 9)))
    prose = [" ".join(f"the {word('aeinrst')} {word('aeinrst')} {word('aeinrst')} is in" for _ in range(40)) for _ in range(60)]
    lists = [" | ".join(word("aeinrst") for _ in range(300)) for _ in range(3)]
    russian = [" ".join(word("авеинорст") for _ in range(200)) for _ in range(60)]
    short = ["the " + " ".join(word("aeinrst") for _ in range(9)) + " is in " + " ".join(word("aeinrst") for _ in range(9))]
    rows = [(t, "en") for t in prose + lists] + [(t, "ru") for t in russian] + [(russian[0][::-1], None), (short[0], "en")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in judge_quality(docs).collect() if not r.kept} == {60, 61, 62}


def test_overlap_groups_equal_brute_force(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_overlapping(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_rows_without_id_break_no_links(spark, texts):
    words = texts[81].split()[1:101]
    near = lambda k: " ".join([*words[:k], "other", *words[k:]])
    rows = [(None, near(0)), (5, near(30)), (9, near(60)), (None, near(60)), (None, "on its own")]
    found = link_overlapping(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("5", "5"), ("9", "5"), ("None", "5"), ("None", "None"), ("None", "None")]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 60)] + [(3, 2), (2, 2)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{k: 10 for k in range(10, 61)}, 2: 2, 3: 2}


def test_repeats_equal_brute_force(docs, texts):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    owner = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            owner.setdefault(tuple(words[i][k : k + 50]), i)
    result = remove_repeats(docs)
    assert result.columns == [*docs.columns, "old_text"]
    for r in result.collect():
        own, gone = words[r.doc_id], set()
        for k in range(len(own) - 49):
            if owner[tuple(own[k : k + 50])] < r.doc_id:
                gone.update(range(k, k + 50))
        assert WORD.findall(r.text or "") == [w for k, w in enumerate(own) if k not in gone]
        assert r.old_text == texts[r.doc_id]
        assert gone or r.text == r.old_text


def test_repeats_of_rows_with_one_id(spark, texts):
    # Made-up rows: one id with a long, a short and another long text, which repeat an earlier document in different places.
    words = texts[81].split()[1:2000]
    say = lambda a, b: " ".join(words[a:b])
    own = f"own start {say(500, 560)} own end"
    rows = [(1, say(0, 300)), (2, f"{say(1000, 1400)} {say(100, 200)}"), (2, "short"), (2, f"{say(20, 80)} new"), (2, own), (3, own), (2, None), (3, "few"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, "-" if r.text is None else " ".join(r.text.split())) for r in remove_repeats(docs).collect())
    assert found == sorted([(1, say(0, 300)), (2, say(1000, 1400)), (2, "short"), (2, "new"), (2, own), (3, ""), (2, "-"), (3, "few"), (3, "-")])


def test_contamination_equals_brute_force(spark, docs, texts):
    items = [(1, " ".join(texts[15].split()[3:40])), (2, texts[60]), (2, "A, b; C"), (None, "one"), (4, None), (5, "..."), (6, "a b c")]
    tests = defaultdict(set)
    for item, text in items:
        words = ITEM_WORD.findall((text or "").translate(LOWER))
        size = min(13, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            tests[tuple(words[k : k + size])].add(item)
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        words, hit, ids = ITEM_WORD.findall((texts[r.doc_id] or "").translate(LOWER)), set(), set()
        for size in {len(t) for t in tests}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in tests:
                    hit.update(range(k, k + size))
                    ids |= tests[tuple(words[k : k + size])]
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(str(i) for i in ids - {None}))


def test_large_benchmarks_are_searched_in_parts(spark, docs, texts, monkeypatch):
    items = spark.createDataFrame([(i, texts[i]) for i in range(10, 40)], "item_id long, text string")
    whole = sorted(find_contamination(docs, items).collect())
    monkeypatch.setattr("orderlake.llm.contamination.ITEMS_BYTES", 10_000)
    assert sorted(find_contamination(docs, items).collect()) == whole


def test_tokens_equal_the_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    extra = [(500, "a<|endoftext|>b <|endoftext|>"), (501, "tab nbsp wide é ́x"), (502, "don't 12345 \U0001f600!")]
    with open(path, encoding="utf-8") as file:
        more = docs.sparkSession.createDataFrame(extra, "doc_id long, text string")
        got = count_tokens(docs.select("doc_id", "text").unionByName(more), file.read()).collect()
    for r in got:
        text = (texts | dict(extra))[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))


def test_language_of_unseen_texts(spark):
    # Made-up words of two made-up languages.
    say = lambda parts, n: " ".join(parts[(n * k + k * k) % len(parts)] for k in range(12))
    languages = {"xx": ["kalo", "mika", "loka", "tamo", "kim"], "yy": ["zwerg", "schutz", "grunz", "zwist", "strz"]}
    rows = [(lang, say(parts, n)) for lang, parts in languages.items() for n in range(40)]
    model = fit_language_model(spark.createDataFrame([*rows, (None, "x"), ("xx", None)], "lang string, text string"))
    unseen = [(1, "kalomi takalo lokami"), (2, "schwerg zwutz"), (3, "123 !?"), (4, None), (5, "")]
    found = {r.doc_id: r for r in predict_language(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()}
    assert [found[k].lang_pred for k in range(1, 6)] == ["xx", "yy", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[1].score > 0.9


def test_mix_meets_its_targets(spark):
    rows = [(i, ("a", "b", "c", None)[min(i % 7, 3)], i % 50, (None, 2.0, 0.0)[i % 3]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    mixed = mix_sources(docs).collect()
    assert sorted(mixed) == sorted(mix_sources(docs.repartition(5)).collect())
    total, taken, target = sum(r[2] for r in rows), Counter(), {}
    for r in mixed:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.target <= 3 * r.source_size
    assert abs(sum(target.values()) - total) < 1
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_urls_follow_rules_then_the_list(spark):
    urls = {
        1: ("https://A.Bad.com/x?y", "a.bad.com", "/x", None, "block"),
        2: ("http://bad.com.org", "bad.com.org", "", None, "allow"),
        3: ("http://x.good.org/en/1#z", "x.good.org", "/en/1", "good.org/en/", "block"),
        4: ("http://good.org/fr/", "good.org", "/fr/", "org/", "allow"),
        5: ("no scheme", "", "", None, "allow"),
        6: (None, "", "", None, "allow"),
        7: ("http://notbad.com/", "notbad.com", "/", None, "allow"),
    }
    more = {100 + k: (f"http://h{k}.net/", f"h{k}.net", "/", None, "block" if k % 3 == 0 else "allow") for k in range(3000)}
    urls |= more
    blocked = spark.createDataFrame([("bad.com",), ("bad.com",), (None,), *((f"h{k}.net",) for k in range(0, 3000, 3))], "key string")
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string")
    got = {r[0]: tuple(r)[1:] for r in judge_urls(pages, [("allow", "org/"), ("block", "good.org/en/")], blocked).collect()}
    assert got == {i: u[1:] for i, u in urls.items()}


def test_empty_tables(spark, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    model = fit_language_model(no_docs)
    results = [judge_quality(no_docs), link_overlapping(no_docs), remove_repeats(no_docs), find_contamination(no_docs, items), predict_language(no_docs, model)]
    results.append(mix_sources(no_docs.select("doc_id", "source", F.lit(1).alias("size"), F.lit(1.0).alias("quality"))))
    assert all(r.isEmpty() for r in results)
