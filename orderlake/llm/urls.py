"""Allows or blocks URLs by rules and by a list of domains.

The list is held as a cascade of Bloom filters.  The first filter holds the
listed domains, the second those other domains of the corpus that the first
lets through by mistake, the third the listed ones that the second holds by
mistake, and so on until no mistake is left.  For every domain of the corpus
the first filter that lacks it then tells exactly whether it is listed.  The
filters are constants of the query, so pages are judged while they are read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bits per key and places per key in each filter: one mistake in about 300.
BITS_PER_KEY, PLACES = 12, 6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The parts of a URL behind the first `://`; both empty without one. A-Z in the host become a-z."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), _UPPER, _LOWER), F.regexp_extract(text, parts, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, else nulls.

    A rule is a verdict and a text such as `example.org/en/`: a host, which
    stands for its subdomains too, and what the path must start with.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, start = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def parent_domains(host: Column, most_labels: int) -> Column:
    """The host and its parent domains that have at most `most_labels` labels."""
    labels = F.split(host, r"\.")
    least = F.least(F.size(labels), F.lit(most_labels))
    return F.transform(F.sequence(F.lit(1), least), lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _places(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(bits)) for k in range(PLACES)]


def _filter(keys: DataFrame, level: int) -> Callable[[Column], Column] | None:
    """A test whether a filter of these keys holds a key; none for no keys."""
    count = keys.count()
    if not count:
        return None
    bits = -(-count * BITS_PER_KEY // 64) * 64
    place = keys.select(F.explode(F.array(*_places(F.col("key"), level, bits))).alias("at"))
    words = place.groupBy((F.col("at") / 64).cast("long").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("value")
    )
    # The size is BITS_PER_KEY times the keys, whatever the size of the corpus.
    found = dict(words.toLocalIterator())
    text = ",".join(str(found.get(i, 0)) for i in range(bits // 64))
    table = F.split(F.lit(text), ",").cast("array<bigint>")

    def holds(key: Column) -> Column:
        tests = [F.getbit(F.get(table, (at / 64).cast("int")), (at % 64).cast("int")) == 1 for at in _places(key, level, bits)]
        out = tests[0]
        for test in tests[1:]:
            out = out & test
        return out

    return holds


def bloom_cascade(universe: DataFrame) -> Callable[[Column], Column]:
    """An exact test for the listed keys among all keys of `universe` (`key`, `listed`).

    Repeated keys are listed if any of their rows is.  The answer for a key
    that is not in the universe may be wrong.
    """
    universe = stored(universe.where("key IS NOT NULL").groupBy("key").agg(F.max("listed").alias("listed")), "url-keys")
    filters: list[Callable[[Column], Column]] = []
    held = universe
    while holds := _filter(held.where(F.col("listed") == (len(filters) % 2 == 0)).select("key"), len(filters)):
        filters.append(holds)
        held = held.where(holds(F.col("key")))

    def listed(key: Column) -> Column:
        # Held by every filter: what the last one holds.
        answer = F.lit(len(filters) % 2 == 1)
        for level in reversed(range(len(filters))):
            answer = F.when(~filters[level](key), F.lit(level % 2 == 1)).otherwise(answer)
        return answer

    return listed


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], blocked: DataFrame) -> DataFrame:
    """Adds `host`, `path`, `rule` and `verdict` to each page's `page_id`.

    `blocked` lists domains in a column `key`; each stands for its subdomains
    too.  Rules go before the list; a page that neither concerns is allowed.  A
    null URL has an empty host and path and is allowed.  Repeated rows are
    judged each for itself; nulls and repeats in the list change nothing.
    """
    host, path = host_and_path(F.col("url"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"))
    most_labels = blocked.agg(F.max(F.size(F.split("key", r"\.")))).first()[0] or 1
    parents = parent_domains(F.col("host"), most_labels)
    keys = located.select(F.explode(parents).alias("key"), F.lit(False).alias("listed"))
    is_blocked = bloom_cascade(keys.unionByName(blocked.select("key", F.lit(True).alias("listed"))))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    by_list = F.when(F.exists(parents, is_blocked), "block").otherwise("allow")
    return located.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_list).alias("verdict"))
