"""SimHash links against a plain Python version."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from orderlake.llm import fingerprints
from orderlake.llm.components import components
from orderlake.llm.tables import stored

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(found: dict[int, int]) -> dict[int, int]:
    """The smallest key that each key is linked to over fingerprints with up to four differing bits."""
    group = {i: i for i in found}
    changed = True
    while changed:
        changed = False
        for a in found:
            for b in found:
                if (found[a] ^ found[b]).bit_count() <= 4 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("crowd", [256, 0])
def test_fingerprints_equal_plain_version(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    plain = {i: _plain_fingerprint(text) for i, text in texts.items()}
    group = _groups(plain)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.link_near_fingerprints(docs).collect()}
    assert got == {i: (f"{plain[i]:016x}", group[i]) for i in texts}


@pytest.mark.parametrize("crowd", [256, 3, 0])
def test_links_reach_exactly_the_distance(spark, monkeypatch, crowd):
    # Made-up numbers in steps of one to six turned bits, from sparse ones and around two hubs.
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    rng = random.Random(2)
    numbers = [0, (1 << 64) - 1]
    for k in range(300):
        near = rng.choice(numbers if k % 3 else numbers[:2])
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            near ^= 1 << bit
        numbers.append(near)
    signed = {n - (1 << 64) if n >> 63 else n for n in numbers}
    alone = spark.createDataFrame([(n, n) for n in signed], "bits long, group long")
    found = components(fingerprints._links_of_groups(alone)).collect()
    want = _groups({n: n & ((1 << 64) - 1) for n in signed})
    assert {n: n for n in signed} | {r.node: r.component for r in found} == want


def test_odd_rows(spark, no_docs):
    assert fingerprints.link_near_fingerprints(no_docs).isEmpty()
    rows = [(None, "a b"), (7, "A  b"), (3, "c d e"), (3, "c d e"), (None, "f"), (9, None), (8, " \n")]
    found = fingerprints.link_near_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [
        ("3", "3"), ("3", "3"), ("7", "7"), ("8", "8"), ("9", "8"), ("None", "7"), ("None", "None")
    ]


def test_long_texts_count_every_run(spark):
    text = "one two three four " * 40_000
    (row,) = fingerprints.link_near_fingerprints(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert row.fingerprint == f"{_plain_fingerprint(text):016x}"


def test_places_sought_by_each_fingerprint_are_not_broadcast(spark):
    few = stored(spark.createDataFrame([(1, 1), (2, 2)], "bits long, group long"), "fingerprints")
    plan = fingerprints._links_of_groups(few)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [start" in plan
