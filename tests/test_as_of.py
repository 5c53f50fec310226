"""The as-of merge against plain Python, on made-up rows."""

from __future__ import annotations

import datetime
import random

from orderlake.operators.as_of import valid_at

ROWS = "id int, key long, time timestamp_ntz, _key string"
VERSIONS = "key long, valid_from timestamp_ntz, name string, note string"


def _asked(spark, rows, versions):
    found = valid_at(spark.createDataFrame(rows, ROWS), spark.createDataFrame(versions, VERSIONS), "key", "time", {"name": "known_as"})
    assert found.columns == ["id", "key", "time", "_key", "known_as"]
    return sorted((r.id, r.known_as) for r in found.collect())


def test_rows_take_the_last_version_before_them(spark):
    draw = random.Random(5)
    start = datetime.datetime(1969, 12, 30)
    # Whole hours over a few days, so that many times are equal; one key has most rows.
    time = lambda: start + datetime.timedelta(hours=draw.randrange(120))
    versions = {(draw.choice([1, 1, 2, 3]), time()): None if k % 9 == 0 else f"v{k}" for k in range(60)}
    rows = [(k, draw.choice([1, 1, 1, 2, 3, 4, None]), draw.choice([None, *(time() for _ in range(9))]), "x") for k in range(600)]
    rows += rows[:20]

    def known(key, at):
        past = [t for k, t in versions if k == key and at is not None and t <= at]
        return versions[key, max(past)] if past else None

    odd = [(None, start, "no key", None), (1, None, "no start", None)]
    got = _asked(spark, rows, [(k, t, name, None) for (k, t), name in versions.items()] + odd)
    order = lambda pair: (pair[0], pair[1] or "")
    assert sorted(got, key=order) == sorted(((i, known(k, t)) for i, k, t, _ in rows), key=order)


def test_empty_sides(spark):
    at = datetime.datetime(2026, 1, 1)
    assert _asked(spark, [], [(1, at, "a", None)]) == []
    assert _asked(spark, [(1, 1, at, None)], []) == [(1, None)]


def test_a_key_with_many_rows_and_versions_makes_no_pairs(spark):
    hours = spark.range(20_000).selectExpr("1L AS key", "timestamp_ntz'2026-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, CAST(id AS int)) AS time", "id")
    versions = hours.selectExpr("key", "time AS valid_from", "id AS version")
    found = valid_at(hours, versions, "key", "time", {"version": "version"})
    assert found.where("version <=> id").count() == 20_000
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and all("_day" in line for line in joins)
