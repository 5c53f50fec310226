"""Legal but rare inputs: large ids, several values in a text, clock changes, overlapping parts."""

from __future__ import annotations

import struct
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.functions.geometry import decode_wkb_hex, edges_of, strictly_inside
from orderlake.functions.keys import order_ts, whole_seconds_between
from orderlake.functions.orders_json import judge_order_text
from orderlake.operators.dimensions import customer_current
from orderlake.operators.silver import silver_orders
from orderlake.sources.files import infer_file_schema

ONE = '{"quantity_products": 1}'


def test_a_text_must_hold_one_value(spark):
    texts = {ONE: True, f"[{ONE},{ONE}]": True, f" {ONE}\n": True, ONE + ONE: False, f"{ONE} junk }}": False, f"{ONE},{ONE}": False,
             f"{ONE}],[{ONE}": False, f"{ONE}]": False, f"{ONE},0": False, f"[{ONE}][{ONE}]": False, "null": False, "5": False}
    df = spark.createDataFrame([(t,) for t in texts], "payload string")
    got = {r.payload: r.ok for r in judge_order_text(df, "payload").select("payload", F.col("judged.accepted").alias("ok")).collect()}
    assert got == texts


def test_broken_lines_add_no_column(spark):
    lines = spark.createDataFrame([("f", 1, '{"a":1}]'), ("f", 2, '{"b":1}')], "file_name string, line_no long, line string")
    assert [r.column_name for r in infer_file_schema(lines).collect()] == ["b"]


def test_silver_takes_any_message_id_and_element(spark):
    columns = "message_id long, element int, order_id string, Date string, customer_id long, employee_id long, latitude double, longitude double, quantity_products long"
    rows = [(2**60 + 1, 0, "k", None, 1, 1, 0.0, 0.0, 7), (2**60, 70_000, "k", None, 1, 1, 0.0, 0.0, 8), (2**60, 69_999, "K ", None, 1, 1, 0.0, 0.0, 9)]
    (row,) = silver_orders(spark.createDataFrame(rows, columns)).collect()
    assert (row.quantity_products, row.first_message_id, row.copies) == (9, 2**60, 3)


def test_order_times_are_strict(spark):
    texts = ["2026-03-02 08:00:59", "2026-03-02 08:00:60", "2026-03-02 08:00:01\n"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(order_ts(F.col("t")).alias("x")).collect()
    assert [r.x for r in got] == [datetime(2026, 3, 2, 8, 0, 59), None, None]


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_gaps_ignore_clock_changes(spark, kind):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.range(1).select(F.lit("2026-03-08 01:30:00.5").cast(kind).alias("a"), F.lit("2026-03-08 03:30:00").cast(kind).alias("b"))
        row = times.select(whole_seconds_between(F.col("a"), F.col("b")).alias("gap"), whole_seconds_between(F.col("b"), F.col("a")).alias("back")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (7199, -7200)


def test_equally_recent_customers_keep_the_smallest_email(spark):
    # Made-up accounts.
    now = datetime(2026, 1, 1)
    rows = [(1, "A", "z@x", None, 1, "s", now, now), (1, "B", "a@x", None, 1, "s", now, now), (1, "0", None, None, 1, "s", now, now)]
    columns = "customer_id long, full_name string, email string, phone string, home_area_id long, segment string, created_at timestamp, updated_at timestamp"
    assert [r.email for r in customer_current(spark.createDataFrame(rows, columns)).collect()] == ["a@x"]


def _polygon(points: list[tuple[float, float]]) -> bytes:
    return struct.pack("<BIII", 1, 3, 1, len(points)) + b"".join(struct.pack("<dd", *p) for p in points)


def test_overlapping_parts_flat_and_truncated_shapes(spark):
    square = lambda a: [(a, a), (a + 2.0, a), (a + 2.0, a + 2.0), (a, a + 2.0), (a, a)]
    both = struct.pack("<BII", 1, 6, 2) + _polygon(square(0.0)) + _polygon(square(1.0))
    flat = _polygon([(-99.1, 19.3), (-99.0, 19.4), (-98.9, 19.5), (-99.1, 19.3)])
    line = struct.pack("<BII", 1, 2, 2) + struct.pack("<dddd", 0, 0, 1, 1)
    shapes = spark.createDataFrame([(k, s.hex()) for k, s in enumerate([both, flat, line, line[:-3]])], "k int, g string")
    decoded = shapes.select("k", decode_wkb_hex(F.col("g")).alias("d"))
    rows = {r.k: r.d for r in decoded.collect()}
    assert rows[1].area == 0 and rows[2].error == "not_polygon" and rows[3].error == "undecodable"
    inside = lambda x: strictly_inside(F.col("edges"), F.lit(x), F.lit(x))
    edges = decoded.where("k = 0").select(edges_of(F.col("d")).alias("edges"))
    assert tuple(edges.select(*(inside(x) for x in (0.5, 1.5, 2.5, 3.5, 2.0, 0.0))).first()) == (True, True, True, False, True, False)
