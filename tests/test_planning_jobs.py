"""Reason classes, order facts, boundary orders and the demand forecast against plain Python."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from orderlake.operators.forecast import zone_demand_forecast
from orderlake.operators.quality import quarantine_reasons_daily
from orderlake.plans import areas, bronze, gold, silver
from orderlake.sources import tables
from orderlake.sources.files import judge_lines
from orderlake.sources.messages import bronze_orders, judge_messages


def test_rejected_texts_have_one_class(spark):
    # Made-up payloads, good and bad.
    texts = {
        "parse_failure": ["{", "{} {}", '{"order_id":"a"} x', "nul"],
        "wrong_kind": ["null", "5", '"{}"', "[{}, 5]", '[{}, {"customer_id":"7"}]', '{"latitude":true}', "[[]]"],
        "empty": ["", " \n", "[]", "{}", '{"order_id":null}', '[{"order_id":"a"},{}]', '{"note":1}'],
        None: ['{"order_id":"a"}'],
    }
    day = datetime.datetime(2026, 5, 1, 23, 59)
    rows = [(k, day, "s", t) for k, t in enumerate(t for own in texts.values() for t in own)]
    rows.append((99, day + datetime.timedelta(days=1), "s", '{"order_id":"b"}'))
    received = judge_messages(spark.createDataFrame(rows, "message_id long, received_at timestamp_ntz, sender string, payload string"))
    lines = judge_lines(spark.createDataFrame([("f", 1, "  ", day), ("f", 2, "{", day)], "file_name string, line_no long, line string, file_modified_at timestamp_ntz"))
    got = {(r.day.day, r.reason_class): (r.messages, r.lines) for r in quarantine_reasons_daily(received, lines).collect()}
    want = {(1, c): (len(own), int(c == "parse_failure")) for c, own in texts.items() if c}
    assert got == want | {(2, c): (0, 0) for c in texts if c}


def test_reasons_add_up_to_the_quarantine(spark, odd_dir):
    rows = bronze.quarantine_reasons_daily(spark, odd_dir).collect()
    assert sum(r.messages for r in rows) == bronze.message_quarantine(spark, odd_dir).count()
    assert sum(r.lines for r in rows) == bronze.bulk_load_quarantine(spark, odd_dir).count()


def test_repeated_key_counts_with_its_last_value(spark):
    payload = '{"customer_id":"x","customer_id":2,"order_id":"a"}'
    rows = spark.createDataFrame([(1, payload)], "message_id long, payload string")
    assert [(r.customer_id, r.order_id) for r in bronze_orders(rows).collect()] == [(2, "a")]


def test_facts_take_the_version_valid_at_order_time(spark, odd_dir):
    customers, employees = defaultdict(dict), defaultdict(dict)
    for r in silver.customer_history(spark, odd_dir).collect():
        customers[r.customer_id][r.valid_from] = (r.segment, r.home_area_id)
    for r in sorted(tables.employees(spark, odd_dir).collect(), key=lambda r: (r.home_area_id is not None, r.home_area_id)):
        employees[r.employee_id][r.updated_at] = (r.role, r.home_area_id)

    def known(versions, time):
        past = [t for t in versions if t is not None and time is not None and t <= time]
        return versions[max(past)] if past else (None, None)

    orders = {r.order_key: r for r in gold.zoned_silver(spark, odd_dir).collect()}
    facts = gold.order_facts_as_of(spark, odd_dir).collect()
    assert len(facts) == len(orders)
    for f in facts:
        o = orders[f.order_key]
        assert (f.order_ts, f.area_id, f.customer_id, f.employee_id) == (o.order_ts, o.area_id, o.customer_id, o.employee_id)
        assert (f.segment, f.customer_home_area_id) == known(customers.get(o.customer_id, {}), o.order_ts)
        assert (f.role, f.employee_home_area_id) == known(employees.get(o.employee_id, {}), o.order_ts)


def test_boundary_orders_equal_exact_arithmetic(spark, sf_dir):
    rings = defaultdict(list)
    usable = {r.area_id for r in areas.decode_area_geometry(spark, sf_dir).select("area_id").distinct().collect()}
    usable -= {0, *(r.area_id for r in areas.invalid_area_geometries(spark, sf_dir).collect())}
    for r in sorted(areas.decode_area_geometry(spark, sf_dir).collect(), key=lambda r: r.vertex):
        if r.area_id in usable:
            rings[r.area_id, r.part, r.ring].append((Fraction(r.x), Fraction(r.y)))
    want = defaultdict(bool)
    for o in gold.zoned_silver(spark, sf_dir).where("area_id IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL").collect():
        x, y = Fraction(o.longitude), Fraction(o.latitude)
        for (area, *_), ring in rings.items():
            for (ax, ay), (bx, by) in zip(ring, ring[1:]):
                if min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by) and (bx - ax) * (y - ay) == (by - ay) * (x - ax):
                    want[o.order_key, area] |= (x, y) in ring
    zones = Counter(order for order, _ in want)
    got = {(r.order_key, r.area_id): (r.at_vertex, r.zones) for r in areas.zone_boundary_orders(spark, sf_dir).collect()}
    assert got == {key: (vertex, zones[key[0]]) for key, vertex in want.items()} and got


def test_forecast_beats_last_week(spark, sf_dir):
    rows = gold.zone_demand_forecast(spark, sf_dir).collect()
    start = datetime.datetime.combine(min(r.day for r in rows), datetime.time())
    week = datetime.timedelta(days=7)
    arrivals = tables.messages(spark, sf_dir).select(F.col("message_id").alias("first_message_id"), "received_at")
    orders = gold.zoned_silver(spark, sf_dir).join(arrivals, "first_message_id").where("area_id IS NOT NULL AND order_ts IS NOT NULL").collect()
    slot = lambda t: (t.date(), t.hour)
    actual = Counter((o.area_id, *slot(o.order_ts)) for o in orders)
    naive = Counter((o.area_id, *slot(o.order_ts + week)) for o in orders if o.received_at < start)
    keys = [(r.area_id, r.day, r.hour) for r in rows]
    assert len(set(keys)) == len(keys) == len({r.area_id for r in rows}) * 7 * 24
    assert all(r.actual == actual[k] and r.predicted >= 0 for r, k in zip(rows, keys))
    assert sum((r.predicted - r.actual) ** 2 for r in rows) < sum((naive[k] - actual[k]) ** 2 for k in keys)


def test_forecast_ignores_what_came_later(spark):
    start = datetime.date(2026, 5, 8)
    before, after = datetime.datetime(2026, 5, 7, 12), datetime.datetime(2026, 5, 8)
    zones = spark.createDataFrame([(1,), (2,)], "area_id long")
    schema = "area_id long, order_ts timestamp_ntz, received_at timestamp_ntz"
    known = [(1, before, before)] * 4
    forecast = lambda rows: {(r.area_id, r.day, r.hour): (r.predicted, r.actual) for r in zone_demand_forecast(spark.createDataFrame(rows, schema), zones, start).collect()}
    one, two = forecast(known), forecast([*known, (1, before, after), (2, before, after), (2, after, after)])
    assert {k: p for k, (p, _) in one.items()} == {k: p for k, (p, _) in two.items()}
    assert one[1, datetime.date(2026, 5, 14), 12][0] == 1.0
    assert sum(a for _, a in one.values()) == 0 and two[2, start, 0] == (0.0, 1)
