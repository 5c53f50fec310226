"""Order corrections, layer files, daily distances and unusable requests over the small tables."""

from __future__ import annotations

from collections import defaultdict
from math import asin, cos, radians, sin, sqrt

from orderlake.plans import bronze, generation, gold, silver

FIELDS = ("order_ts", "customer_id", "employee_id", "latitude", "longitude", "quantity_products")


def test_corrections_show_what_the_upsert_changes(spark, sf_dir):
    found = silver.order_corrections(spark, sf_dir).collect()
    before = {r.order_key: r for r in silver.silver_orders(spark, sf_dir).collect()}
    after = {r.order_key: r for r in silver.silver_orders_upsert(spark, sf_dir).collect()}
    changed = {k for k, r in before.items() if any(r[c] != after[k][c] for c in FIELDS)}
    assert {r.order_key for r in found} == changed and changed
    for r in found:
        assert all(r[f"message_{c}"] == before[r.order_key][c] and r[f"file_{c}"] == after[r.order_key][c] for c in FIELDS)
        assert r.changed_fields == sum(r[f"message_{c}"] != r[f"file_{c}"] for c in FIELDS)


def test_layer_files_hold_all_rows(spark, sf_dir):
    files = bronze.bronze_layer_files(spark, sf_dir).collect()
    assert sum(f.rows for f in files) == bronze.message_ingest_bronze(spark, sf_dir).count()
    assert len({f.file_name for f in files}) == len(files) and all(f.size_bytes > 0 and f.file_name.endswith(".parquet") for f in files)


def test_daily_distance_equals_plain_sums(spark, sf_dir):
    trips = defaultdict(list)
    for r in silver.silver_orders(spark, sf_dir).collect():
        if None not in (r.employee_id, r.order_ts, r.latitude, r.longitude):
            trips[r.employee_id, r.order_ts.date()].append((r.order_ts, r.order_key, radians(r.latitude), radians(r.longitude)))
    got = {(r.employee_id, r.day): r for r in gold.employee_daily_distance(spark, sf_dir).collect()}
    assert got.keys() == trips.keys()
    for key, stops in trips.items():
        stops.sort()
        legs = [
            2 * 6371 * asin(sqrt(sin((d - b) / 2) ** 2 + cos(b) * cos(d) * sin((e - c) / 2) ** 2))
            for (_, _, b, c), (_, _, d, e) in zip(stops, stops[1:])
        ]
        assert got[key].orders == len(stops)
        assert abs(got[key].distance_km - sum(legs)) < 1e-6 and abs(got[key].longest_leg_km - max(legs, default=0)) < 1e-6


def test_requests_are_served_or_reported(spark, sf_dir):
    reported = {r.request_id for r in generation.unusable_generation_requests(spark, sf_dir).collect()}
    served = {r.request_id for r in generation.generated_feed_audit(spark, sf_dir).collect() if r.rows}
    assert reported and served and not reported & served
