"""Jobs that write: layers, tables, exports, compaction, upserts, repairs."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from orderlake.functions.geometry import decode_wkb
from orderlake.operators import silver as silver_ops
from orderlake.operators import zones
from orderlake.plans import areas as area_jobs
from orderlake.plans import bronze, silver
from orderlake.schema import MESSAGE_BRONZE_COLUMNS, ORDER_KEYS
from orderlake.sources import catalog, layers, messages, tables
from orderlake.workspace import fresh_folder
from tests.conftest import rows_of
from tests.reference_judge import judge


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_publish_is_a_snapshot_and_repeatable(spark, small):
    work = fresh_folder(spark, "test-publish")
    bronze.ingest_messages(tables.messages(spark, small), f"{work}/b", f"{work}/q")
    first = bronze.publish_bronze(spark, f"{work}/b", "bronze.eventos_test", f"{work}/t1")
    n = first.count()
    bronze.ingest_messages(tables.messages(spark, small), f"{work}/b", f"{work}/q")
    assert catalog.table_select(spark, "bronze.eventos_test").count() == n
    again = bronze.publish_bronze(spark, f"{work}/b", "bronze.eventos_test", f"{work}/t2")
    assert again.count() == 2 * n


def test_describe_schema_reports_stored_columns(spark, small):
    got = {(r.column_name, r.data_type) for r in bronze.describe_bronze_schema(spark, small).collect()}
    assert got == {("message_id", "bigint"), ("element", "int"), ("Date", "string"), ("customer_id", "bigint"),
                   ("employee_id", "bigint"), ("latitude", "double"), ("longitude", "double"),
                   ("order_id", "string"), ("quantity_products", "bigint")}


def test_export_round_trips(spark, small):
    exported = bronze.export_orders_json(spark, small).collect()
    by_key = {(r.message_id, r.element): r for r in messages.bronze_orders(tables.messages(spark, small)).collect()}
    assert len(exported) == len(by_key)
    for r in exported:
        obj = json.loads(r.json)
        assert list(obj) == ORDER_KEYS
        src = by_key[(r.message_id, r.element)]
        assert all(obj[k] == getattr(src, k) for k in ORDER_KEYS)
        assert judge(r.json) == [obj] or all(v is None for v in obj.values())


def test_compaction_keeps_rows_and_reduces_files(spark, small):
    work = fresh_folder(spark, "test-compact")
    msgs = tables.read_table(spark, small, "order_messages")
    for i in range(6):
        bronze.ingest_messages(msgs.where(F.col("message_id") % 6 == i), f"{work}/b", f"{work}/q")
    catalog.register_layer(spark, "bronze.compact_test", f"{work}/b")
    before = rows_of(spark.table("bronze.compact_test").select(*MESSAGE_BRONZE_COLUMNS))
    files_before = len(spark.table("bronze.compact_test").inputFiles())
    catalog.compact_table(spark, "bronze.compact_test", f"{work}/c1", columns=MESSAGE_BRONZE_COLUMNS)
    catalog.compact_table(spark, "bronze.compact_test", f"{work}/c2", columns=MESSAGE_BRONZE_COLUMNS)
    assert rows_of(spark.table("bronze.compact_test").select(*MESSAGE_BRONZE_COLUMNS)) == before
    assert len(spark.table("bronze.compact_test").inputFiles()) < files_before
    assert layers.scan_layer(spark, f"{work}/b").count() == len(before)


def test_upsert_prefers_latest_file_version_and_is_idempotent(spark, sf_dir):
    once = silver.silver_orders_upsert(spark, sf_dir)
    rows = {r.order_key: r for r in once.collect()}
    base = {r.order_key for r in silver.silver_from_folder(spark, sf_dir).collect()}
    file_rows = silver.file_bronze_with_times(tables.file_lines(spark, sf_dir))
    keyed = silver_ops.keyed_orders(file_rows).collect()
    latest = {}
    for r in keyed:
        rank = (r.file_modified_at, r.file_name, r.line_no, r.element)
        if r.order_key not in latest or rank > latest[r.order_key][0]:
            latest[r.order_key] = (rank, r)
    assert set(rows) == base | set(latest)
    for key, (_, r) in latest.items():
        got = rows[key]
        assert got.source == "file"
        assert (got.customer_id, got.quantity_products, got.latitude) == (r.customer_id, r.quantity_products, r.latitude)
    assert all(rows[k].source == "message" for k in base - set(latest))


def test_quarantine_repair_matches_lenient_python(spark, small):
    repaired = {(r.message_id, r.element) for r in bronze.quarantine_repair(spark, small).collect()}
    expected = set()
    for r in messages.quarantined_messages(tables.messages(spark, small)).collect():
        orders = judge(r.payload, lenient=True)
        if orders:
            expected |= {(r.message_id, i) for i in range(len(orders))}
    assert repaired == expected


def test_day_partitions_prune(spark, small):
    out = silver.silver_partitioned_write(spark, small)
    day = out.where("day IS NOT NULL").select("day").first().day
    one_day = out.where(F.col("day") == F.lit(day))
    assert "PartitionFilters" in one_day._jdf.queryExecution().executedPlan().toString()
    assert one_day.count() == out.where(F.to_date("order_ts") == F.lit(day)).count()


def test_merged_scan_keeps_both_batches(spark, small):
    scanned = bronze.bronze_layer_scan(spark, small)
    n_msg = messages.bronze_orders(tables.messages(spark, small)).count()
    assert scanned.where("message_id IS NOT NULL AND file_name IS NULL").count() == n_msg
    assert scanned.where("message_id IS NULL AND file_name IS NOT NULL").count() == scanned.count() - n_msg


def _segment_distance(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    length2 = dx * dx + dy * dy
    t = 0.0 if length2 == 0 else max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / length2))
    return math.hypot(px - (x1 + t * dx), py - (y1 + t * dy))


def test_nearest_zone_brute_force(spark, sf_dir):
    got = area_jobs.nearest_zone_for_outside_orders(spark, sf_dir).collect()
    area_rows = tables.areas(spark, sf_dir).collect()
    usable = {r.area_id for r in zones.zones(tables.areas(spark, sf_dir)).collect()}
    edges = {}
    for r in area_rows:
        if r.area_id in usable:
            _, _, verts = decode_wkb(bytes.fromhex(r.geometry))
            edges[r.area_id] = [(a[3], a[4], b[3], b[4]) for a, b in zip(verts, verts[1:]) if a[:2] == b[:2]]
    silver_rows = {r.order_key: r for r in silver.silver_from_folder(spark, sf_dir).collect()}
    assert got
    for r in got:
        o = silver_rows[r.order_key]
        dists = {a: min(_segment_distance(o.longitude, o.latitude, *e) for e in es) for a, es in edges.items()}
        best = min(dists.values())
        assert r.distance == pytest.approx(best, abs=1e-12)
        assert r.area_id == min(a for a, d in dists.items() if d == best)


def test_json_scan_declared_and_inferred(spark, tmp_path):
    from orderlake.sources.json_lines import json_scan

    # Made-up export lines: one good order, one with text where a number belongs, one cut short.
    good = {"latitude": 6.25, "longitude": -75.625, "Date": "2024-01-01 08:00:00", "customer_id": 8,
            "employee_id": 3, "quantity_products": 12, "order_id": "3f2b8c1e-7a4d-4e0b-9c55-0d1e2f3a4b5c"}
    lines = [json.dumps(good), json.dumps({**good, "quantity_products": "many"}), json.dumps(good)[:30]]
    (tmp_path / "part.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
    declared = json_scan(spark, str(tmp_path)).cache()
    assert declared.count() == 3
    assert declared.where("_corrupt_record IS NULL").count() == 1
    inferred = json_scan(spark, str(tmp_path), schema=None)
    assert {"latitude", "order_id", "quantity_products"} <= set(inferred.columns)
