"""Merges, repairs and rewrites change the table that readers use."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderlake.operators import quality
from orderlake.plans import bronze, silver
from orderlake.schema import FILE_LINE_SCHEMA, MESSAGE_BRONZE_COLUMNS
from orderlake.sources import catalog, layers, messages, tables
from tests.conftest import rows_of

NOON = datetime(2026, 3, 2, 12)


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="table-changes-", dir="/tmp")


def _silver(spark, *orders):
    """Made-up silver orders of (key, quantity, day of March)."""
    schema = ("order_key string, order_ts timestamp_ntz, customer_id bigint, employee_id bigint, latitude double, "
              "longitude double, quantity_products bigint, first_message_id bigint, copies bigint")
    rows = [(key, datetime(2026, 3, day, 12), 1, 2, 0.5, 0.5, n, i, 1) for i, (key, n, day) in enumerate(orders)]
    return spark.createDataFrame(rows, schema)


def _export(spark, name, hours, *orders):
    """Made-up lines of an export file."""
    line = '{{"latitude": 1.0, "longitude": 1.0, "Date": "2026-03-02 12:00:00", "customer_id": 1, "employee_id": 2, ' \
           '"quantity_products": {}, "order_id": "{}"}}'
    rows = [(name, i, line.format(n, key), NOON + timedelta(hours=hours)) for i, (key, n) in enumerate(orders, 1)]
    return spark.createDataFrame(rows, FILE_LINE_SCHEMA)


def test_later_file_sets_keep_newer_rows(spark, work):
    table = f"silver.merge_{work[-8:].lower()}"
    silver.create_silver_table(spark, _silver(spark, ("a", 1, 2), ("b", 1, 2)), table, f"{work}/0")
    sets = [_export(spark, "new", 2, ("a", 5), ("c", 5)), _export(spark, "old", 1, ("a", 3), ("b", 3)),
            _export(spark, "new", 2, ("a", 5), ("c", 5))]
    for i, lines in enumerate(sets, 1):
        silver.merge_files_into_silver(spark, table, lines, f"{work}/{i}")
    found = spark.table(table).select("order_key", "quantity_products", "source", "first_message_id")
    assert rows_of(found) == [("a", 5, "file", 0), ("b", 3, "file", 1), ("c", 5, "file", None)]


def test_repair_moves_orders_between_tables(spark, data_dir, work):
    received = tables.messages(spark, f"{data_dir}/sf0.001")
    bronze.ingest_messages(received, f"{work}/bronze", f"{work}/quarantine")
    name = work[-8:].lower()
    landed = catalog.register_layer(spark, f"bronze.repair_{name}", f"{work}/bronze")
    rejected = catalog.register_layer(spark, f"bronze.rejected_{name}", f"{work}/quarantine")
    before, open_before = spark.table(landed).count(), spark.table(rejected).count()
    repaired = bronze.repair_tables(spark, landed, rejected, f"{work}/first")
    moved = repaired.select("message_id").distinct().count()
    assert moved and spark.table(landed).count() == before + repaired.count()
    assert spark.table(rejected).count() == open_before - moved
    assert bronze.repair_tables(spark, landed, rejected, f"{work}/second").count() == 0
    assert spark.table(landed).count() == before + repaired.count()


def test_append_after_compaction(spark, data_dir, work):
    rows = messages.bronze_orders(tables.messages(spark, f"{data_dir}/sf0.001"))
    layers.append_layer(rows, f"{work}/bronze")
    table = catalog.register_layer(spark, f"bronze.compacted_{work[-8:].lower()}", f"{work}/bronze")
    catalog.compact_table(spark, table, f"{work}/compacted", columns=MESSAGE_BRONZE_COLUMNS)
    catalog.append_table(rows, table)
    assert spark.table(table).count() == 2 * rows.count()


def test_day_write_keeps_other_days(spark, work):
    silver.write_silver_by_day(_silver(spark, ("a", 1, 2), ("b", 1, 3)), f"{work}/days")
    silver.write_silver_by_day(_silver(spark, ("c", 2, 3)), f"{work}/days")
    assert rows_of(spark.read.parquet(f"{work}/days").select("order_key")) == [("a",), ("c",)]


def test_order_validation_flags(spark):
    orders = _silver(spark, ("good", 1, 2), ("many", 51, 2), ("away", 1, 2))
    orders = orders.unionByName(orders.where("order_key = 'good'").select(
        F.lit("bare").alias("order_key"), *[F.lit(None).cast(t).alias(c) for c, t in orders.dtypes[1:]]))
    known = lambda name, number: spark.createDataFrame([(number,), (number,)], f"{name} bigint")
    city = orders.where("order_key IN ('good', 'many')").select("order_key")
    found = quality.order_validation(orders, known("customer_id", 1), known("employee_id", 2), city)
    assert rows_of(found) == [
        ("away", True, True, True, True, False, False),
        ("bare", False, False, False, False, False, False),
        ("good", True, True, True, True, True, True),
        ("many", True, False, True, True, True, False),
    ]
