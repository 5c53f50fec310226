"""Repeated batches through all layers give what one pass over everything gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.operators import analytics, silver as silver_ops, zones
from orderlake.plans import refresh, silver
from orderlake.sources import partitions, tables
from orderlake.sources.messages import bronze_orders
from orderlake.streaming.logs import read_log
from orderlake.workspace import fresh_folder
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def expected(spark, odd_dir):
    merged = silver.silver_orders_upsert(spark, odd_dir)
    return rows_of(analytics.zone_daily_orders(zones.assign_zones(merged, tables.areas(spark, odd_dir))))


def test_runs_by_date_equal_one_pass(spark, odd_dir, expected):
    assert rows_of(refresh.daily_layer_refresh(spark, odd_dir)) == expected


def test_runs_in_any_order_and_repeated_after_a_failure(spark, odd_dir, expected, monkeypatch):
    received, lines, areas = tables.messages(spark, odd_dir), tables.file_lines(spark, odd_dir), tables.areas(spark, odd_dir)
    work = fresh_folder(spark, "lake")
    lake = refresh.create_lake(spark, work, f"orders_{work[-12:]}")
    parts = [(received.where(f"message_id % 2 = {k}"), lines.where(f"line_no % 2 = {k}")) for k in (1, 0)]
    refresh.refresh_layers(lake, *parts[0], areas, 0)
    with monkeypatch.context() as failing:
        # The run breaks off after gold was changed.
        failing.setattr(refresh, "switch_partitions", _fail_for(lake.silver, refresh.switch_partitions))
        with pytest.raises(OSError):
            refresh.refresh_layers(lake, *parts[1], areas, 1)
    for _ in range(2):
        refresh.refresh_layers(lake, *parts[1], areas, 1)
        assert rows_of(spark.table(lake.gold).select("area_id", "day", "orders", "quantity", "customers")) == expected
    landed = read_log(spark, f"{work}/bronze/messages")
    assert landed.count() == bronze_orders(received).count()


def _fail_for(failing, switch):
    def switch_or_fail(spark, table, *rest):
        if table == failing:
            raise OSError("made-up failure")
        switch(spark, table, *rest)

    return switch_or_fail


def test_a_small_run_rewrites_little(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(partitions, "BUCKET_ROWS", 100)
    received, lines, areas = tables.messages(spark, odd_dir), tables.file_lines(spark, odd_dir), tables.areas(spark, odd_dir)
    work = fresh_folder(spark, "lake")
    lake = refresh.create_lake(spark, work, f"orders_{work[-12:]}", received.count())
    by_time = received.orderBy("received_at", "message_id")
    late = by_time.offset(received.count() - 5)
    files = lambda table: set(spark.table(table).inputFiles())
    refresh.refresh_layers(lake, received.join(late, "message_id", "left_anti"), lines.where("false"), areas, 0)
    before = {table: files(table) for table in (lake.silver, lake.located, lake.gold)}
    refresh.refresh_layers(lake, late, lines.where("false"), areas, 1)
    for table, old in before.items():
        assert len(old) > 30 and 0 < len(old - files(table)) <= 6, table


def test_a_merge_moves_orders_once_and_tells_what_changed(spark):
    value = lambda column: F.lit(None).cast(column)
    silver = spark.createDataFrame([("a", 5, 1, None), ("b", None, 2, 7), ("c", 6, 3, None), ("d", 1, 4, None)], "order_key string, first_message_id bigint, n bigint, line bigint")
    version = F.when(F.col("line").isNotNull(), F.struct(F.lit("2026-01-01").cast("timestamp_ntz").alias("file_modified_at"), F.lit("f").alias("file_name"), F.col("line").alias("line_no"), F.lit(0).alias("element")))
    old = silver.select("order_key", value("timestamp_ntz").alias("order_ts"), F.col("n").alias("customer_id"), value("bigint").alias("employee_id"),
                        value("double").alias("latitude"), value("double").alias("longitude"), value("bigint").alias("quantity_products"),
                        "first_message_id", F.when(F.col("line").isNull(), "message").otherwise("file").alias("source"), version.alias("file_version"))
    sent = old.withColumn("customer_id", F.col("customer_id") + 10).withColumn("first_message_id", F.lit(3).cast("bigint")).where("order_key <> 'c'")
    filed = spark.createDataFrame([("c", 33), ("e", 55)], "order_id string, customer_id bigint").selectExpr(
        "order_id", "customer_id", "'f' file_name", "1L line_no", "timestamp_ntz'2026-01-02' file_modified_at", "0 element", "string(null) Date",
        "bigint(null) employee_id", "double(null) latitude", "double(null) longitude", "bigint(null) quantity_products")
    merged = silver_ops.merge_versions(old, sent.drop("source", "file_version"), filed, partitions.bucket_of(F.col("order_key"), 3), 3)
    found = merged.select("order_key", "customer_id", "first_message_id", "source", "is_new", "was.customer_id")
    assert rows_of(found) == [
        ("a", 11, 3, "message", True, 1), ("b", 2, 3, "file", False, None), ("c", 33, 6, "file", True, 3),
        ("d", 4, 1, "message", False, None), ("e", 55, None, "file", True, None),
    ]
    tasks = merged.select("bucket", F.spark_partition_id().alias("task")).distinct().collect()
    assert all(row.bucket == row.task for row in tasks)
