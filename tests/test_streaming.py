"""Streams equal their batch counterparts, also across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlake.operators import quality, zones
from orderlake.operators import silver as silver_ops
from orderlake.sources import files, messages, tables
from orderlake.streaming import ingest, orders
from tests.conftest import rows_of

SILVER_NO_COPIES = ["order_key", "order_ts", "customer_id", "employee_id", "latitude", "longitude",
                    "quantity_products", "first_message_id"]


@pytest.fixture(scope="module")
def small_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def run(spark, small_dir):
    """Land the messages in two phases; after each, run ingest, dedup, silver,
    windows and alerts to completion on the same checkpoints."""
    root = tempfile.mkdtemp(prefix="stream-test-", dir="/tmp")
    path = {k: os.path.join(root, k) for k in
            ("landing", "bronze", "quarantine", "dedup", "silver", "windows", "alerts", "status", "rate", "sliding")}
    msgs = tables.read_table(spark, small_dir, "order_messages")
    cuts = msgs.agg(F.percentile_approx("message_id", [0.25, 0.5, 0.75])).first()[0]
    bounds = [-1, *cuts, 1 << 62]
    chunks = [msgs.where((F.col("message_id") > lo) & (F.col("message_id") <= hi)) for lo, hi in zip(bounds, bounds[1:])]
    index = zones.AreaIndex(zones.zones(tables.areas(spark, small_dir)))
    for phase in (chunks[:2], chunks[2:]):
        # The feed arrives in message_id order: one sorted file per chunk, landed in order.
        for chunk in phase:
            chunk.coalesce(1).sortWithinPartitions("message_id").write.mode("append").parquet(path["landing"])
        ingest.start_message_ingest(ingest.message_stream(spark, path["landing"], 1), path["bronze"],
                                    path["quarantine"], f"{root}/ck_ingest").awaitTermination()
        ingest.start_ingest_status(ingest.message_stream(spark, path["landing"], 1), path["status"],
                                   f"{root}/ck_status").awaitTermination()
        ingest.start_quarantine_rate(ingest.message_stream(spark, path["landing"], 1), path["rate"],
                                     f"{root}/ck_rate").awaitTermination()
        bronze_stream = orders.bronze_stream(spark, path["bronze"])
        orders.start_dedup(bronze_stream, path["dedup"], f"{root}/ck_dedup").awaitTermination()
        orders.start_silver_upsert(orders.bronze_stream(spark, path["bronze"]), path["silver"],
                                   f"{root}/ck_silver").awaitTermination()
        deduped = orders.dedup_output_stream(spark, path["dedup"])
        orders.start_zone_windows(deduped, index.locate, path["windows"], f"{root}/ck_windows").awaitTermination()
        orders.start_late_alerts(orders.dedup_output_stream(spark, path["dedup"]), path["alerts"],
                                 f"{root}/ck_alerts").awaitTermination()
        orders.start_sliding_volume(orders.dedup_output_stream(spark, path["dedup"]), path["sliding"],
                                    f"{root}/ck_sliding").awaitTermination()
    return path


@pytest.fixture(scope="module")
def batch_silver(spark, small_dir):
    return silver_ops.silver_orders(messages.bronze_orders(tables.messages(spark, small_dir)))


def test_stream_bronze_equals_batch(spark, small_dir, run):
    batch = messages.bronze_orders(tables.messages(spark, small_dir))
    assert rows_of(ingest.read_stream_bronze(spark, run["bronze"])) == rows_of(batch)
    stream_q = spark.read.parquet(run["quarantine"]).select("message_id", "payload")
    batch_q = messages.quarantined_messages(tables.messages(spark, small_dir)).select("message_id", "payload")
    assert rows_of(stream_q) == rows_of(batch_q)


def test_status_counts_every_message(spark, small_dir, run):
    msgs = tables.read_table(spark, small_dir, "order_messages")
    status = ingest.read_ingest_status(spark, run["status"]).collect()
    last = msgs.orderBy(F.col("message_id").desc()).first()
    assert len(status) == 1
    assert status[0].messages_received == msgs.count()
    assert (status[0].last_message_id, status[0].last_payload) == (last.message_id, last.payload)


def test_dedup_and_upsert_equal_silver(spark, run, batch_silver):
    assert rows_of(orders.read_dedup(spark, run["dedup"])) == rows_of(batch_silver.select(*SILVER_NO_COPIES))
    assert rows_of(orders.read_silver(spark, run["silver"])) == rows_of(batch_silver)


def test_zone_windows_equal_batch(spark, small_dir, run, batch_silver):
    zoned = zones.assign_zones(batch_silver, tables.areas(spark, small_dir)).where(F.col("order_ts").isNotNull())
    window = F.window(F.col("order_ts").cast("timestamp"), "15 minutes")
    batch = zoned.groupBy("area_id", window.alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity_products").cast("bigint").alias("quantity")
    ).select("area_id", F.col("w.start").cast("timestamp_ntz"), F.col("w.end").cast("timestamp_ntz"), "orders", "quantity")
    assert rows_of(orders.read_zone_windows(spark, run["windows"])) == rows_of(batch)


def test_late_alerts_equal_late_orders(spark, small_dir, run, batch_silver):
    late = quality.late_orders(batch_silver, tables.messages(spark, small_dir))
    assert rows_of(spark.read.parquet(run["alerts"])) == rows_of(late)


def test_file_drop_equals_bulk_load(spark, small_dir):
    root = tempfile.mkdtemp(prefix="filedrop-test-", dir="/tmp")
    lines = tables.read_table(spark, small_dir, "order_file_lines")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    names = sorted(by_file)
    for phase in (names[: len(names) // 2], names[len(names) // 2:]):
        for name in phase:
            target = os.path.join(root, "landing", name)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with open(target, "w", encoding="utf-8", newline="") as handle:
                handle.write("\n".join(line for _, line in sorted(by_file[name])))
        stream = ingest.export_file_stream(spark, os.path.join(root, "landing"), 3)
        ingest.start_file_drop_ingest(stream, f"{root}/bronze", f"{root}/quarantine", f"{root}/ck").awaitTermination()
    assert rows_of(ingest.read_file_drop_bronze(spark, f"{root}/bronze")) == rows_of(files.bulk_bronze_orders(lines))
    stream_q = spark.read.parquet(f"{root}/quarantine").select("file_name", "line_no", "line")
    assert rows_of(stream_q) == rows_of(files.bulk_quarantined_lines(lines).select("file_name", "line_no", "line"))


def test_quarantine_rate_equals_batch(spark, small_dir, run):
    msgs = tables.messages(spark, small_dir)
    judged = messages.judge_messages(msgs)
    batch = judged.groupBy(F.date_trunc("hour", "received_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(~F.col("judged.accepted"), 1)).alias("quarantined")
    ).select("window_start", "messages", "quarantined", (F.col("quarantined") / F.col("messages")).alias("reject_rate"))
    assert rows_of(ingest.read_quarantine_rate(spark, run["rate"])) == rows_of(batch)


def test_sliding_volume_equals_batch(spark, run, batch_silver):
    timed = batch_silver.where(F.col("order_ts").isNotNull())
    window = F.window(F.col("order_ts").cast("timestamp"), "1 hour", "15 minutes")
    batch = timed.groupBy(window.alias("w")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity_products").cast("bigint").alias("quantity"),
        F.count_distinct("customer_id").alias("customers"),
    ).select(F.col("w.start").cast("timestamp_ntz"), F.col("w.end").cast("timestamp_ntz"), "orders", "quantity", "customers")
    assert rows_of(orders.read_sliding_volume(spark, run["sliding"])) == rows_of(batch)


def test_many_small_export_files_need_one_batch(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for i in range(12):
        (tmp_path / "landing" / f"{i}.json").write_text("[]\n")
    stream = ingest.export_file_stream(spark, str(tmp_path / "landing"), bytes_per_batch=1 << 20)
    ingest.start_file_drop_ingest(stream, *(str(tmp_path / name) for name in ("bronze", "quarantine", "ck"))).awaitTermination()
    assert [p.name for p in (tmp_path / "bronze").glob("batch=*")] == ["batch=000000000000"]
