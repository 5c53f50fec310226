"""Streams after replays, with wrong clocks and with a long log."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderlake.operators.sequences import customer_order_sessions
from orderlake.schema import MESSAGE_SCHEMA
from orderlake.streaming import ingest, logs, orders, seen, sessions
from tests.conftest import rows_of

START = datetime(2026, 3, 2, 8)


def _message(number, key, date, customer=7, minutes=0, quantity=1):
    """A made-up order message."""
    order = {"latitude": 1.0, "longitude": 2.0, "Date": date, "customer_id": customer, "employee_id": None,
             "quantity_products": quantity, "order_id": key}
    return number, START + timedelta(minutes=minutes), "pos-1", json.dumps(order)


class Feed:
    """Messages land in a folder; all streams then run until they have read them."""

    def __init__(self, spark):
        self.spark = spark
        self.root = tempfile.mkdtemp(prefix="stream-recovery-", dir="/tmp")

    def path(self, name):
        return f"{self.root}/{name}"

    def land(self, rows):
        self.spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("landing"))

    def ingest(self):
        stream = ingest.message_stream(self.spark, self.path("landing"))
        ingest.start_message_ingest(stream, self.path("bronze"), self.path("quarantine"), self.path("ck0")).awaitTermination()

    def follow(self):
        spark, path = self.spark, self.path
        orders.start_silver_upsert(orders.bronze_stream(spark, path("bronze")), path("silver"), path("ck1")).awaitTermination()
        orders.start_dedup(orders.bronze_stream(spark, path("bronze")), path("dedup"), path("ck2")).awaitTermination()
        first = lambda: orders.dedup_output_stream(spark, path("dedup"))
        orders.start_sliding_volume(first(), path("sliding"), path("ck3")).awaitTermination()
        sessions.start_customer_sessions(first(), path("sessions"), path("ck4")).awaitTermination()


@pytest.fixture
def feed(spark):
    return Feed(spark)


def _forget_last_commit(checkpoint):
    """Leave a checkpoint as a crash between a batch's writes and its commit does."""
    commits = f"{checkpoint}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


def test_replayed_batch_reaches_later_streams_once(spark, feed):
    feed.land([_message(1, "a", "2026-03-02 07:59:00"), _message(2, "b", "2026-03-02 07:59:30")])
    feed.ingest()
    feed.follow()
    _forget_last_commit(feed.path("ck0"))
    feed.ingest()
    _forget_last_commit(feed.path("ck1"))
    _forget_last_commit(feed.path("ck2"))
    feed.follow()
    silver = orders.read_silver(spark, feed.path("silver"))
    assert rows_of(silver.select("order_key", "copies")) == [("a", 1), ("b", 1)]
    assert [r.orders for r in orders.read_sliding_volume(spark, feed.path("sliding")).collect()] == [2] * 4


def test_far_dates_and_large_ids_pass(spark, feed):
    large = (1 << 53) + 1
    feed.land([_message(1, "a", "2300-01-01 00:00:00", large), _message(2, "A", "2026-03-02 08:00:00", None, 1)])
    feed.ingest()
    feed.follow()
    feed.land([_message(3, "b", "2026-03-02 08:00:00", large, 2), _message(4, "a", "2026-03-02 08:00:00", 1, 3)])
    feed.ingest()
    feed.follow()
    found = orders.read_dedup(spark, feed.path("dedup")).select("order_key", "order_ts", "customer_id")
    assert rows_of(found) == [("a", datetime(2300, 1, 1), large), ("b", datetime(2026, 3, 2, 8), large)]


def test_long_log_is_combined(spark, feed, monkeypatch):
    monkeypatch.setattr(logs, "FAN", 2)
    times = [0, 50, 29, 70, 120, 100]
    for number, minute in enumerate(times):
        date = f"{START + timedelta(minutes=minute)}"
        feed.land([_message(number, f"k{number}", date, minutes=number), _message(100 + number, "same", date, 8, number)])
        feed.ingest()
        feed.follow()
    spans = [name for name in os.listdir(feed.path("sessions/_combined")) if name[0] not in "_."]
    assert sorted(spans) == ["000000000000-000000000002", "000000000000-000000000004", "000000000002-000000000004"]
    silver = orders.read_silver(spark, feed.path("silver"))
    assert [r.copies for r in silver.where("order_key = 'same'").collect()] == [6]
    assert rows_of(sessions.read_customer_sessions(spark, feed.path("sessions"))) == rows_of(customer_order_sessions(silver))
    volume = orders.read_sliding_volume(spark, feed.path("sliding"))
    assert volume.agg(F.sum("orders")).first()[0] == 4 * 7


def test_copies_are_found_after_any_time(spark, feed, monkeypatch):
    monkeypatch.setattr(logs, "FAN", 2)
    monkeypatch.setattr(seen, "BUCKET_KEYS", 5)
    months = 43_200
    for number in range(5):
        fresh = [_message(100 * number + k, f"k{number}-{k}", "no time", minutes=number * months) for k in range(20)]
        copies = [_message(100 * number + 50 + k, f"K{earlier}-3 ", "no time", minutes=number * months) for k, earlier in enumerate(range(number))]
        feed.land(fresh + copies)
        feed.ingest()
        orders.start_dedup(orders.bronze_stream(spark, feed.path("bronze")), feed.path("dedup"), feed.path("ck2")).awaitTermination()
    found = orders.read_dedup(spark, feed.path("dedup"))
    assert rows_of(found.select("order_key")) == sorted((f"k{n}-{k}",) for n in range(5) for k in range(20))
    # 80 keys lie in 16 buckets; a batch with one old order reads hardly more than its bucket.
    (table,), end = logs.tables_over(spark, feed.path("dedup/_seen"))
    keys = spark.createDataFrame([("k0-3",), ("new",)], "order_key string")
    own = {r.bucket for r in spark.read.parquet(f"{table}/keys").where("order_key = 'k0-3'").collect()}
    assert end == 4 and own <= set(seen.buckets_to_read(keys, table)) and len(seen.buckets_to_read(keys, table)) <= 2
