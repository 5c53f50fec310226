"""The recurring batch: new messages and export files go through bronze, silver and gold.

A run writes about as much as it changes.  Silver lies in buckets by order key,
of which only those with new orders are merged.  The orders that changed move
within a table of located orders by day, and gold is counted anew from the days
that they left or came to.

A run can be repeated after a failure at any point, and must be before the
next one.  Bronze and quarantine take each run's rows once.  The tables by day
are computed from silver as it was before the run, and silver is switched last:
until then a repeated run finds the same changes again, and afterwards none.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import analytics, silver as silver_ops, zones
from orderlake.sources import catalog, files, messages, tables
from orderlake.sources.partitions import (
    BUCKET,
    BUCKET_ROWS,
    bucket_count,
    bucket_of,
    create_bucketed,
    create_partitioned,
    distinct_values,
    read_partitions,
    switch_partitions,
    touched_buckets,
    write_partitions,
)
from orderlake.streaming.logs import BATCH_COLUMN, read_log, write_batch
from orderlake.workspace import fresh_folder

LOCATED_COLUMNS = "order_key string, order_ts timestamp_ntz, customer_id bigint, quantity_products bigint, area_id bigint"
GOLD_COLUMNS = "area_id bigint, orders bigint, quantity bigint, customers bigint"

#: What gold depends on.
_COUNTED = ("order_ts", "customer_id", "latitude", "longitude", "quantity_products")

#: Runs that `daily_layer_refresh` takes the whole history in.
RUNS = 3


@dataclass
class OrderLake:
    """Where the layers are: a folder for bronze and quarantine, silver, its located orders by day, and gold."""

    folder: str
    silver: str
    located: str
    gold: str


def create_lake(spark: SparkSession, folder: str, name: str, rows: int = BUCKET_ROWS) -> OrderLake:
    """An empty lake for about so many orders, whose tables are called `name` in `silver` and `gold`."""
    lake = OrderLake(folder, f"silver.{name}", f"silver.{name}_by_day", f"gold.{name}")
    create_bucketed(spark, lake.silver, silver_ops.MERGEABLE_COLUMNS, f"{folder}/{lake.silver}", rows)
    for table, columns in ((lake.located, LOCATED_COLUMNS), (lake.gold, GOLD_COLUMNS)):
        create_partitioned(spark, table, columns, "day date", f"{folder}/{table}")
    return lake


def _land(judged: DataFrame, keys: list[str], rejected: DataFrame, folder: str, source: str, run: int) -> DataFrame:
    """Add a run's orders to bronze and its rejected texts to quarantine, once; returns the orders."""
    blank = F.col("blank") if "blank" in judged.columns else F.lit(False)
    write_batch(messages.explode_orders(judged, keys, keep=~blank), f"{folder}/bronze/{source}", run)
    write_batch(rejected, f"{folder}/quarantine/{source}", run)
    return read_log(judged.sparkSession, f"{folder}/bronze/{source}").where(F.col(BATCH_COLUMN) == run)


def changed_orders(merged: DataFrame) -> DataFrame:
    """`order_key` with the `old` and `new` values of all merged orders that differ in what gold counts."""
    old = F.when(F.col("was").isNotNull(), F.struct(*[F.col(f"was.{c}").alias(c) for c in _COUNTED]))
    both = merged.where("is_new").select("order_key", old.alias("old"), F.struct(*_COUNTED).alias("new"))
    return both.where(~F.col("old").eqNullSafe(F.col("new")))


def _replace_days(rows: DataFrame, table: str, days: list[datetime.date]) -> DataFrame:
    """Give the table these rows for these days; returns them."""
    location = fresh_folder(rows.sparkSession, "days")
    written = write_partitions(rows, "day", location)
    switch_partitions(rows.sparkSession, table, "day", days, location)
    return written


def _recount_days(lake: OrderLake, changes: DataFrame, areas: DataFrame) -> None:
    """Move changed orders to their new days and zones, and count the days concerned."""
    spark, day = changes.sparkSession, F.to_date("order_ts").alias("day")
    ends = changes.select(F.explode(F.array("old.order_ts", "new.order_ts")).alias("order_ts"))
    days = distinct_values(ends.where("order_ts IS NOT NULL").select(day))
    placed = zones.assign_zones(changes.where("new.order_ts IS NOT NULL").select("order_key", "new.*"), areas).select("*", day)
    others = read_partitions(spark, lake.located, "day", days).join(changes.select("order_key"), "order_key", "left_anti")
    located = _replace_days(others.unionByName(placed.select(others.columns)), lake.located, days)
    _replace_days(analytics.zone_daily_orders(located), lake.gold, days)


def refresh_layers(lake: OrderLake, received: DataFrame, lines: DataFrame, areas: DataFrame, run: int) -> None:
    """Take in new messages and export lines as run number `run`.

    Runs can come in any order.  Only gold days with changed orders are counted
    again; the zones of other orders stay as they were.  One run at a time may
    change a lake.
    """
    spark = received.sparkSession
    judged, judged_lines = messages.judge_messages(received), files.judge_lines(lines)
    sent = _land(judged, ["message_id"], messages.quarantine_from_judged(judged), lake.folder, "messages", run)
    filed = _land(judged_lines, ["file_name", "line_no", "file_modified_at"], files.quarantine_from_judged_lines(judged_lines), lake.folder, "files", run)

    keys = [silver_ops.keyed_orders(rows).select("order_key") for rows in (sent, filed)]
    buckets = touched_buckets(lake.silver, keys[0].unionByName(keys[1]))
    before = read_partitions(spark, lake.silver, BUCKET, buckets).drop(BUCKET)
    count, silver_at = bucket_count(spark, lake.silver), fresh_folder(spark, "silver")
    merged = silver_ops.merge_versions(before, silver_ops.silver_orders(sent), filed, bucket_of(F.col("order_key"), count), count)
    # The files also say what changed; the table doesn't have these columns.
    merged.write.partitionBy(BUCKET).parquet(silver_at)
    _recount_days(lake, changed_orders(spark.read.schema(merged.schema).parquet(silver_at)), areas)
    switch_partitions(spark, lake.silver, BUCKET, buckets, silver_at)


def daily_layer_refresh(spark: SparkSession, folder: str, runs: int = RUNS) -> DataFrame:
    """Take in the whole history in several runs by date and return the gold table."""
    received, lines = tables.messages(spark, folder), tables.file_lines(spark, folder)
    work = fresh_folder(spark, "lake")
    lake = create_lake(spark, work, f"orders_{work[-12:]}", received.count() + lines.count())
    dates = received.select(F.to_date("received_at").alias("day")).unionByName(lines.select(F.to_date("file_modified_at").alias("day")))
    first, last = dates.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return catalog.table_select(spark, lake.gold).select("area_id", "day", "orders", "quantity", "customers")
    days = (last - first).days + 1
    bounds = [first + datetime.timedelta(days=days * k // runs) for k in range(runs + 1)]
    for run, (low, high) in enumerate(zip(bounds, bounds[1:])):
        new = lambda rows, time: rows.where((F.col(time) >= F.lit(low)) & (F.col(time) < F.lit(high)))
        refresh_layers(lake, new(received, "received_at"), new(lines, "file_modified_at"), tables.areas(spark, folder), run)
    return catalog.table_select(spark, lake.gold).select("area_id", "day", "orders", "quantity", "customers")
