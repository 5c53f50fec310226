"""Streaming order jobs over landed bronze rows: de-duplication, silver upsert,
zone and sliding windows, late-order alerts.

No job drops rows by their order time: one device with a wrong clock must not
end the feed.  Instead of keeping windows open in a state store, every
micro-batch logs its own partial counts, which are added up when read.  A
window's current counts can thus be read at any time, and an order counts
however late it comes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.keys import whole_seconds_between
from orderlake.operators.quality import LATE_THRESHOLD_SECONDS
from orderlake.operators.silver import silver_orders
from orderlake.schema import MESSAGE_BRONZE_COLUMNS, SILVER_COLUMNS
from orderlake.streaming.ingest import start_query
from orderlake.streaming.logs import read_combined, write_batch
from orderlake.streaming.seen import without_seen
from orderlake.workspace import materialize

DEDUP_COLUMNS = [c for c in SILVER_COLUMNS if c != "copies"]

_BRONZE_SCHEMA = (
    "message_id bigint, received_at timestamp_ntz, element int, Date string, customer_id bigint, employee_id bigint, "
    "latitude double, longitude double, order_id string, quantity_products bigint, batch bigint"
)
_DEDUP_SCHEMA = (
    "order_key string, order_ts timestamp_ntz, customer_id bigint, employee_id bigint, latitude double, "
    "longitude double, quantity_products bigint, first_message_id bigint, received_at timestamp_ntz, batch bigint"
)


def _minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {n} MINUTES")


def bronze_stream(spark: SparkSession, bronze_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed bronze rows (batches of the message ingest) as a stream.

    De-duplication needs whole ingest batches in order; leave `files_per_batch`
    unset for it, so each trigger takes every new file.
    """
    reader = spark.readStream.schema(_BRONZE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(bronze_root).select(*MESSAGE_BRONZE_COLUMNS, "received_at")


def start_dedup(bronze: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log the first arrival of every order, once.

    A micro-batch is reduced to one row per order, and orders that any earlier
    batch has are left out, however long ago that was.
    """

    def add_new(batch: DataFrame, batch_id: int) -> None:
        # Several searches of the index use these rows.
        firsts = materialize(silver_orders(batch, "received_at").drop("copies"))
        write_batch(without_seen(firsts, out_path, batch_id), out_path, batch_id)

    return start_query(bronze.writeStream.foreachBatch(add_new), checkpoint, available_now)


def dedup_output_stream(spark: SparkSession, path: str) -> DataFrame:
    """The log of first arrivals as a stream."""
    return spark.readStream.schema(_DEDUP_SCHEMA).parquet(path).drop("batch")


def read_dedup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*DEDUP_COLUMNS)


def _start_partials(rows: DataFrame, partial, combine, out_root: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Log `partial` of every micro-batch."""
    writer = rows.writeStream.foreachBatch(lambda batch, batch_id: write_batch(partial(batch), out_root, batch_id, combine))
    return start_query(writer, checkpoint, available_now)


def _merge_silver(partials: DataFrame) -> DataFrame:
    """The earliest arrival's values of each order and the sum of its copies."""
    values = [c for c in SILVER_COLUMNS if c not in ("order_key", "copies")]
    return partials.groupBy("order_key").agg(
        *[F.min_by(c, "first_message_id").alias(c) for c in values], F.sum("copies").alias("copies")
    )


def start_silver_upsert(bronze: DataFrame, silver_log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch into silver by order key.

    A batch is logged as one row per order; `read_silver` merges them.
    """
    return _start_partials(bronze, silver_orders, _merge_silver, silver_log, checkpoint, available_now)


def read_silver(spark: SparkSession, silver_log: str) -> DataFrame:
    """The current silver table."""
    return read_combined(spark, silver_log, _merge_silver).select(*SILVER_COLUMNS)


def _add_up(*keys: str):
    """Sums of orders and products per key."""
    return lambda partials: partials.groupBy(*keys).agg(F.sum("orders").alias("orders"), F.sum("quantity").alias("quantity"))


def _quarter_hours(orders: DataFrame, key: str) -> DataFrame:
    """Orders and products per `key` and quarter of an hour; orders without a time are left out."""
    start = F.window("order_ts", "15 minutes")["start"].alias("window_start")
    timed = orders.where(F.col("order_ts").isNotNull()).select(key, start, "quantity_products")
    return timed.groupBy(key, "window_start").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity_products").alias("quantity")
    )


_ZONE_COUNTS = _add_up("area_id", "window_start")
_CUSTOMER_COUNTS = _add_up("customer_id", "window_start")


def start_zone_windows(orders: DataFrame, locate, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Orders and products per zone in 15-minute windows of order time; `locate` adds area_id."""
    partial = lambda batch: _quarter_hours(locate(batch), "area_id")
    return _start_partials(orders, partial, _ZONE_COUNTS, out_root, checkpoint, available_now)


def read_zone_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Current counts of all windows, open ones included."""
    end = (F.col("window_start") + _minutes(15)).alias("window_end")
    return read_combined(spark, out_root, _ZONE_COUNTS).select("area_id", "window_start", end, "orders", "quantity")


def start_sliding_volume(orders: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count for one-hour windows that slide by 15 minutes.

    The log has counts per quarter of an hour and customer, so that customers
    can be counted exactly without keeping sets of them.
    """
    partial = lambda batch: _quarter_hours(batch, "customer_id")
    return _start_partials(orders, partial, _CUSTOMER_COUNTS, out_root, checkpoint, available_now)


def read_sliding_volume(spark: SparkSession, out_root: str) -> DataFrame:
    """Orders, products and distinct customers per window; each quarter of an hour lies in four."""
    starts = F.sequence(F.col("window_start") - _minutes(45), F.col("window_start"), _minutes(15))
    quarters = read_combined(spark, out_root, _CUSTOMER_COUNTS)
    spread = quarters.select("customer_id", "orders", "quantity", F.explode(starts).alias("window_start"))
    per_customer = _CUSTOMER_COUNTS(spread)
    return per_customer.groupBy("window_start").agg(
        F.sum("orders").alias("orders"), F.sum("quantity").alias("quantity"), F.count("customer_id").alias("customers")
    ).select("window_start", (F.col("window_start") + _minutes(60)).alias("window_end"), "orders", "quantity", "customers")


def start_late_alerts(orders: DataFrame, alert_path: str, checkpoint: str,
                      threshold_seconds: int = LATE_THRESHOLD_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Append an alert for each de-duplicated order that arrived late, once."""
    alerts = (
        orders.withColumn("lag_seconds", whole_seconds_between(F.col("order_ts"), F.col("received_at")))
        .where(F.col("lag_seconds") > threshold_seconds)
        .select("order_key", "order_ts", "received_at", "lag_seconds")
    )
    writer = alerts.writeStream.format("parquet").option("path", alert_path).outputMode("append")
    return start_query(writer, checkpoint, available_now)
