"""Per-customer order sequences: position, gap, running quantity, sessions.

A plain window partitioned by customer puts all of a customer's orders in one
task, and one customer may place a large share of all orders.  These
operators use a segmented scan instead:

1. windows run per (customer, time bucket), ordered by (order_ts, order_key);
2. a per-bucket summary (count, first/last time, quantity, last session
   start) is small -- at most one row per customer and bucket -- and a
   window over it per customer carries totals and the open session across
   buckets;
3. the summary joins back on (customer, bucket), which the local windows
   already partition by.

The bucket width bounds the largest task; it defaults to one hour of order
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.keys import whole_seconds_between

SESSION_GAP_SECONDS = 1800


def _sequence(orders: DataFrame, bucket_unit: str, gap_seconds: int) -> DataFrame:
    """Orders (customer_id, order_key, order_ts, quantity_products) with
    seq, gap_seconds, running_quantity and session_start."""
    qty = F.coalesce(F.col("quantity_products"), F.lit(0))
    rows = orders.select(
        "customer_id", "order_key", "order_ts", qty.alias("qty"),
        F.date_trunc(bucket_unit, "order_ts").alias("bucket"),
    )
    local_w = Window.partitionBy("customer_id", "bucket").orderBy("order_ts", "order_key")
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_prev = F.lag("order_ts").over(local_w)
    local = (
        rows.withColumn("local_seq", F.row_number().over(local_w))
        .withColumn("local_prev_ts", local_prev)
        .withColumn("local_qty", F.sum("qty").over(upto))
    )
    # A row other than the bucket's first starts a session on a long gap.
    local = local.withColumn(
        "local_start",
        F.when(whole_seconds_between(F.col("local_prev_ts"), F.col("order_ts")) >= gap_seconds, F.col("order_ts")),
    ).withColumn("local_open_start", F.max("local_start").over(upto))

    summary = local.groupBy("customer_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
        F.sum("qty").alias("bucket_qty"),
        F.max("local_start").alias("last_local_start"),
    )
    cw = Window.partitionBy("customer_id").orderBy("bucket")
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("last_ts").over(cw)
    summary = (
        summary.withColumn("prior_n", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("prior_qty", F.coalesce(F.sum("bucket_qty").over(before), F.lit(0)))
        .withColumn("prev_last_ts", prev_last)
        .withColumn(
            "first_starts",
            prev_last.isNull() | (whole_seconds_between(prev_last, F.col("first_ts")) >= gap_seconds),
        )
        .withColumn(
            "bucket_open_start",
            F.coalesce(F.col("last_local_start"), F.when(F.col("first_starts"), F.col("first_ts"))),
        )
        .withColumn("carried_start", F.last("bucket_open_start", ignorenulls=True).over(before))
        .select("customer_id", "bucket", "prior_n", "prior_qty", "prev_last_ts", "first_starts", "first_ts", "carried_start")
    )
    joined = local.join(summary, ["customer_id", "bucket"])
    prev_ts = F.coalesce(F.col("local_prev_ts"), F.col("prev_last_ts"))
    return joined.select(
        "customer_id",
        "order_key",
        "order_ts",
        "qty",
        (F.col("local_seq") + F.col("prior_n")).cast("bigint").alias("seq"),
        whole_seconds_between(prev_ts, F.col("order_ts")).alias("gap_seconds"),
        (F.col("local_qty") + F.col("prior_qty")).cast("bigint").alias("running_quantity"),
        F.coalesce(
            F.col("local_open_start"),
            F.when(F.col("first_starts"), F.col("first_ts")),
            F.col("carried_start"),
        ).alias("session_start"),
    )


def _eligible(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())


def customer_order_gaps(silver: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """Each customer's orders in time order with seq and the gap to the previous one."""
    seq = _sequence(_eligible(silver), bucket_unit, SESSION_GAP_SECONDS)
    return seq.select("customer_id", "order_key", "order_ts", "seq", "gap_seconds")


def customer_running_quantity(silver: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """Cumulative products per customer over that customer's ordered orders."""
    seq = _sequence(_eligible(silver), bucket_unit, SESSION_GAP_SECONDS)
    return seq.select("customer_id", "order_key", "running_quantity")


def customer_order_sessions(
    silver: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, bucket_unit: str = "hour"
) -> DataFrame:
    """Sessions of each customer's orders, split by gaps of `gap_seconds` or more."""
    seq = _sequence(_eligible(silver), bucket_unit, gap_seconds)
    return seq.groupBy("customer_id", "session_start").agg(
        F.max("order_ts").alias("session_end"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("qty").cast("bigint").alias("quantity"),
    ).select("customer_id", "session_start", "session_end", "orders", "quantity")
