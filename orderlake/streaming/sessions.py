"""Streaming customer sessions with a thirty-minute inactivity gap.

Each micro-batch logs the sessions among its own orders.  When read, sessions
of a customer that overlap or lie less than the gap apart are joined, which
gives the sessions of all orders, whatever batches they came in.  A session is
at least a gap away from the next in its batch, so a customer adds at most 48
a day and no customer fills a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.keys import whole_seconds_between
from orderlake.operators.sequences import SESSION_GAP_SECONDS, customer_order_sessions
from orderlake.streaming.ingest import start_query
from orderlake.streaming.logs import read_combined, write_batch


def join_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions of one customer that are less than the gap apart become one."""
    by_start = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, -1)
    gap = whole_seconds_between(F.max("session_end").over(earlier), F.col("session_start"))
    starts = F.when(gap < SESSION_GAP_SECONDS, 0).otherwise(1)
    numbered = sessions.withColumn("starts", starts).withColumn(
        "number", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("customer_id", "number").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("orders").alias("orders"),
        F.sum("quantity").alias("quantity"),
    ).drop("number")


def start_customer_sessions(orders: DataFrame, log_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log the sessions of each micro-batch of de-duplicated orders."""

    def log(batch: DataFrame, batch_id: int) -> None:
        write_batch(customer_order_sessions(batch), log_root, batch_id, join_sessions)

    return start_query(orders.writeStream.foreachBatch(log), checkpoint, available_now)


def read_customer_sessions(spark: SparkSession, log_root: str) -> DataFrame:
    """Every session so far, each once; the latest may still grow."""
    return read_combined(spark, log_root, join_sessions)
