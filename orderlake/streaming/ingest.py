"""Streaming ingest: messages and dropped export files into bronze and quarantine.

Every streaming job here writes its micro-batches to batch logs, which take a
batch only once.  With the checkpoint's offset log (a restarted query replays
exactly the batch it had not committed), the layers receive every input once
and only once.  Each batch is judged once and feeds both sinks.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.schema import FILE_BRONZE_COLUMNS, MESSAGE_BRONZE_COLUMNS, MESSAGE_SCHEMA
from orderlake.sources import files, messages
from orderlake.streaming.logs import latest_per_key, read_log, write_batch


def message_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Order messages landing as Parquet files under `path`, with the declared schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_query(frame_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream with its checkpoint: run what is available and stop, or poll every 10 s."""
    writer = frame_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_message_ingest(stream: DataFrame, bronze_root: str, quarantine_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Land accepted orders in bronze and rejected messages in quarantine, per micro-batch.

    The judge is part of the streaming plan, built once when the query
    starts; each micro-batch persists its judged rows for the two writes.
    """

    def land(judged: DataFrame, batch_id: int) -> None:
        judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(messages.explode_orders(judged, ["message_id", "received_at"]), bronze_root, batch_id)
            write_batch(messages.quarantine_from_judged(judged), quarantine_root, batch_id)
        finally:
            judged.unpersist()

    return start_query(messages.judge_messages(stream).writeStream.foreachBatch(land), checkpoint, available_now)


def read_stream_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    return read_log(spark, bronze_root).select(*MESSAGE_BRONZE_COLUMNS)


def start_ingest_status(stream: DataFrame, status_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of received messages and the latest message by arrival key.

    A global streaming aggregate keeps one row of state in the checkpoint, so
    the status survives restarts; every batch logs the current row.
    """
    status = stream.agg(
        F.count(F.lit(1)).alias("messages_received"),
        F.max(F.struct("message_id", "received_at", "payload")).alias("last"),
    ).select(
        "messages_received",
        F.col("last.message_id").alias("last_message_id"),
        F.col("last.received_at").alias("last_received_at"),
        F.col("last.payload").alias("last_payload"),
    )
    writer = status.writeStream.outputMode("complete").foreachBatch(lambda df, bid: write_batch(df, status_root, bid))
    return start_query(writer, checkpoint, available_now)


def read_ingest_status(spark: SparkSession, status_root: str) -> DataFrame:
    """The latest status row."""
    return latest_per_key(read_log(spark, status_root), []).select(
        "messages_received", "last_message_id", "last_received_at", "last_payload"
    )


def start_quarantine_rate(stream: DataFrame, rate_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Received and rejected messages per calendar hour of arrival.

    Arrival time never decreases along the feed, so a one-hour watermark
    closes each hour soon after it ends and keeps state to about one hour.
    """
    judged = messages.judge_messages(stream.withColumn("event_time", F.col("received_at").cast("timestamp")))
    hourly = (
        judged.withWatermark("event_time", "1 hour")
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(~F.col("judged.accepted"), 1)).alias("quarantined"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            "messages",
            "quarantined",
            (F.col("quarantined") / F.col("messages")).alias("reject_rate"),
        )
    )
    writer = hourly.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, rate_root, bid))
    return start_query(writer, checkpoint, available_now)


def read_quarantine_rate(spark: SparkSession, rate_root: str) -> DataFrame:
    return latest_per_key(read_log(spark, rate_root), ["window_start"]).select(
        "window_start", "messages", "quarantined", "reject_rate"
    )


def export_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """Lines of export files dropped under `landing`, each with its place and the `file_name` relative to `landing`.

    Lines end with LF only, so a CR ending a line stays part of its text.  Large
    files are read by many tasks.  A micro-batch takes up to `files_per_batch`
    files, or files of about `bytes_per_batch` in all; give one of them.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    root = landing.split(":", 1)[-1] if "://" not in landing else landing.split("://", 1)[-1]
    root = root.rstrip("/") + "/"
    relative = F.split(F.col("_metadata.file_path"), re.escape(root), 2).getItem(1)
    return reader.load(landing).select("value", *files.LINE_PLACE, relative.alias("file_name"))


def start_file_drop_ingest(lines: DataFrame, bronze_root: str, quarantine_root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append each dropped file's valid orders to bronze once; rejected lines to quarantine."""

    def land(batch: DataFrame, batch_id: int) -> None:
        numbered = files.number_lines(batch.drop("file_path").withColumnRenamed("file_name", "file_path"))
        judged = files.judge_lines(numbered.withColumnRenamed("file_path", "file_name")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(files.bronze_from_judged_lines(judged), bronze_root, batch_id)
            write_batch(files.quarantine_from_judged_lines(judged), quarantine_root, batch_id)
        finally:
            judged.unpersist()

    return start_query(lines.writeStream.foreachBatch(land), checkpoint, available_now)


def read_file_drop_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    return read_log(spark, bronze_root).select(*FILE_BRONZE_COLUMNS)
