"""Rescue of order layers whose Parquet files disagree in column types.

When every message's schema was inferred on its own, one file has `latitude`
as an integer, the next as text, and another lacks it; Spark can't read such a
layer as a whole.  Here each file is read by its own schema.  Its rows become
JSON texts, which keep the kinds of all values, and are judged like messages.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.orders_json import judge_order_text
from orderlake.schema import MESSAGE_BRONZE_COLUMNS
from orderlake.sources.messages import explode_orders, rejected_reason

#: Columns that say where a row came from; all others are the record.
PLACE = ("message_id", "element")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for rows in pq.ParquetFile(pa.BufferReader(content.as_buffer())).iter_batches():
                record = rows.select([c for c in rows.schema.names if c not in PLACE])
                # A file may have no columns besides the row's place.
                texts = [json.dumps(r, default=str) for r in record.to_pylist()] if record.num_columns else ["{}"] * rows.num_rows
                place = [rows[c] if c in rows.schema.names else pa.nulls(rows.num_rows) for c in PLACE]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * rows.num_rows, pa.string()), place[0].cast(pa.int64()), place[1].cast(pa.int32()), pa.array(texts, pa.string())],
                    ["file", *PLACE, "record"],
                )


def legacy_records(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row of a layer: its `file`, `message_id`, `element` and, as JSON text, the `record`.

    A file is read whole by one task, which suits layers of one small file per
    message; Spark reads no single file of 2 GB or more in this way.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(_records, "file string, message_id long, element int, record string")


def migrate_layer(spark: SparkSession, path: str, new_path: str, quarantine_path: str) -> DataFrame:
    """Write the layer's valid orders with the declared columns to `new_path`; returns them.

    Rows that don't fit go to `quarantine_path` with their file and the reason.
    The old layer stays as it is.
    """
    judged = judge_order_text(legacy_records(spark, path).withColumnRenamed("element", "place"), "record")
    # Both writes use the judged rows, which take long to read from files of many schemas.
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        orders = explode_orders(judged, ["message_id", "place"]).drop("element").withColumnRenamed("place", "element")
        orders.select(*MESSAGE_BRONZE_COLUMNS).write.parquet(new_path)
        rejected = rejected_reason(judged, ["file", "message_id", "place", "record"]).withColumnRenamed("place", "element")
        rejected.write.parquet(quarantine_path)
    finally:
        judged.unpersist()
    return spark.read.parquet(new_path)
