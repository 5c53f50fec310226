"""Silver orders: bronze rows typed and de-duplicated to one row per order.

De-duplication is a hash aggregate on order_key keeping the minimum of a
struct led by (message_id, element): the first arrival wins, partial
aggregation runs before the shuffle, and no sort or window is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.keys import order_key, order_ts
from orderlake.schema import SILVER_COLUMNS

_VALUES = ["order_ts", "customer_id", "employee_id", "latitude", "longitude", "quantity_products"]

# Of several file rows of an order, the one with the greatest of these wins.
_FILE_VERSION = "struct<file_modified_at:timestamp_ntz,file_name:string,line_no:bigint,element:int>"

#: Silver that messages and files can be merged into.
MERGEABLE_COLUMNS = (
    "order_key string, order_ts timestamp_ntz, customer_id bigint, employee_id bigint, latitude double, longitude double, "
    f"quantity_products bigint, first_message_id bigint, source string, file_version {_FILE_VERSION}"
)


def keyed_orders(bronze: DataFrame) -> DataFrame:
    """Bronze rows with order_key and order_ts; rows without a key are dropped."""
    return (
        bronze.withColumn("order_key", order_key(F.col("order_id")))
        .withColumn("order_ts", order_ts(F.col("Date")))
        .where(F.col("order_key").isNotNull())
    )


def arrival_rank(message_id, element):
    """(message_id, element) as one order-preserving decimal, for any bigint and int."""
    return message_id.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + element.cast("decimal(10,0)")


def silver_orders(bronze: DataFrame, *carried: str) -> DataFrame:
    """One row per order_key from the bronze row with the smallest (message_id, element).

    `carried` names further columns to take from that row.

    Every value is a `min_by` over the packed arrival rank; all aggregation
    buffers are fixed-width, so the plan is a hash aggregate with a map-side
    partial step, not a sort-based aggregate.
    """
    rows = keyed_orders(bronze).withColumn("_rank", arrival_rank(F.col("message_id"), F.col("element")))
    firsts = [F.min_by(c, "_rank").alias(c) for c in (*_VALUES, *carried)]
    return rows.groupBy("order_key").agg(
        *firsts,
        F.min("message_id").alias("first_message_id"),
        F.count(F.lit(1)).alias("copies"),
    ).select("order_key", *_VALUES, "first_message_id", "copies", *carried)


def file_order_versions(file_bronze: DataFrame) -> DataFrame:
    """Latest file version per order_key.

    `file_bronze` holds bulk bronze rows plus file_modified_at.  The winner
    has the latest file_modified_at, then the greatest file_name, line_no and
    element.
    """
    latest = F.max(F.struct("file_modified_at", "file_name", "line_no", "element", *_VALUES))
    return (
        keyed_orders(file_bronze)
        .groupBy("order_key")
        .agg(latest.alias("w"))
        .select(
            "order_key",
            F.struct("w.file_modified_at", "w.file_name", "w.line_no", "w.element").cast(_FILE_VERSION).alias("file_version"),
            *[F.col(f"w.{c}").alias(c) for c in _VALUES],
        )
    )


def order_corrections(silver: DataFrame, file_bronze: DataFrame) -> DataFrame:
    """Orders whose winning file row differs from the message version, both values side by side."""
    sent = silver.select("order_key", *[F.col(c).alias(f"message_{c}") for c in _VALUES])
    filed = file_order_versions(file_bronze)
    filed = filed.select("order_key", "file_version.file_name", "file_version.line_no", *[F.col(c).alias(f"file_{c}") for c in _VALUES])
    differs = [(~F.col(f"message_{c}").eqNullSafe(F.col(f"file_{c}"))).cast("int") for c in _VALUES]
    pairs = [f"{side}_{c}" for c in _VALUES for side in ("message", "file")]
    both = sent.join(filed, "order_key").withColumn("changed_fields", sum(differs[1:], differs[0]))
    return both.where("changed_fields > 0").select("order_key", "file_name", "line_no", "changed_fields", *pairs)


def mergeable_silver(silver: DataFrame) -> DataFrame:
    """Silver orders from messages, in the shape that `upsert_file_versions` keeps."""
    return silver.select(
        "order_key", *_VALUES, "first_message_id", F.lit("message").alias("source"), F.lit(None).cast(_FILE_VERSION).alias("file_version")
    )


def upsert_file_versions(silver: DataFrame, file_bronze: DataFrame) -> DataFrame:
    """Merge bulk file orders into mergeable silver by order_key.

    File versions replace the order fields (source 'file') unless the order
    has them from a later file already; orders only in files are inserted with
    a null first_message_id.  Files can come in any order and repeatedly.
    """
    new = file_order_versions(file_bronze).select("order_key", F.struct("file_version", *_VALUES).alias("new"))
    old = silver.select("order_key", F.struct("file_version", *_VALUES).alias("old"), "first_message_id", "source")
    newer = F.col("old.file_version").isNull() | (F.col("new.file_version") > F.col("old.file_version"))
    replaced = F.col("new").isNotNull() & newer
    return old.join(new, "order_key", "full_outer").select(
        "order_key",
        *[F.when(replaced, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in _VALUES],
        "first_message_id",
        F.when(replaced, F.lit("file")).otherwise(F.col("source")).alias("source"),
        F.when(replaced, F.col("new.file_version")).otherwise(F.col("old.file_version")).alias("file_version"),
    )


def merge_versions(silver: DataFrame, new_silver: DataFrame, file_bronze: DataFrame, bucket: Column, buckets: int) -> DataFrame:
    """Merge orders of further messages and files into mergeable silver by order_key.

    The earliest message counts and any file version beats it, the latest of
    them first, so merges can come in any order and repeatedly.  All versions of
    an order meet in its bucket, a number below `buckets`: rows move once and
    can be written by `bucket` as they are.  `is_new` marks orders that took
    new values, and `was` has the old row of those that had one.
    """
    sides = {
        "old": silver.select("order_key", F.struct(*silver.columns[1:]).alias("old")),
        "sent": new_silver.select("order_key", F.struct("first_message_id", *_VALUES).alias("sent")),
        "filed": file_order_versions(file_bronze).select("order_key", F.struct("file_version", *_VALUES).alias("filed")),
    }
    versions = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides.values())
    dealt = versions.withColumn("bucket", bucket).repartitionById(buckets, F.col("bucket"))
    met = dealt.groupBy("bucket", "order_key").agg(*[F.first(side, ignorenulls=True).alias(side) for side in sides])

    old_file = F.col("old.file_version")
    by_file = F.col("filed").isNotNull() & (old_file.isNull() | (F.col("filed.file_version") > old_file))
    earlier = F.col("old.first_message_id").isNull() | (F.col("sent.first_message_id") < F.col("old.first_message_id"))
    by_message = F.col("sent").isNotNull() & earlier & old_file.isNull()
    value = lambda c: F.when(by_file, F.col(f"filed.{c}")).when(by_message, F.col(f"sent.{c}")).otherwise(F.col(f"old.{c}"))
    return met.select(
        "order_key",
        *[value(c).alias(c) for c in _VALUES],
        F.least("old.first_message_id", "sent.first_message_id").alias("first_message_id"),
        F.when(by_file, F.lit("file")).otherwise(F.coalesce("old.source", F.lit("message"))).alias("source"),
        F.when(by_file, F.col("filed.file_version")).otherwise(old_file).alias("file_version"),
        F.when(by_file | by_message, F.col("old")).alias("was"),
        (by_file | by_message).alias("is_new"),
        "bucket",
    )


def with_day(silver: DataFrame) -> DataFrame:
    """Silver orders plus `day`, the calendar date of order_ts (null if none)."""
    return silver.select(*SILVER_COLUMNS, F.to_date("order_ts").alias("day"))
