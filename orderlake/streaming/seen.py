"""Index of the order keys that a log has, to find copies after any time.

The keys of many batches lie together in hash buckets, each with a Bloom
filter.  A new batch is tested against the filters first, and only buckets that
may hold one of its keys are read.  Nearly all new orders are no copies, so
that is a small part of the index, however long the log is.  The latest batches
are read as they are.  A Bloom filter is kept as a table of its words, so tests
are joins and no filter has to fit a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.streaming.logs import extend_levels, read_batches, tables_over

_SEEN = "_seen"

#: About so many keys share a bucket.
BUCKET_KEYS = 1_000_000

#: Bits per key and places per key of a filter: one key in 80 is held by mistake.
BITS_PER_KEY, PLACES = 10, 4


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _places(keys: DataFrame, buckets: int) -> DataFrame:
    """One row per key and place in its bucket's filter, as number of a 64-bit word and a bit."""
    bits = -(-BUCKET_KEYS * BITS_PER_KEY // 64) * 64
    places = F.array(*(F.pmod(F.xxhash64("order_key", F.lit(k)), F.lit(bits)) for k in range(PLACES)))
    placed = keys.select("order_key", _bucket(F.col("order_key"), buckets).alias("bucket"), F.explode(places).alias("at"))
    return placed.select("order_key", "bucket", F.expr("at DIV 64").alias("word"), F.expr("shiftleft(1L, cast(at % 64 AS int))").alias("bit"))


def _write_keys(spark: SparkSession, log_root: str, first: int, end: int, path: str) -> None:
    """Index the keys of some batches of a log, mostly from smaller tables of the index."""
    tables, first = tables_over(spark, f"{log_root}/{_SEEN}", first, end)
    parts = [spark.read.parquet(f"{table}/keys").select("order_key") for table in tables]
    if batches := read_batches(spark, log_root, first, end):
        parts.append(batches.select("order_key"))
    keys = reduce(DataFrame.unionByName, parts)
    buckets = max(1, -(-keys.count() // BUCKET_KEYS))
    bucketed = keys.withColumn("bucket", _bucket(F.col("order_key"), buckets)).repartition("bucket")
    bucketed.write.partitionBy("bucket").parquet(f"{path}/keys")
    written = spark.read.parquet(f"{path}/keys").select("order_key")
    words = _places(written, buckets).groupBy("bucket", "word").agg(F.bit_or("bit").alias("bits"))
    words.withColumn("buckets", F.lit(buckets)).repartition("bucket").write.partitionBy("bucket").parquet(f"{path}/filter")


def _numbers(rows: DataFrame) -> list[int]:
    """The buckets in some rows; there are few of them."""
    return [row.bucket for row in rows.select("bucket").distinct().toLocalIterator()]


def buckets_to_read(keys: DataFrame, table: str) -> list[int]:
    """The buckets of one table of the index that may hold any of the keys."""
    spark = keys.sparkSession
    words = spark.read.parquet(f"{table}/filter")
    if not (one := words.select("buckets").first()):
        return []
    places = _places(keys, one.buckets)
    touched = words.where(F.col("bucket").isin(_numbers(places))).select("bucket", "word", "bits")
    hits = places.join(touched, ["bucket", "word"]).where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
    return _numbers(hits.groupBy("order_key", "bucket").count().where(F.col("count") == PLACES))


def without_seen(orders: DataFrame, log_root: str, batch_id: int) -> DataFrame:
    """The orders whose `order_key` no batch of the log before `batch_id` has."""
    spark, log_root = orders.sparkSession, log_root.rstrip("/")
    extend_levels(spark, f"{log_root}/{_SEEN}", batch_id, lambda first, end, path: _write_keys(spark, log_root, first, end, path))
    tables, first = tables_over(spark, f"{log_root}/{_SEEN}", end=batch_id)
    recent = read_batches(spark, log_root, first, batch_id)
    seen = [recent.select("order_key")] if recent else []
    for table in tables:
        if buckets := buckets_to_read(orders.select("order_key"), table):
            seen.append(spark.read.parquet(f"{table}/keys").where(F.col("bucket").isin(buckets)).select("order_key"))
    return orders.join(reduce(DataFrame.unionByName, seen), "order_key", "left_anti") if seen else orders
