"""Catalog tables that change by whole partitions, so that a small change writes little.

New rows for some partitions are written to a folder of their own, then the
catalog points these partitions there; all others keep their files.  Readers
use the table by its name as before.  Old files stay; removing them is left to
retention.  Each partition changes in one step, but a job that breaks off may
leave some unchanged, so changes must be such that they can be repeated.  Only
one job may change a table at a time.

A table that is merged by key has hash buckets of the key as partitions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.catalog import create_database, quote

BUCKET = "bucket"

#: A bucket should have about so many rows, some 100 MB of orders.
BUCKET_ROWS = 2_000_000

#: Partitions that one statement adds.
_AT_ONCE = 1000


def create_partitioned(spark: SparkSession, table: str, columns: str, partition: str, location: str, buckets: int = 1) -> str:
    """An empty table with these columns and, behind them, the `partition` column."""
    create_database(spark, table.split(".")[0])
    spark.sql(
        f"CREATE TABLE {quote(table)} ({columns}, {partition}) USING parquet PARTITIONED BY ({partition.split()[0]}) "
        f"LOCATION '{location}' TBLPROPERTIES ('buckets' = '{buckets}')"
    )
    return table


def create_bucketed(spark: SparkSession, table: str, columns: str, location: str, rows: int) -> str:
    """An empty table in hash buckets of its first column, for about so many rows."""
    return create_partitioned(spark, table, columns, f"{BUCKET} int", location, max(1, -(-rows // BUCKET_ROWS)))


def bucket_count(spark: SparkSession, table: str) -> int:
    return int(spark.sql(f"SHOW TBLPROPERTIES {quote(table)} ('buckets')").first()["value"])


def bucket_of(key: Column, buckets: int) -> Column:
    """The bucket of a key in a table that has so many."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _bucket(spark: SparkSession, table: str, key: Column) -> Column:
    return bucket_of(key, bucket_count(spark, table))


def touched_buckets(table: str, keys: DataFrame) -> list[int]:
    """The buckets that the keys in the first column fall into."""
    return distinct_values(keys.select(_bucket(keys.sparkSession, table, F.col(keys.columns[0]))))


def distinct_values(rows: DataFrame) -> list:
    """The values of a column that has few, such as partitions."""
    return sorted(row[0] for row in rows.distinct().toLocalIterator())


def read_partitions(spark: SparkSession, table: str, column: str, values: list) -> DataFrame:
    """The rows of these partitions; the scan reads no others."""
    return spark.table(table).where(F.col(column).isin(values) if values else F.lit(False))


def write_buckets(rows: DataFrame, table: str, location: str) -> DataFrame:
    """Write rows for whole buckets of the table, which doesn't have them yet; returns them."""
    return write_partitions(rows.withColumn(BUCKET, _bucket(rows.sparkSession, table, F.col(rows.columns[0]))), BUCKET, location)


def write_partitions(rows: DataFrame, column: str, location: str) -> DataFrame:
    """Write rows in folders by `column`, a few files each; returns them."""
    rows.hint("rebalance", column).write.partitionBy(column).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def switch_partitions(spark: SparkSession, table: str, column: str, values: Iterable, location: str) -> None:
    """Let these partitions have the rows that were written to `location`; those without rows there go."""
    name, values = quote(table), {str(value) for value in values}
    known = {row[0].partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {name}").toLocalIterator()}
    written = {str(value) for value in distinct_values(spark.read.parquet(location).select(column))} if values else set()
    at = lambda value: f"PARTITION ({column} = '{value}')"
    place = lambda value: f"LOCATION '{location}/{column}={value}'"
    for value in sorted(values & written & known):
        spark.sql(f"ALTER TABLE {name} {at(value)} SET {place(value)}")
    new = sorted(values & written - known)
    for k in range(0, len(new), _AT_ONCE):
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(f'{at(value)} {place(value)}' for value in new[k : k + _AT_ONCE])}")
    for value in sorted((values & known) - written):
        spark.sql(f"ALTER TABLE {name} DROP {at(value)}")
    spark.catalog.refreshTable(table)
