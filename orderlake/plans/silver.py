"""Silver jobs: de-duplicated orders, upserts from bulk files, partitioned
writes, dimensions, and the checks that need them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import dimensions, layout, quality, silver as silver_ops, zones
from orderlake.schema import SILVER_COLUMNS
from orderlake.sources import catalog, files, layers, messages, partitions, tables
from orderlake.workspace import fresh_folder, materialize


def silver_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders computed from the raw messages (no layer written)."""
    return silver_ops.silver_orders(messages.bronze_orders(tables.messages(spark, folder)))


def write_silver(silver: DataFrame, path: str) -> str:
    """Replace the silver layer; rerunning over the same bronze gives the same table."""
    return layers.overwrite_layer(silver.select(*SILVER_COLUMNS), path)


def write_silver_by_day(silver: DataFrame, path: str) -> str:
    """Write silver partitioned by order day, replacing only the days present.

    Dynamic partition overwrite keeps other days' folders; readers of a date
    range get partition pruning on `day`.  Rows are brought together by day
    first, so a day has few files; Spark splits days that are large.
    """
    rows = silver_ops.with_day(silver).hint("rebalance", "day")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    return path


def file_bronze_with_times(lines: DataFrame) -> DataFrame:
    """Bulk bronze rows plus each line's file_modified_at, for upsert ordering."""
    judged = files.judge_lines(lines)
    return messages.explode_orders(judged, ["file_name", "line_no", "file_modified_at"], keep=~F.col("blank"))


def create_silver_table(spark: SparkSession, silver: DataFrame, table: str, location: str, rows: int = partitions.BUCKET_ROWS) -> str:
    """A catalog table of silver orders, about so many, that export files can be merged into."""
    partitions.create_bucketed(spark, table, silver_ops.MERGEABLE_COLUMNS, location, rows)
    written = partitions.write_buckets(silver_ops.mergeable_silver(silver), table, f"{location}/first")
    partitions.switch_partitions(spark, table, partitions.BUCKET, partitions.distinct_values(written.select(partitions.BUCKET)), f"{location}/first")
    return table


def merge_files_into_silver(spark: SparkSession, table: str, lines: DataFrame, location: str) -> None:
    """Merge the orders of export files into the silver table.

    Only the buckets that these orders fall into are read and written anew, to `location`.
    """
    filed = materialize(file_bronze_with_times(lines))
    buckets = partitions.touched_buckets(table, silver_ops.keyed_orders(filed).select("order_key"))
    before = partitions.read_partitions(spark, table, partitions.BUCKET, buckets).drop(partitions.BUCKET)
    partitions.write_buckets(silver_ops.upsert_file_versions(before, filed), table, location)
    partitions.switch_partitions(spark, table, partitions.BUCKET, buckets, location)


# --- runnable jobs -----------------------------------------------------------


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from the messages, write the layer, read it back."""
    path = write_silver(silver_from_folder(spark, folder), fresh_folder(spark, "silver"))
    return layers.scan_layer(spark, path)


def silver_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Create a silver table from the messages, merge the export files into it, read it."""
    work = fresh_folder(spark, "silver")
    received = tables.messages(spark, folder).count()
    table = create_silver_table(spark, silver_from_folder(spark, folder), f"silver.orders_{work[-12:]}", f"{work}/messages", received)
    merge_files_into_silver(spark, table, tables.file_lines(spark, folder), f"{work}/merged")
    return catalog.table_select(spark, table).drop("file_version", partitions.BUCKET)


def silver_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    path = write_silver_by_day(silver_from_folder(spark, folder), fresh_folder(spark, "silver_by_day"))
    return layers.scan_layer(spark, path).select(*SILVER_COLUMNS, "day")


def silver_spatial_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver in files by place and time; returns each order with the file that has it."""
    written = silver_orders(spark, folder)
    path = layout.write_by_place_and_time(written, fresh_folder(spark, "silver_by_place"))
    return spark.read.parquet(path).select(*SILVER_COLUMNS, F.col("_metadata.file_name").alias("data_file"))


def customer_current(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.customer_current(tables.customers(spark, folder))


def employee_current(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.employee_current(tables.employees(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.customer_history(tables.customers(spark, folder))


def duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    received = tables.messages(spark, folder)
    return quality.duplicate_orders(messages.bronze_orders(received), received)


def late_orders(spark: SparkSession, folder: str, threshold_seconds: int = quality.LATE_THRESHOLD_SECONDS) -> DataFrame:
    return quality.late_orders(silver_from_folder(spark, folder), tables.messages(spark, folder), threshold_seconds)


def orders_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orders_unknown_reference(silver_from_folder(spark, folder), tables.customers(spark, folder), "customer_id")


def orders_unknown_employee(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orders_unknown_reference(silver_from_folder(spark, folder), tables.employees(spark, folder), "employee_id")


def order_validation(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_from_folder(spark, folder)
    in_city = zones.orders_within_area(silver, tables.areas(spark, folder), zones.CITY_AREA_ID).select("order_key")
    return quality.order_validation(silver, tables.customers(spark, folder), tables.employees(spark, folder), in_city)


def order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What the export files change in the silver orders, field by field."""
    return silver_ops.order_corrections(silver_from_folder(spark, folder), file_bronze_with_times(tables.file_lines(spark, folder)))
