"""Catalog: databases, published table snapshots, SQL reads and schema reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def quote(identifier: str) -> str:
    return ".".join(f"`{part}`" for part in identifier.split("."))


def create_database(spark: SparkSession, name: str) -> str:
    """Create a database if absent; repeating it is harmless."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)}")
    return name.lower()


def publish_table(df: DataFrame, name: str, path: str | None = None) -> str:
    """Replace table `name` with a snapshot of `df`.

    Later appends to the source layer do not show until the next publish.
    With `path`, the table's files live there (this also works when a fresh
    session's catalog has forgotten a table whose files are still in the
    warehouse, where a plain managed overwrite fails).
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name


def table_select(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table, read through SQL."""
    return spark.sql(f"SELECT * FROM {quote(name)}")


def describe_columns(spark: SparkSession, path: str) -> DataFrame:
    """Stored column names and Spark SQL types of a Parquet layer, in stored order."""
    described = spark.sql(f"DESCRIBE QUERY SELECT * FROM parquet.`{path}`")
    order = Window.orderBy(F.monotonically_increasing_id())
    return described.select(
        F.row_number().over(order).cast("int").alias("position"),
        F.col("col_name").alias("column_name"),
        F.col("data_type"),
    )


def register_layer(spark: SparkSession, table: str, location: str) -> str:
    """Expose a Parquet layer as an external catalog table (if not yet registered)."""
    if "." in table:
        create_database(spark, table.split(".")[0])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} USING parquet LOCATION '{location}'")
    return table


def append_table(df: DataFrame, table: str) -> None:
    """Add rows to a table, wherever its files are now."""
    df.select(*df.sparkSession.table(table).columns).write.insertInto(table)


def replace_rows(df: DataFrame, table: str, new_location: str) -> None:
    """Give a table new rows, which may be computed from its present ones.

    The rows are written to `new_location`, then the table is pointed there
    with one catalog update: its readers see the old rows or the new ones in
    full, and later appends go to the new files.  Appends made while the rows
    are being written are lost, so only one job may change a table at a time.
    The old files stay; removing them is left to retention.
    """
    df.write.mode("errorifexists").parquet(new_location)
    switch_location(df.sparkSession, table, new_location)


def switch_location(spark: SparkSession, table: str, location: str) -> None:
    """Let a table have the rows at `location`, with one catalog update."""
    spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def compact_table(spark: SparkSession, table: str, new_location: str, columns: list[str] | None = None) -> str:
    """Rewrite a table's many small files into fewer ones.

    Spark packs small files into splits of `spark.sql.files.maxPartitionBytes`
    when it reads them; each split is written as one file, without a shuffle.
    Use `append_table` to add rows afterwards.
    """
    rows = spark.table(table)
    replace_rows(rows.select(*columns) if columns else rows, table, new_location)
    return new_location
