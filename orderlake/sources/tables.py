"""Access to the raw input tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "order_messages",
    "order_file_lines",
    "customer_accounts",
    "employee_roster",
    "service_areas",
    "generation_requests",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


#: Session setting with the number of tasks that should judge an input.
INPUT_PARTITIONS = "spark.orderlake.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input over as many partitions as the session asks for.

    A small file with one row group scans as one task.  Who runs jobs on such
    files can set `INPUT_PARTITIONS`; without it nothing is shuffled.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from `folder` (any Hadoop-compatible URI)."""
    return spark.read.parquet(table_path(folder, name))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "order_messages"))


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "order_file_lines"))


def customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_accounts")


def employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employee_roster")


def areas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_areas")


def generation_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "generation_requests")
