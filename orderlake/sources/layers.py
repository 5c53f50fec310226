"""Parquet layers (bronze, silver, gold, quarantine) on any Hadoop-compatible URI.

A layer is a Parquet directory.  Appends keep earlier rows and repeats;
overwrite replaces the whole layer; scans merge the schemas of batches that
were written with different columns.  Stream sinks get their own directories
(a streaming file sink's metadata log would hide batch appends).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_layer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Append rows to a layer, creating it if absent; returns the path."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def overwrite_layer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace a whole layer with `df`; returns the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def scan_layer(spark: SparkSession, *paths: str, merge_schema: bool = True) -> DataFrame:
    """Every row and column of one or more layer directories.

    Several directories (a batch layer and its stream sink) are combined with
    `unionByName`, so columns missing from one side read as null.
    """
    frames = [spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(p) for p in paths]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def layer_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files of a layer: path, size in bytes and modification time.

    The binaryFile source lists files without reading their contents when
    only metadata columns are selected.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.col("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )


def layer_file_rows(spark: SparkSession, path: str) -> DataFrame:
    """Each data file of a layer by its name there, with its size and number of rows."""
    name = lambda column: F.substring_index(column, f"{path.rstrip('/').rpartition('/')[2]}/", -1)
    rows = spark.read.parquet(path).groupBy(name(F.col("_metadata.file_path")).alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))
    listed = layer_files(spark, path).select(name(F.col("path")).alias("file_name"), "size_bytes")
    return listed.join(rows, "file_name", "left").select("file_name", "size_bytes", F.coalesce("rows", F.lit(0)).alias("rows"))
