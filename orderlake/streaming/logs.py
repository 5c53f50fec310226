"""Batch logs: the sink of the streaming jobs, exactly once for every reader.

A micro-batch is written to a hidden folder and then renamed to
`<root>/batch=<id>`.  A batch that is there already is never written again, so
a replay after a restart changes nothing, also for streams that read the log.
The rename is atomic on HDFS and local file systems.

Tables over a long log are kept in levels.  Every `FAN` batches become one
table, every `FAN` such tables a larger one, and so on.  A row is thus written
anew only once per level, and all batches up to now are found in a few tables.
Logs of partial results (counts, sums) are combined in this way by a function
that turns any of their rows into one row per key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"

#: So many batches, or tables of one level, become a table of the next level.
FAN = 10
_COMBINED = "_combined"

Combine = Callable[[DataFrame], DataFrame]


def _hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that it lies on."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def _exists(spark: SparkSession, path: str) -> bool:
    files, hadoop = _hadoop_path(spark, path)
    return files.exists(hadoop)


def _names(spark: SparkSession, folder: str) -> list[str]:
    """What lies in a folder, without hidden names; nothing if there is no such folder."""
    files, hadoop = _hadoop_path(spark, folder)
    found = files.listStatus(hadoop) if files.exists(hadoop) else []
    return sorted(name for status in found if not (name := status.getPath().getName()).startswith(("_", ".")))


def _publish(spark: SparkSession, root: str, name: str, write: Callable[[str], None]) -> None:
    """Let `write` fill a folder that appears as `<root>/<name>` in one step, unless it is there."""
    target = f"{root}/{name}"
    if _exists(spark, target):
        return
    attempt = f"{root}/_attempt-{uuid.uuid4().hex}"
    write(attempt)
    files, source = _hadoop_path(spark, attempt)
    if not files.rename(source, _hadoop_path(spark, target)[1]):
        raise OSError(f"{attempt} could not be renamed to {target}")


def tables_over(spark: SparkSession, folder: str, first: int = 0, end: int | None = None) -> tuple[list[str], int]:
    """The largest tables in `folder` that cover the batches from `first` on without a gap, and the first batch they lack."""
    spans = [(int(start), int(stop), name) for name in _names(spark, folder) for start, stop in [name.split("-")]]
    chosen = []
    while fitting := [(stop, name) for start, stop, name in spans if start == first and (end is None or stop <= end)]:
        first, name = max(fitting)
        chosen.append(f"{folder}/{name}")
    return chosen, first


def extend_levels(spark: SparkSession, folder: str, batch_id: int, write: Callable[[int, int, str], None]) -> None:
    """Write the tables that are complete before `batch_id`, the smallest first.

    `write` gets the first batch of a table, the first batch behind it and a
    path.  It finds the smaller tables of that span with `tables_over`.
    """
    size = FAN
    while batch_id and batch_id % size == 0:
        start = batch_id - size
        folder_name = f"{start:012d}-{batch_id:012d}"
        _publish(spark, folder, folder_name, lambda path: write(start, batch_id, path))
        size *= FAN


def read_batches(spark: SparkSession, root: str, first: int = 0, end: int | None = None) -> DataFrame | None:
    """The log's batches from `first` on and before `end`; none if there are none."""
    numbers = [int(name.partition("=")[2]) for name in _names(spark, root) if name.startswith(f"{BATCH_COLUMN}=")]
    paths = [f"{root}/{BATCH_COLUMN}={n:012d}" for n in numbers if n >= first and (end is None or n < end)]
    return spark.read.option("basePath", root).parquet(*paths) if paths else None


def write_batch(df: DataFrame, root: str, batch_id: int, combine: Combine | None = None) -> None:
    """Add one micro-batch's rows to the log, once."""
    root, spark = root.rstrip("/"), df.sparkSession
    if combine:
        write = lambda start, end, path: _combined(spark, root, combine, start, end).write.parquet(path)
        extend_levels(spark, f"{root}/{_COMBINED}", batch_id, write)
    _publish(spark, root, f"{BATCH_COLUMN}={batch_id:012d}", df.write.parquet)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """All batches, with the `batch` id as a column."""
    return spark.read.parquet(root)


def _combined(spark: SparkSession, root: str, combine: Combine, first: int = 0, end: int | None = None) -> DataFrame:
    tables, first = tables_over(spark, f"{root}/{_COMBINED}", first, end)
    batches = read_batches(spark, root, first, end)
    parts = [spark.read.parquet(path) for path in tables] + ([batches.drop(BATCH_COLUMN)] if batches else [])
    return combine(reduce(DataFrame.unionByName, parts))


def read_combined(spark: SparkSession, root: str, combine: Combine) -> DataFrame:
    """One row per key of a log of partial results."""
    return _combined(spark, root.rstrip("/"), combine)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the latest batch (one row when keys is empty)."""
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in values])).alias("_latest")
    grouped = log.groupBy(*keys).agg(latest) if keys else log.agg(latest)
    return grouped.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
