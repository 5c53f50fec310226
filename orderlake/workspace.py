"""Work folders for layers, tables and stream checkpoints.

Jobs that write (layers, published tables, stream checkpoints) need a folder
every executor can reach.  The cluster names one in `spark.checkpoint.dir`;
each run takes a fresh, uniquely named sub-folder of it, so reruns never
collide and nothing is ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root (created by the first write)."""
    return f"{shared_root(spark)}/orderlake/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a derived table that is used repeatedly into the shared checkpoint folder.

    Later plans read the checkpoint instead of recomputing the lineage (for
    area tables: the Python WKB decoder), and a lost executor cannot force
    that recomputation either.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_root(df.sparkSession)}/rdd-checkpoints")
    return df.checkpoint(eager=True)
