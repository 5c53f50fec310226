"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it is connected to.

    `links` has columns `a` and `b`; direction, repeats and self-links don't
    matter.  Nodes take over the smallest label of their neighbours and then
    the label of that label, so long chains shrink to half in each round.
    """
    ends = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = ends.join(labels, ends["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        taken = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("old")
        )
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("above"))
        labels = stored(
            taken.join(roots, taken["component"] == roots["root"], "left").select(
                "node", F.least("component", "above").alias("component"), (F.least("component", "above") < F.col("old")).alias("moved")
            ),
            "labels",
        )
        if labels.where("moved").isEmpty():
            return labels.select("node", "component")
