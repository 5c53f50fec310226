"""Mixes sources of documents to target weights by weighted random order.

Efraimidis and Spirakis draw a weighted sample by giving each item an
exponential key divided by its weight and taking the smallest keys first.
Here every source is read in that order up to its budget of words; sources
with a budget above their size are first read whole, as often as it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.random import uniform
from orderlake.llm.tables import stored

#: Documents of one source that are put in order together.
BUCKET_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_epochs: int) -> DataFrame:
    """Share the total size among sources.

    Takes one row per `source` with its `source_size` and adds `target`.
    Sources in code point order, null last, weigh `weights` in turn.  A target
    stops at `most_epochs` times its source's size; what is left over goes to
    the others by weight until no target is above that.  There is one row per
    source of the mix, so the windows here stay small.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_epochs))
    # Sources reach their limit in the order of limit over weight. The level is
    # what a weight of one gets once all sources before this one are full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, from_here = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = ranked.withColumn("level", left / F.sum("weight").over(from_here))
    reached = F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))
    final = F.first(reached, ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("most", F.coalesce(final * F.col("weight"), F.lit(0.0)))
    return level.select("source", "source_size", "documents", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    `docs` has `doc_id`, `source`, `size` (words) and `quality` (a positive
    weight: twice the weight makes a document twice as likely to come early).
    Returns `doc_id`, `source`, `size`, `source_size`, `target` and `taken`.
    Documents of one source are taken in one fixed random order that depends on
    `seed` and `doc_id` only; the last one is cut so that the source meets its
    target to the word.  A null source is a source of its own; a null or
    non-positive quality counts as 1 and a null size as 0.  Repeated rows are
    documents of their own.
    """
    key = -F.log(1 - uniform(F.lit(seed), "mix", F.col("doc_id"))) / F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    keyed = stored(
        docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), key.alias("key")), "mix"
    )
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = source_targets(sizes, weights, most_epochs).withColumnRenamed("source", "of_source")
    # Parts of a source by ranges of the key, so that no task orders a whole source.
    parts = F.ceil(F.col("documents") / BUCKET_ROWS)
    placed = (
        keyed.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
        .drop("of_source")
        .withColumn("part", F.floor(parts * (1 - F.exp(-F.col("key")))))
    )
    part_sizes = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = part_sizes.select(
        F.col("source").alias("of_source"), F.col("part").alias("of_part"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.least(F.col("size"), rest - F.col("before")), F.lit(0))
    return (
        placed.join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
        .withColumn("before", before)
        .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
    )
