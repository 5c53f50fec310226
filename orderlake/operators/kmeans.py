"""K-means hub placement over order locations (Lloyd iterations).

The first round adds up the points of every centre.  Each later round is one
distributed pass that finds the points whose nearest centre has changed, and
only these are taken from one centre's sums and added to another's.  Centres and
the sums that move between them are all that reaches the driver.  Sums are exact
(DECIMAL(38, 18)), so the centres do not depend on how rows are partitioned or
in what order they are added.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


Centre = tuple[float, float]


def _with_nearest(points: DataFrame, centres: list[Centre], name: str) -> DataFrame:
    """Add the index of the nearest centre; ties go to the lower index.

    Distances and the least of them are columns first, so each is computed once.
    """
    squared = lambda column, at: (F.col(column) - F.lit(at)) * (F.col(column) - F.lit(at))
    distances = [f"_d{i}" for i in range(len(centres))]
    measured = points.select("*", *[(squared("x", x) + squared("y", y)).alias(d) for d, (x, y) in zip(distances, centres)])
    found = measured.select("*", (F.least(*distances) if len(distances) > 1 else F.col(distances[0])).alias("_least"))
    nearest = [F.when(F.col(d) == F.col("_least"), i) for i, d in enumerate(distances)]
    return found.select(*points.columns, F.coalesce(*nearest, F.lit(0)).alias(name))


def _moves(points: DataFrame, before: list[Centre] | None, now: list[Centre]) -> DataFrame:
    """Number and sums of the points that go from centre `old` to centre `new`; at first all come from none."""
    placed = _with_nearest(points, now, "new")
    placed = _with_nearest(placed, before, "old") if before else placed.withColumn("old", F.lit(None).cast("int"))
    # A generator, as a filter would be moved below the distances and compute them again.
    move = F.when(~F.col("old").eqNullSafe(F.col("new")), F.array(F.struct("old", "new", "x", "y")))
    total = lambda column: F.sum(F.col(column).cast("decimal(38,18)")).alias(column)
    return placed.select(F.inline(move)).groupBy("old", "new").agg(F.count(F.lit(1)).alias("n"), total("x"), total("y"))


def kmeans(points: DataFrame, initial: list[Centre], max_rounds: int = 100) -> DataFrame:
    """Cluster (x, y) points from the given initial centres.

    A round assigns every point, then moves each centre to the mean of its
    points (an empty cluster keeps its centre).  Iteration stops when no
    assignment changes or after `max_rounds` rounds; `rounds` counts the
    assignment passes run.
    """
    spark: SparkSession = points.sparkSession
    pts = points.select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres, previous, rounds = list(initial), None, 0
        totals = [(0, Fraction(0), Fraction(0))] * len(centres)
        while centres and rounds < max_rounds:
            rounds += 1
            moves = _moves(pts, previous, centres).collect()
            if not moves:
                break
            for move in moves:
                values = (move["n"], Fraction(move["x"]), Fraction(move["y"]))
                totals[move["new"]] = tuple(t + v for t, v in zip(totals[move["new"]], values))
                if move["old"] is not None:
                    totals[move["old"]] = tuple(t - v for t, v in zip(totals[move["old"]], values))
            previous = centres
            centres = [(float(x / n), float(y / n)) if n else centre for (n, x, y), centre in zip(totals, centres)]
        rows = [(i, x, y, totals[i][0], rounds) for i, (x, y) in enumerate(centres)]
    finally:
        pts.unpersist()
    return spark.createDataFrame(rows, "cluster int, center_x double, center_y double, orders bigint, rounds int")
