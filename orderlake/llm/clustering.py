"""Groups vectors around centroids with column expressions only.

Distances are sums over a vector zipped with a literal centroid, and the least
pair of distance and cluster number wins.  New centroids come from one sum per
component, which Spark adds up in generated code before anything is shuffled.
Only the centroids reach the driver.  All arithmetic is on whole numbers, so
reruns agree to the last digit, however the vectors are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import stored
from orderlake.llm.vectors import integer_vectors

DIMENSIONS = 64
SCALE = 64

Centroids = list[list[int]]


def _distance(vector: Column, centroid: Column) -> Column:
    """Squared distance of a vector to a centroid."""
    squares = F.zip_with(vector, centroid, lambda a, b: (a - b).cast("long") * (a - b))
    return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)


def _nearest(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """The vectors with the struct `nearest` of distance and number of the nearest centroid."""
    literal = F.expr(f"array({','.join(f'array({",".join(map(str, c))})' for c in centroids)})")
    pairs = F.transform(literal, lambda c, i: F.struct(_distance(F.col("vector"), c).alias("distance"), i.alias("cluster")))
    return vectors.withColumn("nearest", F.array_min(pairs))


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> Centroids:
    """The vectors whose ids have the smallest hashes; those without an id come last."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = vectors.select(draw.alias("draw"), "vector").orderBy(F.col("draw").asc_nulls_last(), "vector").limit(clusters)
    return [row.vector for row in drawn.collect()]


def _moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid as the mean of the vectors nearest to it, rounded down; without any it stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in range(len(centroids[0]))]
    found = _nearest(vectors, centroids).groupBy("nearest.cluster").agg(F.count(F.lit(1)).alias("size"), *sums)
    moved = list(centroids)
    for cluster, size, *totals in found.collect():
        moved[cluster] = [total // size for total in totals]
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, scale: int = SCALE, dimensions: int = DIMENSIONS
) -> tuple[DataFrame, Centroids]:
    """The `cluster` of every vector with its squared `distance`, and the centroids that decide.

    `vectors` has columns `vec_id` and `embedding`; others are ignored.  Vectors
    that are null, have another number of components than `dimensions` or a
    component that is null or not finite are left out.  Components are
    multiplied by `scale` and rounded down.  `clusters` vectors drawn by
    `seed` are the first centroids (all, if there are fewer); after each of the
    `rounds` a centroid is the mean of its vectors, rounded down.  On a tie the
    smaller cluster number wins.  Repeated rows count as often as they occur.
    """
    whole = integer_vectors(vectors.where(F.size("embedding") == dimensions), scale)
    centroids = _first_centroids(whole, clusters, seed)
    if not centroids:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false"), []
    for _ in range(rounds):
        centroids = _moved(whole, centroids)
    return stored(_nearest(whole, centroids).select("vec_id", "nearest.cluster", "nearest.distance"), "clusters"), centroids
