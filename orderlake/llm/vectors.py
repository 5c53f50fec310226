"""Embedding vectors as whole numbers, so that scores and distances are exact on every machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole numbers beyond this are set to it; squared distances of thousands of components then fit 64 bits.
LARGEST = 1 << 23


def is_usable(vector: Column) -> Column:
    """Whether a vector exists and has no component that is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times `scale`, rounded down."""
    inside = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST))
    return F.transform(vector, lambda x: inside(x).cast("int"))


def integer_vectors(vectors: DataFrame, scale: int, *carried: str) -> DataFrame:
    """`vec_id`, the `carried` columns and the usable vectors of column `embedding` as whole numbers in `vector`."""
    usable = vectors.where(is_usable(F.col("embedding")))
    return usable.select("vec_id", *carried, whole_numbers(F.col("embedding"), scale).alias("vector"))
