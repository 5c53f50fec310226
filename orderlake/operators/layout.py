"""Files cut by place and time, so that a query on one area or period reads few of them.

Rows are cut into slices of equal size by longitude, each slice by latitude and
each of those by time.  Every cell becomes one file with narrow ranges in all
three, which Parquet keeps as statistics and readers use to leave files out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.workspace import materialize

#: Slices by longitude, latitude and time. A table of many TB takes more of each, for files of some 500 MB.
SLICES = (5, 5, 5)


def _sliced(rows: DataFrame, by: str, slices: int) -> DataFrame:
    """Cut each `cell` into slices of about equal size by a column; rows without a value join the first."""
    shares = [k / slices for k in range(1, slices)]
    cuts = materialize(rows.groupBy("cell").agg(F.percentile_approx(by, shares, 10_000).alias("cuts")))
    number = F.coalesce(F.size(F.filter("cuts", lambda cut: F.col(by) > cut)), F.lit(0))
    return rows.join(F.broadcast(cuts), "cell").withColumn("cell", F.col("cell") * slices + number).drop("cuts")


def with_cells(orders: DataFrame, slices: tuple[int, int, int] = SLICES) -> DataFrame:
    """The orders with the number of their `cell`."""
    rows = orders.withColumn("cell", F.lit(0)).withColumn("_time", F.unix_micros(F.col("order_ts").cast("timestamp")))
    for by, count in zip(("longitude", "latitude", "_time"), slices):
        rows = _sliced(rows, by, count)
    return rows.drop("_time")


def write_by_place_and_time(orders: DataFrame, path: str, slices: tuple[int, int, int] = SLICES) -> str:
    """Write the orders with one file per cell, in order of time."""
    cells = slices[0] * slices[1] * slices[2]
    dealt = with_cells(orders, slices).repartitionById(cells, F.col("cell")).sortWithinPartitions("order_ts")
    dealt.drop("cell").write.parquet(path)
    return path
