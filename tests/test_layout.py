"""Files by place and time: all rows are kept and most files can be left out."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake.operators import zones
from orderlake.operators.layout import write_by_place_and_time
from orderlake.plans import silver
from orderlake.schema import SILVER_COLUMNS
from orderlake.sources import tables
from orderlake.workspace import fresh_folder
from tests.conftest import rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_few_files_are_needed_for_a_zone_or_a_day(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    found = silver.silver_spatial_layout(spark, path)
    assert rows_of(found.select(*SILVER_COLUMNS)) == rows_of(silver.silver_from_folder(spark, path))
    files = defaultdict(list)
    for r in found.collect():
        files[r.data_file].append(r)
    total = sum(map(len, files.values()))
    assert len(files) <= 128 and max(map(len, files.values())) <= -(-total * 2 // 100)

    def span(rows, column):
        values = [r[column] for r in rows if r[column] is not None]
        return (min(values), max(values)) if values else None

    spans = [{c: span(rows, c) for c in ("longitude", "latitude", "order_ts")} for rows in files.values()]
    meets = lambda own, low, high: own is not None and own[0] <= high and own[1] >= low
    areas = zones.zones(tables.areas(spark, path)).select("min_x", "max_x", "min_y", "max_y").collect()
    for_zones = [sum(meets(s["longitude"], a.min_x, a.max_x) and meets(s["latitude"], a.min_y, a.max_y) for s in spans) for a in areas]
    days = {r.order_ts.date() for rows in files.values() for r in rows if r.order_ts}
    for_days = [sum(s["order_ts"] is not None and s["order_ts"][0].date() <= day <= s["order_ts"][1].date() for s in spans) for day in days]
    for needed in (for_zones, for_days):
        assert sum(needed) / len(needed) / len(files) <= 0.25


def test_rows_without_place_or_time_are_kept(spark):
    rows = spark.range(50).select(
        F.col("id"), F.when(F.col("id") % 3 > 0, F.col("id") / 7).alias("longitude"), F.when(F.col("id") % 5 > 0, -F.col("id")).cast("double").alias("latitude"),
        F.when(F.col("id") % 7 > 0, F.timestamp_seconds(F.col("id") * 86_400)).cast("timestamp_ntz").alias("order_ts"),
    )
    for orders in (rows, rows.limit(1), rows.where("false")):
        written = write_by_place_and_time(orders, fresh_folder(spark, "layout"), (2, 2, 2))
        assert rows_of(spark.read.schema(orders.schema).parquet(written)) == rows_of(orders)
