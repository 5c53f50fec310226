"""The grid-cell index on a made-up area with many edges."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from orderlake.operators import zones
from tests.geometry_helpers import multipolygon_wkb, strictly_inside

CORNERS = 1_000


@pytest.fixture(scope="module")
def shape():
    """A jagged ring with a round hole, and a small square beside it."""
    draw = random.Random(3)
    around = [2 * math.pi * k / CORNERS for k in range(CORNERS)]
    jagged = [(-64.2 + r * math.cos(a), -31.4 + r * math.sin(a)) for a in around for r in [draw.uniform(0.95, 1.0)]]
    hole = [(-64.2 + 0.3 * math.cos(a), -31.4 + 0.3 * math.sin(a)) for a in around[::20]]
    square = [(-63.0, -31.0), (-62.5, -31.0), (-62.5, -30.5), (-63.0, -30.5)]
    closed = lambda ring: [*ring, ring[0]]
    return [[closed(jagged), closed(hole)], [closed(square)]]


@pytest.fixture(scope="module")
def usable(spark, shape):
    rows = [(7, "1", "made up", multipolygon_wkb(shape).hex())]
    return zones.usable_areas(spark.createDataFrame(rows, "area_id long, postal_code string, area_name string, geometry string"))


def test_points_equal_exact_arithmetic(spark, shape, usable):
    draw = random.Random(4)
    points = [(draw.uniform(-65.3, -62.4), draw.uniform(-32.5, -30.3)) for _ in range(250)]
    # Corners, points next to them, and points on the square's sides lie on the edges of cells too.
    points += [(x, y + d) for x, y in shape[0][0][:60] for d in (0.0, 1e-9)]
    points += [(-63.0, -30.75), (-62.75, -31.0), (-62.75, -30.75), (-63.0 + 1e-12, -30.75)]
    rows = spark.createDataFrame([(k, *p) for k, p in enumerate(points)] + [(-1, None, -31.4)], "id long, longitude double, latitude double")
    found = {r.id for r in zones.AreaIndex(usable).locate(rows).where("area_id = 7").collect()}
    assert found == {k for k, p in enumerate(points) if strictly_inside(shape, *p)}


def test_cells_hold_few_edges(usable):
    cells = zones.AreaIndex(usable).table.select(F.explode("areas").alias("a")).select("a.whole", F.size("a.edges").alias("edges"))
    whole, passed = (cells.where(F.col("whole") == covered).agg(F.count(F.lit(1)), F.max("edges")).first() for covered in (True, False))
    assert whole[0] > passed[0] and whole[1] == 0
    assert 0 < passed[1] < CORNERS / 3
