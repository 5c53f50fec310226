"""Nearest-zone search against every edge, for points near and very far."""

from __future__ import annotations

import math
import random

from orderlake.operators.zones import nearest_zone
from tests.conftest import rows_of
from tests.geometry_helpers import polygon_wkb


def _distance(px, py, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = min(1.0, max(0.0, ((px - a[0]) * dx + (py - a[1]) * dy) / (dx * dx + dy * dy)))
    return math.hypot(px - a[0] - t * dx, py - a[1] - t * dy)


def test_equals_search_of_all_edges(spark):
    draw = random.Random(5)
    squares = {}
    for i in range(1, 80):
        x, y, w = draw.uniform(0, 10), draw.uniform(0, 10), draw.choice([0.01, 0.2, 4.0])
        squares[i] = [(x, y), (x + w, y), (x + w, y + w), (x, y + w), (x, y)]
    areas = spark.createDataFrame([(i, polygon_wkb([ring]).hex()) for i, ring in squares.items()], "area_id bigint, geometry string")
    points = [(f"p{i}", draw.uniform(-s, 10 + s), draw.uniform(-s, 10 + s)) for i, s in enumerate([0, 1, 30, 5000] * 60)]
    found = nearest_zone(spark.createDataFrame(points, "order_key string, longitude double, latitude double"), areas)
    got = {r.order_key: (r.area_id, r.distance) for r in found.collect()}
    assert len(got) == len(points)
    for key, px, py in points:
        all_zones = {i: min(_distance(px, py, a, b) for a, b in zip(ring, ring[1:])) for i, ring in squares.items()}
        least = min(all_zones.values())
        assert math.isclose(got[key][1], least, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(all_zones[got[key][0]], least, rel_tol=1e-9, abs_tol=1e-12)


def test_without_zones_or_points(spark):
    schema = "order_key string, longitude double, latitude double"
    areas = spark.createDataFrame([(1, polygon_wkb([[(0, 0), (1, 0), (1, 1), (0, 0)]]).hex())], "area_id bigint, geometry string")
    assert nearest_zone(spark.createDataFrame([], schema), areas).count() == 0
    assert rows_of(nearest_zone(spark.createDataFrame([("p", 1.0, 1.0)], schema), areas.where("area_id = 2"))) == [("p", None, None)]
