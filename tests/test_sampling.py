"""Synthetic order generation: exact counts, containment, reproducibility, uniformity."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.operators import sampling, zones
from orderlake.sources import tables
from tests.geometry_helpers import polygon_wkb, strictly_inside

SQUARE = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]
# An L shape covering 3/4 of its bounding box.
ELL = [(0.0, 0.0), (2.0, 0.0), (2.0, 1.0), (1.0, 1.0), (1.0, 2.0), (0.0, 2.0), (0.0, 0.0)]


@pytest.fixture(scope="module")
def areas(spark):
    rows = [
        (1, "1", "ell", polygon_wkb([ELL]).hex(), datetime(2026, 1, 1)),
        (2, "2", "flat", polygon_wkb([[(0, 0), (1, 1), (2, 2), (0, 0)]]).hex(), datetime(2026, 1, 1)),
    ]
    return spark.createDataFrame(rows, "area_id long, postal_code string, area_name string, geometry string, updated_at timestamp_ntz")


@pytest.fixture(scope="module")
def requests(spark):
    rows = [(10, 1, 20_000, 7, datetime(2026, 4, 1), "test"), (11, 2, 50, 7, datetime(2026, 4, 1), "test"),
            (12, 99, 5, 7, datetime(2026, 4, 1), "test"), (13, 1, 0, 8, datetime(2026, 4, 1), "test")]
    return spark.createDataFrame(rows, "request_id long, area_id long, n_orders long, replay_key long, start_at timestamp_ntz, requested_by string")


def test_exact_counts_and_strict_containment(areas, requests):
    points = sampling.sample_area_points(requests, zones.usable_areas(areas)).collect()
    assert len(points) == 20_000
    assert {p.request_id for p in points} == {10}
    assert sorted(p.point_index for p in points) == list(range(20_000))
    assert all(strictly_inside([[ELL]], p.x, p.y) for p in points)


def test_uniform_over_area(areas, requests):
    points = sampling.sample_area_points(requests, zones.usable_areas(areas)).collect()
    n = len(points)
    # Each unit square of the L holds a third of its area.
    for cx, cy in [(0, 0), (1, 0), (0, 1)]:
        k = sum(1 for p in points if cx < p.x < cx + 1 and cy < p.y < cy + 1)
        se = math.sqrt(n * (1 / 3) * (2 / 3))
        assert abs(k - n / 3) < 4 * se


def test_same_rows_on_any_partitioning(spark, areas, requests):
    usable = zones.usable_areas(areas)
    first = sorted(sampling.sample_area_points(requests, usable).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(sampling.sample_area_points(requests.repartition(5), usable).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_unusable_requests_are_reported(areas, requests):
    reasons = {r.request_id: r.reason for r in
               sampling.unusable_requests(requests, areas, zones.invalid_area_geometries(areas)).collect()}
    assert reasons == {11: "zero_area", 12: "no_area"}


def test_slivers_are_no_harder_than_other_areas(spark):
    sliver = polygon_wkb([[(0.0, 0.0), (1.0, 1.0), (1.0, 1.00001), (0.0, 0.0)]]).hex()
    area = spark.createDataFrame([(1, "1", "sliver", datetime(2026, 1, 1), sliver)], "area_id long, postal_code string, area_name string, updated_at timestamp, geometry string")
    request = spark.createDataFrame([(1, 1, 500, 3)], "request_id long, area_id long, n_orders long, replay_key long")
    points = sampling.sample_area_points(request, zones.usable_areas(area)).collect()
    assert len(points) == 500
    assert all(0 < p.x < 1 and p.x < p.y < p.x * 1.00001 for p in points)


def test_areas_with_many_vertices(spark, monkeypatch):
    # A disc with 10,000 vertices, every second one further out; all trapezoids are joined by key.
    monkeypatch.setattr(sampling, "SENT_SLOTS", 0)
    disc = [((1 + k % 2 / 100) * math.cos(k * math.pi / 5_000), (1 + k % 2 / 100) * math.sin(k * math.pi / 5_000)) for k in range(10_000)]
    geometry = polygon_wkb([[*disc, disc[0]]]).hex()
    area = spark.createDataFrame([(1, "1", "disc", datetime(2026, 1, 1), geometry)], "area_id long, postal_code string, area_name string, updated_at timestamp, geometry string")
    request = spark.createDataFrame([(1, 1, 5_000, 3)], "request_id long, area_id long, n_orders long, replay_key long")
    points = sampling.sample_area_points(request, zones.usable_areas(area)).collect()
    assert len(points) == 5_000 and all(strictly_inside([[[*disc, disc[0]]]], p.x, p.y) for p in points[:50])
    whole = 5_000 * 1.01 * math.sin(math.pi / 5_000)
    for radius in (0.3, 0.7):
        share = math.pi * radius**2 / whole
        found = sum(math.hypot(p.x, p.y) < radius for p in points) / 5_000
        assert abs(found - share) < 4 * math.sqrt(share * (1 - share) / 5_000)


def test_dimension_draws_weigh_repeated_rows(spark):
    dim = spark.createDataFrame([(5,), (5,), (900,)], "customer_id long")
    draws = sampling.sample_dimension_keys(dim, n=30_000, seed=3).collect()
    counts = {}
    for d in draws:
        counts[d.customer_id] = counts.get(d.customer_id, 0) + 1
    assert set(counts) == {5, 900}
    n, p = 30_000, 2 / 3
    assert abs(counts[5] - n * p) < 4 * math.sqrt(n * p * (1 - p))
    assert sorted(d.draw_index for d in draws) == list(range(n))


def test_empty_dimension_is_an_error(spark):
    with pytest.raises(ValueError):
        sampling.sample_dimension_keys(spark.createDataFrame([], "customer_id long"), n=10)


def test_generated_feed_passes_its_audit(spark, sf_dir):
    reqs = tables.generation_requests(spark, sf_dir)
    area_df = tables.areas(spark, sf_dir)
    usable = zones.usable_areas(area_df)
    customers, employees = tables.customers(spark, sf_dir), tables.employees(spark, sf_dir)
    feed = sampling.generate_orders(reqs, usable, customers, employees)
    audit = sampling.feed_audit(reqs, usable, feed, customers, employees).collect()
    expected = {r.request_id: (r.n_orders if r.usable else 0) for r in
                reqs.join(usable.select("area_id", F.lit(True).alias("usable")), "area_id", "left").collect()}
    for a in audit:
        assert a.rows == expected[a.request_id]
        assert a.inside == a.known_customers == a.known_employees == a.quantity_ok == a.distinct_ids == a.rows
    sample = feed.limit(5).collect()
    assert all(len(r.order_id) == 36 and r.order_id[14] == "4" and r.order_id[19] in "89ab" for r in sample)
