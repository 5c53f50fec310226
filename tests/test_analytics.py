"""Gold summaries, sketches and clustering against plain-Python computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.operators import analytics, approx, dimensions, zones
from orderlake.operators import silver as silver_ops
from orderlake.operators.kmeans import _moves, kmeans
from orderlake.sources import messages, tables


@pytest.fixture(scope="module")
def silver(spark, sf_dir):
    return silver_ops.silver_orders(messages.bronze_orders(tables.messages(spark, sf_dir))).cache()


@pytest.fixture(scope="module")
def zoned(spark, sf_dir, silver):
    return zones.assign_zones(silver, tables.areas(spark, sf_dir)).cache()


def test_rollup_levels_add_up(spark, sf_dir, zoned):
    now = dimensions.employee_current(tables.employees(spark, sf_dir))
    rows = analytics.orders_rollup_zone_role_day(zoned, now).collect()
    by_level = defaultdict(list)
    for r in rows:
        by_level[r.level].append(r)
    total = by_level["total"]
    assert len(total) == 1 and total[0].orders == zoned.where(F.col("order_ts").isNotNull()).count()
    for level in ("zone_role_day", "zone_role", "zone"):
        assert sum(r.orders for r in by_level[level]) == total[0].orders
    assert all(r.day is None for r in by_level["zone_role"]) and all(r.role is None for r in by_level["zone"])


def test_zone_daily_rank_and_share(zoned):
    daily = analytics.zone_daily_orders(zoned)
    ranked = analytics.zone_daily_rank(daily).collect()
    per_day = defaultdict(list)
    for r in ranked:
        per_day[r.day].append(r)
    for day, rows in per_day.items():
        quantities = sorted({r.quantity for r in rows}, reverse=True)
        total = sum(r.quantity for r in rows)
        for r in rows:
            assert r.rank == quantities.index(r.quantity) + 1
            assert r.share == pytest.approx(r.quantity / total)


def test_daily_distinct_estimates_within_five_percent(silver):
    est = {r.day: r.customers_est for r in approx.approx_daily_distinct_customers(silver).collect()}
    exact = Counter()
    seen = set()
    for r in silver.where("customer_id IS NOT NULL AND order_ts IS NOT NULL").select("customer_id", "order_ts").collect():
        key = (r.order_ts.date(), r.customer_id)
        if key not in seen:
            seen.add(key)
            exact[r.order_ts.date()] += 1
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    merged = approx.merged_distinct_customers(approx.daily_customer_sketches(silver)).first()[0]
    union = len({c for _, c in seen})
    assert abs(merged - union) <= 0.05 * union


def test_quantiles_within_rank_error(zoned):
    got = {r.area_id: r for r in approx.approx_zone_quantity_quantiles(zoned).collect()}
    groups = defaultdict(list)
    for r in zoned.where("quantity_products IS NOT NULL").select("area_id", "quantity_products").collect():
        groups[r.area_id].append(r.quantity_products)
    for area, values in groups.items():
        values.sort()
        n = len(values)
        assert got[area].orders == n
        for q, v in ((0.5, got[area].p50), (0.9, got[area].p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_exact_threshold(silver):
    counts = Counter(r.customer_id for r in silver.where("customer_id IS NOT NULL").select("customer_id").collect())
    n = sum(counts.values())
    got = {r.customer_id: r.orders_est for r in approx.heavy_hitter_customers(silver).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.009 * n and abs(counts[c] - k) <= 0.001 * n for c, k in got.items())


def test_stratified_sample_rate_and_reproducibility(spark, zoned):
    first = sorted(approx.stratified_order_sample(zoned, 0.01, 7).collect())
    second = sorted(approx.stratified_order_sample(zoned.repartition(3), 0.01, 7).collect())
    assert first == second
    n = zoned.count()
    assert abs(len(first) - 0.01 * n) < 4 * math.sqrt(n * 0.01 * 0.99)


def _lloyd(points, centres, rounds=100):
    labels = None
    for r in range(1, rounds + 1):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if labels is not None and (new == labels).all():
            return centres, new, r
        labels = new
        centres = np.array([points[labels == i].mean(axis=0) if (labels == i).any() else centres[i]
                            for i in range(len(centres))])
    return centres, labels, rounds


def test_kmeans_matches_numpy_lloyd(spark):
    rng = np.random.default_rng(5)
    pts = np.concatenate([rng.normal(c, 0.3, size=(150, 2)) for c in [(0, 0), (3, 3), (0, 4), (5, 0)]])
    df = spark.createDataFrame([(float(x), float(y)) for x, y in pts], "x double, y double")
    init = [tuple(p) for p in pts[[0, 160, 320, 480]]]
    got = sorted(kmeans(df, init).collect())
    centres, labels, rounds = _lloyd(pts, np.array(init))
    for r in got:
        assert r.center_x == pytest.approx(centres[r.cluster][0], abs=1e-9)
        assert r.center_y == pytest.approx(centres[r.cluster][1], abs=1e-9)
        assert r.orders == int((labels == r.cluster).sum())
        assert r.rounds == rounds


def test_customer_history_intervals(spark, sf_dir):
    hist = dimensions.customer_history(tables.customers(spark, sf_dir)).collect()
    per = defaultdict(list)
    for r in hist:
        per[r.customer_id].append(r)
    current = {r.customer_id for r in dimensions.customer_current(tables.customers(spark, sf_dir)).collect()}
    assert set(per) == current
    for rows in per.values():
        rows.sort(key=lambda r: r.valid_from)
        assert [r.is_current for r in rows] == [False] * (len(rows) - 1) + [True]
        assert all(a.valid_to == b.valid_from for a, b in zip(rows, rows[1:])) and rows[-1].valid_to is None


@pytest.mark.parametrize("unit", ["minute", "day"])
def test_sequences_do_not_depend_on_bucket_width(silver, unit):
    from orderlake.operators import sequences

    base = sorted(sequences.customer_order_sessions(silver).collect())
    assert sorted(sequences.customer_order_sessions(silver, bucket_unit=unit).collect()) == base
    gaps = sorted(sequences.customer_order_gaps(silver).collect())
    assert sorted(sequences.customer_order_gaps(silver, bucket_unit=unit).collect()) == gaps
    running = sorted(sequences.customer_running_quantity(silver).collect())
    assert sorted(sequences.customer_running_quantity(silver, bucket_unit=unit).collect()) == running


def test_a_kmeans_round_adds_up_only_points_that_move(spark):
    points = spark.createDataFrame([(0.0, 0.0), (4.0, 0.0), (6.0, 0.0), (9.0, 0.0)], "x double, y double")
    first, second = [(0.0, 0.0), (9.0, 0.0)], [(0.0, 0.0), (6.0, 0.0)]
    assert sorted(tuple(map(float, r[1:])) for r in _moves(points, None, first).collect()) == [(0, 2, 4, 0), (1, 2, 15, 0)]
    assert [tuple(map(float, r)) for r in _moves(points, first, second).collect()] == [(0, 1, 1, 4, 0)]
    assert _moves(points, second, second).collect() == []


def test_kmeans_of_few_points(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert [tuple(r)[:4] for r in kmeans(one, [(1.0, 2.0)]).collect()] == [(0, 1.0, 2.0, 1)]
    assert kmeans(one.where("false"), []).collect() == []


def test_heavy_hitters_keep_their_bounds(spark):
    """Three heavy customers among 200,000 with few orders each, and one just below the bound."""
    # Made-up orders: 10%, 2%, 1% and 0.85% of 400,000 rows.
    heavy = {1: 40_000, 2: 8_000, 3: 4_000, 4: 3_400}
    rows = spark.range(400_000 - sum(heavy.values())).selectExpr("1000 + id % 200000 AS customer_id")
    for customer, orders in heavy.items():
        rows = rows.unionByName(spark.range(orders).selectExpr(f"{customer}L AS customer_id"))
    silver = rows.unionByName(spark.range(5_000).selectExpr("CAST(null AS bigint) AS customer_id")).repartition(16)
    found = {r.customer_id: r.orders_est for r in approx.heavy_hitter_customers(silver).collect()}
    assert found.keys() == {1, 2, 3}
    assert all(0 <= found[c] - heavy[c] <= 400 for c in found)
    assert approx.heavy_hitter_customers(silver.limit(0)).isEmpty()
