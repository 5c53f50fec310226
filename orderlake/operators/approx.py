"""Approximate and sampled views of silver orders with bounded state.

* distinct customers per day: HyperLogLog sketches (mergeable across days);
* order-size quantiles per zone: Greenwald-Khanna style `percentile_approx`;
* heavy-hitter customers: mergeable frequent-items sketches with a fixed number
  of counters;
* stratified sample: an independent, seeded coin per order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.random import uniform

# HLL sketch size: 2^14 registers give about 0.8% relative standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Error of a frequent-items sketch: at most 3.5 / counters of all rows.
SKETCH_ERROR = 3.5


def daily_customer_sketches(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per order day, an HLL sketch of the distinct customer ids."""
    rows = silver.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
    return rows.groupBy(F.to_date("order_ts").alias("day")).agg(
        F.hll_sketch_agg("customer_id", lg_k).alias("sketch")
    )


def approx_daily_distinct_customers(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ordering customers per day."""
    return daily_customer_sketches(silver, lg_k).select(
        "day", F.hll_sketch_estimate("sketch").cast("double").alias("customers_est")
    )


def merged_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Distinct customers over all days covered by `sketches`, merging the states."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("customers_est"))


def approx_zone_quantity_quantiles(zoned: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact order count and approximate median and 90th percentile per zone."""
    rows = zoned.where(F.col("quantity_products").isNotNull())
    q = F.percentile_approx("quantity_products", [0.5, 0.9], accuracy)
    return rows.groupBy("area_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "area_id", "orders", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def heavy_hitter_customers(silver: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Customers holding at least `share` of the orders with a customer id.

    Each task keeps a frequent-items sketch, and these are merged, so memory
    depends on `error` alone and no row is shuffled.  Estimates are never below
    the true count and at most `error` of all orders above it: no customer with
    the share is missed, and none with less than `share - error` is reported.
    """
    counters = 2 ** math.ceil(math.log2(SKETCH_ERROR / error))
    # No more customers than this can reach the share by their estimates.
    most = math.ceil(1 / (share - error))
    # A sketch fills three quarters of its counters.
    top = F.expr(f"approx_top_k(customer_id, {most}, {counters * 3 // 4})")
    found = silver.where(F.col("customer_id").isNotNull()).agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    return found.select("total", F.inline("top").alias("customer_id", "orders_est")).where(F.col("orders_est") >= F.col("total") * share).drop("total")


def stratified_order_sample(zoned: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each order independently with probability `fraction`, per stratum.

    The coin is a hash of (seed, order_key), so the sample does not depend on
    partitioning, and every zone (null included) is sampled at the same rate.
    """
    coin = uniform(seed, "stratified_sample", F.col("order_key"))
    return zoned.where(coin < F.lit(fraction)).select("order_key", "area_id")
