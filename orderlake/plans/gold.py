"""Gold jobs: zone, day, customer and employee summaries, and sketches."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import analytics, approx, dimensions, forecast, quality, sequences, zones
from orderlake.operators.kmeans import kmeans
from orderlake.operators.silver import silver_orders
from orderlake.plans.bronze import ingest_messages
from orderlake.plans.silver import silver_from_folder, write_silver
from orderlake.sources import layers, messages, tables
from orderlake.workspace import fresh_folder

HUBS = 8


def zoned_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver orders with area_id from zone assignment."""
    return zones.assign_zones(silver_from_folder(spark, folder), tables.areas(spark, folder))


def zone_daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per zone and day, written to the gold layer and read back."""
    path = layers.overwrite_layer(analytics.zone_daily_orders(zoned_silver(spark, folder)), fresh_folder(spark, "gold"))
    return layers.scan_layer(spark, path)


def order_facts_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Wide order table with the customer and employee data valid at order time, written to the gold layer."""
    customers = dimensions.customer_history(tables.customers(spark, folder))
    employees = dimensions.employee_history(tables.employees(spark, folder))
    # Written first, as the merges read keys and times apart from whole rows.
    located = layers.overwrite_layer(zoned_silver(spark, folder), fresh_folder(spark, "located-orders"))
    facts = analytics.order_facts(layers.scan_layer(spark, located), customers, employees)
    return layers.scan_layer(spark, layers.overwrite_layer(facts, fresh_folder(spark, "gold")))


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per zone and hour forecast for the last seven days of arrivals, beside what happened."""
    received = tables.messages(spark, folder)
    last = received.agg(F.max(F.to_date("received_at"))).first()[0]
    areas = tables.areas(spark, folder)
    orders = messages.explode_orders(messages.judge_messages(received), ["message_id", "received_at"])
    zoned = zones.assign_zones(silver_orders(orders, "received_at"), areas)
    if last is None:
        return forecast.zone_demand_forecast(zoned, zones.zones(areas).limit(0), datetime.date(1970, 1, 1))
    return forecast.zone_demand_forecast(zoned, zones.zones(areas), last - datetime.timedelta(days=6))


def zone_daily_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zone_daily_rank(analytics.zone_daily_orders(zoned_silver(spark, folder)))


def order_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.order_density_grid(silver_from_folder(spark, folder))


def hourly_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_order_volume(silver_from_folder(spark, folder))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_order_summary(zoned_silver(spark, folder))


def top_customers_by_quantity(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analytics.top_customers_by_quantity(analytics.customer_totals(silver_from_folder(spark, folder)), k)


def employee_daily_workload(spark: SparkSession, folder: str) -> DataFrame:
    now = dimensions.employee_current(tables.employees(spark, folder))
    return analytics.employee_daily_workload(silver_from_folder(spark, folder), now)


def quantity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.quantity_histogram(silver_from_folder(spark, folder))


def orders_rollup_zone_role_day(spark: SparkSession, folder: str) -> DataFrame:
    now = dimensions.employee_current(tables.employees(spark, folder))
    return analytics.orders_rollup_zone_role_day(zoned_silver(spark, folder), now)


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.new_vs_returning_customers(silver_from_folder(spark, folder))


def zone_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    now = dimensions.customer_current(tables.customers(spark, folder))
    return analytics.zone_customer_reach(zoned_silver(spark, folder), now)


def employee_off_zone_orders(spark: SparkSession, folder: str) -> DataFrame:
    now = dimensions.employee_current(tables.employees(spark, folder))
    return analytics.employee_off_zone_orders(zoned_silver(spark, folder), now)


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.customer_order_gaps(silver_from_folder(spark, folder))


def customer_running_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.customer_running_quantity(silver_from_folder(spark, folder))


def customer_order_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.customer_order_sessions(silver_from_folder(spark, folder))


def sender_quality(spark: SparkSession, folder: str) -> DataFrame:
    received = tables.messages(spark, folder)
    lags = quality.order_lag(silver_from_folder(spark, folder), tables.read_table(spark, folder, "order_messages"))
    return quality.sender_quality(messages.judge_messages(received), lags)


def bronze_silver_gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze, quarantine and silver, then check them against the messages."""
    received = tables.messages(spark, folder)
    work = fresh_folder(spark, "layers")
    landed = [layers.scan_layer(spark, path) for path in ingest_messages(received, f"{work}/bronze", f"{work}/quarantine")]
    silver = layers.scan_layer(spark, write_silver(silver_orders(landed[0]), f"{work}/silver"))
    return quality.layer_reconciliation(tables.read_table(spark, folder, "order_messages"), *landed, silver)


def approx_daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_distinct_customers(silver_from_folder(spark, folder))


def approx_zone_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_zone_quantity_quantiles(zoned_silver(spark, folder))


def heavy_hitter_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitter_customers(silver_from_folder(spark, folder))


def stratified_order_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.stratified_order_sample(zoned_silver(spark, folder), fraction, seed)


def kmeans_order_hotspots(spark: SparkSession, folder: str, k: int = HUBS) -> DataFrame:
    """k hubs at the centres of in-city demand, seeded by the k smallest order keys."""
    silver = silver_from_folder(spark, folder)
    in_city = zones.orders_within_area(silver, tables.areas(spark, folder), zones.CITY_AREA_ID)
    points = in_city.select("order_key", F.col("longitude").alias("x"), F.col("latitude").alias("y"))
    # Written, as both the seeds and the clusters are taken from them.
    points = layers.scan_layer(spark, layers.overwrite_layer(points, fresh_folder(spark, "order-places")))
    seeds = points.orderBy("order_key").limit(k).collect()
    initial = [(r["x"], r["y"]) for r in seeds]
    return kmeans(points, initial)


def sender_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival lag percentiles per sender and day, to spot devices with drifting clocks."""
    return quality.sender_arrival_lag(messages.judge_messages(tables.messages(spark, folder)))


def employee_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Kilometres per employee and day, to plan routes and spot impossible journeys."""
    return analytics.employee_daily_distance(silver_from_folder(spark, folder))
