"""Generation jobs: synthetic order feeds from generation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import sampling, zones
from orderlake.sources import tables


def _inputs(spark: SparkSession, folder: str):
    areas = tables.areas(spark, folder)
    return tables.generation_requests(spark, folder), zones.usable_areas(areas), areas


def unusable_generation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that cannot generate orders, with the reason."""
    areas = tables.areas(spark, folder)
    return sampling.unusable_requests(tables.generation_requests(spark, folder), areas, zones.invalid_area_geometries(areas))


def sample_area_points(spark: SparkSession, folder: str) -> DataFrame:
    requests, usable, _ = _inputs(spark, folder)
    return sampling.sample_area_points(requests, usable)


def sample_dimension_keys(spark: SparkSession, folder: str, n: int = 100_000, seed: int = 42) -> DataFrame:
    return sampling.sample_dimension_keys(tables.customers(spark, folder), n, seed)


def generate_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    requests, usable, _ = _inputs(spark, folder)
    return sampling.generate_orders(requests, usable, tables.customers(spark, folder), tables.employees(spark, folder))


def generated_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    requests, usable, _ = _inputs(spark, folder)
    customers, employees = tables.customers(spark, folder), tables.employees(spark, folder)
    feed = sampling.generate_orders(requests, usable, customers, employees)
    return sampling.feed_audit(requests, usable, feed, customers, employees)
