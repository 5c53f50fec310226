"""Area jobs: geometry decoding and reports, containment and zone lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import zones
from orderlake.plans.silver import silver_from_folder
from orderlake.sources import messages, tables


def decode_area_geometry(spark: SparkSession, folder: str) -> DataFrame:
    return zones.decode_area_geometry(tables.areas(spark, folder))


def select_area(spark: SparkSession, folder: str, area_id: int = zones.CITY_AREA_ID) -> DataFrame:
    return zones.select_area(tables.areas(spark, folder), area_id)


def area_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return zones.area_bounds(tables.areas(spark, folder))


def invalid_area_geometries(spark: SparkSession, folder: str) -> DataFrame:
    return zones.invalid_area_geometries(tables.areas(spark, folder))


def orders_within_area(spark: SparkSession, folder: str, area_id: int = zones.CITY_AREA_ID) -> DataFrame:
    bronze = messages.bronze_orders(tables.messages(spark, folder))
    inside = zones.orders_within_area(bronze, tables.areas(spark, folder), area_id)
    return inside.select("message_id", "element", "latitude", "longitude", "order_id")


def order_zone_assignment(spark: SparkSession, folder: str) -> DataFrame:
    zoned = zones.assign_zones(silver_from_folder(spark, folder), tables.areas(spark, folder))
    return zoned.select("order_key", "area_id")


def zone_boundary_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders on the boundary of zones, which are in none, to decide which zone gets them."""
    return zones.boundary_orders(silver_from_folder(spark, folder), tables.areas(spark, folder))


def nearest_zone_for_outside_orders(spark: SparkSession, folder: str) -> DataFrame:
    areas = tables.areas(spark, folder)
    zoned = zones.assign_zones(silver_from_folder(spark, folder), areas)
    outside = zoned.where(F.col("area_id").isNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return zones.nearest_zone(outside.drop("area_id"), areas)
