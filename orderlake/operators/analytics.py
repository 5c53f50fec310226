"""Gold-layer summaries over silver orders.

All of these are hash aggregates with map-side partial aggregation, so a key
holding a large share of the orders (one customer, one zone) collapses before
the shuffle.  Inputs that need a zone take silver rows with an `area_id`
column from `orderlake.operators.zones.assign_zones`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.as_of import valid_at


def _quantity():
    """Sum of quantity_products, nulls ignored, as bigint."""
    return F.sum("quantity_products").cast("bigint")


def _distinct_customers():
    return F.count_distinct("customer_id")


def zone_daily_orders(zoned: DataFrame) -> DataFrame:
    """Orders, products and distinct customers per zone and order day."""
    return (
        zoned.where(F.col("order_ts").isNotNull())
        .groupBy("area_id", F.to_date("order_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _quantity().alias("quantity"),
            _distinct_customers().alias("customers"),
        )
    )


def order_facts(zoned: DataFrame, customer_history: DataFrame, employee_history: DataFrame) -> DataFrame:
    """Every order with its zone and with what was known of its customer and employee at order time."""
    customer = {"segment": "segment", "home_area_id": "customer_home_area_id"}
    employee = {"role": "role", "home_area_id": "employee_home_area_id"}
    orders = zoned.select("order_key", "order_ts", "area_id", "customer_id", "employee_id", "quantity_products")
    with_customer = valid_at(orders, customer_history, "customer_id", "order_ts", customer)
    return valid_at(with_customer, employee_history, "employee_id", "order_ts", employee, times=orders).select(
        "order_key", "order_ts", "area_id", "customer_id", *customer.values(), "employee_id", *employee.values(), "quantity_products"
    )


def zone_daily_rank(daily: DataFrame) -> DataFrame:
    """Dense rank of zones within each day by quantity, with the day's share.

    The window partitions by day, and a day holds at most one row per zone.
    """
    rows = daily.where(F.col("area_id").isNotNull())
    by_quantity = Window.partitionBy("day").orderBy(F.col("quantity").desc_nulls_last())
    day_total = F.sum("quantity").over(Window.partitionBy("day"))
    return rows.select(
        "day",
        "area_id",
        "quantity",
        F.dense_rank().over(by_quantity).cast("int").alias("rank"),
        F.when(day_total != 0, F.col("quantity") / day_total).alias("share"),
    )


def order_density_grid(silver: DataFrame, cells_per_degree: int = 64) -> DataFrame:
    """Orders and products per square grid cell of 1/cells_per_degree degree."""
    return (
        silver.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(
            F.floor(F.col("longitude") * cells_per_degree).cast("bigint").alias("cell_x"),
            F.floor(F.col("latitude") * cells_per_degree).cast("bigint").alias("cell_y"),
        )
        .agg(F.count(F.lit(1)).alias("orders"), _quantity().alias("quantity"))
    )


def hourly_order_volume(silver: DataFrame) -> DataFrame:
    """Orders and products per hour of order time."""
    return (
        silver.where(F.col("order_ts").isNotNull())
        .groupBy(F.date_trunc("hour", "order_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), _quantity().alias("quantity"))
    )


def customer_order_summary(zoned: DataFrame) -> DataFrame:
    """Per customer: orders, products, first and last order time, distinct zones."""
    return (
        zoned.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _quantity().alias("quantity"),
            F.min("order_ts").alias("first_ts"),
            F.max("order_ts").alias("last_ts"),
            F.count_distinct("area_id").alias("zones"),
        )
    )


def customer_totals(silver: DataFrame) -> DataFrame:
    """Orders and products per customer with a customer_id."""
    return (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), _quantity().alias("quantity"))
    )


def top_customers_by_quantity(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest quantity (ties: smaller customer_id).

    orderBy + limit plans as a top-k (TakeOrderedAndProject): each task keeps
    k rows, so nothing is fully sorted; the rank window then sees k rows.
    """
    top = summary.orderBy(F.col("quantity").desc_nulls_last(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("quantity").desc_nulls_last(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "quantity", "orders")


def employee_daily_workload(silver: DataFrame, employees_now: DataFrame) -> DataFrame:
    """Per employee and order day: role, orders, products, distinct customers."""
    work = (
        silver.where(F.col("employee_id").isNotNull() & F.col("order_ts").isNotNull())
        .groupBy("employee_id", F.to_date("order_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _quantity().alias("quantity"),
            _distinct_customers().alias("customers"),
        )
    )
    roles = employees_now.select("employee_id", "role")
    return work.join(roles, "employee_id", "left").select(
        "employee_id", "day", "role", "orders", "quantity", "customers"
    )


def quantity_histogram(silver: DataFrame) -> DataFrame:
    """Orders per distinct quantity_products value, null included."""
    return silver.groupBy("quantity_products").agg(F.count(F.lit(1)).alias("orders"))


_LEVELS = {0: "zone_role_day", 1: "zone_role", 3: "zone", 7: "total"}


def orders_rollup_zone_role_day(zoned: DataFrame, employees_now: DataFrame) -> DataFrame:
    """Orders and products for (zone, role, day), (zone, role), (zone) and ()."""
    rows = (
        zoned.where(F.col("order_ts").isNotNull())
        .join(employees_now.select("employee_id", "role"), "employee_id", "left")
        .select("area_id", "role", F.to_date("order_ts").alias("day"), "quantity_products")
    )
    rolled = rows.rollup("area_id", "role", "day").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("orders"),
        _quantity().alias("quantity"),
    )
    level = F.lit(None).cast("string")
    for gid, name in _LEVELS.items():
        level = F.when(F.col("gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select(level.alias("level"), "area_id", "role", "day", "orders", "quantity")


def new_vs_returning_customers(silver: DataFrame) -> DataFrame:
    """Per day: customers ordering for the first time, returning customers, orders."""
    rows = silver.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull()).select(
        "customer_id", F.to_date("order_ts").alias("day")
    )
    per_day = rows.groupBy("day", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    first_day = per_day.groupBy("customer_id").agg(F.min("day").alias("first_day"))
    tagged = per_day.join(first_day, "customer_id")
    is_new = F.col("day") == F.col("first_day")
    return tagged.groupBy("day").agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        F.sum("n").cast("bigint").alias("orders"),
    )


def zone_customer_reach(zoned: DataFrame, customers_now: DataFrame) -> DataFrame:
    """Per zone: orders, distinct customers, orders from home and away customers."""
    homes = customers_now.select("customer_id", F.col("home_area_id"), F.lit(True).alias("known"))
    rows = zoned.where(F.col("area_id").isNotNull()).join(homes, "customer_id", "left")
    home = F.col("known") & (F.col("home_area_id") == F.col("area_id"))
    away = F.col("known") & ~F.coalesce(F.col("home_area_id") == F.col("area_id"), F.lit(False))
    return rows.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _distinct_customers().alias("customers"),
        F.count(F.when(home, 1)).alias("home_orders"),
        F.count(F.when(away, 1)).alias("away_orders"),
    )


def employee_off_zone_orders(zoned: DataFrame, employees_now: DataFrame) -> DataFrame:
    """Orders in a zone other than the handling employee's home zone."""
    homes = employees_now.select("employee_id", "home_area_id")
    return (
        zoned.where(F.col("area_id").isNotNull())
        .join(homes, "employee_id")
        .where(~F.col("home_area_id").eqNullSafe(F.col("area_id")))
        .select("order_key", "employee_id", "home_area_id", "area_id")
    )


EARTH_RADIUS_KM = 6371.0


def employee_daily_distance(silver: DataFrame) -> DataFrame:
    """Great-circle distance that each employee covers per day from order to order."""
    placed = silver.where("employee_id IS NOT NULL AND order_ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    placed = placed.withColumn("day", F.to_date("order_ts"))
    order = Window.partitionBy("employee_id", "day").orderBy("order_ts", "order_key")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    lat0, lon0 = F.lag(lat).over(order), F.lag(lon).over(order)
    half = F.pow(F.sin((lat - lat0) / 2), 2) + F.cos(lat) * F.cos(lat0) * F.pow(F.sin((lon - lon0) / 2), 2)
    # The first order of a day has no way behind it.
    leg = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(F.coalesce(half, F.lit(0.0))), F.lit(1.0)))
    return placed.withColumn("leg", leg).groupBy("employee_id", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("leg").alias("distance_km"), F.max("leg").alias("longest_leg_km")
    )
