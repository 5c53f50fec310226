"""Forecast of orders per zone and hour for a week ahead.

A zone's usual count in an hour of the week is the mean over the last weeks.
Where orders are few, that mean is mostly chance.  So it is drawn towards what
the zone's total and the hour's share of all orders suggest, the more so the
fewer orders there are (a gamma prior worth `PRIOR_ORDERS` orders).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weeks of order times that a forecast looks back on.
WEEKS = 4

#: How many orders in an hour of the week weigh as much as the general pattern.
PRIOR_ORDERS = 5.0

WEEK_HOURS = 7 * 24


def zone_demand_forecast(zoned: DataFrame, zones: DataFrame, start: datetime.date, weeks: int = WEEKS) -> DataFrame:
    """Orders forecast for each zone and hour of the week from `start` on, beside the `actual` ones.

    `zoned` holds orders with `area_id`, `order_ts` and `received_at`.  Only
    orders received before `start` shape the forecast.  Every zone in `zones`
    has a row for every hour.
    """
    first = F.lit(start)
    days = F.datediff("order_ts", first)
    known = (F.col("received_at") < first.cast("timestamp_ntz")) & days.between(-7 * weeks, -1)
    counted = (
        zoned.where(F.col("area_id").isNotNull() & days.between(-7 * weeks, 6))
        .groupBy("area_id", (F.pmod(days, F.lit(7)) * 24 + F.hour("order_ts")).alias("slot"))
        .agg(F.count(F.when(known, 1)).alias("past"), F.count(F.when(days >= 0, 1)).alias("actual"))
    )
    hours = zones.select("area_id").distinct().withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))))
    grid = hours.join(counted, ["area_id", "slot"], "left").fillna(0, ["past", "actual"])
    # One row per hour of the week.
    shares = counted.groupBy("slot").agg(F.sum("past").alias("of_slot"))
    shares = shares.select("slot", (F.col("of_slot") / F.sum("of_slot").over(Window.partitionBy())).alias("share"))
    of_zone = F.sum("past").over(Window.partitionBy("area_id"))
    general = F.col("of_zone") * F.coalesce("share", F.lit(0.0)) / weeks
    predicted = (PRIOR_ORDERS + F.col("past")) / (PRIOR_ORDERS / general + weeks)
    return grid.withColumn("of_zone", of_zone).join(F.broadcast(shares), "slot", "left").select(
        "area_id",
        F.date_add(first, F.floor(F.col("slot") / 24).cast("int")).alias("day"),
        (F.col("slot") % 24).cast("int").alias("hour"),
        F.when(general > 0, predicted).otherwise(0.0).alias("predicted"),
        "actual",
    )
