"""Data-quality checks across layers: validation flags, repeats, lateness,
dangling references, identifier format, sender ratings and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.keys import is_uuid_v4, order_key, order_ts, whole_seconds_between
from orderlake.functions.orders_json import REASON_CLASSES
from orderlake.sources.messages import explode_orders

LATE_THRESHOLD_SECONDS = 3600


def _keys_of(dimension: DataFrame, key: str) -> DataFrame:
    """Distinct keys of a dimension, marked present."""
    return dimension.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))


def order_validation(silver: DataFrame, customers: DataFrame, employees: DataFrame, in_city: DataFrame) -> DataFrame:
    """Per silver order: has_time, quantity_ok, known_customer, known_employee,
    in_city and valid; nulls make a flag false.

    `in_city` holds the order_key of every silver order strictly inside the
    city area (see `orderlake.operators.zones`).
    """
    cust = _keys_of(customers, "customer_id").withColumnRenamed("_known", "_known_customer")
    emp = _keys_of(employees, "employee_id").withColumnRenamed("_known", "_known_employee")
    city = in_city.select("order_key", F.lit(True).alias("_in_city"))
    rows = silver.join(cust, "customer_id", "left").join(emp, "employee_id", "left").join(city, "order_key", "left")
    flags = {
        "has_time": F.col("order_ts").isNotNull(),
        "quantity_ok": F.coalesce(F.col("quantity_products").between(0, 50), F.lit(False)),
        "known_customer": F.coalesce(F.col("_known_customer"), F.lit(False)),
        "known_employee": F.coalesce(F.col("_known_employee"), F.lit(False)),
        "in_city": F.coalesce(F.col("_in_city"), F.lit(False)),
    }
    valid = flags["has_time"] & flags["quantity_ok"] & flags["known_customer"] & flags["known_employee"] & flags["in_city"]
    return rows.select("order_key", *[v.alias(k) for k, v in flags.items()], valid.alias("valid"))


def orders_unknown_reference(silver: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Silver orders whose `key` is null ('null') or absent from `dimension` ('unknown')."""
    known = _keys_of(dimension, key)
    rows = silver.join(known, key, "left")
    reason = F.when(F.col(key).isNull(), F.lit("null")).when(F.col("_known").isNull(), F.lit("unknown"))
    return rows.where(reason.isNotNull()).select("order_key", key, reason.alias("reason"))


def duplicate_orders(bronze: DataFrame, messages: DataFrame) -> DataFrame:
    """Order keys on two or more bronze rows: copies, distinct messages,
    arrival span and whether all copies carry the same values."""
    arrivals = messages.select("message_id", "received_at")
    rows = (
        bronze.withColumn("order_key", order_key(F.col("order_id")))
        .where(F.col("order_key").isNotNull())
        .join(arrivals, "message_id")
    )
    values = F.struct("Date", "customer_id", "employee_id", "latitude", "longitude", "quantity_products")
    # Two structs compare equal only when every field is equal or both null,
    # so min == max over the group means all copies agree.
    grouped = rows.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("message_id").alias("distinct_messages"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "order_key",
        "copies",
        "distinct_messages",
        "first_received_at",
        "last_received_at",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_values"),
    )


def order_lag(silver: DataFrame, messages: DataFrame) -> DataFrame:
    """Silver orders with a time, plus received_at and sender of the first arrival and the lag."""
    arrivals = messages.select(F.col("message_id").alias("first_message_id"), "received_at", "sender")
    return (
        silver.where(F.col("order_ts").isNotNull())
        .join(arrivals, "first_message_id")
        .withColumn("lag_seconds", whole_seconds_between(F.col("order_ts"), F.col("received_at")))
    )


def late_orders(silver: DataFrame, messages: DataFrame, threshold_seconds: int = LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Orders that reached the service more than `threshold_seconds` after their order time."""
    return (
        order_lag(silver, messages)
        .where(F.col("lag_seconds") > threshold_seconds)
        .select("order_key", "order_ts", "received_at", "lag_seconds")
    )


def order_id_format_check(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose order_id is null or not a well-formed UUID version 4."""
    return bronze.where(~is_uuid_v4(F.col("order_id"))).select("message_id", "element", "order_id")


def sender_quality(judged: DataFrame, lags: DataFrame, threshold_seconds: int = LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Per sender: messages, quarantined, reject rate, repeated payloads, late orders.

    `judged` is the output of `judge_messages`, `lags` that of `order_lag`.  A
    repeat is a message whose exact payload an earlier message of the same
    sender already carried.  Payloads are told apart by their SHA-256, so their
    texts aren't shuffled.
    """
    payloads = judged.groupBy("sender", F.sha2(F.col("payload").cast("binary"), 256).alias("payload_hash")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(~F.col("judged.accepted"), 1)).alias("quarantined")
    )
    received = payloads.select("sender", "messages", "quarantined", (F.col("messages") - 1).alias("repeated"), F.lit(0).alias("late"))
    none = F.lit(0)
    late = lags.where(F.col("lag_seconds") > threshold_seconds).select(
        "sender", none.alias("messages"), none.alias("quarantined"), none.alias("repeated"), F.lit(1).alias("late")
    )
    counts = ("messages", "quarantined", "repeated", "late")
    totals = received.unionByName(late).groupBy("sender").agg(*[F.sum(c).alias(c) for c in counts])
    return totals.select(
        "sender", "messages", "quarantined", (F.col("quarantined") / F.col("messages")).alias("reject_rate"), "repeated", "late"
    )


def layer_reconciliation(messages: DataFrame, bronze: DataFrame, quarantine: DataFrame, silver: DataFrame) -> DataFrame:
    """Per arrival day: messages, quarantined, bronze rows, new silver orders, balance.

    Everything is counted in the layers as they were written.  A day is
    balanced if each of its messages is in bronze or in quarantine.
    """
    def per_message(layer: DataFrame, key: str, name: str) -> DataFrame:
        return layer.groupBy(F.col(key).alias("message_id")).agg(F.count(F.lit(1)).alias(name))

    found = (
        messages.select("message_id", F.to_date("received_at").alias("day"))
        .join(per_message(bronze, "message_id", "bronze_rows"), "message_id", "left")
        .join(per_message(quarantine, "message_id", "quarantined"), "message_id", "left")
        .join(per_message(silver, "first_message_id", "silver_new"), "message_id", "left")
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    per_day = found.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"), total("quarantined"), total("bronze_rows"), total("silver_new"),
        F.count("bronze_rows").alias("accepted"),
    )
    balanced = F.col("messages") == F.col("quarantined") + F.col("accepted")
    return per_day.select("day", "messages", "quarantined", "bronze_rows", "silver_new", balanced.alias("balanced"))


def quarantine_reasons_daily(judged_messages: DataFrame, judged_lines: DataFrame) -> DataFrame:
    """Rejected messages and file lines per day and reason class, zeros included.

    Takes the outputs of `judge_messages` and `judge_lines`.  Messages count on
    the day they were received, lines on the day their file was changed.  Every
    such day has one row per class, even without a rejection.
    """
    def per_day(judged: DataFrame, time: str) -> DataFrame:
        counts = [F.count(F.when(F.col("judged.reason_class") == c, 1)).alias(c) for c in REASON_CLASSES]
        return judged.groupBy(F.to_date(time).alias("day")).agg(*counts)

    def per_class(days: DataFrame, counted: str, other: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("reason_class"), F.col(c).alias(counted), F.lit(0).alias(other)) for c in REASON_CLASSES])
        return days.select("day", F.inline(pairs))

    both = per_class(per_day(judged_messages, "received_at"), "messages", "lines").unionByName(
        per_class(per_day(judged_lines, "file_modified_at"), "lines", "messages")
    )
    return both.groupBy("day", "reason_class").agg(F.sum("messages").alias("messages"), F.sum("lines").alias("lines"))


def sender_arrival_lag(judged: DataFrame) -> DataFrame:
    """Per sender and arrival day: orders with a parsable order time, and the
    exact median and 90th percentile of their arrival lag in seconds.

    `judged` is the output of `judge_messages`; sender and arrival time come
    with each order, so no join is needed.  Exact percentiles keep one count
    per distinct lag value per group (lags are whole seconds), merged after
    a map-side partial step.
    """
    rows = explode_orders(judged, ["message_id", "sender", "received_at"])
    lagged = rows.withColumn("order_ts", order_ts(F.col("Date"))).where(F.col("order_ts").isNotNull()).withColumn(
        "lag_seconds", whole_seconds_between(F.col("order_ts"), F.col("received_at"))
    )
    q = F.percentile("lag_seconds", [0.5, 0.9])
    per_group = lagged.groupBy("sender", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    )
    # Lags are whole seconds, so interpolated 50th and 90th percentiles are
    # exact multiples of 0.1; rounding removes floating-point residue.
    return per_group.select(
        "sender", "day", "orders",
        F.round(F.col("q")[0], 1).alias("median_lag_seconds"),
        F.round(F.col("q")[1], 1).alias("p90_lag_seconds"),
    )
