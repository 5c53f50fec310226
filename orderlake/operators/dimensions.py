"""Customer and employee dimensions: current rows, version history, key scans.

Reductions are aggregates per business key (max over an ordered struct), so
repeated deliveries and versions collapse map-side before any shuffle, even
when one key holds many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "phone", "home_area_id", "segment", "created_at", "updated_at"]
EMPLOYEE_COLUMNS = ["employee_id", "full_name", "role", "home_area_id", "hired_at", "active", "updated_at"]


def customer_keys(customers: DataFrame) -> DataFrame:
    """The customer key of every table row, repeats kept."""
    return customers.select("customer_id")


def _resolve_customer_versions(customers: DataFrame, keys: list[str]) -> DataFrame:
    """One row per `keys` group: greatest (updated_at, created_at), then the
    smallest email with nulls last; identical rows collapse."""
    ranked = customers.select(
        *keys,
        F.struct("updated_at", "created_at").alias("recency"),
        F.struct(F.col("email").isNull().alias("no_email"), F.col("email").alias("first_email"), *[F.col(c) for c in CUSTOMER_COLUMNS]).alias("row"),
    )
    newest = ranked.groupBy(*keys).agg(F.max("recency").alias("recency"))
    return (
        ranked.join(newest, [*keys, "recency"], "left_semi")
        .groupBy(*keys)
        .agg(F.min("row").alias("row"))
        .select(*[F.col(f"row.{c}").alias(c) for c in CUSTOMER_COLUMNS])
    )


def customer_current(customers: DataFrame) -> DataFrame:
    """One current row per customer_id, values unchanged."""
    return _resolve_customer_versions(customers, ["customer_id"])


def _next_version(key: str):
    return F.lead("updated_at").over(Window.partitionBy(key).orderBy("updated_at"))


def customer_history(customers: DataFrame) -> DataFrame:
    """One row per customer and distinct updated_at, with validity intervals.

    The window runs per customer over that customer's distinct versions only.
    """
    versions = _resolve_customer_versions(customers, ["customer_id", "updated_at"])
    following = _next_version("customer_id")
    return versions.select(
        "customer_id",
        F.col("updated_at").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
        "email",
        "home_area_id",
        "segment",
    )


def employee_history(employees: DataFrame) -> DataFrame:
    """One row per employee and distinct updated_at, with validity intervals."""
    return _resolve_employee_versions(employees, ["employee_id", "updated_at"]).select(
        "employee_id",
        F.col("updated_at").alias("valid_from"),
        _next_version("employee_id").alias("valid_to"),
        "role",
        "home_area_id",
    )


def employee_current(employees: DataFrame) -> DataFrame:
    """One current row per employee_id: latest updated_at, then greatest home_area_id."""
    return _resolve_employee_versions(employees, ["employee_id"])


def _resolve_employee_versions(employees: DataFrame, keys: list[str]) -> DataFrame:
    latest = F.max(F.struct("updated_at", "home_area_id", *[F.col(c).alias(f"c_{c}") for c in EMPLOYEE_COLUMNS]))
    return (
        employees.groupBy(*keys)
        .agg(latest.alias("r"))
        .select(*[F.col(f"r.c_{c}").alias(c) for c in EMPLOYEE_COLUMNS])
    )
