"""Spark jobs against the reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from orderlake.plans import bronze, gold, reference_sql as sql, silver
from tests.conftest import assert_same_rows, duck

TABLES = ("order_messages", "order_file_lines", "customer_accounts", "employee_roster")

CASES = [
    ("message_ingest_bronze", bronze.message_ingest_bronze, sql.MESSAGE_INGEST_BRONZE_SQL),
    ("message_count", bronze.message_count, sql.MESSAGE_COUNT_SQL),
    ("latest_message_per_sender", bronze.latest_message_per_sender, sql.LATEST_MESSAGE_PER_SENDER_SQL),
    ("customer_key_scan", bronze.customer_key_scan, sql.CUSTOMER_KEY_SCAN_SQL),
    ("ingest_reconciliation", bronze.ingest_reconciliation, sql.INGEST_RECONCILIATION_SQL),
    ("preview_orders", bronze.preview_orders, sql.PREVIEW_ORDERS_SQL),
    ("order_id_format_check", bronze.order_id_format_check, sql.ORDER_ID_FORMAT_CHECK_SQL),
    ("customer_current", silver.customer_current, sql.CUSTOMER_CURRENT_SQL),
    ("employee_current", silver.employee_current, sql.EMPLOYEE_CURRENT_SQL),
    ("silver_orders", silver.silver_orders, sql.SILVER_ORDERS_SQL),
    ("late_orders", silver.late_orders, sql.LATE_ORDERS_SQL),
    ("orders_unknown_customer", silver.orders_unknown_customer, sql.ORDERS_UNKNOWN_CUSTOMER_SQL),
    ("orders_unknown_employee", silver.orders_unknown_employee, sql.ORDERS_UNKNOWN_EMPLOYEE_SQL),
    ("duplicate_orders", silver.duplicate_orders, sql.DUPLICATE_ORDERS_SQL),
    ("hourly_order_volume", gold.hourly_order_volume, sql.HOURLY_ORDER_VOLUME_SQL),
    ("quantity_histogram", gold.quantity_histogram, sql.QUANTITY_HISTOGRAM_SQL),
    ("order_density_grid", gold.order_density_grid, sql.ORDER_DENSITY_GRID_SQL),
    ("new_vs_returning_customers", gold.new_vs_returning_customers, sql.NEW_VS_RETURNING_CUSTOMERS_SQL),
    ("customer_order_gaps", gold.customer_order_gaps, sql.CUSTOMER_ORDER_GAPS_SQL),
    ("customer_running_quantity", gold.customer_running_quantity, sql.CUSTOMER_RUNNING_QUANTITY_SQL),
    ("customer_order_sessions", gold.customer_order_sessions, sql.CUSTOMER_ORDER_SESSIONS_SQL),
    ("top_customers_by_quantity", gold.top_customers_by_quantity, sql.TOP_CUSTOMERS_BY_QUANTITY_SQL),
    ("employee_daily_workload", gold.employee_daily_workload, sql.EMPLOYEE_DAILY_WORKLOAD_SQL),
    ("sender_arrival_lag", gold.sender_arrival_lag, sql.SENDER_ARRIVAL_LAG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, name, job, query):
    path = f"{data_dir}/{folder}"
    want = duck(path, *TABLES).sql(query).fetchall()
    assert_same_rows(job(spark, path), want)
