"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the raw tables registered as views
under their own names.  The test suite runs them with DuckDB and compares
the Spark jobs' output row for row.  The SQL restates the rules; it shares
no code with the Spark implementation.
"""

from __future__ import annotations

# White space removed around a payload: space, tab, LF, CR, VT, FF.
_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

_NUMBER_KINDS = "('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"
_INTEGER_KINDS = "('NULL', 'BIGINT', 'UBIGINT')"
_TEXT_KINDS = "('NULL', 'VARCHAR')"


def judged_candidates_sql(source: str, keys: str, text: str) -> str:
    """CTEs `checked` (one row per candidate, with `ok`) and `verdict` (texts
    with at least one candidate, and whether all candidates are ok)."""
    return f"""
trimmed AS (
  SELECT {keys}, trim({text}, {_WS}) AS txt FROM {source}
), parsed AS (
  SELECT {keys}, txt, CASE WHEN json_valid(txt) THEN json_type(txt::JSON) END AS kind FROM trimmed
), listed AS (
  SELECT {keys},
         CASE WHEN kind = 'ARRAY' THEN json_extract(txt::JSON, '$[*]')
              WHEN kind = 'OBJECT' THEN [txt::JSON] END AS cands
  FROM parsed
), cand AS (
  SELECT {keys}, unnest(range(len(cands))) AS element, unnest(cands) AS o FROM listed WHERE len(cands) > 0
), kinds AS (
  SELECT *, json_type(o) AS okind,
         coalesce(json_type(o, '$.latitude'), 'NULL') AS k_lat,
         coalesce(json_type(o, '$.longitude'), 'NULL') AS k_lon,
         coalesce(json_type(o, '$.Date'), 'NULL') AS k_date,
         coalesce(json_type(o, '$.customer_id'), 'NULL') AS k_cust,
         coalesce(json_type(o, '$.employee_id'), 'NULL') AS k_emp,
         coalesce(json_type(o, '$.quantity_products'), 'NULL') AS k_qty,
         coalesce(json_type(o, '$.order_id'), 'NULL') AS k_oid
  FROM cand
), checked AS (
  SELECT *,
         okind = 'OBJECT'
         AND k_lat IN {_NUMBER_KINDS} AND k_lon IN {_NUMBER_KINDS}
         AND k_cust IN {_INTEGER_KINDS} AND k_emp IN {_INTEGER_KINDS} AND k_qty IN {_INTEGER_KINDS}
         AND k_date IN {_TEXT_KINDS} AND k_oid IN {_TEXT_KINDS}
         AND NOT (k_lat = 'NULL' AND k_lon = 'NULL' AND k_date = 'NULL' AND k_cust = 'NULL'
                  AND k_emp = 'NULL' AND k_qty = 'NULL' AND k_oid = 'NULL') AS ok
  FROM kinds
), verdict AS (
  SELECT {keys}, bool_and(ok) AS accepted FROM checked GROUP BY {keys}
)"""


_ORDER_VALUES = """
  json_extract_string(o, '$.Date') AS "Date",
  CAST(json_extract_string(o, '$.customer_id') AS BIGINT) AS customer_id,
  CAST(json_extract_string(o, '$.employee_id') AS BIGINT) AS employee_id,
  CAST(json_extract_string(o, '$.latitude') AS DOUBLE) AS latitude,
  CAST(json_extract_string(o, '$.longitude') AS DOUBLE) AS longitude,
  json_extract_string(o, '$.order_id') AS order_id,
  CAST(json_extract_string(o, '$.quantity_products') AS BIGINT) AS quantity_products"""

_BRONZE_CTE = (
    "WITH "
    + judged_candidates_sql("order_messages", "message_id", "payload")
    + f""", bronze AS (
  SELECT c.message_id, CAST(c.element AS INTEGER) AS element, {_ORDER_VALUES}
  FROM checked c JOIN verdict v USING (message_id)
  WHERE v.accepted
)"""
)

MESSAGE_INGEST_BRONZE_SQL = _BRONZE_CTE + "\nSELECT * FROM bronze"

MESSAGE_COUNT_SQL = "SELECT count(*) AS messages FROM order_messages"

LATEST_MESSAGE_PER_SENDER_SQL = """
SELECT sender, max(message_id) AS message_id,
       arg_max(received_at, message_id) AS received_at, arg_max(payload, message_id) AS payload
FROM order_messages GROUP BY sender"""

CUSTOMER_KEY_SCAN_SQL = "SELECT customer_id FROM customer_accounts"

CUSTOMER_CURRENT_SQL = """
SELECT customer_id, full_name, email, phone, home_area_id, segment, created_at, updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC, created_at DESC, email ASC NULLS LAST,
             full_name NULLS FIRST, phone NULLS FIRST, home_area_id NULLS FIRST, segment NULLS FIRST) AS rn
  FROM customer_accounts)
WHERE rn = 1"""

EMPLOYEE_CURRENT_SQL = """
SELECT employee_id, full_name, role, home_area_id, hired_at, active, updated_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY employee_id
    ORDER BY updated_at DESC, home_area_id DESC, full_name DESC NULLS LAST, role DESC NULLS LAST,
             hired_at DESC NULLS LAST, active DESC NULLS LAST) AS rn
  FROM employee_roster)
WHERE rn = 1"""

INGEST_RECONCILIATION_SQL = (
    "WITH "
    + judged_candidates_sql("order_messages", "message_id", "payload")
    + """, per_message AS (
  SELECT m.message_id, m.sender, CAST(m.received_at AS DATE) AS day,
         coalesce(v.accepted, false) AS accepted,
         (SELECT count(*) FROM checked c WHERE c.message_id = m.message_id) AS candidates
  FROM order_messages m LEFT JOIN verdict v USING (message_id)
)
SELECT sender, day, count(*) AS messages,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE NOT accepted) AS quarantined,
       CAST(coalesce(sum(candidates) FILTER (WHERE accepted), 0) AS BIGINT) AS order_rows
FROM per_message GROUP BY sender, day"""
)

PREVIEW_ORDERS_SQL = _BRONZE_CTE + "\nSELECT * FROM bronze ORDER BY message_id, element LIMIT 20"

ORDER_ID_FORMAT_CHECK_SQL = (
    _BRONZE_CTE
    + """
SELECT message_id, element, order_id FROM bronze
WHERE order_id IS NULL OR NOT regexp_full_match(
  trim(order_id, """ + _WS + """),
  '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}')"""
)

# Silver: bronze rows keyed by the trimmed, lower-cased order_id; first arrival wins.
_SILVER_CTE = (
    _BRONZE_CTE
    + """, keyed AS (
  SELECT *, lower(trim(order_id, """ + _WS + """)) AS order_key,
         CASE WHEN regexp_full_match("Date", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime("Date", '%Y-%m-%d %H:%M:%S') END AS order_ts
  FROM bronze
), silver AS (
  SELECT order_key,
         arg_min(order_ts, (message_id, element)) AS order_ts,
         arg_min(customer_id, (message_id, element)) AS customer_id,
         arg_min(employee_id, (message_id, element)) AS employee_id,
         arg_min(latitude, (message_id, element)) AS latitude,
         arg_min(longitude, (message_id, element)) AS longitude,
         arg_min(quantity_products, (message_id, element)) AS quantity_products,
         min(message_id) AS first_message_id,
         count(*) AS copies
  FROM keyed WHERE order_key IS NOT NULL AND order_key <> '' GROUP BY order_key
)"""
)

SILVER_ORDERS_SQL = _SILVER_CTE + "\nSELECT * FROM silver"

HOURLY_ORDER_VOLUME_SQL = _SILVER_CTE + """
SELECT date_trunc('hour', order_ts) AS hour, count(*) AS orders, CAST(sum(quantity_products) AS BIGINT) AS quantity
FROM silver WHERE order_ts IS NOT NULL GROUP BY 1"""

QUANTITY_HISTOGRAM_SQL = _SILVER_CTE + """
SELECT quantity_products, count(*) AS orders FROM silver GROUP BY quantity_products"""

ORDER_DENSITY_GRID_SQL = _SILVER_CTE + """
SELECT CAST(floor(longitude * 64) AS BIGINT) AS cell_x, CAST(floor(latitude * 64) AS BIGINT) AS cell_y,
       count(*) AS orders, CAST(sum(quantity_products) AS BIGINT) AS quantity
FROM silver WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2"""

LATE_ORDERS_SQL = _SILVER_CTE + """
SELECT order_key, order_ts, received_at, lag_seconds FROM (
  SELECT s.order_key, s.order_ts, m.received_at,
         CAST(floor((epoch_us(m.received_at) - epoch_us(s.order_ts)) / 1000000) AS BIGINT) AS lag_seconds
  FROM silver s JOIN order_messages m ON m.message_id = s.first_message_id
  WHERE s.order_ts IS NOT NULL)
WHERE lag_seconds > 3600"""

ORDERS_UNKNOWN_CUSTOMER_SQL = _SILVER_CTE + """
SELECT order_key, customer_id, CASE WHEN customer_id IS NULL THEN 'null' ELSE 'unknown' END AS reason
FROM silver s
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_accounts c WHERE c.customer_id = s.customer_id)"""

ORDERS_UNKNOWN_EMPLOYEE_SQL = _SILVER_CTE + """
SELECT order_key, employee_id, CASE WHEN employee_id IS NULL THEN 'null' ELSE 'unknown' END AS reason
FROM silver s
WHERE employee_id IS NULL OR NOT EXISTS (SELECT 1 FROM employee_roster e WHERE e.employee_id = s.employee_id)"""

DUPLICATE_ORDERS_SQL = _SILVER_CTE + """
SELECT k.order_key, count(*) AS copies, count(DISTINCT k.message_id) AS distinct_messages,
       min(m.received_at) AS first_received_at, max(m.received_at) AS last_received_at,
       count(DISTINCT ("Date", customer_id, employee_id, latitude, longitude, quantity_products)) = 1 AS same_values
FROM keyed k JOIN order_messages m USING (message_id)
WHERE k.order_key IS NOT NULL AND k.order_key <> ''
GROUP BY k.order_key HAVING count(*) >= 2"""

NEW_VS_RETURNING_CUSTOMERS_SQL = _SILVER_CTE + """, days AS (
  SELECT customer_id, CAST(order_ts AS DATE) AS day, count(*) AS n
  FROM silver WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY 1, 2
), firsts AS (SELECT customer_id, min(day) AS first_day FROM days GROUP BY 1)
SELECT day, count(*) FILTER (WHERE day = first_day) AS new_customers,
       count(*) FILTER (WHERE day > first_day) AS returning_customers, CAST(sum(n) AS BIGINT) AS orders
FROM days JOIN firsts USING (customer_id) GROUP BY day"""

_SEQUENCE_CTE = _SILVER_CTE + """, seq AS (
  SELECT customer_id, order_key, order_ts, coalesce(quantity_products, 0) AS qty,
         row_number() OVER w AS seq,
         CAST(floor((epoch_us(order_ts) - epoch_us(lag(order_ts) OVER w)) / 1000000) AS BIGINT) AS gap_seconds,
         CAST(sum(coalesce(quantity_products, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS running_quantity
  FROM silver WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_key)
)"""

CUSTOMER_ORDER_GAPS_SQL = _SEQUENCE_CTE + "\nSELECT customer_id, order_key, order_ts, seq, gap_seconds FROM seq"

CUSTOMER_RUNNING_QUANTITY_SQL = _SEQUENCE_CTE + "\nSELECT customer_id, order_key, running_quantity FROM seq"

CUSTOMER_ORDER_SESSIONS_SQL = _SEQUENCE_CTE + """, marked AS (
  SELECT *, sum(CASE WHEN gap_seconds IS NULL OR gap_seconds >= 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_id ORDER BY seq) AS session
  FROM seq
)
SELECT customer_id, min(order_ts) AS session_start, max(order_ts) AS session_end,
       count(*) AS orders, CAST(sum(qty) AS BIGINT) AS quantity
FROM marked GROUP BY customer_id, session"""

TOP_CUSTOMERS_BY_QUANTITY_SQL = _SILVER_CTE + """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, quantity, orders
FROM (SELECT customer_id, CAST(sum(quantity_products) AS BIGINT) AS quantity, count(*) AS orders
      FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY quantity DESC NULLS LAST, customer_id LIMIT 10"""

EMPLOYEE_DAILY_WORKLOAD_SQL = _SILVER_CTE + """, current_role AS (
  SELECT employee_id, role FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id
                                 ORDER BY updated_at DESC, home_area_id DESC, full_name DESC NULLS LAST,
                                          role DESC NULLS LAST, hired_at DESC NULLS LAST, active DESC NULLS LAST) AS rn
    FROM employee_roster) WHERE rn = 1
)
SELECT s.employee_id, CAST(s.order_ts AS DATE) AS day, any_value(r.role) AS role, count(*) AS orders,
       CAST(sum(s.quantity_products) AS BIGINT) AS quantity, count(DISTINCT s.customer_id) AS customers
FROM silver s LEFT JOIN current_role r USING (employee_id)
WHERE s.employee_id IS NOT NULL AND s.order_ts IS NOT NULL
GROUP BY 1, 2"""

SENDER_ARRIVAL_LAG_SQL = _BRONZE_CTE + """, lagged AS (
  SELECT m.sender, CAST(m.received_at AS DATE) AS day,
         CAST(floor((epoch_us(m.received_at) - epoch_us(try_strptime(b."Date", '%Y-%m-%d %H:%M:%S'))) / 1000000)
              AS BIGINT) AS lag_seconds
  FROM bronze b JOIN order_messages m USING (message_id)
  WHERE regexp_full_match(b."Date", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(b."Date", '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT sender, day, count(*) AS orders,
       round(quantile_cont(lag_seconds, 0.5), 1) AS median_lag_seconds,
       round(quantile_cont(lag_seconds, 0.9), 1) AS p90_lag_seconds
FROM lagged GROUP BY sender, day"""
