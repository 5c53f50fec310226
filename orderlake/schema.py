"""Declared schemas and column lists shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven keys of an order record, in wire order, with their Spark types.
ORDER_FIELDS: list[tuple[str, str]] = [
    ("latitude", "double"),
    ("longitude", "double"),
    ("Date", "string"),
    ("customer_id", "bigint"),
    ("employee_id", "bigint"),
    ("quantity_products", "bigint"),
    ("order_id", "string"),
]
ORDER_KEYS = [name for name, _ in ORDER_FIELDS]

# Stored bronze order columns: a schema inferred from JSON sorts fields by
# name, and the layer keeps that order so inferred and declared batches agree.
STORED_ORDER_COLUMNS = sorted(ORDER_KEYS)

_SPARK_TYPES = {"double": T.DoubleType(), "string": T.StringType(), "bigint": T.LongType()}
ORDER_STRUCT = T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in ORDER_FIELDS])

# Bronze rows landed from messages and from bulk files.
MESSAGE_BRONZE_COLUMNS = ["message_id", "element", *STORED_ORDER_COLUMNS]
FILE_BRONZE_COLUMNS = ["file_name", "line_no", "element", *STORED_ORDER_COLUMNS]

QUARANTINE_MESSAGE_COLUMNS = ["message_id", "received_at", "sender", "stage", "reason", "payload"]
QUARANTINE_FILE_COLUMNS = ["file_name", "line_no", "stage", "reason", "line"]

SILVER_COLUMNS = [
    "order_key",
    "order_ts",
    "customer_id",
    "employee_id",
    "latitude",
    "longitude",
    "quantity_products",
    "first_message_id",
    "copies",
]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
        T.StructField("sender", T.StringType(), True),
        T.StructField("payload", T.StringType(), False),
    ]
)

FILE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("file_modified_at", T.TimestampNTZType(), False),
    ]
)
