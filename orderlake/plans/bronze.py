"""Bronze jobs: message ingest, bulk load, publish, export, schema and status reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import quality
from orderlake.operators.dimensions import customer_keys
from orderlake.schema import FILE_BRONZE_COLUMNS, MESSAGE_BRONZE_COLUMNS, ORDER_KEYS
from orderlake.sources import catalog, files, layers, messages, tables
from orderlake.workspace import fresh_folder

BRONZE_DATABASE = "bronze"
BRONZE_TABLE = "bronze.eventos"
EXPORT_TABLE = "bronze.eventos_export"


# --- jobs -------------------------------------------------------------------


def ingest_messages(received: DataFrame, bronze_path: str, quarantine_path: str) -> tuple[str, str]:
    """Append accepted orders to bronze and rejected messages to quarantine.

    Payloads are judged once; the judged rows are persisted (memory, then
    disk) for the two writes.  Running it again over the same messages adds
    the same rows again, as an append should.
    """
    judged = messages.judge_messages(received).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        layers.append_layer(messages.bronze_from_judged(judged), bronze_path)
        layers.append_layer(messages.quarantine_from_judged(judged), quarantine_path)
    finally:
        judged.unpersist()
    return bronze_path, quarantine_path


def bulk_load(lines: DataFrame, bronze_path: str, quarantine_path: str, mode: str = "overwrite",
              table: str | None = None, table_path: str | None = None) -> DataFrame:
    """Load bulk export lines into bronze (replacing it by default).

    Rejected non-blank lines go to quarantine with file and line number; with
    `table`, the layer is published as a catalog table.  Returns the listing
    of the layer's written files.
    """
    judged = files.judge_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = files.bronze_from_judged_lines(judged)
        rejected = files.quarantine_from_judged_lines(judged)
        if mode == "overwrite":
            layers.overwrite_layer(rows, bronze_path)
            layers.overwrite_layer(rejected, quarantine_path)
        else:
            layers.append_layer(rows, bronze_path)
            layers.append_layer(rejected, quarantine_path)
    finally:
        judged.unpersist()
    if table:
        spark = lines.sparkSession
        catalog.create_database(spark, table.split(".")[0])
        catalog.publish_table(layers.scan_layer(spark, bronze_path), table, table_path)
    return layers.layer_files(lines.sparkSession, bronze_path)


def publish_bronze(spark: SparkSession, bronze_path: str, table: str = BRONZE_TABLE, table_path: str | None = None) -> DataFrame:
    """Create the bronze database if absent, publish a snapshot, read it back through SQL."""
    catalog.create_database(spark, table.split(".")[0])
    catalog.publish_table(layers.scan_layer(spark, bronze_path), table, table_path)
    return catalog.table_select(spark, table)


def order_json(bronze: DataFrame) -> DataFrame:
    """Each bronze order as one JSON object text, keys in wire order, nulls kept."""
    body = F.to_json(F.struct(*[F.col(k) for k in ORDER_KEYS]), {"ignoreNullFields": "false"})
    return bronze.select("message_id", "element", body.alias("json"))


def export_json_lines(bronze: DataFrame, path: str) -> DataFrame:
    """Write bronze orders as a JSON Lines folder; returns the exported rows."""
    exported = order_json(bronze)
    exported.select("json").write.mode("overwrite").text(path)
    return exported


# --- runnable jobs over a folder of raw tables ------------------------------


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    return messages.bronze_orders(tables.messages(spark, folder))


def _landed_bronze(spark: SparkSession) -> tuple[str, str]:
    work = fresh_folder(spark, "bronze")
    return f"{work}/orders", f"{work}/quarantine"


def message_ingest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every message, append accepted orders to a bronze layer, read it back."""
    bronze_path, quarantine_path = _landed_bronze(spark)
    ingest_messages(tables.messages(spark, folder), bronze_path, quarantine_path)
    return layers.scan_layer(spark, bronze_path).select(*MESSAGE_BRONZE_COLUMNS)


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest messages and return the quarantine table written beside bronze."""
    bronze_path, quarantine_path = _landed_bronze(spark)
    ingest_messages(tables.messages(spark, folder), bronze_path, quarantine_path)
    return layers.scan_layer(spark, quarantine_path)


def bulk_load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a bronze layer with the bulk export lines, publish it, read it back."""
    work = fresh_folder(spark, "bulk")
    bulk_load(tables.file_lines(spark, folder), f"{work}/orders", f"{work}/quarantine",
              table=EXPORT_TABLE, table_path=f"{work}/table")
    return catalog.table_select(spark, EXPORT_TABLE).select(*FILE_BRONZE_COLUMNS)


def bulk_load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    work = fresh_folder(spark, "bulk")
    bulk_load(tables.file_lines(spark, folder), f"{work}/orders", f"{work}/quarantine")
    return layers.scan_layer(spark, f"{work}/quarantine")


def bronze_layer_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Append message orders, then bulk orders, to one layer and scan it merged."""
    work = fresh_folder(spark, "bronze")
    ingest_messages(tables.messages(spark, folder), f"{work}/orders", f"{work}/quarantine")
    bulk_load(tables.file_lines(spark, folder), f"{work}/orders", f"{work}/file_quarantine", mode="append")
    return layers.scan_layer(spark, f"{work}/orders").select(
        "message_id", "file_name", "line_no", "element", "Date", "customer_id", "employee_id",
        "latitude", "longitude", "order_id", "quantity_products",
    )


def bronze_layer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all messages and list the files that the bronze layer then has."""
    bronze_path, quarantine_path = _landed_bronze(spark)
    ingest_messages(tables.messages(spark, folder), bronze_path, quarantine_path)
    return layers.layer_file_rows(spark, bronze_path)


def publish_bronze_table(spark: SparkSession, folder: str) -> DataFrame:
    bronze_path, quarantine_path = _landed_bronze(spark)
    ingest_messages(tables.messages(spark, folder), bronze_path, quarantine_path)
    published = publish_bronze(spark, bronze_path, BRONZE_TABLE, fresh_folder(spark, "table"))
    return published.select(*MESSAGE_BRONZE_COLUMNS)


def describe_bronze_schema(spark: SparkSession, folder: str) -> DataFrame:
    bronze_path, quarantine_path = _landed_bronze(spark)
    ingest_messages(tables.messages(spark, folder), bronze_path, quarantine_path)
    return catalog.describe_columns(spark, bronze_path)


def export_orders_json(spark: SparkSession, folder: str) -> DataFrame:
    return export_json_lines(_bronze(spark, folder), fresh_folder(spark, "export"))


def preview_orders(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first n bronze orders by (message_id, element): a top-k, not a sort."""
    return _bronze(spark, folder).orderBy("message_id", "element").limit(n)


def quarantine_reasons_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages and export lines per day and class of reason."""
    lines = files.judge_lines(tables.file_lines(spark, folder))
    return quality.quarantine_reasons_daily(messages.judge_messages(tables.messages(spark, folder)), lines)


def message_count(spark: SparkSession, folder: str) -> DataFrame:
    return messages.message_count(tables.messages(spark, folder))


def latest_message_per_sender(spark: SparkSession, folder: str) -> DataFrame:
    return messages.latest_message_per_sender(tables.messages(spark, folder))


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return messages.ingest_reconciliation(tables.messages(spark, folder))


def infer_file_schema(spark: SparkSession, folder: str) -> DataFrame:
    return files.infer_file_schema(tables.file_lines(spark, folder))


def bulk_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return files.bulk_file_report(tables.file_lines(spark, folder))


def customer_key_scan(spark: SparkSession, folder: str) -> DataFrame:
    return customer_keys(tables.customers(spark, folder))


def order_id_format_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_id_format_check(_bronze(spark, folder))


def repair_quarantine(quarantined: DataFrame) -> DataFrame:
    """Re-judge quarantined messages with lenient number rules; the orders that pass."""
    judged = messages.judge_messages(quarantined, lenient=True)
    return messages.bronze_from_judged(judged)


def repair_tables(spark: SparkSession, bronze_table: str, quarantine_table: str, work: str) -> DataFrame:
    """Move orders that pass lenient rules from the quarantine table to the bronze table; returns them."""
    quarantined = spark.table(quarantine_table)
    repaired = layers.scan_layer(spark, layers.overwrite_layer(repair_quarantine(quarantined), f"{work}/repaired"))
    catalog.append_table(repaired, bronze_table)
    still_open = quarantined.join(repaired.select("message_id"), "message_id", "left_anti").select(*quarantined.columns)
    catalog.replace_rows(still_open, quarantine_table, f"{work}/open")
    return repaired


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all messages, then repair what can be repaired."""
    bronze_path, quarantine_path = _landed_bronze(spark)
    ingest_messages(tables.messages(spark, folder), bronze_path, quarantine_path)
    work = fresh_folder(spark, "repair")
    landed = catalog.register_layer(spark, f"bronze.orders_{work[-12:]}", bronze_path)
    rejected = catalog.register_layer(spark, f"bronze.quarantine_{work[-12:]}", quarantine_path)
    return repair_tables(spark, landed, rejected, work).select(*MESSAGE_BRONZE_COLUMNS)
