"""Bulk JSON Lines export files, one row per physical line.

Lines are cleaned (a leading byte-order mark and a trailing CR are not part
of the line), blank lines are skipped, and every other line is judged like a
message payload.  Per-file statistics are plain aggregates over the lines, and
the "same text as the line before" test is an equi-join on (file, line_no - 1)
rather than a window over the file, so one huge file never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.orders_json import accept_repeated_keys, enclosed_json, judge_order_text, only_value, strip_space
from orderlake.sources.messages import PARSE_STAGE, explode_orders, rejected_reason
from orderlake.workspace import materialize

BOM = "\ufeff"

#: What `number_lines` needs to know of each line, besides its text in `value`.
LINE_PLACE = ("_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start")

#: Kinds of non-null JSON values that decide a column's type.
VALUE_KINDS = ("integer", "fraction", "boolean", "text", "nested")


def number_lines(lines: DataFrame) -> DataFrame:
    """`file_path`, `line_no` and `line` of text lines that many tasks read from parts of the same files.

    `lines` has `value` and the columns of `LINE_PLACE`, as Spark's text reader
    gives them with a line feed as separator, and must come out the same each
    time it is computed.  A task has the lines of a part in order, so a line's
    number is its place there plus the lines of the file's earlier parts.  The
    reader drops a byte-order mark; where the file is longer than its lines by
    one, the first line gets it back.
    """
    part = ["file_path", "file_block_start"]
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    own_bytes = F.octet_length("value") + 1
    parts = placed.groupBy(*part).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.sum(own_bytes).alias("bytes"), F.first("file_size").alias("file_size")
    )
    # One row per part of a file, so even a large file has few.
    in_file = Window.partitionBy("file_path")
    earlier = F.sum("n").over(in_file.orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1))
    has_mark = F.max("file_size").over(in_file) - F.sum("bytes").over(in_file) >= 2
    offsets = parts.select(*part, (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift"), has_mark.alias("has_mark"))
    numbered = placed.join(offsets, part).withColumn("line_no", F.col("at") + F.col("shift"))
    line = F.when((F.col("line_no") == 1) & F.col("has_mark"), F.concat(F.lit(BOM), "value")).otherwise(F.col("value"))
    return numbered.select("file_path", "line_no", line.alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The numbered lines of all text files under `path`; large files are read by many tasks."""
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    # How files are cut may differ from one scan to the next.
    return number_lines(materialize(raw.select("value", *LINE_PLACE)))


def clean_line(line):
    """Drop one leading byte-order mark and one trailing CR."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def judge_lines(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Add `text` (cleaned line), `blank`, and `judged` (null for blank lines)."""
    cleaned = lines.withColumn("text", clean_line(F.col("line"))).withColumn(
        "blank", strip_space(F.col("text")) == F.lit("")
    )
    judged = judge_order_text(cleaned, "text", "judged", lenient)
    return judged.withColumn("judged", F.when(~F.col("blank"), F.col("judged")))


def bronze_from_judged_lines(judged: DataFrame) -> DataFrame:
    return explode_orders(judged, ["file_name", "line_no"], keep=~F.col("blank"))


def quarantine_from_judged_lines(judged: DataFrame) -> DataFrame:
    rows = rejected_reason(judged, ["file_name", "line_no", "line"], keep=~F.col("blank"))
    return rows.select("file_name", "line_no", F.lit(PARSE_STAGE).alias("stage"), "reason", "line")


def bulk_bronze_orders(lines: DataFrame) -> DataFrame:
    """Order rows of all accepted lines: one per candidate, repeats kept."""
    return bronze_from_judged_lines(judge_lines(lines))


def bulk_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines the judge rejects, with file, line number and reason."""
    return quarantine_from_judged_lines(judge_lines(lines))


def bulk_file_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank, accepted, rejected, order rows and format quirks."""
    judged = judge_lines(lines)
    previous = lines.select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("previous_line")
    )
    with_previous = judged.join(previous, ["file_name", "line_no"], "left")
    accepted = ~F.col("blank") & F.col("judged.accepted")
    rejected = ~F.col("blank") & ~F.col("judged.accepted")
    return with_previous.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.count(F.when(accepted, 1)).alias("accepted_lines"),
        F.count(F.when(rejected, 1)).alias("rejected_lines"),
        F.sum(F.when(accepted, F.size("judged.orders")).otherwise(0)).cast("bigint").alias("order_rows"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line").startswith(BOM))), F.lit(False)).alias("bom"),
        F.count(F.when(F.col("line").endswith("\r"), 1)).alias("crlf_lines"),
        F.count(F.when(F.col("line") == F.col("previous_line"), 1)).alias("repeated_lines"),
    )


def _kind_class(kind):
    return (
        F.when(kind.isNull() | (kind == "VOID"), F.lit("null"))
        .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(kind.isin("DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.lit("fraction"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "STRING", F.lit("text"))
        .otherwise(F.lit("nested"))
    )


def line_objects(line: Column) -> Column:
    """The records of a line: its JSON object, or the objects of its array, as maps; null for any other line."""
    parsed = only_value(enclosed_json(strip_space(clean_line(line))))
    as_array = F.try_variant_get(parsed, "$", "array<variant>")
    as_object = F.try_variant_get(parsed, "$", "map<string,variant>")
    objects = (
        F.when(as_object.isNotNull(), F.array(as_object))
        .when(
            as_array.isNotNull(),
            F.transform(as_array, lambda e: F.try_variant_get(e, "$", "map<string,variant>")),
        )
    )
    return F.when(F.forall(objects, lambda o: o.isNotNull()), objects)


def columns_found(records: DataFrame, *keys: str) -> DataFrame:
    """Per `keys` and `column_name`, which kinds of values the maps in `record` hold and in how many records."""
    values = records.select(*keys, F.explode("record").alias("column_name", "value"))
    kinds = values.select(*keys, "column_name", _kind_class(F.schema_of_variant("value")).alias("kind"))
    seen = [F.max(F.col("kind") == k).alias(k) for k in VALUE_KINDS]
    return kinds.groupBy(*keys, "column_name").agg(*seen, F.count(F.when(F.col("kind") != "null", 1)).alias("filled"))


def column_type() -> Column:
    """The type for a column of these kinds: all integers -> bigint, all numbers -> double, all
    booleans -> boolean, anything else (text, mixed kinds, only nulls) -> string."""
    numeric_only = ~F.col("boolean") & ~F.col("text") & ~F.col("nested")
    return (
        F.when(F.col("text") | F.col("nested"), F.lit("string"))
        .when(numeric_only & F.col("integer") & ~F.col("fraction"), F.lit("bigint"))
        .when(numeric_only & F.col("fraction"), F.lit("double"))
        .when(F.col("boolean") & ~F.col("integer") & ~F.col("fraction"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def infer_file_schema(lines: DataFrame) -> DataFrame:
    """Per file and top-level key, the type reading the file's JSON lines infers.

    Objects (and arrays made only of objects) contribute their keys, by the
    rule of `column_type`.  Kinds come from the parsed VARIANT, so this is one
    pass of partial aggregates, never a per-file schema inference job.
    """
    accept_repeated_keys(lines.sparkSession)
    records = lines.select("file_name", F.explode(line_objects(F.col("line"))).alias("record"))
    return columns_found(records, "file_name").select("file_name", "column_name", column_type().alias("data_type"))
