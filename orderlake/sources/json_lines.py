"""JSON Lines files read directly with Spark's JSON source.

With the declared order schema (the default) there is no inference pass;
lines that do not fit are kept whole in a corrupt-record column instead of
being dropped.  Passing `schema=None` infers the schema from the files, one
extra pass, as a one-off exploration tool.  For exact judging of every value's
JSON kind, land the lines as text and use `orderlake.sources.files`.

`load_json_folder` turns a folder of unknown records into a table that has all
of their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.orders_json import accept_repeated_keys, strip_space
from orderlake.schema import ORDER_STRUCT
from orderlake.sources.files import VALUE_KINDS, clean_line, column_type, columns_found, line_objects
from orderlake.workspace import materialize

CORRUPT_COLUMN = "_corrupt_record"


def json_scan(spark: SparkSession, path: str, schema: T.StructType | None = ORDER_STRUCT,
              corrupt_column: str = CORRUPT_COLUMN) -> DataFrame:
    """Read JSON Lines under `path` (one object per line; arrays give one row per element)."""
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    if schema is None:
        return reader.json(path)
    fields = list(schema.fields) + [T.StructField(corrupt_column, T.StringType(), True)]
    return reader.schema(T.StructType(fields)).json(path)


def load_json_folder(spark: SparkSession, path: str, table_path: str, unreadable_path: str) -> DataFrame:
    """Write the records of all JSON Lines files under `path` as one table; returns a report of its columns.

    A line that is an object is one record, a line that is an array of objects
    one per element.  The table has every key found in the folder, told apart
    by case, each with the one type that fits all its values; values of mixed
    kinds become text.  Other lines that aren't blank go to `unreadable_path`
    with their file.  The report has `column_name`, `data_type`, the number of
    records that are `filled` and the number of `files` with such records.
    """
    accept_repeated_keys(spark)
    # Columns that differ in case alone need a session of their own.
    spark = spark.newSession()
    spark.conf.set("spark.sql.caseSensitive", "true")
    accept_repeated_keys(spark)
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    parsed = lines.withColumn("records", line_objects(F.col("line")))
    blank = strip_space(clean_line(F.col("line"))) == ""
    unreadable = F.when(~blank & F.coalesce(F.size("records") < 1, F.lit(True)), F.array("line"))
    parsed.select("file", F.explode(unreadable).alias("line")).write.parquet(unreadable_path)

    records = parsed.select("file", F.explode("records").alias("record"))
    seen = [F.max(k).alias(k) for k in VALUE_KINDS]
    files = F.count(F.when(F.col("filled") > 0, 1)).alias("files")
    found = columns_found(records, "file").groupBy("column_name").agg(*seen, F.sum("filled").alias("filled"), files)
    report = materialize(found.select("column_name", column_type().alias("data_type"), "filled", "files"))
    # One short row per column of the table.
    columns = [(r.column_name, r.data_type) for r in report.orderBy("column_name").toLocalIterator()]
    typed = [F.try_variant_get(F.try_element_at("record", F.lit(name)), "$", kind).alias(name) for name, kind in columns]
    if typed:
        records.select(*typed).write.parquet(table_path)
    return report
