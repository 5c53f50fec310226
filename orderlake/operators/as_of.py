"""As-of merge: for each row, the version of its entity that was valid at the row's time.

Rows and versions of an entity are sorted into one stream by time, and the last
version seen is carried forward, so a row never meets more than one version.  An
entity may have a large share of all rows: its stream is cut into days, each day
is scanned by itself, and what was valid when a day began comes from a table with
one row per entity and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DATED = "_key IS NOT NULL AND _time IS NOT NULL"


def valid_at(
    rows: DataFrame, versions: DataFrame, key: str, time: str, values: dict[str, str], since: str = "valid_from", times: DataFrame | None = None
) -> DataFrame:
    """`rows` plus columns of the last version of `key` whose `since` is not after `time`.

    `values` maps columns of `versions` to their new names.  They are null if the
    key or time is null or no version is that old.  Versions without a key or
    start never apply, and an entity has one version per start.  Every row is
    kept once, repeated ones too.

    Keys and times are read once more for the table of days: from `times`, if a
    table that has them all is cheaper to read than `rows`.
    """
    dated = F.expr(_DATED)
    day = F.unix_date(F.to_date("_time")).cast("bigint")
    known = versions.select(
        F.col(key).alias("_key"), F.col(since).alias("_time"), F.struct(*[F.col(column).alias(name) for column, name in values.items()]).alias("_version")
    ).where(dated)
    asked = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))
    # Rows that can't have a version are spread by their contents.
    stream = known.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.when(dated, day).otherwise(F.xxhash64("_row")))

    # A version counts from its start on, so it comes before rows of the same time.
    within = Window.partitionBy("_key", "_day").orderBy("_time", F.col("_row").isNotNull())
    scanned = stream.withColumn("_seen", F.when(dated, F.last("_version", ignorenulls=True).over(within)))

    asked_days = (rows if times is None else times).select(F.col(key).alias("_key"), F.col(time).alias("_time")).where(dated)
    last = known.groupBy("_key", day.alias("_day")).agg(F.max_by("_version", "_time").alias("_last"))
    days = last.unionByName(asked_days.select("_key", day.alias("_day")).distinct(), allowMissingColumns=True)
    # A day may be listed twice, by versions and by rows; neither sees the other.
    earlier = Window.partitionBy("_key").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier)).where(F.col("_last").isNull())

    merged = scanned.where(F.col("_row").isNotNull()).join(carried.drop("_last"), ["_key", "_day"], "left")
    valid = F.coalesce("_seen", "_carried")
    return merged.select("_row.*", *[valid[name].alias(name) for name in values.values()])
