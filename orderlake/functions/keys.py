"""Order keys, order times and identifier checks as Catalyst expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.orders_json import strip_space

_ORDER_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
# UUID version 4: 8-4-4-4-12 hex groups, version digit 4, variant digit 8, 9, a or b.
_UUID_V4 = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}$"


def order_key(order_id: Column) -> Column:
    """order_id without surrounding white space, lower-cased; null when blank."""
    key = F.lower(strip_space(order_id))
    return F.when(key != F.lit(""), key)


def order_ts(date_text: Column) -> Column:
    """`Date` parsed only as yyyy-MM-dd HH:mm:ss wall-clock time, else null."""
    part = [F.regexp_extract(date_text, _ORDER_TIME, i).cast("int") for i in range(1, 7)]
    parsed = F.try_make_timestamp_ntz(*part)
    return F.when(date_text.rlike(_ORDER_TIME), parsed)


def is_uuid_v4(order_id: Column) -> Column:
    """True when the trimmed text is a well-formed UUID version 4 (any case)."""
    return F.coalesce(strip_space(order_id).rlike(_UUID_V4), F.lit(False))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """end - start in whole seconds of wall-clock time, rounded down.

    Both are taken as shown by a clock on the wall, so a clock change between
    them adds or removes nothing.
    """
    of_day = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)
    seconds = F.datediff(end, start).cast("bigint") * 86_400 + of_day(end) - of_day(start)
    return F.floor(seconds).cast("bigint")
