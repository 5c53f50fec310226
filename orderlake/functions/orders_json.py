"""Judging order JSON text with built-in expressions only.

A message (or a bulk file line) is one JSON value.  An object is one
candidate order; an array gives one candidate per element.  A candidate is
valid when it is an object holding at least one non-null order key and every
present, non-null order value has its kind: numbers for the coordinates
(integers widen to double), integers for the three id-like fields, text for
`Date` and `order_id`.  Other keys are ignored.  A text is accepted only if it
has at least one candidate and all of them are valid.

The text is parsed once into a VARIANT, so the JSON kind of every value is
known exactly (`5` is an integer, `5.0` and `1e3` are not, `"5"` is text),
which a typed `from_json` cannot tell apart: it silently turns numbers into
text for string fields.  Everything here is a Catalyst expression, so judging
runs inside the scan stage with no Python and no shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schema import ORDER_FIELDS

# Candidate object projected onto the order keys; names match case-sensitively.
_VARIANT_ORDER = "struct<" + ",".join(f"{name}:variant" for name, _ in ORDER_FIELDS) + ">"

_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_FRACTION_KINDS = ["DOUBLE", "FLOAT"]

# Plain decimal text accepted by the lenient judge (no exponent, no spaces inside).
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


NO_ORDER_KEY = "no order key"

# Why a text is rejected, in the order in which the reasons are looked for.
PARSE_FAILURE, WRONG_KIND, EMPTY = REASON_CLASSES = ("parse_failure", "wrong_kind", "empty")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser take the last value of a repeated key; by default it rejects the text."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# Surrounding white space: space, tab, LF, CR, VT, FF.
_WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_space(text: Column) -> Column:
    """Remove surrounding white space (a character-set trim, not a regex)."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


#: Stands behind an enclosed text. It is new in every process, so no text can contain it and close the brackets itself.
_END = uuid.uuid4().hex


def enclosed_json(text: Column) -> Column:
    """The text as first element of a JSON array with an end mark behind it; null if that is no JSON.

    The parser stops after one value and ignores what follows.  Inside an array
    everything up to the closing bracket must be JSON.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def only_value(enclosed: Column) -> Column:
    """The value of a text that held exactly one, else null."""
    return F.when(F.try_variant_get(enclosed, "$[1]", "string") == _END, F.try_variant_get(enclosed, "$[0]", "variant"))


def _is_null_kind(kind: Column) -> Column:
    return kind.isNull() | (kind == F.lit("VOID"))


def _is_integer_kind(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS)


def _is_number_kind(kind: Column) -> Column:
    return kind.isin(*_INTEGER_KINDS, *_FRACTION_KINDS) | kind.startswith("DECIMAL")


def _field_checks(kinds: dict[str, Column], values: dict[str, Column], lenient: bool):
    """Per field: (ok, typed value) from its variant kind and value."""
    out = {}
    for name, spark_type in ORDER_FIELDS:
        kind, value = kinds[name], values[name]
        text = strip_space(F.variant_get(value, "$", "string"))
        if spark_type == "string":
            ok = _is_null_kind(kind) | (kind == F.lit("STRING"))
            typed = F.variant_get(value, "$", "string")
        elif spark_type == "double":
            ok = _is_null_kind(kind) | _is_number_kind(kind)
            typed = F.try_variant_get(value, "$", "double")
            if lenient:
                from_text = text.try_cast("double")
                text_ok = (kind == F.lit("STRING")) & text.rlike(_PLAIN_DECIMAL) & from_text.isNotNull()
                ok = ok | text_ok
                typed = F.when(kind == F.lit("STRING"), from_text).otherwise(typed)
        else:
            ok = _is_null_kind(kind) | _is_integer_kind(kind)
            typed = F.try_variant_get(value, "$", "bigint")
            if lenient:
                from_text = text.try_cast("bigint")
                text_ok = (kind == F.lit("STRING")) & text.rlike(_PLAIN_INTEGER) & from_text.isNotNull()
                ok = ok | text_ok
                typed = F.when(kind == F.lit("STRING"), from_text).otherwise(typed)
        out[name] = (ok, F.when(_is_null_kind(kind), F.lit(None)).otherwise(typed))
    return out


def _verdict(c: Column, lenient: bool) -> Column:
    """struct<reason, order> for one candidate given its kinds and values."""
    kinds = {name: c[f"k_{name}"] for name, _ in ORDER_FIELDS}
    values = {name: c[f"v_{name}"] for name, _ in ORDER_FIELDS}
    checks = _field_checks(kinds, values, lenient)
    any_key = None
    for name, _ in ORDER_FIELDS:
        present = ~_is_null_kind(kinds[name])
        any_key = present if any_key is None else (any_key | present)
    reason = F.when(
        c["not_object"], F.format_string("element %d is not an object", c["index"])
    ).when(~any_key, F.lit(NO_ORDER_KEY))
    for name, _ in ORDER_FIELDS:
        reason = reason.when(
            ~checks[name][0],
            F.format_string(f"{name} has the wrong kind (%s)", F.lower(kinds[name])),
        )
    order = F.struct(*[checks[name][1].alias(name) for name, _ in ORDER_FIELDS])
    return F.struct(reason.alias("reason"), order.alias("order"))


def _with_kinds(index: Column, obj: Column) -> Column:
    """struct(index, not_object, k_<field>..., v_<field>...) for a candidate cast to the order keys."""
    return F.struct(
        index.alias("index"),
        obj.isNull().alias("not_object"),
        *[F.schema_of_variant(obj[name]).alias(f"k_{name}") for name, _ in ORDER_FIELDS],
        *[obj[name].alias(f"v_{name}") for name, _ in ORDER_FIELDS],
    )


def judge_order_text(df: DataFrame, text: str, out: str = "judged", lenient: bool = False) -> DataFrame:
    """Add column `out` judging the JSON text in column `text`.

    `out` is struct<accepted boolean, reason string, reason_class string,
    orders array<struct<seven order fields>>>: `orders` holds one typed row per
    candidate, element 0 first; `reason` is null for accepted texts.
    `reason_class` is one of `REASON_CLASSES` and looks at all candidates, not
    at the first bad one only.  With `lenient`, numeric
    fields also accept text holding a plain decimal number of the needed kind.

    The work is split into successive projections (trim, parse, candidate,
    kinds, verdict), so each expensive value is computed once and only
    referenced afterwards.  A single object -- nearly every message -- is
    judged with plain column expressions; only arrays go through
    higher-order functions, which are evaluated element by element without
    code generation or common-subexpression elimination.
    """
    accept_repeated_keys(df.sparkSession)
    names = {k: f"_{out}_{k}" for k in ("t", "e", "v", "obj", "cands", "one", "many")}
    t, v, obj, cands, one, many = (F.col(names[k]) for k in ("t", "v", "obj", "cands", "one", "many"))

    staged = df.withColumn(names["t"], strip_space(F.col(text)))
    staged = staged.withColumn(names["e"], enclosed_json(t))
    staged = staged.withColumn(names["v"], only_value(F.col(names["e"])))
    parsed = v.isNotNull()
    is_object = parsed & t.startswith("{")
    is_array = parsed & t.startswith("[")
    staged = staged.withColumn(names["obj"], F.when(is_object, F.try_variant_get(v, "$", _VARIANT_ORDER)))
    staged = staged.withColumn(names["cands"], F.when(is_array, F.try_variant_get(v, "$", "array<variant>")))
    staged = staged.withColumn(names["one"], F.when(obj.isNotNull(), _with_kinds(F.lit(0), obj)))
    staged = staged.withColumn(
        names["many"],
        F.transform(
            F.transform(cands, lambda c, i: F.struct(i.alias("index"), F.try_variant_get(c, "$", _VARIANT_ORDER).alias("obj"))),
            lambda c: _with_kinds(c["index"], c["obj"]),
        ),
    )
    staged = staged.withColumn(names["one"], F.when(one.isNotNull(), _verdict(one, lenient)))
    staged = staged.withColumn(names["many"], F.transform(many, lambda c: _verdict(c, lenient)))

    failures = F.filter(many, lambda x: x["reason"].isNotNull())
    top_reason = (
        F.when(t == F.lit(""), F.lit("empty payload"))
        .when(~parsed, F.lit("invalid or truncated JSON"))
        .when(one.isNotNull(), one["reason"])
        .when(many.isNull(), F.lit("not a JSON object or array"))
        .when(F.size(many) == 0, F.lit("empty array"))
        .otherwise(F.get(failures, 0)["reason"])
    )
    is_wrong = lambda x: F.coalesce(x["reason"] != NO_ORDER_KEY, F.lit(False))
    reason_class = (
        F.when(top_reason.isNull(), F.lit(None))
        .when(t == F.lit(""), F.lit(EMPTY))
        .when(~parsed, F.lit(PARSE_FAILURE))
        .when(one.isNull() & many.isNull(), F.lit(WRONG_KIND))
        .when(is_wrong(one) | F.coalesce(F.exists(many, is_wrong), F.lit(False)), F.lit(WRONG_KIND))
        .otherwise(F.lit(EMPTY))
    )
    orders = F.when(one.isNotNull(), F.array(one["order"])).otherwise(F.transform(many, lambda x: x["order"]))
    judged = F.struct(
        top_reason.isNull().alias("accepted"), top_reason.alias("reason"), reason_class.alias("reason_class"), orders.alias("orders")
    )
    return staged.withColumn(out, judged).drop(*names.values())
