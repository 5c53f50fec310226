"""Order messages: judge each received payload, split bronze rows from rejects.

One judged column serves every consumer (bronze rows, quarantine rows,
reconciliation counts), so a job that needs several of them parses each
payload once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders_json import judge_order_text
from orderlake.schema import STORED_ORDER_COLUMNS
from orderlake.workspace import materialize

PARSE_STAGE = "parse"

#: So many message keys may be sent to every task; more are joined by key.
SENT_KEYS = 1_000_000


def judge_messages(messages: DataFrame, lenient: bool = False) -> DataFrame:
    """Add `judged` = struct<accepted, reason, orders> to each message row."""
    return judge_order_text(messages, "payload", "judged", lenient)


# Rows are picked from judged output with a generator over CASE WHEN rather
# than with `where`: Catalyst pushes a Filter below the projections that
# compute the judgement and inlines the whole judge into the Filter, which
# then evaluates it a second time.  No rule moves a generator.


def explode_orders(judged: DataFrame, keys: list[str], keep=None) -> DataFrame:
    """One row per candidate of an accepted text, `element` numbered from 0."""
    accepted = F.col("judged.accepted") if keep is None else (keep & F.col("judged.accepted"))
    return judged.select(*keys, F.posexplode(F.when(accepted, F.col("judged.orders"))).alias("element", "o")).select(
        *keys, F.col("element").cast("int"), *[F.col(f"o.{c}").alias(c) for c in STORED_ORDER_COLUMNS]
    )


def rejected_reason(judged: DataFrame, keys: list[str], keep=None) -> DataFrame:
    """`keys` plus `reason` for every rejected text (optionally also requiring `keep`)."""
    rejected = ~F.col("judged.accepted") if keep is None else (keep & ~F.col("judged.accepted"))
    return judged.select(*keys, F.explode(F.when(rejected, F.array(F.col("judged.reason")))).alias("reason"))


def bronze_from_judged(judged: DataFrame) -> DataFrame:
    return explode_orders(judged, ["message_id"])


def quarantine_from_judged(judged: DataFrame) -> DataFrame:
    rows = rejected_reason(judged, ["message_id", "received_at", "sender", "payload"])
    return rows.select("message_id", "received_at", "sender", F.lit(PARSE_STAGE).alias("stage"), "reason", "payload")


def bronze_orders(messages: DataFrame) -> DataFrame:
    """Accepted orders of `messages`, values exactly as sent."""
    return bronze_from_judged(judge_messages(messages))


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages the judge rejects, with stage, reason and the original payload."""
    return quarantine_from_judged(judge_messages(messages))


def message_count(messages: DataFrame) -> DataFrame:
    """All received messages, counted before any parsing."""
    return messages.agg(F.count(F.lit(1)).alias("messages"))


def latest_message_per_sender(messages: DataFrame) -> DataFrame:
    """Each sender's latest message by arrival key (null sender is a group).

    The latest keys are found without touching payloads; only the messages
    with these keys are then read in full.
    """
    keys = materialize(messages.groupBy("sender").agg(F.max("message_id").alias("message_id")).select("message_id"))
    if keys.count() <= SENT_KEYS:
        keys = F.broadcast(keys)
    latest = F.max(F.struct("message_id", "received_at", "payload"))
    return messages.join(keys, "message_id", "left_semi").groupBy("sender").agg(latest.alias("m")).select(
        "sender", "m.message_id", "m.received_at", "m.payload"
    )


def ingest_reconciliation(messages: DataFrame) -> DataFrame:
    """Received, accepted and quarantined messages per sender and arrival day."""
    judged = judge_messages(messages)
    accepted = F.col("judged.accepted")
    return judged.groupBy("sender", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(~accepted, 1)).alias("quarantined"),
        F.sum(F.when(accepted, F.size("judged.orders")).otherwise(0)).cast("bigint").alias("order_rows"),
    )
