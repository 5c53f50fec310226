"""Judging order JSON: the Spark judge against a plain-Python judge."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from orderlake.sources import messages
from tests.reference_judge import judge

FIELDS = ["latitude", "longitude", "Date", "customer_id", "employee_id", "quantity_products", "order_id"]

GOOD = {"latitude": 6.25, "longitude": -75.625, "Date": "2024-01-01 08:00:00", "customer_id": 8,
        "employee_id": 3, "quantity_products": 12, "order_id": "3f2b8c1e-7a4d-4e0b-9c55-0d1e2f3a4b5c"}

# Made-up payloads covering the awkward shapes a feed delivers.
PAYLOADS = [
    json.dumps(GOOD),
    " \t" + json.dumps(GOOD) + "\r\n",
    json.dumps({**GOOD, "latitude": 6}),
    json.dumps({**GOOD, "Date": "01/01/2024"}),
    json.dumps({**GOOD, "note": "ñandú " * 300}),
    json.dumps([GOOD, {**GOOD, "order_id": "x"}]),
    json.dumps({**GOOD, "quantity_products": "many"}),
    json.dumps({**GOOD, "quantity_products": 5.0}),
    json.dumps({**GOOD, "quantity_products": "1e3"}),
    json.dumps({**GOOD, "customer_id": "8"}),
    json.dumps({**GOOD, "Date": 5}),
    json.dumps({**GOOD, "order_id": {"a": 1}}),
    json.dumps({**GOOD, "latitude": True}),
    json.dumps({**GOOD, "customer_id": None}),
    json.dumps({k: v for k, v in GOOD.items() if k != "employee_id"}),
    json.dumps(GOOD)[:40],
    json.dumps(GOOD)[:-1],
    json.dumps(GOOD) + " trailing",
    # Texts that close the brackets of whoever encloses them.
    json.dumps(GOOD) + ",0]", json.dumps(GOOD) + ",0] trailing", json.dumps([GOOD]) + ",0] [", json.dumps(GOOD) + ',"b":0}',
    json.dumps(GOOD) + ',0],"b":0}', json.dumps({**GOOD, "note": "],0]}"}),
    "5", "null", "true", '"pedido"', "[]", "{}", "", "   ", "[5]", "[[{}]]",
    json.dumps([GOOD, 5]),
    json.dumps({"unrelated": 1}),
    json.dumps({"latitude": None, "order_id": None}),
    json.dumps({"order_id": "only-id"}),
    json.dumps(GOOD, indent=2),
    json.dumps({**GOOD, "customer_id": 2**70}),
    json.dumps({**GOOD, "latitude": 1e-05, "longitude": 12345678901234567890}),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, datetime(2026, 3, 2, 0, 0, i), "pos-test" if i % 3 else None, p) for i, p in enumerate(PAYLOADS)]
    schema = "message_id long, received_at timestamp_ntz, sender string, payload string"
    return messages.judge_messages(spark.createDataFrame(rows, schema)).cache()


def _expected_bronze(payload_rows):
    out = {}
    for mid, payload in payload_rows:
        orders = judge(payload)
        if orders is not None:
            for i, o in enumerate(orders):
                out[(mid, i)] = tuple(o[f] for f in FIELDS)
    return out


def test_accepts_exactly_what_the_python_judge_accepts(judged):
    got = {r.message_id: r.judged.accepted for r in judged.collect()}
    for i, p in enumerate(PAYLOADS):
        assert got[i] == (judge(p) is not None), f"payload {i}: {p[:80]!r}"


def test_bronze_values_match(judged):
    bronze = messages.bronze_from_judged(judged)
    got = {(r.message_id, r.element): tuple(getattr(r, f) for f in FIELDS) for r in bronze.collect()}
    assert got == _expected_bronze(list(enumerate(PAYLOADS)))


def test_every_message_lands_in_exactly_one_place(judged):
    bronze_ids = {r.message_id for r in messages.bronze_from_judged(judged).select("message_id").collect()}
    quarantined = messages.quarantine_from_judged(judged).collect()
    q_ids = {r.message_id for r in quarantined}
    assert bronze_ids.isdisjoint(q_ids)
    assert bronze_ids | q_ids == set(range(len(PAYLOADS)))
    assert all(r.stage == "parse" and r.reason for r in quarantined)
    assert {r.payload for r in quarantined} <= set(PAYLOADS)


def test_lenient_judge_accepts_plain_decimal_text(spark):
    rows = [(1, json.dumps({**GOOD, "quantity_products": " 12 "})), (2, json.dumps({**GOOD, "quantity_products": "1e3"})),
            (3, json.dumps({**GOOD, "latitude": "6.5"})), (4, json.dumps({**GOOD, "customer_id": "8.0"}))]
    df = messages.judge_messages(spark.createDataFrame(rows, "message_id long, payload string"), lenient=True)
    got = {r.message_id: r.judged.accepted for r in df.collect()}
    assert got == {i: judge(p, lenient=True) is not None for i, p in rows}
    bronze = {r.message_id: r for r in messages.bronze_from_judged(df).collect()}
    assert bronze[1].quantity_products == 12 and bronze[3].latitude == 6.5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_message_tables_match_python_judge(spark, data_dir, folder):
    from orderlake.sources import tables

    msgs = tables.messages(spark, f"{data_dir}/{folder}")
    bronze = messages.bronze_orders(msgs)
    got = {(r.message_id, r.element): tuple(getattr(r, f) for f in FIELDS) for r in bronze.collect()}
    want = _expected_bronze([(r.message_id, r.payload) for r in msgs.select("message_id", "payload").collect()])
    assert got == want
