"""Gold jobs over zoned silver orders against pandas computations of the same rules."""

from __future__ import annotations

import pandas as pd
import pytest

from orderlake.operators import analytics, dimensions, quality, zones
from orderlake.operators import silver as silver_ops
from orderlake.sources import messages, tables


@pytest.fixture(scope="module")
def frames(spark, sf_dir):
    msgs = tables.messages(spark, sf_dir)
    silver = silver_ops.silver_orders(messages.bronze_orders(msgs)).cache()
    zoned = zones.assign_zones(silver, tables.areas(spark, sf_dir)).cache()
    return {
        "msgs": msgs,
        "silver": silver,
        "zoned": zoned,
        "z": zoned.toPandas(),
        "customers_now": dimensions.customer_current(tables.customers(spark, sf_dir)),
        "employees_now": dimensions.employee_current(tables.employees(spark, sf_dir)),
    }


def _records(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_zone_daily_orders(frames):
    z = frames["z"].dropna(subset=["order_ts"]).copy()
    z["day"] = z["order_ts"].dt.date
    got = _records(analytics.zone_daily_orders(frames["zoned"]), ["area_id", "day"])
    want = z.groupby(["area_id", "day"], dropna=False)
    assert len(got) == want.ngroups
    for (area, day), g in want:
        r = got[(None if pd.isna(area) else int(area), day)]
        assert r.orders == len(g) and r.quantity == int(g["quantity_products"].sum())
        assert r.customers == g["customer_id"].dropna().nunique()


def test_customer_order_summary(frames):
    z = frames["z"].dropna(subset=["customer_id"])
    got = _records(analytics.customer_order_summary(frames["zoned"]), ["customer_id"])
    for cid, g in z.groupby("customer_id"):
        r = got[(int(cid),)]
        assert r.orders == len(g) and r.quantity == int(g["quantity_products"].sum())
        assert r.zones == g["area_id"].dropna().nunique()
        if g["order_ts"].notna().any():
            assert r.first_ts == g["order_ts"].min().to_pydatetime() and r.last_ts == g["order_ts"].max().to_pydatetime()


def test_zone_customer_reach(frames):
    homes = {r.customer_id: r.home_area_id for r in frames["customers_now"].collect()}
    z = frames["z"].dropna(subset=["area_id"])
    got = _records(analytics.zone_customer_reach(frames["zoned"], frames["customers_now"]), ["area_id"])
    for area, g in z.groupby("area_id"):
        r = got[(int(area),)]
        known = [c for c in g["customer_id"] if not pd.isna(c) and int(c) in homes]
        home = sum(1 for c in known if homes[int(c)] == int(area))
        assert (r.orders, r.customers) == (len(g), g["customer_id"].dropna().nunique())
        assert (r.home_orders, r.away_orders) == (home, len(known) - home)


def test_employee_off_zone_orders(frames):
    homes = {r.employee_id: r.home_area_id for r in frames["employees_now"].collect()}
    z = frames["z"].dropna(subset=["area_id", "employee_id"])
    want = {r.order_key for r in z.itertuples() if int(r.employee_id) in homes and homes[int(r.employee_id)] != int(r.area_id)}
    got = {r.order_key for r in analytics.employee_off_zone_orders(frames["zoned"], frames["employees_now"]).collect()}
    assert got == want


def test_sender_quality(frames):
    msgs = frames["msgs"].toPandas()
    judged = messages.judge_messages(frames["msgs"])
    late = quality.late_orders(frames["silver"], frames["msgs"])
    got = _records(quality.sender_quality(judged, quality.order_lag(frames["silver"], frames["msgs"])), ["sender"])
    rejected = {r.message_id for r in messages.quarantined_messages(frames["msgs"]).select("message_id").collect()}
    first_ids = {r.order_key: r.first_message_id for r in frames["silver"].select("order_key", "first_message_id").collect()}
    late_ids = [first_ids[r.order_key] for r in late.collect()]
    sender_of = dict(zip(msgs["message_id"], msgs["sender"]))
    for sender, g in msgs.groupby("sender", dropna=False):
        key = None if pd.isna(sender) else sender
        r = got[(key,)]
        quarantined = sum(1 for m in g["message_id"] if m in rejected)
        repeated = len(g) - g["payload"].nunique()
        late_n = sum(1 for m in late_ids if (sender_of[m] if not pd.isna(sender_of[m]) else None) == key)
        assert (r.messages, r.quarantined, r.repeated, r.late) == (len(g), quarantined, repeated, late_n)
        assert r.reject_rate == pytest.approx(quarantined / len(g))


def test_layer_reconciliation(frames):
    bronze, rejected = messages.bronze_orders(frames["msgs"]), messages.quarantined_messages(frames["msgs"])
    rows = quality.layer_reconciliation(frames["msgs"], bronze, rejected, frames["silver"]).collect()
    assert sum(r.messages for r in rows) == frames["msgs"].count()
    assert sum(r.quarantined for r in rows) == rejected.count()
    assert all(r.balanced for r in rows)
    assert sum(r.silver_new for r in rows) == frames["silver"].count()
    assert sum(r.bronze_rows for r in rows) == bronze.count()


def test_reconciliation_finds_a_lost_message(frames):
    bronze, rejected = messages.bronze_orders(frames["msgs"]), messages.quarantined_messages(frames["msgs"])
    lost = bronze.agg({"message_id": "min"}).first()[0]
    day = frames["msgs"].where(f"message_id = {lost}").first().received_at.date()
    rows = quality.layer_reconciliation(frames["msgs"], bronze.where(f"message_id != {lost}"), rejected, frames["silver"])
    assert [r.day for r in rows.collect() if not r.balanced] == [day]
