"""Property test: randomly generated order JSON, Spark judge against the Python judge."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.sources import messages
from tests.reference_judge import FIELDS, judge

KEYS = [name for name, _ in FIELDS] + ["note", "DATE", "Latitude"]

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=12),
)
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.text(max_size=3), scalars, max_size=2))
objects = st.dictionaries(st.sampled_from(KEYS), values, max_size=8)
documents = st.one_of(objects, st.lists(st.one_of(objects, scalars), max_size=3), scalars)
payloads = st.one_of(
    documents.map(json.dumps),
    documents.map(lambda d: " \n" + json.dumps(d, indent=1) + "\t"),
    documents.map(lambda d: json.dumps(d)[:-1]),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(payloads, min_size=50, max_size=120))
def test_generated_payloads_agree(spark, batch):
    rows = [(i, p) for i, p in enumerate(batch)]
    df = messages.judge_messages(spark.createDataFrame(rows, "message_id long, payload string"))
    got = {}
    for r in messages.bronze_from_judged(df).collect():
        got[(r.message_id, r.element)] = tuple(getattr(r, f) for f, _ in FIELDS)
    accepted = {r.message_id for r in df.where("judged.accepted").select("message_id").collect()}
    want = {}
    for i, p in rows:
        orders = judge(p)
        if orders is not None:
            for j, o in enumerate(orders):
                want[(i, j)] = tuple(o[f] for f, _ in FIELDS)
    assert accepted == {k[0] for k in want} | {i for i, p in rows if judge(p) == []}
    assert got == want
