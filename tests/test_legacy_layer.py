"""A made-up layer whose files disagree in column types."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from orderlake.sources.legacy import migrate_layer


def test_valid_rows_are_rescued_and_the_others_kept_apart(spark, tmp_path):
    old = tmp_path / "old"
    old.mkdir()
    files = {
        "a": {"latitude": [19, 20], "order_id": ["A", "A"], "note": ["x", None]},
        "b": {"latitude": [19.1], "quantity_products": ["5"]},
        "c": {"latitude": [0.1 + 0.2], "Date": ["2026-03-02 10:00:00"], "customer_id": [2**62]},
        "d": {"date": ["lower case"], "order_id": ["D"]},
        "e": {"customer_id": [5.0]},
        "f": {},
    }
    for k, (name, columns) in enumerate(files.items()):
        n = max(map(len, columns.values()), default=1)
        place = {"message_id": [k] * n, "element": pa.array(range(n), pa.int32())}
        pq.write_table(pa.table(place | columns), old / f"{name}.parquet")
    before = {p.name: p.read_bytes() for p in old.iterdir()}
    rows = migrate_layer(spark, str(old), str(tmp_path / "new"), str(tmp_path / "quarantine")).collect()
    assert {(r.message_id, r.element): (r.latitude, r.order_id, r.Date, r.customer_id) for r in rows} == {
        (0, 0): (19.0, "A", None, None), (0, 1): (20.0, "A", None, None),
        (2, 0): (0.1 + 0.2, None, "2026-03-02 10:00:00", 2**62), (3, 0): (None, "D", None, None),
    }
    rejected = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert {(r.message_id, r.file.rpartition("/")[2]) for r in rejected} == {(1, "b.parquet"), (4, "e.parquet"), (5, "f.parquet")}
    assert all(r.reason for r in rejected) and before == {p.name: p.read_bytes() for p in old.iterdir()}
