"""Bulk export lines: loading, rejects, per-file report and inferred types."""

from __future__ import annotations

import json

import pytest

from orderlake.sources import files, tables
from tests.reference_judge import judge

WS = " \t\n\r\x0b\x0c"


def _clean(line: str) -> str:
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark, data_dir):
    return tables.file_lines(spark, f"{data_dir}/{request.param}")


def test_load_and_rejects_partition_the_non_blank_lines(lines):
    raw = lines.collect()
    accepted, rejected, blank = {}, set(), set()
    for r in raw:
        text = _clean(r.line)
        if not text.strip(WS):
            blank.add((r.file_name, r.line_no))
            continue
        orders = judge(text)
        if orders is None:
            rejected.add((r.file_name, r.line_no))
        else:
            for i, o in enumerate(orders):
                accepted[(r.file_name, r.line_no, i)] = o
    got_rows = {(r.file_name, r.line_no, r.element): r.asDict() for r in files.bulk_bronze_orders(lines).collect()}
    assert set(got_rows) == set(accepted)
    for k, o in accepted.items():
        assert all(got_rows[k][f] == v for f, v in o.items())
    got_rejected = {(r.file_name, r.line_no) for r in files.bulk_quarantined_lines(lines).collect()}
    assert got_rejected == rejected


def test_file_report_laws(lines):
    raw = lines.collect()
    by_file = {}
    for r in raw:
        by_file.setdefault(r.file_name, {})[r.line_no] = r.line
    for rep in files.bulk_file_report(lines).collect():
        text = by_file[rep.file_name]
        assert rep.lines == len(text)
        assert rep.blank_lines + rep.accepted_lines + rep.rejected_lines == rep.lines
        assert rep.order_rows >= rep.accepted_lines
        assert rep.crlf_lines == sum(1 for v in text.values() if v.endswith("\r"))
        assert rep.bom == text.get(1, "").startswith("\ufeff")
        assert rep.repeated_lines == sum(1 for n, v in text.items() if text.get(n - 1) == v)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "fraction"
    if isinstance(v, str):
        return "text"
    return "nested"


def test_inferred_types_match_python(lines):
    kinds = {}
    for r in lines.collect():
        text = _clean(r.line).strip(WS)
        try:
            value = json.loads(text)
        except ValueError:
            continue
        objs = [value] if isinstance(value, dict) else value if isinstance(value, list) else []
        if isinstance(value, list) and not all(isinstance(o, dict) for o in value):
            objs = []
        for o in objs:
            for k, v in o.items():
                kinds.setdefault((r.file_name, k), set()).add(_kind(v))

    def rule(seen):
        seen = seen - {"null"}
        if not seen or "text" in seen or "nested" in seen:
            return "string"
        if seen == {"integer"}:
            return "bigint"
        if seen <= {"integer", "fraction"}:
            return "double"
        if seen == {"boolean"}:
            return "boolean"
        return "string"

    want = {k: rule(v) for k, v in kinds.items()}
    got = {(r.file_name, r.column_name): r.data_type for r in files.infer_file_schema(lines).collect()}
    assert got == want


@pytest.mark.parametrize("ends", ["\n", ""])
def test_lines_of_split_files_keep_their_numbers(spark, tmp_path, ends):
    # Made-up lines of very different lengths, with marks, carriage returns and blank lines.
    texts = {name: [f"{name}{k}" + "é" * (k * 37 % 400) + "\r" * (k % 2) if k % 9 else "" for k in range(1, 900)] for name in "ab"}
    texts |= {"c": ["\ufeff# export"], "d": ["\ufeff{}", "x", ""], "e": ["x"]}
    (tmp_path / "sub").mkdir()
    for name, lines in texts.items():
        (tmp_path / "sub" / name).write_text("\n".join(lines) + ends, encoding="utf-8", newline="")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = files.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {(r.file_path[-1], r.line_no): r.line for r in rows}
    want = {(name, k): line for name, lines in texts.items() for k, line in enumerate(lines, 1)}
    if not ends:
        # Nothing stands behind the last separator.
        del want["d", 3]
    assert len(rows) == len(want) and got == want
