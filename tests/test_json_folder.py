"""A folder of made-up JSON Lines files read by path."""

from __future__ import annotations

from orderlake.sources.json_lines import load_json_folder


def test_folder_becomes_one_table(spark, tmp_path):
    folder = tmp_path / "in"
    (folder / "day1").mkdir(parents=True)
    (folder / "a.jsonl").write_bytes(
        "﻿{\"id\":1,\"Name\":\"x\",\"n\":1}\r\n\r\n{\"id\":1,\"Name\":\"x\",\"n\":1}\n{bad\n[{\"id\":2,\"n\":2.5},{\"name\":true}]".encode()
    )
    (folder / "day1" / "b.jsonl").write_text('{"id":null,"o":{"k":[1]},"m":1}\n{"m":"t","z":null}\n[1]\n[]\n{}\n')
    report = load_json_folder(spark, str(folder), str(tmp_path / "table"), str(tmp_path / "unreadable"))
    assert {r.column_name: tuple(r)[1:] for r in report.collect()} == {
        "id": ("bigint", 3, 1), "Name": ("string", 2, 1), "n": ("double", 3, 1), "name": ("boolean", 1, 1),
        "o": ("string", 1, 1), "m": ("string", 2, 1), "z": ("string", 0, 0),
    }
    assert sorted(r.line for r in spark.read.parquet(str(tmp_path / "unreadable")).collect()) == ["[1]", "[]", "{bad"]
    table = report.sparkSession.read.parquet(str(tmp_path / "table"))
    assert sorted(table.columns) == ["Name", "id", "m", "n", "name", "o", "z"] and table.count() == 7
    assert {r.o for r in table.collect()} == {None, '{"k":[1]}'} and {r.m for r in table.collect()} == {None, "1", "t"}
