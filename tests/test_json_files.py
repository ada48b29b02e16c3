"""JSON files and changing headers.  All contents are made up."""

from __future__ import annotations

import datetime as dt

from quarry.operators.schema_drift import source_schema_drift
from quarry.sources.json_files import read_json_files


def test_every_file_has_a_row(spark, tmp_path):
    files = {"a": b'{"id": 1, "metadata": {}}', "b": b'{"Id": 1}', "c": b"", "d": b"[1, NaN]", "e": b"[1]", "f": b'"\xff"', "g": b'{"id": 1, "metadata": {}}'}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    found = {r.path.rsplit("/", 1)[1]: tuple(r[1:]) for r in read_json_files(spark, str(tmp_path), ["metadata", "id"]).collect()}
    whole = (True, '{"id":1,"metadata":{}}', [], 0)
    assert found == {
        "a": whole, "b": (True, '{"Id":1}', ["id", "metadata"], 1), "c": (False, None, [], 0), "d": (False, None, [], 0),
        "e": (True, "[1]", [], 1), "f": (True, '"�"', [], 1), "g": whole,
    }


def test_folders_of_many_files_are_listed_by_the_file_source(spark, tmp_path, capsys):
    names = ["a b+c%20.json", "é.json", "empty+%.json"]
    for name in names:
        (tmp_path / name).write_bytes(b"" if name.startswith("empty") else b'{"id": 1}')
    found = read_json_files(spark, str(tmp_path))
    assert {r.path.rsplit("/", 1)[1]: r.is_valid for r in found.collect()} == dict(zip(names, [True, True, False], strict=True))
    found.explain()
    assert "binaryFile" in capsys.readouterr().out


def test_drift_passes_over_deliveries_without_names(spark):
    day = dt.datetime(2026, 1, 1)
    deliveries = [
        (1, "s", "csv", b"a,b\n", 0), (2, "s", "csv", b"b,a\n1,2\n", 1), (3, "s", "csv", b"", 2), (4, "s", "json", b'{"a": 1}', 2), (5, "s", "csv", b"a,A,A\n", 30),
        (6, "s", "json", b"[1]", 31), (7, "s", "json", b'{"c": 1, "a": 2}', 32), (8, None, "csv", b"x\n", 33), (9, None, "csv", b"y\n", 34), (11, "s", "csv", b"a\n", 35), (10, "s", "csv", b"z\n", 35),
    ]
    rows = [(k, source, fmt, None, body, k, day + dt.timedelta(days=when)) for k, source, fmt, body, when in deliveries]
    payloads = spark.createDataFrame(rows, "payload_id long, source_id string, format string, encoding string, body binary, request_id long, received_at timestamp")
    found = sorted(tuple(r) for r in source_schema_drift(payloads).collect())
    assert found == [
        (5, "s", "csv", 2, ["A"], ["b"]), (7, "s", "json", 4, ["c"], []), (10, "s", "csv", 5, ["z"], ["A", "a"]), (11, "s", "csv", 10, ["a"], ["z"]),
    ]
