"""CSV, JSON and charset handling on made-up payloads with odd rows."""

from __future__ import annotations

import glob
import json

from quarry.functions import payload_parsing as pp
from quarry.operators import payloads as P
from quarry.plans import payload_jobs
from quarry.session import work_dir


def make(spark, bodies, fmt="csv", encodings=None):
    encodings = encodings or [None] * len(bodies)
    rows = [(i + 1, 100 + i, f"src-{i}", fmt, e, b) for i, (b, e) in enumerate(zip(bodies, encodings))]
    return spark.createDataFrame(
        rows, "payload_id long, request_id long, source_id string, format string, encoding string, body binary"
    )


def test_decode_fallback_and_bom():
    assert pp.decode_bytes(b"\xef\xbb\xbfa", "utf-8") == ("﻿a", False)
    assert pp.decode_bytes("café".encode("cp1252"), "windows-1252") == ("café", False)
    assert pp.decode_bytes(b"caf\xe9", "utf-42") == ("caf�", True)
    assert pp.decode_bytes(b"\x81", "windows-1252") == ("�", True)


def test_csv_records_quotes_newlines_and_ragged_rows(spark):
    body = '﻿id,name,note\n1,"a, b","line\nbreak"\n\n2,x\n3,y,z,extra\n1,"a, b","line\nbreak"\n'.encode()
    docs = P.csv_documents(make(spark, [body, b""]))
    cells = {(r.payload_id, r.row_idx, r.field_idx): (r.header_name, r.value) for r in P.parse_csv_payloads(docs).collect()}
    assert cells[(1, 0, 1)] == ("name", "a, b")
    assert cells[(1, 0, 2)] == ("note", "line\nbreak")
    assert cells[(1, 1, 2)] == ("note", None)
    assert cells[(1, 2, 2)] == ("note", "z")
    assert (1, 2, 3) not in cells
    dup = {(r.payload_id, r.row_idx): r.copies for r in P.drop_duplicate_rows(P.csv_records(docs)).collect()}
    assert dup == {(1, 0): 2, (1, 1): 1, (1, 2): 1}
    verdicts = {r.payload_id: r for r in P.validate_table(docs, 1, None, ["id", "email"]).collect()}
    assert verdicts[1].row_count == 4 and verdicts[1].missing_columns == ["email"]
    assert verdicts[2].errors[0] == "CSV file is empty" and not verdicts[2].is_valid


def test_type_inference(spark):
    body = b"a,b,c,d,e\nTrue,1,1.5,NA,x\nfalse,-2,2e3,,2026-01-01\n"
    docs = P.csv_documents(make(spark, [body]))
    types = {r.header_name: (r.inferred_type, r.null_count) for r in P.infer_column_types(P.parse_csv_payloads(docs)).collect()}
    assert types == {"a": ("boolean", 0), "b": ("long", 0), "c": ("double", 0), "d": ("double", 2), "e": ("string", 0)}


def test_strict_json_and_flatten(spark):
    bodies = [b'{"a": {"b": 1, "c": {}}, "a.b": 2, "l": [1, {"x": null}]}', b"[1, NaN]", b'{"a":1} x', b"\xef\xbb\xbf 3 ", b'{"a": null}']
    docs = P.json_documents(make(spark, bodies, fmt="json"))
    parsed = {r.payload_id: (r.parsed, r.value_json) for r in P.read_json_payloads(docs).collect()}
    assert parsed[1] == (True, '{"a":{"b":1,"c":{}},"a.b":2,"l":[1,{"x":null}]}')
    assert parsed[2] == (False, None) and parsed[3] == (False, None)
    assert parsed[4] == (True, "3")
    flat = {(r.payload_id, r.key): r.value_json for r in P.flatten_json(docs).collect()}
    assert flat == {(1, "a.b"): "2", (1, "l"): '[1,{"x":null}]', (5, "a"): "null"}
    v = {r.payload_id: r for r in P.validate_json(docs).collect()}
    assert v[1].missing_fields == ["id"] and v[1].error_count == 1
    assert v[4].warning_count == 1 and v[4].error_count == 0
    assert v[5].error_count == 2


def test_exported_folders_are_named_by_source(spark, small_dir):
    folders = f"{work_dir(spark)}/json_export/*/objects"
    earlier = set(glob.glob(folders))
    exported = payload_jobs.export_payloads_json(spark, small_dir).where("objects_written > 0").collect()
    [objects] = set(glob.glob(folders)) - earlier
    for source in {r.folder for r in exported}:
        rows = spark.read.text(f"{objects}/{source}").collect()
        assert len(rows) == sum(r.objects_written for r in exported if r.folder == source)
        assert {json.loads(r.value)["source_id"] for r in rows} == {source}
