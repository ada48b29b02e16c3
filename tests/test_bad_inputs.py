"""Inputs, all made up for the tests, that are damaged, huge or deeply nested."""

from __future__ import annotations

import io
import time
import zipfile

import pytest
from quarry.functions.payload_parsing import compact, decode_bytes, flatten, parse_json, split_csv


def test_long_cells_keep_every_record():
    header, rows = split_csv("a,b\n1,x\n2," + "y" * 1_000_000 + "\n3,z\n")
    assert header == ["a", "b"] and [r[0] for r in rows] == ["1", "2", "3"]


def test_encodings_that_give_no_text_mean_utf8():
    assert decode_bytes("é".encode(), "hex") == ("é", False)


def test_json_edge_values():
    ok, value = parse_json('{"big": 1e999, "half": "\\ud800", "": {"a": 1}}')
    assert ok and compact(value) == '{"big":1e999,"half":"\\ud800","":{"a":1}}'
    assert [k for k, _ in flatten(value)] == ["big", "half", ".a"]
    assert parse_json("[" * 100_000 + "]" * 100_000)[0] is False
    deep = '{"a":' * 900 + "1" + "}" * 900
    assert flatten(parse_json(deep)[1]) == [(".".join("a" * 900), "1")]


def test_levels_opened_by_flatten():
    value = {"a": {"b": {"c": {}}, "e": {}}, "f": 1}
    assert dict(flatten(value, 0)) == {"a": '{"b":{"c":{}},"e":{}}', "f": "1"}
    assert dict(flatten(value, 1)) == {"a.b": '{"c":{}}', "a.e": "{}", "f": "1"}
    assert dict(flatten(value)) == {"f": "1"}
