"""Python tasks hand over parsed documents after about a megabyte, whatever the batch."""

from __future__ import annotations

import pandas as pd

from quarry.functions.slices import SLICE_SIZE, cuts
from quarry.operators import payloads as P


def test_cuts_follow_the_size():
    assert list(cuts([3, 3, 3, 9, 1], 6)) == [(0, 2), (2, 3), (3, 4), (4, 5)]
    assert list(cuts([])) == [] and list(cuts([0, 0])) == [(0, 2)]


def test_large_csv_payloads_are_split_one_by_one():
    bodies = pd.Series([b"a,b\n" + b"1,2\n" * (SLICE_SIZE // 4), b"a\n1\n", None])
    parts = list(P._split_csv_udf.func(iter([(bodies, pd.Series([None] * 3))])))
    assert [len(part) for part in parts] == [1, 2]
    assert parts[1]["rows"].tolist() == [[["1"]], []]


def test_tables_are_validated_across_slices(spark):
    width = SLICE_SIZE // 8
    rows = [(k, None, b"a,b\n" + b"1,2\n" * (width * (k % 3))) for k in range(6)]
    docs = P.csv_documents(spark.createDataFrame(rows, "payload_id long, encoding string, body binary").coalesce(1))
    found = {r.payload_id: (r.row_count, r.column_count, r.is_valid) for r in P.validate_table(docs).collect()}
    assert found == {k: (width * (k % 3), 2, k % 3 > 0) for k in range(6)}


def test_large_json_payloads_are_parsed_one_by_one():
    texts = pd.Series(['{"a": "' + "x" * SLICE_SIZE + '"}', '{"b": 1}', None])
    parts = list(P._json_udf.func(iter([(texts, pd.Series([None] * 3))])))
    assert [part["parsed"].tolist() for part in parts] == [[True], [True, False]]
