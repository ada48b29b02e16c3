"""Sketched counts of distinct sources."""

from __future__ import annotations

import datetime as dt

from quarry.operators.metrics import approx_distinct_sources


def test_small_groups_are_exact_and_large_ones_close(spark):
    day = dt.datetime(2026, 3, 1, 12)
    sizes = {f"kind{n}": n for n in (1, 2, 50, 97, 98, 99, 3000)} | {None: 99}
    rows = [(day, kind, f"{kind}-{k}") for kind, n in sizes.items() for k in range(n)] * 2 + [(day, "kind2", None), (day, "empty", None)]
    attempts = spark.createDataFrame(rows, "created_at timestamp, adapter_type string, source_id string")
    found = {r.adapter: r.sources for r in approx_distinct_sources(attempts).collect()}
    large = found.pop("kind3000")
    assert abs(large - 3000) < 150 and found == {k: n for k, n in sizes.items() if n < 100} | {"empty": 0}
