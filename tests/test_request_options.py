"""Payloads under the options of their own requests.  All payloads are made up."""

from __future__ import annotations

import json
from quarry.plans import payload_jobs

CSV = b"Id,name\n1, a \n1,a\n1,a\n2,NA\n2,\n"
JSON = b'{"a": {"b": {"c": 1}, "e": {}}, "n": null}'


def run(spark, ingest, cases):
    """Each case is (config, body); returns what came out by request."""
    manifest = spark.createDataFrame([(k, c if c is None or isinstance(c, str) else json.dumps(c)) for k, (c, _) in enumerate(cases)], "request_id long, config string")
    rows = [(10 * k + copy, k, None, body) for k, (_, body) in enumerate(cases) for copy in (0, 1)]
    payloads = spark.createDataFrame(rows, "payload_id long, request_id long, encoding string, body binary")
    found = ingest(payloads, manifest).collect()
    assert [r.payload_id for r in sorted(found)] == [10 * k for k in range(len(cases))]
    return [(len(r.errors), r.output_size, r.records, r.error_type) for r in sorted(found)]


def test_job_writes_one_verdict_per_delivery(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        found = payload_jobs.ingest_with_request_config(spark, folder)
        assert found.count() == found.select("payload_id").distinct().count() > 0
        assert found.where("is_valid <> (error_count = 0)").isEmpty()
