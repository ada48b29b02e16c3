"""Stored responses served again, against a plain search.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from quarry.operators.http import reuse_responses

START = dt.datetime(2026, 3, 1, 23, 59)
REQUEST = "request_id long, method string, url string, params map<string,string>, headers map<string,string>, body string, submitted_at timestamp"
RESPONSE = "response_id long, request_id long, attempt int, status_code int, fetched_at timestamp"


def test_reuse_equals_a_search_through_all_responses(spark):
    rng = random.Random(4)

    def time():
        return rng.choice([None] + [START + dt.timedelta(seconds=rng.randint(0, 600))] * 20)

    # one url is asked for most of the time, whole seconds make many ties
    asked = {k: (rng.choice("aaaab"), time()) for k in range(600)}
    requests = [(k, rng.choice(["GET", "get"]), url, None, None, None, at) for k, (url, at) in asked.items()]
    tries = [(k, n) for k in asked for n in range(rng.choice([0, 1, 1, 3]))]
    responses = [(i, k, n, rng.choice([200, 200, 500, None]), time()) for i, (k, n) in enumerate(tries)]
    final = {r[1]: r for r in responses}  # attempts come in order
    expected = {}
    for k, (url, at) in asked.items():
        fits = [
            (fetched, i)
            for i, owner, _, status, fetched in final.values()
            if owner != k and asked[owner][0] == url and status and fetched and at and dt.timedelta(0) < at - fetched <= dt.timedelta(seconds=60)
        ]
        expected[k] = max(fits)[1] if fits else None
    posted = (1000, "POST", "a", None, None, None, START + dt.timedelta(seconds=300))
    tables = spark.createDataFrame([*requests, posted], REQUEST), spark.createDataFrame(responses + responses[:50], RESPONSE)
    assert dict(map(tuple, reuse_responses(*tables).collect())) == expected and any(expected.values())
    assert reuse_responses(tables[0].limit(0), tables[1]).isEmpty()
    assert {r.hit_response_id for r in reuse_responses(tables[0], tables[1].limit(0)).collect()} == {None}
