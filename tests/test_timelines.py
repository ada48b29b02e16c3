"""Outages, dashboard and alerts on made-up rows, against plain sequential code."""

from __future__ import annotations

import datetime as dt
import random

from quarry.operators.alerts import DEFAULT_RULES, evaluate_alerts
from quarry.operators.health import readiness_outages
from quarry.operators.histograms import DURATION_BUCKETS_S
from quarry.operators.incidents import overview_dashboard

START = dt.datetime(2026, 3, 1, 23, 50)
ATTEMPT = "adapter_type string, status string, duration_ms long, created_at timestamp, payload_bytes long, validation_summary struct<errors:array<string>>"


def test_outages_with_ties_equal_a_replay(spark):
    rng = random.Random(2)
    names = ["database", "redis", "kafka", "disk"]
    checks = [
        (k, rng.choice(["a", "b", None]), rng.choice(names), rng.choice(["healthy", " Healthy", "degraded", "unhealthy", None]), START + dt.timedelta(hours=rng.randint(0, 150)))
        for k in range(900)
    ]
    rng.shuffle(checks)
    expected = []
    for service in ("a", "b", None):
        state, since, failed = {}, None, set()
        own = sorted((c for c in checks if c[1] == service and c[2] != "disk"), key=lambda c: (c[4], c[0]))
        for at in sorted({c[4] for c in own}):
            for _, _, name, status, when in own:
                if when == at:
                    state[name] = (status or "").strip().lower() not in ("healthy", "degraded")
            down = {name for name, bad in state.items() if bad}
            if down and since is None:
                since, failed = at, set()
            failed |= down
            if not down and since is not None:
                expected.append((service, since, at, sorted(failed)))
                since = None
        if since is not None:
            expected.append((service, since, None, sorted(failed)))
    found = readiness_outages(spark.createDataFrame(checks, "check_id long, service string, component string, status string, checked_at timestamp"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected)) and len(expected) > 20


def quantile(seconds, q):
    if not seconds:
        return None
    rank, low, below = q * len(seconds), 0.0, 0
    for bound in DURATION_BUCKETS_S:
        reached = sum(s <= bound for s in seconds)
        if reached >= rank:
            return low + (bound - low) * (rank - below) / (reached - below)
        low, below = bound, reached
    return DURATION_BUCKETS_S[-1]


def test_dashboard_equals_counting_at_every_minute(spark):
    rng = random.Random(3)
    moments = [rng.choice([rng.uniform(0, 1500), 60 * rng.randint(0, 25), rng.uniform(12000, 12100)]) for _ in range(300)]
    rows = [("csv", rng.choice(["success", "error"]), rng.choice([None, 0, 40, 900, 15_000, 400_000]), START + dt.timedelta(seconds=m), None, None) for m in moments]
    found = {r.minute_at: r for r in overview_dashboard(spark.createDataFrame(rows, ATTEMPT)).collect()}
    first, last = min(r[3] for r in rows), max(r[3] for r in rows)
    at = first.replace(second=0, microsecond=0) + dt.timedelta(minutes=first.second + first.microsecond > 0)
    minutes = 0
    while at < last + dt.timedelta(minutes=1):
        near = [r for r in rows if at - dt.timedelta(minutes=5) < r[3] <= at]
        took = [r[2] / 1000 for r in near if r[2] is not None]
        row = found[at]
        assert (round(row.success_per_s * 300), round(row.error_per_s * 300)) == (sum(r[1] == "success" for r in near), sum(r[1] == "error" for r in near))
        for given, q in ((row.p50_s, 0.5), (row.p95_s, 0.95), (row.p99_s, 0.99)):
            assert (given is None) == (not took) and (not took or abs(given - quantile(took, q)) < 1e-9)
        assert row.active_requests == sum(r[2] is not None and r[3] - dt.timedelta(milliseconds=r[2]) <= at < r[3] for r in rows)
        assert row.sla_violations == sum((r[2] or 0) > 10_000 and at - dt.timedelta(hours=1) < r[3] <= at for r in rows)
        at += dt.timedelta(minutes=1)
        minutes += 1
    assert len(found) == minutes
    assert overview_dashboard(spark.createDataFrame([], ATTEMPT)).collect() == []


def test_overall_rules_add_up_all_adapters(spark):
    rows = [(f"adapter{k % 10}", "success", 31_000, START + dt.timedelta(seconds=60 * m), None, None) for m in range(20) for k in range(10)]
    spans = spark.createDataFrame([], "operation string, start_time timestamp, end_time timestamp")
    rules = [rule for rule in DEFAULT_RULES if rule.name in ("critical_sla_violations", "p99_duration_high")]
    found = {(r.rule, r.label) for r in evaluate_alerts(spark.createDataFrame(rows, ATTEMPT), spans, rules).collect()}
    assert found == {("critical_sla_violations", None), ("p99_duration_high", None)}
