"""Access and health audit rows on small made-up calls and probes (the
keys, addresses and messages below are invented for the test)."""

from __future__ import annotations

import datetime as dt

from quarry.operators.audit import api_access_events, health_failure_events


def ts(s):
    return dt.datetime(2026, 11, 2, 10, 0, 0) + dt.timedelta(seconds=s)


def test_api_calls_become_audit_rows(spark):
    calls = spark.createDataFrame(
        [
            (1, ts(0), "10.0.0.1", None, "key-abcd1234", "/api/v1/ingest", "POST", "cli"),
            (2, ts(1), "10.0.0.1", None, "key-abcd1234", "/api/v1/records", "GET", "cli"),
            (3, ts(2), "10.0.0.1", None, "key-abcd1234", "/api/v1/records", "DELETE", "cli"),
            (4, ts(3), "10.0.0.2", "203.0.113.9, 10.0.0.2", None, "/api/v1/records", "GET", "password=hunter2"),
            (5, ts(4), "10.0.0.3", None, "  ", "/health", "GET", None),
        ],
        "call_id long, ts timestamp, client_ip string, forwarded_for string, api_key string, path string, "
        "method string, user_agent string",
    )
    got = {r.event_id: r for r in api_access_events(calls, requests_per_window=2, window_seconds=60).collect()}
    assert (got["call-1"].action, got["call-1"].outcome, got["call-1"].actor) == ("ingestion.started", "success", "***1234")
    assert got["call-2"].action == "data.read"
    # the third call from one address within the minute is over a bucket of two
    assert (got["call-3"].action, got["call-3"].outcome) == ("auth.permission.denied", "denied")
    assert (got["call-4"].action, got["call-4"].actor, got["call-4"].client_ip) == (
        "auth.login.failure", "203.0.113.9", "203.0.113.9")
    assert got["call-4"].details["user_agent"] == "password=***REDACTED***"
    assert got["call-5"].outcome == "failure"


def test_unhealthy_probes_become_audit_rows(spark):
    checks = spark.createDataFrame(
        [
            (1, "api", "database", "healthy", "ok", 3.0, ts(0)),
            (2, "api", "redis", " DEGRADED ", "slow; token=abc123", 40.0, ts(1)),
            (3, "api", "kafka", None, "no answer", 0.0, ts(2)),
            (4, "api", "disk", "on fire", "?", 1.0, ts(3)),
        ],
        "check_id long, service string, component string, status string, message string, latency_ms double, "
        "checked_at timestamp",
    )
    got = {r.event_id: r for r in health_failure_events(checks).collect()}
    assert set(got) == {"check-2", "check-3", "check-4"}
    assert (got["check-2"].outcome, got["check-2"].message) == ("partial", "slow; token=***REDACTED***")
    assert got["check-3"].outcome == got["check-4"].outcome == "failure"
    assert got["check-3"].details["status"] == "unknown"
