"""The segmented throttle and circuit breaker equal a plain sequential replay
of each whole key, on made-up rows with ties, gaps and bursts and on the
smallest test tables."""

from __future__ import annotations

import datetime as dt
import math

from quarry.operators.stateful import circuit_breaker, throttle
from quarry.sources.tables import read_table

T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def us(ts: dt.datetime) -> int:
    return int(ts.timestamp() * 1_000_000) if ts.tzinfo else int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def brute_throttle(rows, cap=100.0, rate=100 / 60, window_us=60_000_000, exempt=("/health", "/metrics", "/docs")):
    out, state = {}, {}
    for call_id, ts, ip, fwd, path in sorted(rows, key=lambda r: (r[1], r[0])):
        first = (fwd or "").split(",")[0].strip()
        key = first if first else ip
        if any(path.startswith(p) for p in exempt):
            out[call_id] = (key, True, None, None)
            continue
        t = us(ts)
        if key not in state:
            tokens = cap
        else:
            tokens, last = state[key]
            tokens = min(cap, tokens + (t - last) / 1e6 * rate)
        ok = tokens >= 1
        if ok:
            tokens -= 1
        state[key] = (tokens, t)
        out[call_id] = (key, ok, int(math.floor(tokens)), t + window_us)
    return out


def brute_breaker(rows, threshold=5, window_us=300_000_000, reset_us=600_000_000):
    out, state = {}, {}
    for rid, adapter, ts, status in sorted(rows, key=lambda r: (r[2], r[0])):
        a = adapter.strip().lower()
        t = us(ts)
        failures, open_until = state.get(a, ([], None))
        if open_until is not None and t < open_until:
            out[rid] = (True, open_until)
            continue
        if open_until is not None:
            failures, open_until = [], None
        if status == "success":
            failures = []
        else:
            failures = [f for f in failures + [t] if f >= t - window_us]
            if len(failures) >= threshold:
                open_until = t + reset_us
        state[a] = (failures, open_until)
        out[rid] = (False, open_until)
    return out


def made_up_calls():
    # Made-up API calls: one bursty client, one forwarded client, ties on ts.
    rows, cid = [], 0
    for burst in range(3):
        start = T0 + dt.timedelta(minutes=burst * 3)
        for i in range(140):
            cid += 1
            rows.append((cid, start + dt.timedelta(milliseconds=100 * (i // 2)), "10.0.0.9", None, "/api/v1/ingest"))
    for i in range(30):
        cid += 1
        rows.append((cid, T0 + dt.timedelta(seconds=i * 0.4), "10.0.0.1", " 203.0.113.5 , 10.0.0.1", "/api/v1/ingest"))
        cid += 1
        rows.append((cid, T0 + dt.timedelta(seconds=i * 0.4), "10.0.0.1", "", "/health"))
    return rows


def test_throttle_matches_sequential_replay(spark):
    rows = made_up_calls()
    df = spark.createDataFrame(rows, "call_id long, ts timestamp, client_ip string, forwarded_for string, path string")
    got = {r.call_id: (r.key, r.allowed, r.remaining, None if r.reset is None else us(r.reset)) for r in throttle(df).collect()}
    assert got == brute_throttle(rows)
    assert any(not v[1] for v in got.values())


def test_throttle_on_api_requests(spark, small_dir):
    df = read_table(spark, small_dir, "api_requests")
    rows = [(r.call_id, r.ts, r.client_ip, r.forwarded_for, r.path) for r in df.collect()]
    got = {r.call_id: (r.key, r.allowed, r.remaining, None if r.reset is None else us(r.reset)) for r in throttle(df).collect()}
    assert got == brute_throttle(rows)


def made_up_attempts():
    # Made-up ledger attempts: an error burst that opens the breaker, rows
    # while open, a failure exactly 300 s before another, mixed adapter case.
    rows, rid = [], 0
    pattern = ["error"] * 6 + ["success"] * 3 + ["error"] * 4 + ["success"]
    for k, status in enumerate(pattern):
        rid += 1
        rows.append((rid, " REST " if k % 2 else "rest", T0 + dt.timedelta(seconds=30 * k), status))
    for k in range(5):
        rid += 1
        rows.append((rid, "csv", T0 + dt.timedelta(seconds=300 * k / 4), "error"))
    rid += 1
    rows.append((rid, "csv", T0 + dt.timedelta(seconds=700), "success"))
    return rows


def test_breaker_matches_sequential_replay(spark):
    rows = made_up_attempts()
    df = spark.createDataFrame(rows, "id long, adapter_type string, created_at timestamp, status string")
    got = {r.id: (r.blocked, None if r.open_until is None else us(r.open_until)) for r in circuit_breaker(df).collect()}
    assert got == brute_breaker(rows)
    assert any(v[0] for v in got.values())


def test_breaker_on_ledger(spark, small_dir):
    df = read_table(spark, small_dir, "attempts")
    rows = [(r.id, r.adapter_type, r.created_at, r.status) for r in df.collect()]
    got = {r.id: (r.blocked, None if r.open_until is None else us(r.open_until)) for r in circuit_breaker(df).collect()}
    assert got == brute_breaker(rows)
