"""Keyed state machines replayed over ordered rows: a token-bucket rate
limiter for API calls and a circuit breaker over ledger attempts.

Both depend on their own earlier decisions, so no window function can
express them; each runs as a small sequential step function in a sorted
``mapInPandas`` pass.  To keep a hot key (a busy client, a busy adapter) from
landing whole in one task, rows are first cut into independent *segments*
at points where the state is provably known:

* a rate-limit bucket is exactly full again after an idle gap of at least
  ``burst / rate`` seconds;
* a breaker is exactly closed and empty after a success that no opening can
  cover (fewer than ``threshold`` errors in the preceding
  ``window + reset`` seconds).

Finding those points needs the previous row of the same key and a running
"latest reset" per key; both are computed inside (key, hour) buckets with a
carry from a small table of per-bucket summaries, so no window ever spans a
whole key.  Each segment then replays from a known state, which makes the
result exact, not approximate.  Segments are spread over tasks, sorted, and
replayed by one Python pass per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import normalise_label
from quarry.functions.time import MICROS_PER_SECOND, micros
from quarry.session import ship_package

BUCKET_US = 3600 * MICROS_PER_SECOND


def previous_in_key(df: DataFrame, key: str, t: str, tie: str) -> DataFrame:
    """Adds ``prev_t``: the ``t`` of the previous row of the same key in
    ``(t, tie)`` order (null for the first)."""
    b = df.withColumn("_b", F.floor(F.col(t) / F.lit(BUCKET_US)))
    inside = Window.partitionBy(key, "_b").orderBy(t, tie)
    b = b.withColumn("_lag", F.lag(t).over(inside))
    last = b.groupBy(key, "_b").agg(F.max(t).alias("_bmax"))
    last = last.withColumn("_carry", F.lag("_bmax").over(Window.partitionBy(key).orderBy("_b"))).select(key, "_b", "_carry")
    return b.join(last, [key, "_b"]).withColumn("prev_t", F.coalesce("_lag", "_carry")).drop("_lag", "_carry")


def latest_mark(df: DataFrame, key: str, t: str, tie: str, mark: Column, out: str) -> DataFrame:
    """Adds ``out``: the ``(t, tie)`` struct of the latest row at or before
    each row (same key) where ``mark`` holds; null before the first.
    ``df`` must carry the ``_b`` bucket column from ``previous_in_key``."""
    stamp = F.when(mark, F.struct(F.col(t).alias("t"), F.col(tie).alias("i")))
    d = df.withColumn("_m", stamp)
    inside = Window.partitionBy(key, "_b").orderBy(t, tie).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.max("_m").over(inside))
    per_b = d.groupBy(key, "_b").agg(F.max("_m").alias("_bm"))
    per_b = per_b.withColumn(
        "_carry",
        F.max("_bm").over(Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(key, "_b", "_carry")
    d = d.join(per_b, [key, "_b"])
    return d.withColumn(out, F.coalesce("_in", "_carry")).drop("_m", "_in", "_carry")


def replay_segments(segments: DataFrame, key: str, tie: str, replay, schema: T.StructType) -> DataFrame:
    """Run a sequential ``replay`` over every segment.

    Segments are independent, so they are hash-spread on (key, segment
    start) over the shuffle partitions: a hot key's many segments land in
    many tasks.  Each partition is sorted by key, segment and time, and one
    Python pass per partition walks it, resetting the state at every new
    segment (no per-group call overhead)."""
    n = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = segments.repartition(n, key, "seg_t", "seg_i").sortWithinPartitions(key, "seg_t", "seg_i", "t", tie)
    return spread.mapInPandas(replay, schema)


def _segment_ids(col: pd.Series) -> list:
    """Segment id parts as plain values; rows before a key's first reset
    point (null id) form one segment of their own."""
    return [None if pd.isna(v) else int(v) for v in col.tolist()]


# ------------------------------------------------------------ rate limiter

THROTTLE_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("allowed", T.BooleanType()),
        T.StructField("remaining", T.IntegerType()),
        T.StructField("reset_us", T.LongType()),
    ]
)


def _bucket_replay(capacity: float, rate_per_s: float, window_us: int):
    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = float(capacity)
        last = None
        current = None
        for pdf in batches:
            allowed, remaining = [], []
            segs = zip(pdf["key"].tolist(), _segment_ids(pdf["seg_t"]), _segment_ids(pdf["seg_i"]))
            for seg, t in zip(segs, pdf["t"].tolist()):
                if seg != current:
                    current, tokens, last = seg, float(capacity), None
                if last is not None:
                    tokens = min(float(capacity), tokens + (t - last) / MICROS_PER_SECOND * rate_per_s)
                last = t
                ok = tokens >= 1
                if ok:
                    tokens -= 1
                allowed.append(ok)
                remaining.append(int(math.floor(tokens)))
            yield pd.DataFrame(
                {
                    "call_id": pdf["call_id"].astype("int64"),
                    "key": pdf["key"],
                    "allowed": allowed,
                    "remaining": pd.array(remaining, dtype="int32"),
                    "reset_us": (pdf["t"] + window_us).astype("int64"),
                }
            )

    return replay


def client_key(limit_by: str = "ip") -> Column:
    """The rate-limit key: the first forwarded address (else the client
    address), the API key (else the client address), or the path."""
    fwd = F.trim(F.split(F.coalesce(F.col("forwarded_for"), F.lit("")), ",").getItem(0))
    ip = F.when(fwd != "", fwd).otherwise(F.col("client_ip"))
    if limit_by == "ip":
        return ip
    if limit_by == "api_key":
        return F.when(F.col("api_key").isNotNull() & (F.col("api_key") != ""), F.col("api_key")).otherwise(ip)
    if limit_by == "path":
        return F.col("path")
    raise ValueError("limit_by must be ip, api_key or path")


#: Paths that are never limited.
EXEMPT_PATHS = ("/health", "/metrics", "/docs")


def is_exempt(paths: Sequence[str]) -> Column:
    """Whether a call's path starts with one of ``paths``."""
    exempt = F.lit(False)
    for p in paths:
        exempt = exempt | F.coalesce(F.col("path").startswith(p), F.lit(False))
    return exempt


def throttle(
    calls: DataFrame,
    limit_by: str = "ip",
    requests_per_window: int = 100,
    window_seconds: int = 60,
    burst_size: int | None = None,
    exempt_paths: Sequence[str] = EXEMPT_PATHS,
) -> DataFrame:
    """Token-bucket admission of each call: ``call_id, key, allowed,
    remaining, reset``.  Exempt paths are allowed and leave the bucket
    alone."""
    if requests_per_window < 1 or window_seconds < 1:
        raise ValueError("requests_per_window and window_seconds must be positive")
    ship_package(calls.sparkSession)
    capacity = float(burst_size if burst_size is not None else requests_per_window)
    rate = requests_per_window / window_seconds
    refill_us = int(math.ceil(capacity / rate * MICROS_PER_SECOND))
    base = calls.select(
        "call_id", client_key(limit_by).alias("key"), micros("ts").alias("t"), is_exempt(exempt_paths).alias("exempt")
    )
    # joins on the key leave out nulls, so calls without one share a name no client has
    active = base.filter(~F.col("exempt")).withColumn("key", F.coalesce("key", F.lit("\0")))
    with_prev = previous_in_key(active, "key", "t", "call_id")
    reset = F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") >= F.lit(refill_us))
    seg = latest_mark(with_prev, "key", "t", "call_id", reset, "seg")
    replayed = replay_segments(
        seg.select("key", F.col("seg.t").alias("seg_t"), F.col("seg.i").alias("seg_i"), "call_id", "t"),
        "key", "call_id", _bucket_replay(capacity, rate, window_seconds * MICROS_PER_SECOND), THROTTLE_SCHEMA,
    )
    # exempt calls bypass the bucket; a union (no join back to the calls)
    passed = base.filter(F.col("exempt")).select(
        "call_id", "key", F.lit(True).alias("allowed"), F.lit(None).cast("int").alias("remaining"),
        F.lit(None).cast("timestamp").alias("reset"),
    )
    return replayed.select(
        "call_id", F.nullif("key", F.lit("\0")).alias("key"), "allowed", "remaining", F.timestamp_micros("reset_us").alias("reset")
    ).unionByName(passed)


# ---------------------------------------------------------- circuit breaker

BREAKER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("adapter", T.StringType()),
        T.StructField("blocked", T.BooleanType()),
        T.StructField("open_until_us", T.LongType()),
    ]
)


def _breaker_replay(threshold: int, window_us: int, reset_us: int):
    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        failures: list[int] = []
        open_until = None
        current = None
        for pdf in batches:
            blocked, until = [], []
            segs = zip(pdf["adapter"].tolist(), _segment_ids(pdf["seg_t"]), _segment_ids(pdf["seg_i"]))
            for seg, t, err in zip(segs, pdf["t"].tolist(), pdf["err"].tolist()):
                if seg != current:
                    current, failures, open_until = seg, [], None
                if open_until is not None and t < open_until:
                    blocked.append(True)
                    until.append(open_until)
                    continue
                if open_until is not None:
                    failures = []
                    open_until = None
                if err:
                    failures.append(t)
                    failures = [f for f in failures if f >= t - window_us]
                    if len(failures) >= threshold:
                        open_until = t + reset_us
                else:
                    failures = []
                blocked.append(False)
                until.append(open_until)
            yield pd.DataFrame(
                {"id": pdf["id"].astype("int64"), "adapter": pdf["adapter"], "blocked": blocked,
                 "open_until_us": pd.array(until, dtype="Int64")}
            )

    return replay


def circuit_breaker(
    attempts: DataFrame, threshold: int = 5, window_seconds: int = 300, reset_seconds: int = 600
) -> DataFrame:
    """Replays attempts per adapter through a breaker: ``threshold`` errors
    within ``window_seconds`` open it for ``reset_seconds``; rows while open
    are blocked and change nothing.  Returns ``id, adapter, blocked,
    open_until``."""
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    ship_package(attempts.sparkSession)
    w_us = window_seconds * MICROS_PER_SECOND
    r_us = reset_seconds * MICROS_PER_SECOND
    rows = attempts.select(
        "id", normalise_label("adapter_type").alias("adapter"), micros("created_at").alias("t"),
        (F.col("status") != "success").alias("err"),
    )
    # errors per (adapter, minute), spread to every minute whose lookback of
    # window + reset seconds they fall into
    span_min = int(math.ceil((window_seconds + reset_seconds) / 60))
    minute = F.floor(F.col("t") / F.lit(60 * MICROS_PER_SECOND))
    errs = rows.filter("err").groupBy("adapter", minute.alias("m")).agg(F.count(F.lit(1)).alias("n"))
    near = (
        errs.select("adapter", "n", F.explode(F.sequence(F.col("m"), F.col("m") + F.lit(span_min))).alias("m"))
        .groupBy("adapter", "m")
        .agg(F.sum("n").alias("recent_errors"))
    )
    rows = rows.withColumn("m", minute).join(near, ["adapter", "m"], "left")
    safe = ~F.col("err") & (F.coalesce(F.col("recent_errors"), F.lit(0)) < threshold)
    bucketed = rows.withColumn("_b", F.floor(F.col("t") / F.lit(BUCKET_US)))
    seg = latest_mark(bucketed, "adapter", "t", "id", safe, "seg")
    replayed = replay_segments(
        seg.select("adapter", F.col("seg.t").alias("seg_t"), F.col("seg.i").alias("seg_i"), "id", "t", "err"),
        "adapter", "id", _breaker_replay(threshold, w_us, r_us), BREAKER_SCHEMA,
    )
    return replayed.select("id", "adapter", "blocked", F.timestamp_micros("open_until_us").alias("open_until"))
