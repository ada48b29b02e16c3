"""Analytics over the attempt ledger and the trace spans.

These are the dashboard and alert questions of an ingestion service,
answered from stored rows instead of in-process counters: attempt and error
counts, histograms and the quantiles read from them, windowed rates, SLA
compliance, concurrency peaks, per-source health and span breakdowns.

Design notes for large ledgers:

* every aggregate is a ``groupBy`` whose partial aggregation runs before the
  shuffle, so only one small row per group and task crosses the network;
* nothing is ordered over a whole adapter or the whole table in one task.
  Running totals (``active_requests``) are split into per-minute buckets
  whose offsets come from a small table of bucket totals;
* time grids (idle windows) are generated from two scalar bounds, never by
  collecting data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import normalise_label
from quarry.functions.time import MICROS_PER_SECOND, bucket_start, micros, utc_date
from quarry.operators import histograms as H
from quarry.operators.ledger import attempt_status

QUANTILES = (0.5, 0.95, 0.99)


def _adapter() -> Column:
    return normalise_label("adapter_type").alias("adapter")


# ---------------------------------------------------------------- counts


def attempt_counts(attempts: DataFrame) -> DataFrame:
    """Attempts by adapter and status, with per-adapter and overall totals.

    A ``rollup`` computes the three grouping levels from one partial
    aggregation.
    """
    return (
        attempts.select(_adapter(), attempt_status(attempts).alias("status"))
        .rollup("adapter", "status")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )


def error_counts(attempts: DataFrame) -> DataFrame:
    """Failed attempts by exact error type; missing details count under null."""
    return (
        attempts.filter(F.col("status") == "error")
        .groupBy(F.col("error_details.error_type").alias("error_type"))
        .agg(F.count(F.lit(1)).alias("errors"))
    )


def validation_issue_counts(attempts: DataFrame) -> DataFrame:
    """Validation errors and warnings of successful attempts by adapter.

    Issues are counted as list sizes, so no list is exploded: one partial sum
    per adapter, then one row per kind that has any issue.
    """
    vs = "validation_summary"
    sums = (
        attempts.filter(F.col("status") == "success")
        .select(
            _adapter(),
            F.coalesce(F.size(F.col(f"{vs}.errors")), F.lit(0)).alias("e"),
            F.coalesce(F.size(F.col(f"{vs}.warnings")), F.lit(0)).alias("w"),
        )
        .groupBy("adapter")
        .agg(F.sum(F.greatest("e", F.lit(0))).alias("e"), F.sum(F.greatest("w", F.lit(0))).alias("w"))
    )
    return (
        sums.select(
            "adapter",
            F.inline(
                F.array(
                    F.struct(F.lit("error").alias("kind"), F.col("e").alias("issues")),
                    F.struct(F.lit("warning").alias("kind"), F.col("w").alias("issues")),
                )
            ),
        )
        .filter(F.col("issues") > 0)
        .select("adapter", "kind", F.lit("general").alias("category"), F.col("issues").cast("long"))
    )


# ------------------------------------------------------------- histograms


def duration_histogram(attempts: DataFrame) -> DataFrame:
    """Cumulative histogram of attempt durations in seconds, per adapter.

    Durations stay integer milliseconds and are compared with the bounds in
    milliseconds; negatives count as zero.
    """
    d = attempts.filter(F.col("duration_ms").isNotNull()).select(
        _adapter(), F.greatest(F.col("duration_ms"), F.lit(0)).alias("v")
    )
    return H.histogram(d, F.col("v"), H.DURATION_BUCKETS_S, ["adapter"], scale=1000.0)


def payload_size_histogram(attempts: DataFrame) -> DataFrame:
    """Cumulative histogram of payload sizes in bytes, per adapter."""
    d = attempts.filter(F.col("payload_bytes").isNotNull()).select(_adapter(), F.col("payload_bytes").alias("v"))
    return H.histogram(d, F.col("v"), H.PAYLOAD_BUCKETS_BYTES, ["adapter"])


def _quantile_rows(arrays: DataFrame, by: Sequence[str], bounds, inf_value: float, qs=QUANTILES) -> DataFrame:
    return arrays.select(
        *by,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(float(q)).alias("q"),
                        H.quantile_from_cumulative(F.col("_cum"), F.col("value_count"), bounds, q, inf_value).alias(
                            "value"
                        ),
                    )
                    for q in qs
                ]
            )
        ),
    )


def duration_quantiles(attempts: DataFrame) -> DataFrame:
    """P50, P95 and P99 of attempt duration per adapter, read from the
    cumulative duration histogram by linear interpolation in the bucket."""
    d = attempts.filter(F.col("duration_ms").isNotNull()).select(
        _adapter(), F.greatest(F.col("duration_ms"), F.lit(0)).alias("v")
    )
    arrays = H.histogram_arrays(d, F.col("v"), H.DURATION_BUCKETS_S, ["adapter"], scale=1000.0)
    return _quantile_rows(arrays, ["adapter"], H.DURATION_BUCKETS_S, H.DURATION_BUCKETS_S[-1])


# ----------------------------------------------------------------- windows


def time_bounds(df: DataFrame, ts: str) -> tuple:
    """Earliest and latest timestamp of a column as epoch microseconds, from
    one aggregate row (the only value that reaches the driver)."""
    row = df.agg(F.min(micros(ts)).alias("lo"), F.max(micros(ts)).alias("hi")).first()
    return row["lo"], row["hi"]


def windowed_rate(attempts: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Attempts and attempts per second per adapter in tumbling windows, with
    idle windows reported as zero.

    Counts come from one grouped aggregate.  The grid of windows is built per
    adapter with ``sequence`` between the two global bounds and left-joined to
    the counts, so every (window, adapter) pair appears.
    """
    w = attempts.select(_adapter(), bucket_start("created_at", window_seconds).alias("window_start"))
    counts = w.groupBy("window_start", "adapter").agg(F.count(F.lit(1)).alias("attempts"))
    lo, hi = time_bounds(w, "window_start")
    if lo is None:
        return counts.withColumn("per_second", F.lit(0.0))
    grid = (
        w.select("adapter")
        .distinct()
        .select(
            "adapter",
            F.explode(
                F.sequence(
                    F.timestamp_micros(F.lit(lo)),
                    F.timestamp_micros(F.lit(hi)),
                    F.make_dt_interval(secs=F.lit(window_seconds)),
                )
            ).alias("window_start"),
        )
    )
    return grid.join(counts, ["window_start", "adapter"], "left").select(
        "window_start",
        "adapter",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        (F.coalesce("attempts", F.lit(0)) / F.lit(float(window_seconds))).alias("per_second"),
    )


def error_ratio(attempts: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Error share of attempts per adapter and overall (adapter null) in
    tumbling windows; windows without attempts are absent."""
    w = attempts.select(
        bucket_start("created_at", window_seconds).alias("window_start"),
        _adapter(),
        (F.col("status") == "error").alias("is_error"),
    )
    agg = (
        w.rollup("window_start", "adapter")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if("is_error").alias("errors"),
            F.grouping_id().alias("_g"),
        )
        .filter(F.col("_g") < 2)
    )
    return agg.select(
        "window_start",
        "adapter",
        "attempts",
        F.col("errors").cast("long"),
        (F.col("errors") / F.col("attempts")).alias("ratio"),
    )


def sla_compliance(
    attempts: DataFrame, warning_s: float = 10, critical_s: float = 30, window_seconds: int = 3600
) -> DataFrame:
    """SLA violations by adapter per window: over ``critical_s`` is critical,
    over ``warning_s`` (and not critical) a warning; compliance is one minus
    violations over attempts."""
    d = F.col("duration_ms")
    crit = d > F.lit(critical_s * 1000.0)
    warn = (d > F.lit(warning_s * 1000.0)) & ~crit
    agg = (
        attempts.filter(d.isNotNull())
        .select(bucket_start("created_at", window_seconds).alias("window_start"), _adapter(), warn.alias("w"), crit.alias("c"))
        .groupBy("window_start", "adapter")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if("w").alias("warning_violations"),
            F.count_if("c").alias("critical_violations"),
        )
    )
    return agg.select(
        "window_start",
        "adapter",
        "attempts",
        F.col("warning_violations").cast("long"),
        F.col("critical_violations").cast("long"),
        (F.lit(1.0) - (F.col("warning_violations") + F.col("critical_violations")) / F.col("attempts")).alias(
            "compliance"
        ),
    )


def active_requests(attempts: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Peak number of attempts in flight per adapter and the first instant
    the peak is reached.

    An attempt is in flight over ``[created_at - duration, created_at)``.
    Each attempt becomes a +1 and a -1 point; points at the same instant are
    netted first.  The running count is computed inside (adapter, minute)
    buckets, offset by the totals of all earlier buckets, so no single task
    ever orders a whole adapter.
    """
    us = micros("created_at")
    dur = F.greatest(F.col("duration_ms"), F.lit(0)) * F.lit(1000)
    pts = attempts.filter(F.col("duration_ms").isNotNull()).select(
        _adapter(),
        F.explode(
            F.array(
                F.struct((us - dur).alias("t"), F.lit(1).alias("d")),
                F.struct(us.alias("t"), F.lit(-1).alias("d")),
            )
        ).alias("p"),
    )
    width = bucket_seconds * MICROS_PER_SECOND
    net = (
        pts.groupBy("adapter", F.col("p.t").alias("t"))
        .agg(F.sum("p.d").alias("d"))
        .withColumn("b", F.floor(F.col("t") / F.lit(width)))
    )
    totals = net.groupBy("adapter", "b").agg(F.sum("d").alias("bt"))
    offsets = totals.select(
        "adapter",
        "b",
        F.coalesce(
            F.sum("bt").over(
                Window.partitionBy("adapter").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("off"),
    )
    running = net.join(offsets, ["adapter", "b"]).select(
        "adapter",
        "t",
        (
            F.col("off")
            + F.sum("d").over(
                Window.partitionBy("adapter", "b").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
            )
        ).alias("n"),
    )
    best = running.groupBy("adapter").agg(F.max_by(F.struct(F.col("n"), -F.col("t")), F.struct(F.col("n"), -F.col("t"))).alias("m"))
    return best.select(
        "adapter",
        F.col("m.n").cast("long").alias("peak"),
        F.timestamp_micros(-F.col("m.col2")).alias("peak_at"),
    )


# ------------------------------------------------------------------ spans


def span_durations(spans: DataFrame) -> DataFrame:
    """Spans that ended, with their duration in whole milliseconds."""
    return spans.filter(F.col("end_time").isNotNull()).withColumn(
        "duration_ms",
        F.floor((micros("end_time") - micros("start_time")) / F.lit(1000)).cast("long"),
    )


def span_stats(spans: DataFrame) -> DataFrame:
    """Span count, total time and histogram-based P50, P95 and P99 (seconds)
    per operation."""
    d = span_durations(spans)
    arrays = H.histogram_arrays(d, F.col("duration_ms"), H.SPAN_BUCKETS_S, ["operation"], scale=1000.0)
    qcols = {
        f"p{int(q * 100)}_s": H.quantile_from_cumulative(
            F.col("_cum"), F.col("value_count"), H.SPAN_BUCKETS_S, q, H.SPAN_BUCKETS_S[-1]
        )
        for q in QUANTILES
    }
    return arrays.select(
        "operation",
        F.col("value_count").alias("spans"),
        F.col("value_sum").cast("long").alias("total_ms"),
        *[c.alias(n) for n, c in qcols.items()],
    )


def latency_regressions(spans: DataFrame, factor: float = 2.0, window_minutes: int = 15) -> DataFrame:
    """Operations whose P99 over a 15-minute window is over ``factor`` times
    the P99 of the hour that ended one hour before the window's end.

    Histograms are computed once per (operation, 15-minute window).  Each
    window's histogram is then copied to the four later windows whose
    baseline hour it belongs to and summed there, so the baseline is an
    equi-join, not a range join.
    """
    step = window_minutes * 60
    d = span_durations(spans).select(
        "operation", bucket_start("end_time", step).alias("window_start"), "duration_ms"
    )
    arrays = H.histogram_arrays(d, F.col("duration_ms"), H.SPAN_BUCKETS_S, ["operation", "window_start"], scale=1000.0)
    n = len(H.SPAN_BUCKETS_S) + 1
    # baseline of window s covers [s + 15m - 2h, s + 15m - 1h): windows s-105m .. s-60m
    shifts = [60 + k * window_minutes for k in range(60 // window_minutes)]
    moved = arrays.select(
        "operation",
        F.explode(F.array(*[F.lit(m) for m in shifts])).alias("shift"),
        "window_start",
        "_cum",
        "value_count",
    ).select(
        "operation",
        (F.col("window_start") + F.make_dt_interval(mins=F.col("shift"))).alias("window_start"),
        *[F.col("_cum")[i].alias(f"c{i}") for i in range(n)],
        "value_count",
    )
    base = moved.groupBy("operation", "window_start").agg(
        *[F.sum(f"c{i}").alias(f"c{i}") for i in range(n)], F.sum("value_count").alias("base_count")
    )
    base = base.select(
        "operation", "window_start", F.array(*[F.col(f"c{i}") for i in range(n)]).alias("_bcum"), "base_count"
    )
    joined = arrays.join(base, ["operation", "window_start"]).filter(F.col("base_count") > 0)
    top = H.SPAN_BUCKETS_S[-1]
    res = joined.select(
        "operation",
        "window_start",
        H.quantile_from_cumulative(F.col("_cum"), F.col("value_count"), H.SPAN_BUCKETS_S, 0.99, top).alias(
            "recent_p99_s"
        ),
        H.quantile_from_cumulative(F.col("_bcum"), F.col("base_count"), H.SPAN_BUCKETS_S, 0.99, top).alias(
            "baseline_p99_s"
        ),
    )
    return res.filter(F.col("recent_p99_s") > F.lit(factor) * F.col("baseline_p99_s"))


def trace_stage_breakdown(spans: DataFrame) -> DataFrame:
    """Time spent in each stage (child span operation) per adapter, the
    adapter being the root span's ``adapter`` metadata value."""
    roots = spans.select(
        F.col("span_id").alias("parent_span_id"), F.try_element_at("metadata", F.lit("adapter")).alias("adapter")
    ).filter(F.col("adapter").isNotNull())
    children = span_durations(spans.filter(F.col("parent_span_id").isNotNull())).select(
        "parent_span_id", "operation", "duration_ms"
    )
    agg = children.join(roots, "parent_span_id").groupBy("adapter", "operation").agg(
        F.count(F.lit(1)).alias("spans"), F.sum("duration_ms").alias("total_ms")
    )
    return agg.select("adapter", "operation", "spans", "total_ms", (F.col("total_ms") / F.col("spans")).alias("mean_ms"))


# ------------------------------------------------------------ per source


def source_health_report(attempts: DataFrame) -> DataFrame:
    """Attempts, errors, error ratio, last success and most frequent error
    type per source.

    The error-type tally is a separate (source, type) aggregate whose winner
    per source is picked with ``max_by`` on (count, reversed name), so a hot
    source is reduced map-side before any shuffle.
    """
    is_err = F.col("status") == "error"
    base = attempts.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_err).alias("errors"),
        F.max(F.when(F.col("status") == "success", F.col("created_at"))).alias("last_success_at"),
    )
    types = (
        attempts.filter(is_err)
        .groupBy("source_id", F.col("error_details.error_type").alias("t"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("t").isNotNull())
    )
    # most errors first, then the alphabetically first type
    best = types.groupBy("source_id").agg(
        F.min_by("t", F.struct((F.lit(0) - F.col("n")).alias("neg"), F.col("t"))).alias("top_error_type")
    )
    return base.join(best, "source_id", "left").select(
        "source_id",
        "attempts",
        F.col("errors").cast("long"),
        (F.col("errors") / F.col("attempts")).alias("error_ratio"),
        "last_success_at",
        "top_error_type",
    )


def approx_distinct_sources(attempts: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Estimated distinct sources per adapter and UTC day (HyperLogLog++).

    Groups of fewer than ``exact_below`` sources are counted exactly: those that
    the sketch puts below twice that number are counted again.
    """
    rows = attempts.select(F.struct(utc_date("created_at").alias("day"), _adapter()).alias("g"), "source_id")
    sketched = rows.groupBy("g").agg(F.approx_count_distinct("source_id", rsd).alias("estimate"))
    small = sketched.filter(F.col("estimate") < 2 * exact_below).select("g")
    exact = rows.join(small, "g", "left_semi").distinct().groupBy("g").agg(F.count("source_id").alias("exact"))
    return sketched.join(exact, "g", "left").select("g.*", F.coalesce("exact", "estimate").alias("sources"))


def approx_duration_percentiles(attempts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate P50, P95 and P99 of raw durations per adapter and UTC day
    (Greenwald-Khanna sketches merged across tasks; rank error 1/accuracy)."""
    agg = (
        attempts.filter(F.col("duration_ms").isNotNull())
        .select(utc_date("created_at").alias("day"), _adapter(), "duration_ms")
        .groupBy("day", "adapter")
        .agg(F.percentile_approx("duration_ms", list(QUANTILES), accuracy).alias("v"))
    )
    return agg.select(
        "day",
        "adapter",
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))
        ),
    ).select("day", "adapter", "q", F.col("value").cast("long"))


# --------------------------------------------------------- reconciliation


def event_ledger_reconciliation(attempts: DataFrame, events: DataFrame) -> DataFrame:
    """Match completion events with successful attempts by correlation id.

    Both sides are reduced to one row per correlation id before a full outer
    join, so the join moves only counts.
    """
    ledger = (
        attempts.filter((F.col("status") == "success") & F.col("correlation_id").isNotNull())
        .groupBy("correlation_id")
        .agg(F.count(F.lit(1)).alias("ledger_rows"))
    )
    ev = (
        events.filter(F.col("correlation_id").isNotNull())
        .groupBy("correlation_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("kafka_partition", "msg_offset").alias("distinct_messages"),
        )
    )
    j = ledger.join(ev, "correlation_id", "full")
    lr = F.coalesce("ledger_rows", F.lit(0))
    dl = F.coalesce("deliveries", F.lit(0))
    dm = F.coalesce("distinct_messages", F.lit(0))
    state = (
        F.when((lr > 0) & (dl == 0), "missing_event")
        .when(lr == 0, "orphan_event")
        .when(dl > dm, "redelivered")
        .otherwise("matched")
    )
    return j.select(
        "correlation_id",
        lr.cast("long").alias("ledger_rows"),
        dl.cast("long").alias("deliveries"),
        dm.cast("long").alias("distinct_messages"),
        state.alias("state"),
    )
