"""Alert rules evaluated over the ledger and span tables.

An alert rule is a condition over a trailing window, checked at
epoch-aligned instants every ``every`` seconds; it is *pending* from the first
instant of a run of instants where the condition holds and *fires* once the
run has lasted the hold time.

Everything is distributed:

* rows are summed into ``every``-second buckets, then each bucket is copied to
  the instants whose trailing window contains it and summed again (an explode
  and a ``groupBy``; no range join, no global sort);
* runs (gaps and islands) are found with anti-joins against the set of
  holding instants shifted by one step, and the start and end of each run
  are paired by rank among the transitions only, which are few.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import normalise_label
from quarry.functions.time import MICROS_PER_SECOND, micros
from quarry.operators import histograms as H
from quarry.operators.metrics import span_durations, time_bounds


def instant_of(ts: Column, every: int) -> Column:
    """The first evaluation instant (epoch micros) at or after ``ts``."""
    e = every * MICROS_PER_SECOND
    return F.ceil(micros(ts) / F.lit(e)).cast("long") * F.lit(e)


def rolling_sums(
    rows: DataFrame,
    ts: str,
    every: int,
    window: int,
    labels: Sequence[str],
    values: dict[str, Column],
) -> DataFrame:
    """Sums of ``values`` over the trailing window ``(t - window, t]`` at each
    instant ``t`` (epoch micros, a multiple of ``every``) that has at least
    one row in its window.

    Rows are first summed into buckets of ``gcd(every, window)`` seconds; a
    bucket is then copied to each instant whose window holds it.
    """
    g = math.gcd(every, window)
    gu = g * MICROS_PER_SECOND
    eu = every * MICROS_PER_SECOND
    per_bucket = rows.select(*labels, instant_of(F.col(ts), g).alias("u"), *[c.alias(n) for n, c in values.items()])
    per_bucket = per_bucket.groupBy(*labels, "u").agg(*[F.sum(n).alias(n) for n in values])
    # bucket u holds rows in (u - g, u]; it lies in the window of instants
    # t with u <= t <= u + window - g
    first_t = F.ceil(F.col("u") / F.lit(eu)).cast("long") * F.lit(eu)
    last_t = F.col("u") + F.lit((window - g) * MICROS_PER_SECOND)
    spread = per_bucket.select(*labels, first_t.alias("t0"), last_t.alias("t1"), *values.keys()).filter(
        F.col("t0") <= F.col("t1")
    )
    spread = spread.select(
        *labels, F.explode(F.sequence("t0", "t1", F.lit(eu))).alias("t"), *values.keys()
    )
    return spread.groupBy(*labels, "t").agg(*[F.sum(n).alias(n) for n in values])


def runs(holding: DataFrame, labels: Sequence[str], every: int, hold: int, last_instant: int) -> DataFrame:
    """Pending and firing periods from the set of instants where a condition
    holds: ``(*labels, t)`` with ``t`` in epoch micros.

    Returns ``(*labels, pending_since, firing_since, resolved_at)`` for every
    run; ``firing_since`` is null for runs that never reached the hold time,
    ``resolved_at`` is null for runs still holding at ``last_instant``.
    """
    e = every * MICROS_PER_SECOND
    h = holding.select(*labels, "t")
    prev = h.select(*labels, (F.col("t") + F.lit(e)).alias("t"))
    starts = h.join(prev, [*labels, "t"], "left_anti")
    ends = prev.join(h, [*labels, "t"], "left_anti")
    order = Window.partitionBy(*labels).orderBy("t") if labels else Window.orderBy("t")
    s = starts.select(*labels, F.col("t").alias("start"), F.row_number().over(order).alias("rn"))
    en = ends.select(*labels, F.col("t").alias("end"), F.row_number().over(order).alias("rn"))
    j = s.join(en, [*labels, "rn"])
    hold_steps = -(-hold // every)
    fire = F.col("start") + F.lit(hold_steps * e)
    run_last = F.col("end") - F.lit(e)
    return j.select(
        *labels,
        F.timestamp_micros("start").alias("pending_since"),
        F.when(fire <= run_last, F.timestamp_micros(fire)).alias("firing_since"),
        F.when(F.col("end") <= F.lit(last_instant), F.timestamp_micros("end")).alias("resolved_at"),
    )


def _instant_range(df: DataFrame, ts: str, every: int) -> tuple[int, int] | None:
    lo, hi = time_bounds(df, ts)
    if lo is None:
        return None
    e = every * MICROS_PER_SECOND
    return -(-lo // e) * e, (hi // e) * e


def error_ratio_alert(
    attempts: DataFrame, threshold: float = 0.10, window: int = 300, hold: int = 300, every: int = 30
) -> DataFrame:
    """Firing periods of the overall error-ratio rule: errors over attempts in
    the trailing ``window`` above ``threshold``, held for ``hold`` seconds,
    checked every ``every`` seconds between the first and last attempt."""
    bounds = _instant_range(attempts, "created_at", every)
    spark = attempts.sparkSession
    schema = "pending_since timestamp, firing_since timestamp, resolved_at timestamp"
    if bounds is None:
        return spark.createDataFrame([], schema)
    first, last = bounds
    sums = rolling_sums(
        attempts,
        "created_at",
        every,
        window,
        [],
        {"n": F.lit(1), "err": (F.col("status") == "error").cast("long")},
    )
    holding = sums.filter(
        (F.col("t") >= first) & (F.col("t") <= last) & (F.col("n") >= 1) & (F.col("err") / F.col("n") > threshold)
    )
    return runs(holding, [], every, hold, last).filter(F.col("firing_since").isNotNull())


# ------------------------------------------------------------ rule table


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    window: int
    hold: int
    every: int


# The default rule set: condition, trailing window, hold time and severity.
DEFAULT_RULES = (
    Rule("high_error_rate", "critical", 300, 300, 30),
    Rule("no_successful_ingestions", "critical", 300, 600, 30),
    Rule("critical_sla_violations", "critical", 900, 300, 30),
    Rule("p99_duration_high", "critical", 300, 600, 30),
    Rule("active_requests_high", "critical", 30, 300, 30),
    Rule("elevated_error_rate", "warning", 600, 600, 60),
    Rule("warning_sla_violations", "warning", 1800, 600, 60),
    Rule("p95_duration_high", "warning", 600, 900, 60),
    Rule("adapter_error_rate", "warning", 900, 600, 60),
    Rule("validation_errors_high", "warning", 600, 900, 60),
    Rule("payload_size_high", "warning", 600, 900, 60),
    Rule("latency_regression", "info", 900, 1200, 120),
    Rule("no_ingestions", "info", 1800, 1800, 120),
)

_DURATION_MS = [int(round(b * 1000)) for b in H.DURATION_BUCKETS_S]


def _duration_hist_values(attempts: DataFrame) -> dict[str, Column]:
    d = F.greatest(F.col("duration_ms"), F.lit(0))
    vals = {f"h{i}": (d.isNotNull() & (d <= F.lit(b))).cast("long") for i, b in enumerate(_DURATION_MS)}
    vals["hn"] = d.isNotNull().cast("long")
    return vals


def _quantile(cols: list[str], count: str, bounds: Sequence[float], q: float) -> Column:
    cum = F.array(*[F.col(c) for c in cols], F.col(count))
    return H.quantile_from_cumulative(cum, F.col(count), bounds, q, bounds[-1])


def evaluate_alerts(attempts: DataFrame, spans: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Pending and firing periods of every default rule, per rule and label
    (the adapter or operation the rule groups by; null for overall rules).

    Columns: ``rule, severity, label, pending_since, firing_since,
    resolved_at, state`` where state is 'firing' once the hold time was
    reached, else 'pending'.
    """
    adapter = normalise_label("adapter_type")
    a = attempts.select(
        adapter.alias("adapter"),
        "created_at",
        "status",
        "duration_ms",
        "payload_bytes",
        F.coalesce(F.size("validation_summary.errors"), F.lit(0)).alias("val_errors"),
    )
    outs: list[DataFrame] = []
    earliest, latest = time_bounds(a, "created_at")
    if earliest is None:
        empty = "rule string, severity string, label string, pending_since timestamp, firing_since timestamp, resolved_at timestamp, state string"
        return attempts.sparkSession.createDataFrame([], empty)
    for rule in rules:
        step = rule.every * MICROS_PER_SECOND
        first, last = -(-earliest // step) * step, latest // step * step
        in_range = (F.col("t") >= first) & (F.col("t") <= last)
        labels: list[str] = []
        cond: Column
        src = a
        ts = "created_at"
        if rule.name in ("high_error_rate", "elevated_error_rate"):
            vals = {"n": F.lit(1), "err": (F.col("status") == "error").cast("long")}
            thr = 0.10 if rule.name == "high_error_rate" else 0.05
            cond = (F.col("n") >= 1) & (F.col("err") / F.col("n") > thr)
        elif rule.name == "no_successful_ingestions":
            vals = {"n": F.lit(1), "ok": (F.col("status") == "success").cast("long")}
            cond = (F.col("n") > 0) & (F.col("ok") == 0)
        elif rule.name in ("critical_sla_violations", "warning_sla_violations"):
            d = F.col("duration_ms")
            crit = d > 30000
            v = crit if rule.name == "critical_sla_violations" else (d > 10000) & ~crit
            vals = {"v": F.coalesce(v, F.lit(False)).cast("long")}
            cond = F.col("v") > (10 if rule.name == "critical_sla_violations" else 20)
        elif rule.name in ("p99_duration_high", "p95_duration_high"):
            vals = _duration_hist_values(a)
            q, lim = (0.99, 30.0) if rule.name == "p99_duration_high" else (0.95, 10.0)
            hcols = [f"h{i}" for i in range(len(_DURATION_MS))]
            cond = _quantile(hcols, "hn", H.DURATION_BUCKETS_S, q) > lim
        elif rule.name == "active_requests_high":
            # in-flight attempts sampled at each instant: an attempt is counted
            # at every instant inside [created_at - duration, created_at)
            e = rule.every * MICROS_PER_SECOND
            end = micros("created_at")
            start = end - F.greatest(F.col("duration_ms"), F.lit(0)) * F.lit(1000)
            first_i = F.ceil(start / F.lit(e)).cast("long")
            last_i = F.ceil(end / F.lit(e)).cast("long") - F.lit(1)
            inflight = (
                a.filter(F.col("duration_ms").isNotNull())
                .select(first_i.alias("i0"), last_i.alias("i1"))
                .filter(F.col("i1") >= F.col("i0"))
                .select(F.explode(F.sequence("i0", "i1")).alias("i"))
                .groupBy((F.col("i") * F.lit(e)).alias("t"))
                .agg(F.count(F.lit(1)).alias("n"))
            )
            holding = inflight.filter(in_range & (F.col("n") > 50))
            outs.append(_label(runs(holding, [], rule.every, rule.hold, last), rule, None))
            continue
        elif rule.name == "adapter_error_rate":
            labels = ["adapter"]
            vals = {"err": (F.col("status") == "error").cast("long")}
            cond = F.col("err") / F.lit(float(rule.window)) > 0.5
        elif rule.name == "validation_errors_high":
            vals = {"v": F.col("val_errors").cast("long")}
            cond = F.col("v") / F.lit(float(rule.window)) > 1.0
        elif rule.name == "payload_size_high":
            labels = ["adapter"]
            pb = F.col("payload_bytes")
            vals = {f"h{i}": (pb.isNotNull() & (pb <= F.lit(b))).cast("long") for i, b in enumerate(H.PAYLOAD_BUCKETS_BYTES)}
            vals["hn"] = pb.isNotNull().cast("long")
            hcols = [f"h{i}" for i in range(len(H.PAYLOAD_BUCKETS_BYTES))]
            cond = _quantile(hcols, "hn", H.PAYLOAD_BUCKETS_BYTES, 0.95) > 50_000_000
        elif rule.name == "latency_regression":
            src = span_durations(spans).select("operation", "end_time", "duration_ms")
            ts = "end_time"
            labels = ["operation"]
            sb = [int(round(b * 1000)) for b in H.SPAN_BUCKETS_S]
            d = F.col("duration_ms")
            vals = {f"h{i}": (d <= F.lit(b)).cast("long") for i, b in enumerate(sb)}
            vals["hn"] = F.lit(1).cast("long")
            hcols = [f"h{i}" for i in range(len(sb))]
            recent = rolling_sums(src, ts, rule.every, rule.window, labels, vals)
            # baseline: the hour ending one hour before t, i.e. the one-hour
            # window ending at t - 1h
            base = rolling_sums(src, ts, rule.every, 3600, labels, vals).select(
                "operation",
                (F.col("t") + F.lit(3600 * MICROS_PER_SECOND)).alias("t"),
                *[F.col(c).alias("b" + c) for c in [*hcols, "hn"]],
            )
            sbounds = H.SPAN_BUCKETS_S
            j = recent.join(base, ["operation", "t"]).filter(F.col("bhn") > 0)
            cond = _quantile(hcols, "hn", sbounds, 0.99) > 2 * _quantile(["b" + c for c in hcols], "bhn", sbounds, 0.99)
            holding = j.filter(in_range & cond)
            outs.append(_label(runs(holding, labels, rule.every, rule.hold, last), rule, "operation"))
            continue
        elif rule.name == "no_ingestions":
            e = rule.every * MICROS_PER_SECOND
            sums = rolling_sums(a, "created_at", rule.every, rule.window, [], {"n": F.lit(1)})
            grid = a.sparkSession.range(first // e, last // e + 1).select((F.col("id") * F.lit(e)).alias("t"))
            holding = grid.join(sums.filter(F.col("n") > 0), "t", "left_anti")
            outs.append(_label(runs(holding, [], rule.every, rule.hold, last), rule, None))
            continue
        else:
            raise ValueError(f"unknown rule {rule.name}")
        sums = rolling_sums(src, ts, rule.every, rule.window, labels, vals)
        holding = sums.filter(in_range & cond)
        outs.append(_label(runs(holding, labels, rule.every, rule.hold, last), rule, labels[0] if labels else None))
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return result


def _label(df: DataFrame, rule: Rule, label_col: str | None) -> DataFrame:
    return df.select(
        F.lit(rule.name).alias("rule"),
        F.lit(rule.severity).alias("severity"),
        (F.col(label_col) if label_col else F.lit(None).cast("string")).alias("label"),
        "pending_since",
        "firing_since",
        "resolved_at",
        F.when(F.col("firing_since").isNotNull(), "firing").otherwise("pending").alias("state"),
    )
