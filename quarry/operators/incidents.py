"""What lay behind an alert, and the ledger minute by minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import normalise_label
from quarry.functions.time import MICROS_PER_SECOND, micros
from quarry.operators import histograms as H
from quarry.operators.health import is_unhealthy
from quarry.operators.metrics import time_bounds
from quarry.operators.timelines import running_totals

BIN = 3600 * MICROS_PER_SECOND
MINUTE = 60 * MICROS_PER_SECOND


def _in_spans(events: DataFrame, t: Column, spans: DataFrame, last: int) -> DataFrame:
    """Events with each span that they lie inside of.  Both meet in the hour that the
    event is in, so no event is compared with spans of other hours."""
    hours = F.sequence(F.floor(F.col("begin") / BIN), F.floor(F.least(F.coalesce("end", F.lit(last)), F.lit(last)) / BIN))
    binned = spans.where(F.col("begin") <= last).select("pending_since", "begin", "end", F.explode(hours).alias("hour"))
    met = events.withColumn("t", t).withColumn("hour", F.floor(F.col("t") / BIN)).join(binned, "hour")
    return met.where((F.col("t") > F.col("begin")) & F.coalesce(F.col("t") < F.col("end"), F.lit(True)))


def _most_errors(counts: DataFrame, name: str) -> DataFrame:
    """Per span the ``name`` with most errors, the first in order of equals."""
    sums = counts.where(F.col(name).isNotNull() & (F.col("errors") > 0)).groupBy("pending_since", name).agg(F.sum("errors").alias("n"))
    return sums.groupBy("pending_since").agg(F.min_by(name, F.struct(-F.col("n"), name)).alias(name))


def incident_report(alerts: DataFrame, attempts: DataFrame, checks: DataFrame, lead_seconds: int = 300) -> DataFrame:
    """What failed in each alert's span, from ``lead_seconds`` before it was pending
    until it was resolved, both ends excluded.

    ``alerts`` holds ``pending_since, resolved_at`` (null: still open).  Returns them
    with the numbers of attempts, errors and failed sources, the adapter and the error
    type with most errors, and the components, of any service, found unhealthy.
    """
    spans = alerts.select(
        "pending_since",
        "resolved_at",
        (micros("pending_since") - lead_seconds * MICROS_PER_SECOND).alias("begin"),
        micros("resolved_at").alias("end"),
    )
    last = max(time_bounds(attempts, "created_at")[1] or 0, time_bounds(checks, "checked_at")[1] or 0)
    tried = attempts.select(
        "source_id",
        "created_at",
        normalise_label("adapter_type").alias("worst_adapter"),
        F.col("error_details.error_type").alias("top_error_type"),
        (F.col("status") == "error").cast("long").alias("error"),
    )
    tried = _in_spans(tried, micros("created_at"), spans, last)
    counts = tried.groupBy("pending_since", "worst_adapter", "top_error_type").agg(
        F.count("*").alias("attempts"), F.sum("error").alias("errors")
    )
    totals = counts.groupBy("pending_since").agg(F.sum("attempts").alias("attempts"), F.sum("errors").alias("errors"))
    sources = tried.where("error = 1").select("pending_since", "source_id").distinct()
    sources = sources.groupBy("pending_since").agg(F.count("source_id").alias("failed_sources"))
    failed = _in_spans(checks.where(is_unhealthy()), micros("checked_at"), spans, last)
    failed = failed.groupBy("pending_since").agg(F.array_sort(F.collect_set("component")).alias("unhealthy_components"))
    report = spans
    for part in (totals, sources, _most_errors(counts, "worst_adapter"), _most_errors(counts, "top_error_type"), failed):
        report = report.join(part, "pending_since", "left")
    return report.select(
        "pending_since",
        "resolved_at",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("attempts", "errors", "failed_sources")],
        "worst_adapter",
        "top_error_type",
        F.coalesce("unhealthy_components", F.array().cast("array<string>")).alias("unhealthy_components"),
    )


def overview_dashboard(attempts: DataFrame, window_minutes: int = 5, sla_minutes: int = 60, sla_ms: int = 10_000) -> DataFrame:
    """The ledger at every whole minute, idle ones included: rates and duration
    quantiles of the minutes before, attempts in flight, and slow attempts.

    Attempts are first counted by minute.  A window's counts are the difference of
    two running totals, so no attempt is copied into the windows that hold it.
    """
    earliest, latest = time_bounds(attempts, "created_at")
    if earliest is None:
        nothing = "minute_at timestamp, success_per_s double, error_per_s double, p50_s double, p95_s double, p99_s double"
        return attempts.sparkSession.createDataFrame([], f"{nothing}, active_requests long, sla_violations long")
    first, last = -(-earliest // MINUTE), -(-latest // MINUTE)
    bounds = H.DURATION_BUCKETS_S
    took = F.when(F.col("duration_ms") > 0, F.col("duration_ms")).otherwise(F.col("duration_ms") * 0)
    buckets = {f"h{i}": count for i, count in enumerate(H.cumulative_counts(took, [b * 1000 for b in bounds]))}

    def minute(t: Column) -> Column:
        return F.greatest(F.ceil(t / MINUTE), F.lit(first))

    done = attempts.groupBy(minute(micros("created_at")).alias("minute")).agg(
        F.count_if(F.col("status") == "success").alias("success"),
        F.count_if(F.col("status") == "error").alias("error"),
        F.count_if(F.col("duration_ms") > sla_ms).alias("slow"),
        (-F.count("duration_ms")).alias("active"),
        *[count.alias(name) for name, count in buckets.items()],
    )
    begun = attempts.where("duration_ms is not null").groupBy(minute(micros("created_at") - took * 1000).alias("minute"))
    begun = begun.agg(F.count("*").alias("active"))
    counted = ["success", "error", "slow", "active", *buckets]
    grid = attempts.sparkSession.range(first, last + 1).select(F.col("id").alias("minute"))
    points = grid.unionByName(done, allowMissingColumns=True).unionByName(begun, allowMissingColumns=True)
    points = points.groupBy("minute").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted])
    totals = running_totals(points.withColumn("t", F.col("minute") * MINUTE), [], "t", counted)

    def earlier(minutes: int, columns: list[str]) -> DataFrame:
        return totals.select((F.col("minute") + minutes).alias("minute"), *[F.col(c).alias(f"{c}_before") for c in columns])

    def since(column: str) -> Column:
        return F.col(column) - F.coalesce(f"{column}_before", F.lit(0))

    short = ["success", "error", *buckets]
    rows = totals.join(earlier(window_minutes, short), "minute", "left").join(earlier(sla_minutes, ["slow"]), "minute", "left")
    cumulative = F.array(*[since(name) for name in buckets])
    n = since(f"h{len(bounds)}")
    return rows.select(
        F.timestamp_micros("t").alias("minute_at"),
        (since("success") / (60.0 * window_minutes)).alias("success_per_s"),
        (since("error") / (60.0 * window_minutes)).alias("error_per_s"),
        *[H.quantile_from_cumulative(cumulative, n, bounds, q, bounds[-1]).alias(f"p{int(q * 100)}_s") for q in (0.5, 0.95, 0.99)],
        F.col("active").alias("active_requests"),
        since("slow").alias("sla_violations"),
    )
