"""Jobs over the attempt ledger, trace spans and health probes.

Each job takes a session and the folder holding the input tables and
returns a DataFrame; jobs whose purpose includes a side output (quarantine,
retry manifest, event sink, ledger table) write it under the session's
shared working folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import alerts, health, incidents, ledger, metrics
from quarry.session import materialise, run_folder
from quarry.sinks.events import write_events
from quarry.sinks.ledger import write_ledger
from quarry.sources.tables import read_table, stream_source


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "attempts")


def attempt_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts by adapter and status, with totals per adapter and overall."""
    return metrics.attempt_counts(_attempts(spark, folder))


def error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed attempts by error type."""
    return metrics.error_counts(_attempts(spark, folder))


def validation_issue_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Validation errors and warnings of successful attempts by adapter."""
    return metrics.validation_issue_counts(_attempts(spark, folder))


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative attempt-duration histogram per adapter."""
    return metrics.duration_histogram(_attempts(spark, folder))


def payload_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative payload-size histogram per adapter."""
    return metrics.payload_size_histogram(_attempts(spark, folder))


def duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram-based P50/P95/P99 of attempt duration per adapter."""
    return metrics.duration_quantiles(_attempts(spark, folder))


def windowed_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts per five-minute window and adapter, idle windows as zero."""
    return metrics.windowed_rate(_attempts(spark, folder))


def error_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Error share per five-minute window, per adapter and overall."""
    return metrics.error_ratio(_attempts(spark, folder))


def active_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Peak attempts in flight per adapter and when it is first reached."""
    return metrics.active_requests(_attempts(spark, folder))


def sla_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly SLA violations and compliance per adapter."""
    return metrics.sla_compliance(_attempts(spark, folder))


def span_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Span count, total time and quantiles per operation."""
    return metrics.span_stats(read_table(spark, folder, "spans"))


def latency_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Operations whose recent P99 doubled against the hour before last."""
    return metrics.latency_regressions(read_table(spark, folder, "spans"))


def trace_stage_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Time per ingestion stage and adapter from the span tree."""
    return metrics.trace_stage_breakdown(read_table(spark, folder, "spans"))


def source_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source attempts, errors, last success and top error type."""
    return metrics.source_health_report(_attempts(spark, folder))


def approx_distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sources per adapter and day."""
    return metrics.approx_distinct_sources(_attempts(spark, folder))


def approx_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate raw-duration percentiles per adapter and day."""
    return metrics.approx_duration_percentiles(_attempts(spark, folder))


def event_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Completion events matched against successful ledger attempts."""
    return metrics.event_ledger_reconciliation(
        _attempts(spark, folder), read_table(spark, folder, "completion_events")
    )


def health_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Worst latest component status per service and day."""
    return health.health_rollup(read_table(spark, folder, "health_checks"))


def readiness_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a service lacked a component that it requires."""
    return health.readiness_outages(read_table(spark, folder, "health_checks"))


def incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """What failed during each firing of the critical error-ratio rule."""
    attempts = _attempts(spark, folder)
    fired = materialise(alerts.error_ratio_alert(attempts), "fired_alerts")
    return incidents.incident_report(fired, attempts, read_table(spark, folder, "health_checks"))


def overview_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rates, latencies, load and slow attempts at every minute."""
    return incidents.overview_dashboard(_attempts(spark, folder))


def error_ratio_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Firing periods of the critical error-ratio rule."""
    return alerts.error_ratio_alert(_attempts(spark, folder))


def evaluate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Pending and firing periods of the default alert rules."""
    return alerts.evaluate_alerts(_attempts(spark, folder), read_table(spark, folder, "spans"))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Validity, error, warning and metric counts per attempt."""
    return ledger.validation_summary(_attempts(spark, folder))


def classify_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Classification of each failed attempt."""
    return ledger.classify_errors(_attempts(spark, folder))


def audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Redacted audit rows for every attempt."""
    return ledger.audit_events(_attempts(spark, folder))


def access_audit_events(spark: SparkSession, folder: str) -> DataFrame:
    """Redacted audit rows for API access (with rate-limit denials) and
    for every health probe that is not healthy."""
    from quarry.operators.audit import access_audit_events as shape

    return shape(read_table(spark, folder, "api_requests"), read_table(spark, folder, "health_checks"))


def ledger_record_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows breaking a shape rule; the rows are also written, whole,
    to a quarantine table, and the returned frame is read back from it."""
    attempts = _attempts(spark, folder)
    flagged = attempts.withColumn("problems", ledger.record_problems(attempts)).filter(F.size("problems") > 0)
    target = run_folder(spark, "quarantine")
    flagged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("id", "problems")


def retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Failed attempts split into a retry manifest and dead letters, both
    written as tables; the returned frame is the union read back."""
    q = ledger.retry_queue(_attempts(spark, folder))
    base = run_folder(spark, "retry_queue")
    q.write.mode("overwrite").partitionBy("action").parquet(base)
    return spark.read.parquet(base).select(
        "id", "source_id", "error_type", "action", "countdown_s", "next_retries"
    )


def publish_completion_events(spark: SparkSession, folder: str) -> DataFrame:
    """One completion event per successful attempt, written to the event
    sink (Avro records, one folder per run) and returned."""
    ev = ledger.completion_events(_attempts(spark, folder))
    target = run_folder(spark, "completion_events")
    write_events(ev, target)
    return ev.select(
        "id",
        "correlation_id",
        "source_id",
        "adapter",
        "status",
        "duration_ms",
        "is_valid",
        "error_count",
        "warning_count",
        "metric_count",
    )


def write_ledger_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger partitioned by day and adapter, idempotently, and
    return per-day, per-adapter counts of the written table."""
    target = run_folder(spark, "ledger")
    attempts = _attempts(spark, folder)
    write_ledger(attempts, target)
    written = spark.read.parquet(target)
    return written.groupBy("day", "adapter_type").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("status") == "error").alias("error_rows")
    )


def circuit_breaker(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts a per-adapter circuit breaker would have blocked."""
    from quarry.operators.stateful import circuit_breaker as breaker

    return breaker(_attempts(spark, folder))


def throttle_api_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Token-bucket admission of API calls per client address."""
    from quarry.operators.stateful import throttle

    return throttle(read_table(spark, folder, "api_requests"))


def stream_throttle_api_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The same for calls read as a stream, the buckets kept as its state."""
    from quarry.streaming.throttle import stream_throttle

    return stream_throttle(spark, stream_source(folder, "api_requests"), run_folder(spark, "stream_throttle"))


def stream_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Live per-adapter window metrics over the ledger read as a stream."""
    from quarry.streaming.jobs import stream_metrics as run

    base = run_folder(spark, "stream_metrics")
    return run(spark, stream_source(folder, "attempts"), f"{base}/checkpoint", f"{base}/windows")


def consume_completion_events(spark: SparkSession, folder: str) -> DataFrame:
    """Completion topic consumed once per message, with a dead-letter table."""
    from quarry.streaming.jobs import consume_events

    base = run_folder(spark, "event_consumer")
    return consume_events(
        spark, stream_source(folder, "completion_events"), f"{base}/checkpoint", f"{base}/events",
        f"{base}/dead_letters",
    )
