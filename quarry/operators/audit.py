"""Audit rows for API access and service health, next to the ingestion
audit rows of the ledger.

Every API call becomes one audit row.  A call without an API key is a failed
authentication; a call the token bucket refuses is a denied permission;
otherwise the method says whether data was read, written or deleted, and a
POST to an ingestion path starts an ingestion.  Every health probe that is
not healthy becomes a ``system.health.failed`` row, ``partial`` when only
degraded.  Only redacted values are emitted: API keys keep their last four
characters, and free text goes through the text redaction rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.redact import redact_text
from quarry.functions.text import normalise_label, strip
from quarry.operators.stateful import client_key, throttle

AUDIT_COLUMNS = (
    "event_id", "occurred_at", "action", "outcome", "actor", "actor_type", "resource", "resource_type",
    "client_ip", "details", "message",
)


def mask_key(key: Column) -> Column:
    """An API key reduced to its last four characters."""
    return F.concat(F.lit("***"), F.substring(key, -4, 4))


def api_access_events(calls: DataFrame, requests_per_window: int = 100, window_seconds: int = 60) -> DataFrame:
    """One audit row per API call, with the rate limiter's decision (per
    client address) replayed over the same calls."""
    decided = throttle(calls, "ip", requests_per_window, window_seconds).select("call_id", "allowed")
    c = calls.join(decided, "call_id", "left")
    key = strip(F.coalesce(F.col("api_key"), F.lit("")))
    has_key = key != ""
    method = F.upper(F.trim("method"))
    action = (
        F.when(~has_key, F.lit("auth.login.failure"))
        .when(~F.coalesce(F.col("allowed"), F.lit(True)), F.lit("auth.permission.denied"))
        .when((method == "POST") & F.col("path").contains("/ingest"), F.lit("ingestion.started"))
        .when(method.isin("POST", "PUT", "PATCH"), F.lit("data.write"))
        .when(method == "DELETE", F.lit("data.delete"))
        .otherwise(F.lit("data.read"))
    )
    outcome = (
        F.when(~has_key, F.lit("failure"))
        .when(~F.coalesce(F.col("allowed"), F.lit(True)), F.lit("denied"))
        .otherwise(F.lit("success"))
    )
    ip = client_key("ip")
    return c.select(
        F.concat(F.lit("call-"), F.col("call_id").cast("string")).alias("event_id"),
        F.col("ts").alias("occurred_at"),
        action.alias("action"),
        outcome.alias("outcome"),
        F.when(has_key, mask_key(key)).otherwise(ip).alias("actor"),
        F.when(has_key, F.lit("api_key")).otherwise(F.lit("ip")).alias("actor_type"),
        F.col("path").alias("resource"),
        F.lit("endpoint").alias("resource_type"),
        ip.alias("client_ip"),
        F.create_map(
            F.lit("method"), method, F.lit("user_agent"), redact_text(F.col("user_agent")),
        ).alias("details"),
        F.lit(None).cast("string").alias("message"),
    )


def health_failure_events(checks: DataFrame) -> DataFrame:
    """One audit row per health probe that is not healthy; unknown or
    missing statuses count as unhealthy."""
    st = normalise_label("status")
    failed = checks.filter(F.coalesce(st != "healthy", F.lit(True)))
    return failed.select(
        F.concat(F.lit("check-"), F.col("check_id").cast("string")).alias("event_id"),
        F.col("checked_at").alias("occurred_at"),
        F.lit("system.health.failed").alias("action"),
        F.when(st == "degraded", F.lit("partial")).otherwise(F.lit("failure")).alias("outcome"),
        F.col("service").alias("actor"),
        F.lit("service").alias("actor_type"),
        F.col("component").alias("resource"),
        F.lit("component").alias("resource_type"),
        F.lit(None).cast("string").alias("client_ip"),
        F.create_map(
            F.lit("status"), F.coalesce(st, F.lit("unknown")), F.lit("latency_ms"), F.col("latency_ms").cast("string"),
        ).alias("details"),
        redact_text(F.col("message")).alias("message"),
    )


def access_audit_events(calls: DataFrame, checks: DataFrame) -> DataFrame:
    """API access and health-failure audit rows in one table."""
    return api_access_events(calls).unionByName(health_failure_events(checks))
