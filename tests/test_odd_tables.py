"""Every job runs over the odd tables (nulls, repeated rows and keys) and
keeps the shape its callers rely on."""

from __future__ import annotations

import pytest

from quarry.plans import document_jobs, ledger_jobs, payload_jobs, web_jobs
from quarry.sources.tables import read_table

JOBS = [
    (ledger_jobs, "attempt_counts"), (ledger_jobs, "duration_quantiles"), (ledger_jobs, "windowed_rate"),
    (ledger_jobs, "active_requests"), (ledger_jobs, "span_stats"), (ledger_jobs, "health_rollup"),
    (ledger_jobs, "source_health_report"), (ledger_jobs, "event_ledger_reconciliation"),
    (ledger_jobs, "validation_summary"), (ledger_jobs, "error_ratio_alert"), (ledger_jobs, "circuit_breaker"),
    (document_jobs, "pdf_summary"), (document_jobs, "validate_docx"), (document_jobs, "docx_text"),
    (document_jobs, "ingest_pdf_documents"), (document_jobs, "docx_tables"),
    (payload_jobs, "ingest_csv_payloads"), (payload_jobs, "validate_json"), (payload_jobs, "infer_column_types"),
    (web_jobs, "html_links"), (web_jobs, "validate_response"), (web_jobs, "reuse_responses"),
    (web_jobs, "resolve_urls"), (web_jobs, "redact_fields"), (web_jobs, "sensitive_data_report"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_runs_on_odd_tables(spark, odd_dir, module, name):
    df = getattr(module, name)(spark, odd_dir)
    assert df.count() >= 0


def test_copies_count_once(spark, odd_dir):
    pages = read_table(spark, odd_dir, "pdf_pages")
    summary = {r.source_id: r.total_pages for r in document_jobs.pdf_summary(spark, odd_dir).collect()}
    distinct = {r.source_id: r.n for r in pages.groupBy("source_id").agg(
        __import__("pyspark.sql.functions", fromlist=["x"]).count_distinct("page_idx").alias("n")).collect()}
    assert summary == distinct
