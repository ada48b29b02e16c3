"""Plan checks: native operators stay in the JVM, filters and projections
reach the Parquet scan, and hot keys are combined before the shuffle."""

from __future__ import annotations

from quarry.plans import document_jobs, ledger_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_counts_have_no_python(spark, small_dir):
    for job in (ledger_jobs.attempt_counts, ledger_jobs.duration_quantiles, ledger_jobs.error_ratio,
                ledger_jobs.source_health_report, ledger_jobs.sla_compliance):
        p = plan(job(spark, small_dir))
        assert "Python" not in p and "ArrowEval" not in p, job.__name__


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    p = plan(ledger_jobs.error_counts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,error)]" in p
    assert "ReadSchema: struct<status:string,error_details:struct<error_type:string>>" in p


def test_aggregates_combine_before_shuffle(spark, small_dir):
    p = plan(ledger_jobs.attempt_counts(spark, small_dir))
    assert p.count("HashAggregate") >= 2 and "partial_count" in p


def test_page_totals_never_shuffle_text(spark, small_dir):
    p = plan(document_jobs.pdf_summary(spark, small_dir))
    assert "ReadSchema: struct<source_id:string,page_idx:int,text:string,tables" in p
    for line in p.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "text" not in line
