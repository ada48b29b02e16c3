"""Jobs over fetched web pages, HTTP responses and URL requests, and the
redaction jobs over request and document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import http as H
from quarry.operators import privacy
from quarry.operators import web as W
from quarry.operators.envelopes import attempt_rows
from quarry.session import run_folder
from quarry.sinks.ledger import write_ledger
from quarry.sources.tables import read_table

ALLOWED_HOSTS = ("*.quillmere.test", "feeds.vantorra.example")
ALLOWED_URL_PATTERNS = ("/v2/",)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _pages(spark, folder):
    return W.html_pages(_t(spark, folder, "http_responses"))


def html_title(spark: SparkSession, folder: str) -> DataFrame:
    """First title of each HTML response."""
    return W.html_title(_pages(spark, folder))


def html_text(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of each HTML response, cut to 5000 characters."""
    return W.html_text(_pages(spark, folder))


def html_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct link targets per HTML response."""
    return W.html_links(_pages(spark, folder))


def html_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Meta tag attributes per HTML response."""
    return W.html_meta(_pages(spark, folder))


def html_select(spark: SparkSession, folder: str) -> DataFrame:
    """Text of the headline, navigation-link and ad selectors."""
    return W.html_select(_pages(spark, folder))


def validate_page(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per fetched web page of a web-page request."""
    m = _t(spark, folder, "manifest")
    reqs = m.filter(F.lower(F.regexp_replace("adapter_type", r"^\s+|\s+$", "")) == "beautifulsoup").select("request_id")
    r = _t(spark, folder, "http_responses").filter(F.col("status_code").isNotNull()).join(reqs, "request_id", "left_semi")
    return W.validate_page(r)


def ingest_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest final web-page responses: write the extracted page table and
    append a ledger row per request."""
    final = W.final_page_responses(_t(spark, folder, "manifest"), _t(spark, folder, "http_responses"), "beautifulsoup")
    base = run_folder(spark, "web_ingest")
    pages = W.ingest_web_pages(final)
    pages.write.mode("overwrite").parquet(f"{base}/pages")
    pages = spark.read.parquet(f"{base}/pages")
    meta = final.join(_t(spark, folder, "manifest").select("request_id", "source_id", "correlation_id"), "request_id").select(
        "request_id", F.coalesce("source_id", F.lit("beautifulsoup-source")).alias("source_id"), "correlation_id",
        "fetched_at", F.octet_length("content").alias("bytes"),
    )
    led = pages.join(meta, "request_id")
    rows = attempt_rows(
        led, run_id=base, key=F.col("request_id"), adapter="beautifulsoup", source_id=F.col("source_id"),
        is_valid=F.col("is_valid"), errors=F.array().cast("array<string>"), warnings=F.array().cast("array<string>"),
        error_type=F.lit(None).cast("string"), message=F.lit(None).cast("string"), payload_bytes=F.col("bytes"),
        created_at=F.col("fetched_at"), correlation_id=F.col("correlation_id"),
    )
    write_ledger(rows, f"{base}/ledger")
    return pages


def validate_response(spark: SparkSession, folder: str) -> DataFrame:
    """Status, size and header verdict per response."""
    return H.validate_response(_t(spark, folder, "http_responses"))


def ingest_rest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest REST requests from their final attempt: write decoded
    payloads and append a ledger row per request."""
    base = run_folder(spark, "rest_ingest")
    res = H.ingest_rest_responses(_t(spark, folder, "manifest"), _t(spark, folder, "http_responses"))
    res.select(
        "request_id", "source_id", "status_code", "body_format", "content_length",
        F.when(F.col("body_format") != "bytes", F.col("text")).alias("text"),
        F.when(F.col("body_format") == "bytes", F.col("content")).alias("content"),
        "is_valid", "status", "error_type", "correlation_id", "fetched_at",
    ).write.mode("overwrite").parquet(f"{base}/payloads")
    res = spark.read.parquet(f"{base}/payloads")
    rows = attempt_rows(
        res, run_id=base, key=F.col("request_id"), adapter="rest",
        source_id=F.coalesce("source_id", F.lit("rest-source")), is_valid=F.col("is_valid"),
        errors=F.when(~F.col("is_valid"), F.array(F.format_string("Unexpected status code: %s", F.col("status_code")))),
        warnings=F.array().cast("array<string>"), error_type=F.col("error_type"),
        message=F.when(F.col("error_type") == "CollectionError", F.lit("Transport failure"))
        .when(F.col("error_type").isNotNull(), F.lit("Invalid JSON response body")),
        payload_bytes=F.col("content_length"), created_at=F.col("fetched_at"), correlation_id=F.col("correlation_id"),
    )
    write_ledger(rows, f"{base}/ledger")
    return res.select("request_id", "status_code", "body_format", "content_length", "is_valid", "status", "error_type")


def decode_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Response bodies decoded by content type."""
    return H.decode_bodies(_t(spark, folder, "http_responses"))


def select_http_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Retryable attempts and their delays."""
    return H.select_http_retries(_t(spark, folder, "http_responses"))


def guard_responses(spark: SparkSession, folder: str) -> DataFrame:
    """First rejection reason per response."""
    return H.guard_responses(_t(spark, folder, "http_responses"))


def http_retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per-host retry outcomes."""
    return H.http_retry_outcomes(_t(spark, folder, "http_responses"))


def resolve_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Request URLs resolved against their bases."""
    return H.resolve_urls(_t(spark, folder, "manifest"))


def filter_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Allowlist decision per resolved request URL."""
    return H.filter_allowlist(H.resolve_urls(_t(spark, folder, "manifest")), ALLOWED_HOSTS, ALLOWED_URL_PATTERNS)


def filter_private_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Private-host decision per resolved request URL."""
    return H.filter_private_hosts(H.resolve_urls(_t(spark, folder, "manifest")))


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    """GET requests collapsed by cache key."""
    return H.dedupe_requests(_t(spark, folder, "manifest"))


def reuse_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Stored response that can serve each GET request, if any."""
    return H.reuse_responses(_t(spark, folder, "manifest"), _t(spark, folder, "http_responses"))


def with_correlation_id(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation id per request and where it came from."""
    return H.with_correlation_id(_t(spark, folder, "manifest"))


def redact_text(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraph text with secrets masked."""
    p = _t(spark, folder, "paragraphs")
    r = privacy.redact_text(p.select("source_id", "para_idx", "text", F.col("text").alias("original")), ["text"])
    return r.select("source_id", "para_idx", "text", (F.col("text") != F.col("original")).alias("changed"))


def redact_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Request fields with sensitive values masked."""
    return privacy.redact_fields(_t(spark, folder, "manifest"))


def sensitive_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found per document table and kind."""
    return privacy.sensitive_data_report(
        {name: _t(spark, folder, name) for name in ("paragraphs", "table_cells", "pdf_pages")}
    )
