"""Jobs over the extracted document tables (PDF pages, Word paragraphs and
cells, document properties)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import documents as D
from quarry.operators.envelopes import attempt_rows
from quarry.operators.ocr import merge_ocr, pdf_page_texts, unpack_pdf_files
from quarry.session import materialise, run_folder
from quarry.sinks.ledger import write_ledger
from quarry.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def pdf_trim_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Page text cut to 2000 characters, cut pages flagged."""
    return D.pdf_trim_pages(_t(spark, folder, "pdf_pages"), 2000)


def pdf_select_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages 1..5 (zero-based), at most three per document, renumbered."""
    return D.pdf_select_pages(_t(spark, folder, "pdf_pages"), (1, 6), 3)


def pdf_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One row per extracted table cell."""
    return D.pdf_tables(_t(spark, folder, "pdf_pages"))


def pdf_images(spark: SparkSession, folder: str) -> DataFrame:
    """One row per image box."""
    return D.pdf_images(_t(spark, folder, "pdf_pages"))


def pdf_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-document totals after trimming to 2000 characters per page."""
    return D.pdf_summary(_t(spark, folder, "pdf_pages"), None, None, 2000)


def pdf_full_text(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty page texts joined with a blank line."""
    return D.pdf_full_text(_t(spark, folder, "pdf_pages"))


def pdf_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """PDF document properties."""
    return D.pdf_metadata(_t(spark, folder, "doc_properties"))


def pdf_page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-page profile without text."""
    return D.pdf_page_report(_t(spark, folder, "pdf_pages"))


def pdf_ocr_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Blank pages listed as OCR work.

    No OCR engine runs here; the work list is every blank page, and merged
    results are empty, so each listed page reports that no OCR result came
    back.  A deployment passes the engine's output table to
    ``documents.pdf_ocr_fallback``.
    """
    return D.pdf_ocr_fallback(_t(spark, folder, "pdf_pages"))


def validate_pdf(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per PDF over all its pages."""
    return D.validate_pdf(_t(spark, folder, "pdf_pages"), _t(spark, folder, "doc_properties"))


def validate_docx(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per Word document."""
    return D.validate_docx(
        _t(spark, folder, "paragraphs"), _t(spark, folder, "table_cells"), _t(spark, folder, "doc_properties")
    )


def docx_text(spark: SparkSession, folder: str) -> DataFrame:
    """Document text built from stripped, non-empty paragraphs."""
    return D.docx_text(_t(spark, folder, "paragraphs"))


def docx_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Word core properties with parsed dates."""
    return D.docx_metadata(_t(spark, folder, "doc_properties"))


def docx_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Word tables as ordered rows of cell text."""
    return D.docx_tables(_t(spark, folder, "table_cells"))


def ingest_pdf_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest PDF page tables: write the page table (numbered from 1) and one
    verdict per document, and return the verdicts read back."""
    pages = _t(spark, folder, "pdf_pages")
    props = _t(spark, folder, "doc_properties")
    base = run_folder(spark, "pdf_ingest")
    pages.withColumn("page_number", (F.col("page_idx") + 1).cast("int")).write.mode("overwrite").parquet(
        f"{base}/pages"
    )
    D.ingest_pdf_documents(pages, props).write.mode("overwrite").parquet(f"{base}/verdicts")
    return spark.read.parquet(f"{base}/verdicts")


def ingest_word_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest Word tables: write one text row and one verdict per document,
    and return them read back."""
    base = run_folder(spark, "word_ingest")
    docs = D.ingest_word_documents(
        _t(spark, folder, "paragraphs"), _t(spark, folder, "table_cells"), _t(spark, folder, "doc_properties")
    )
    docs.write.mode("overwrite").parquet(f"{base}/documents")
    written = spark.read.parquet(f"{base}/documents")
    written.select("source_id", "is_valid", "error_count", "warning_count").write.mode("overwrite").parquet(
        f"{base}/verdicts"
    )
    return written


def pdf_ocr_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of PDF files with OCR results where they are blank.  The pages that need
    OCR are written as a hand-off table, and files that are no PDF as errors to the ledger."""
    base = run_folder(spark, "pdf_ocr")
    unpacked = materialise(unpack_pdf_files(read_table(spark, folder, "pdf_files")), "pdf_contents")
    pages = pdf_page_texts(unpacked)
    pages.where("needs_ocr").select("source_id", "page_idx").write.parquet(f"{base}/handoff")
    none = F.lit(None).cast("string")
    refused = attempt_rows(
        unpacked.where("contents is null"),
        run_id=base,
        key=F.col("source_id"),
        adapter="pdf",
        source_id=F.col("source_id"),
        is_valid=F.lit(False),
        errors=F.array(none),
        warnings=F.array(none),
        error_type=F.lit("CollectionError"),
        message=F.lit("The file is not a PDF"),
        payload_bytes=F.lit(None).cast("long"),
        created_at=F.current_timestamp(),
    )
    write_ledger(refused, f"{base}/ledger")
    return merge_ocr(pages, read_table(spark, folder, "ocr_results"))
