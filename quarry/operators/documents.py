"""Operators over extracted document tables: PDF pages, Word paragraphs and
table cells, and document properties.

Per-document numbers are computed from a narrow per-page (or per-paragraph)
projection, so the text itself never crosses a shuffle unless the output is
the text (``pdf_full_text``, ``docx_text``).  Page and paragraph rows that
are exact copies of one another (same document and position) are counted
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE_CLASS, n_items, strip, word_count

DEFAULT_MAX_TEXT_CHARS = 2000


# ------------------------------------------------------------------ pages


def pdf_trim_pages(pages: DataFrame, max_text_chars_per_page: int = DEFAULT_MAX_TEXT_CHARS) -> DataFrame:
    """Cut page text to ``max_text_chars_per_page`` characters; cut pages get
    their original length and the number of characters removed."""
    if max_text_chars_per_page < 1:
        raise ValueError("max_text_chars_per_page must be at least 1")
    n = F.length("text")
    cut = n > F.lit(max_text_chars_per_page)
    return pages.select(
        "source_id",
        "page_idx",
        F.when(cut, F.substring("text", 1, max_text_chars_per_page)).otherwise(F.col("text")).alias("text"),
        F.coalesce(cut, F.lit(False)).alias("text_truncated"),
        F.when(cut, n).cast("int").alias("text_original_length"),
        F.when(cut, n - F.lit(max_text_chars_per_page)).cast("int").alias("text_trimmed_characters"),
    )


def pdf_select_pages(pages: DataFrame, page_range: tuple[int, int] | None = None, max_pages: int | None = None) -> DataFrame:
    """Pages kept by a zero-based ``[start, end)`` range and then the first
    ``max_pages`` of those, numbered from 1 within each document.

    The range is a plain filter.  The per-document numbering is a
    ``row_number`` over the (source, page) keys only, so the window moves
    two small columns, never the page text.
    """
    keys = pages.select("source_id", "page_idx").distinct()
    if page_range is not None:
        start, end = page_range
        if start < 0 or end <= start:
            raise ValueError("page_range must be [start, end) with 0 <= start < end")
        keys = keys.filter((F.col("page_idx") >= start) & (F.col("page_idx") < end))
    if max_pages is not None and max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    numbered = keys.withColumn(
        "page_number", F.row_number().over(Window.partitionBy("source_id").orderBy("page_idx")).cast("int")
    )
    if max_pages is not None:
        numbered = numbered.filter(F.col("page_number") <= max_pages)
    return numbered


def pdf_tables(pages: DataFrame) -> DataFrame:
    """One row per cell of the extracted tables, with table, row and column
    positions; null cells stay null."""
    t = pages.select("source_id", "page_idx", F.posexplode("tables").alias("table_idx", "tbl"))
    r = t.select("source_id", "page_idx", "table_idx", F.posexplode("tbl").alias("row_idx", "cells"))
    return r.select(
        "source_id", "page_idx", "table_idx", "row_idx", F.posexplode("cells").alias("col_idx", "value")
    ).select("source_id", "page_idx", F.col("table_idx").cast("int"), F.col("row_idx").cast("int"),
             F.col("col_idx").cast("int"), "value")


def pdf_images(pages: DataFrame) -> DataFrame:
    """One row per image box with its coordinates, width and height."""
    i = pages.select("source_id", "page_idx", F.posexplode("images").alias("image_idx", "b"))
    return i.select(
        "source_id",
        "page_idx",
        F.col("image_idx").cast("int"),
        F.col("b.x0").alias("x0"),
        F.col("b.y0").alias("y0"),
        F.col("b.x1").alias("x1"),
        F.col("b.y1").alias("y1"),
        (F.col("b.x1") - F.col("b.x0")).alias("width"),
        (F.col("b.y1") - F.col("b.y0")).alias("height"),
    )


def _page_facts(pages: DataFrame, max_text_chars: int | None = None) -> DataFrame:
    """Narrow per-page numbers, one row per (source, page)."""
    n = F.coalesce(F.length("text"), F.lit(0))
    cols = [
        "source_id",
        "page_idx",
        n.alias("chars"),
        word_count("text").alias("words"),
        n_items("tables").alias("tables"),
        n_items("images").alias("images"),
        F.col("error").isNotNull().alias("failed"),
    ]
    if max_text_chars is not None:
        cols.append(F.least(n, F.lit(max_text_chars)).alias("kept_chars"))
    return pages.select(*cols).dropDuplicates(["source_id", "page_idx"])


def pdf_summary(
    pages: DataFrame,
    page_range: tuple[int, int] | None = None,
    max_pages: int | None = None,
    max_text_chars_per_page: int = DEFAULT_MAX_TEXT_CHARS,
) -> DataFrame:
    """Per-document totals after page selection and trimming."""
    facts = _page_facts(pages, max_text_chars_per_page)
    if page_range is not None or max_pages is not None:
        facts = facts.join(pdf_select_pages(pages, page_range, max_pages), ["source_id", "page_idx"], "left_semi")
    cut = F.col("chars") > F.lit(max_text_chars_per_page)
    agg = facts.groupBy("source_id").agg(
        F.count(F.lit(1)).cast("int").alias("total_pages"),
        F.sum("kept_chars").cast("long").alias("total_text_length"),
        F.sum("tables").cast("int").alias("total_tables"),
        F.sum("images").cast("int").alias("total_images"),
        F.count_if(cut).cast("int").alias("truncated_pages"),
        F.sum(F.when(cut, F.col("chars") - F.lit(max_text_chars_per_page)).otherwise(0)).cast("long").alias(
            "trimmed_characters"
        ),
    )
    return agg.select(
        "source_id",
        "total_pages",
        "total_text_length",
        "total_tables",
        "total_images",
        F.coalesce(F.try_divide("total_text_length", "total_pages"), F.lit(0.0)).cast("double").alias(
            "avg_text_per_page"
        ),
        "truncated_pages",
        "trimmed_characters",
    )


def pdf_full_text(pages: DataFrame, page_separator: str = "\n\n") -> DataFrame:
    """Non-empty page texts of each document joined in page order."""
    if page_separator == "":
        raise ValueError("page_separator must not be empty")
    docs = pages.select("source_id").distinct()
    texts = (
        pages.filter(F.col("text") != "")
        .groupBy("source_id")
        .agg(F.array_sort(F.array_distinct(F.collect_list(F.struct("page_idx", "text")))).alias("p"))
        .select("source_id", F.array_join(F.transform("p", lambda s: s["text"]), page_separator).alias("full_text"))
    )
    return docs.join(texts, "source_id", "left").select("source_id", F.coalesce("full_text", F.lit("")).alias("full_text"))


def pdf_metadata(properties: DataFrame) -> DataFrame:
    """Document properties of each PDF, copied as text."""
    return properties.filter(F.col("doc_format") == "pdf").select(
        "source_id",
        "title",
        "author",
        "subject",
        "keywords",
        "creator",
        "producer",
        "created",
        "modified",
        F.col("page_count").cast("int"),
        "is_encrypted",
        F.lit("pdf").alias("format"),
    )


def pdf_page_report(
    pages: DataFrame, page_timeout: float = 5.0, max_text_chars_per_page: int = DEFAULT_MAX_TEXT_CHARS
) -> DataFrame:
    """Per-page profile without the text."""
    n = F.coalesce(F.length("text"), F.lit(0))
    return pages.select(
        "source_id",
        "page_idx",
        (F.col("page_idx") + 1).cast("int").alias("page_number"),
        n.cast("int").alias("text_length"),
        (n > F.lit(max_text_chars_per_page)).alias("text_truncated"),
        n_items("tables").cast("int").alias("table_count"),
        n_items("images").cast("int").alias("image_count"),
        "width",
        "height",
        F.coalesce(F.col("elapsed_s") > F.lit(float(page_timeout)), F.lit(False)).alias("slow"),
        F.col("error").isNotNull().alias("failed"),
    )


def pdf_ocr_fallback(pages: DataFrame, ocr_text: DataFrame | None = None) -> DataFrame:
    """Blank pages listed as OCR work, with supplied OCR text merged back.

    ``ocr_text`` holds ``(source_id, page_idx, text, error)`` rows from an OCR
    engine run over the work list.  A page whose text is empty or white space
    only needs OCR; where OCR returned text it replaces the page text and sets
    ``ocr_used``; where it failed, ``ocr_error`` carries the message.  Pages
    with text pass through unchanged.
    """
    blank = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), WHITESPACE_CLASS, "") == ""
    p = pages.select("source_id", "page_idx", "text", blank.alias("needs_ocr"))
    if ocr_text is None:
        ocr_text = pages.sparkSession.createDataFrame([], "source_id string, page_idx int, text string, error string")
    o = ocr_text.select(
        "source_id", "page_idx", F.col("text").alias("ocr_text"), F.col("error").alias("ocr_err")
    ).dropDuplicates(["source_id", "page_idx"])
    j = p.join(o, ["source_id", "page_idx"], "left")
    used = F.col("needs_ocr") & F.col("ocr_text").isNotNull() & (strip("ocr_text") != "")
    return j.select(
        "source_id",
        "page_idx",
        F.when(used, F.col("ocr_text")).otherwise(F.col("text")).alias("text"),
        "needs_ocr",
        F.coalesce(used, F.lit(False)).alias("ocr_used"),
        F.when(F.col("needs_ocr") & ~F.coalesce(used, F.lit(False)),
               F.coalesce(F.col("ocr_err"), F.when(F.col("ocr_text").isNull(), F.lit("no OCR result")))).alias(
            "ocr_error"
        ),
    )


def _pdf_document_facts(pages: DataFrame, properties: DataFrame) -> DataFrame:
    """Totals over all pages of each PDF in ``properties``; documents without
    page rows get zeros."""
    facts = _page_facts(pages)
    agg = facts.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("chars").alias("chars"),
        F.sum("words").alias("words"),
        F.sum("tables").alias("tables"),
        F.sum("images").alias("images"),
        F.count_if("failed").alias("failed"),
    )
    docs = properties.filter(F.col("doc_format") == "pdf").select("source_id", "is_encrypted")
    j = docs.join(agg, "source_id", "left")
    return j.select(
        "source_id",
        F.coalesce("is_encrypted", F.lit(False)).alias("is_encrypted"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("pages", "chars", "words", "tables", "images", "failed")],
    )


def _messages(*pairs: tuple[Column, Column]) -> Column:
    return F.filter(F.array(*[F.when(cond, msg) for cond, msg in pairs]), lambda x: x.isNotNull())


def validate_pdf(
    pages: DataFrame,
    properties: DataFrame,
    min_pages: int = 1,
    allow_empty: bool = False,
    min_words: int | None = 20,
    require_tables: bool = False,
    min_tables: int | None = None,
) -> DataFrame:
    """A verdict per PDF over all its pages (ranges and trimming ignored)."""
    f = _pdf_document_facts(pages, properties)
    rules = [
        (F.col("pages") < min_pages,
         F.format_string("Document has %d pages, minimum required: %d", F.col("pages"), F.lit(min_pages))),
    ]
    if not allow_empty:
        rules.append((F.col("chars") == 0, F.lit("Document contains no extractable text")))
    if min_words:
        rules.append((F.col("words") < min_words,
                      F.format_string("Document has %d words, minimum required: %d", F.col("words"), F.lit(min_words))))
    if require_tables:
        rules.append((F.col("tables") == 0, F.lit("Document contains no tables but require_tables is True")))
    if min_tables is not None:
        rules.append((F.col("tables") < min_tables,
                      F.format_string("Document has %d tables, minimum required: %d", F.col("tables"), F.lit(min_tables))))
    errors = _messages(*rules)
    warnings = F.col("failed") + (F.col("images") > 0) .cast("int") * (F.col("chars") == 0).cast("int") + F.col(
        "is_encrypted"
    ).cast("int")
    return f.select(
        "source_id",
        F.col("pages").cast("int").alias("page_count"),
        F.col("chars").cast("long").alias("total_text_chars"),
        F.col("words").cast("long").alias("total_words"),
        F.col("tables").cast("int").alias("table_count"),
        (F.col("images") > 0).alias("has_images"),
        "is_encrypted",
        errors.alias("errors"),
        warnings.cast("int").alias("warning_count"),
        (F.size(errors) == 0).alias("is_valid"),
    )


# ------------------------------------------------------------------- Word


def _ordered_texts(paragraphs: DataFrame) -> DataFrame:
    """Per document, its paragraphs as one array of (para_idx, text) structs
    in order, exact copies removed."""
    return paragraphs.groupBy("source_id").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("para_idx", "text")))).alias("p")
    )


def docx_text(paragraphs: DataFrame, strip_whitespace: bool = True, paragraph_separator: str = "\n") -> DataFrame:
    """Document text: paragraphs stripped, empty ones dropped, the rest
    joined in order; with the number of kept paragraphs."""
    if paragraph_separator == "":
        raise ValueError("paragraph_separator must not be empty")
    o = _ordered_texts(paragraphs)
    texts = F.transform("p", lambda s: strip(s["text"]) if strip_whitespace else s["text"])
    kept = F.filter(texts, lambda t: t != "")
    return o.select("source_id", kept.alias("k")).select(
        "source_id", F.array_join("k", paragraph_separator).alias("text"), F.size("k").cast("int").alias("paragraph_count")
    )


def _docx_facts(paragraphs: DataFrame, cells: DataFrame, properties: DataFrame) -> DataFrame:
    o = _ordered_texts(paragraphs).select(
        "source_id",
        F.size("p").alias("raw_paragraphs"),
        F.filter(F.transform("p", lambda s: strip(s["text"])), lambda t: t != "").alias("kept"),
        strip(F.array_join(F.transform("p", lambda s: s["text"]), "\n")).alias("joined"),
    )
    tables = cells.groupBy("source_id").agg(F.count_distinct("table_idx").alias("tables"))
    docs = properties.filter(F.col("doc_format") == "docx").select("source_id", "author", "title")
    j = docs.join(o, "source_id", "left").join(tables, "source_id", "left")
    return j.select(
        "source_id",
        "author",
        "title",
        F.coalesce("raw_paragraphs", F.lit(0)).alias("raw_paragraphs"),
        F.coalesce("kept", F.array().cast("array<string>")).alias("kept"),
        F.coalesce("joined", F.lit("")).alias("joined"),
        F.coalesce("tables", F.lit(0)).alias("tables"),
    )


def validate_docx(
    paragraphs: DataFrame,
    cells: DataFrame,
    properties: DataFrame,
    allow_empty: bool = False,
    min_paragraphs: int | None = 3,
    min_words: int | None = 10,
    require_tables: bool = True,
    min_tables: int | None = None,
) -> DataFrame:
    """A verdict per Word document: text, paragraph, word and table rules."""
    f = _docx_facts(paragraphs, cells, properties).withColumn("words", word_count("joined"))
    chars = F.length("joined")
    rules = []
    if not allow_empty:
        rules.append((chars == 0, F.lit("Document contains no text content")))
    if min_paragraphs:
        rules.append((F.col("raw_paragraphs") < min_paragraphs,
                      F.format_string("Document has %d paragraphs, minimum required: %d", F.col("raw_paragraphs"),
                                      F.lit(min_paragraphs))))
    if min_words:
        rules.append((F.col("words") < min_words,
                      F.format_string("Document has %d words, minimum required: %d", F.col("words"), F.lit(min_words))))
    if require_tables:
        rules.append((F.col("tables") == 0, F.lit("Document contains no tables but require_tables is True")))
    if min_tables is not None:
        rules.append((F.col("tables") < min_tables,
                      F.format_string("Document has %d tables, minimum required: %d", F.col("tables"), F.lit(min_tables))))
    errors = _messages(*rules) if rules else F.array().cast("array<string>")
    warnings = _messages(
        ((F.col("raw_paragraphs") == 0) & (F.col("tables") > 0), F.lit("Document contains only tables, no text paragraphs"))
    )
    return f.select(
        "source_id",
        F.col("raw_paragraphs").cast("int").alias("paragraph_count"),
        F.col("tables").cast("int").alias("table_count"),
        chars.cast("int").alias("text_length_chars"),
        F.col("words").cast("int").alias("word_count"),
        errors.alias("errors"),
        warnings.alias("warnings"),
        (F.size(errors) == 0).alias("is_valid"),
    )


def ingest_word_documents(
    paragraphs: DataFrame,
    cells: DataFrame,
    properties: DataFrame,
    min_paragraphs: int = 3,
    min_words: int = 10,
    allow_empty: bool = False,
) -> DataFrame:
    """One text row per Word document with its verdict counts."""
    f = _docx_facts(paragraphs, cells, properties)
    text = F.array_join("kept", "\n")
    words = F.aggregate(F.transform("kept", lambda t: word_count(t)), F.lit(0), lambda a, b: a + b)
    f = f.select("*", text.alias("text"), words.alias("words"))
    rules = [F.col("raw_paragraphs") < min_paragraphs, F.col("words") < min_words]
    if not allow_empty:
        rules.insert(0, F.col("text") == "")
    errs = sum((r.cast("int") for r in rules[1:]), rules[0].cast("int"))
    return f.select(
        "source_id",
        "text",
        F.size("kept").cast("int").alias("paragraph_count"),
        F.col("raw_paragraphs").cast("int").alias("raw_paragraph_count"),
        F.col("tables").cast("int").alias("table_count"),
        F.col("words").cast("int").alias("word_count"),
        (errs == 0).alias("is_valid"),
        errs.cast("int").alias("error_count"),
        ((F.col("raw_paragraphs") == 0) & (F.col("tables") > 0)).cast("int").alias("warning_count"),
        "author",
        "title",
    )


_ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"


def iso_timestamp(col: str) -> Column:
    """ISO-8601 text carrying 'Z' or an offset, as a UTC instant; other text
    gives null."""
    c = F.col(col)
    return F.when(c.rlike(_ISO_OFFSET), F.try_to_timestamp(c))


def docx_metadata(properties: DataFrame) -> DataFrame:
    """Core properties of each Word document, dates parsed."""
    return properties.filter(F.col("doc_format") == "docx").select(
        "source_id",
        "author",
        "title",
        "subject",
        "keywords",
        iso_timestamp("created").alias("created_ts"),
        iso_timestamp("modified").alias("modified_ts"),
    )


def docx_tables(cells: DataFrame) -> DataFrame:
    """Table rows as arrays of cell text ordered by column."""
    g = cells.groupBy("source_id", "table_idx", "row_idx").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("col_idx", "text")))).alias("c")
    )
    return g.select(
        "source_id",
        "table_idx",
        "row_idx",
        F.transform("c", lambda s: s["text"]).alias("cells"),
        F.size("c").cast("int").alias("cell_count"),
    )


def ingest_pdf_documents(pages: DataFrame, properties: DataFrame, min_pages: int = 1, min_words: int = 20,
                         allow_empty: bool = False) -> DataFrame:
    """One summary row per PDF with its totals and verdict."""
    f = _pdf_document_facts(pages, properties)
    rules = [F.col("pages") < min_pages, F.col("words") < min_words]
    if not allow_empty:
        rules.insert(1, F.col("chars") == 0)
    errs = sum((r.cast("int") for r in rules[1:]), rules[0].cast("int"))
    warnings = F.col("failed") + ((F.col("images") > 0) & (F.col("chars") == 0)).cast("int") + F.col(
        "is_encrypted"
    ).cast("int")
    return f.select(
        "source_id",
        F.col("pages").cast("int").alias("total_pages"),
        F.col("chars").cast("long").alias("total_text_chars"),
        F.col("words").cast("long").alias("total_words"),
        F.col("tables").cast("int").alias("table_count"),
        F.col("images").cast("int").alias("image_count"),
        F.col("failed").cast("int").alias("failed_pages"),
        F.coalesce(F.try_divide("chars", "pages"), F.lit(0.0)).cast("double").alias("avg_chars_per_page"),
        (errs == 0).alias("is_valid"),
        warnings.cast("int").alias("warning_count"),
    )
