"""PDF source: a corpus of PDF files, named by a table of requests, decoded
into one row per page plus one properties row per document.

The request rows (``request_id, source_id, path`` or ``content``) are spread
over tasks and each file is read and handed to an extractor inside one
Arrow-batched pass.  The extractor is a callable ``bytes -> {"properties":
{...}, "pages": [...]}``; the default is the small built-in one in
:mod:`quarry.functions.pdf_text`, and a caller can pass a binding to a
full-featured PDF library instead.  A page that fails keeps its row, with
empty text and an error; a file that cannot be opened is one error row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.pdf_text import PdfError, extract_pdf
from quarry.session import ship_package
from quarry.sources.office_files import _content, _rows, spread

_D = T.DoubleType()
PDF_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("source_id", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("page_idx", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("width", _D),
        T.StructField("height", _D),
        T.StructField("tables", T.ArrayType(T.ArrayType(T.ArrayType(T.StringType())))),
        T.StructField(
            "images",
            T.ArrayType(T.StructType([T.StructField(n, _D) for n in ("x0", "y0", "x1", "y1")])),
        ),
        T.StructField("elapsed_s", _D),
        T.StructField("error", T.StringType()),
        T.StructField("props", T.MapType(T.StringType(), T.StringType())),
        T.StructField("error_type", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

Extractor = Callable[[bytes], dict]


def read_pdf(
    requests: DataFrame,
    extractor: Extractor | None = None,
    max_bytes: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Decode PDF files into a tall table: ``part`` is ``page`` (one row per
    page with ``page_idx`` from 0, text, size, tables, image boxes, time and
    error), ``properties`` (one row per document, in ``props``) or
    ``error``.  Use :func:`pdf_pages` and :func:`pdf_properties` to get the
    page and document-properties tables."""
    ship_package(requests.sparkSession)
    cols = [c for c in ("request_id", "source_id", "path", "content") if c in requests.columns]
    extract = extractor or extract_pdf
    limit = max_bytes

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out: list[tuple] = []
            for row in _rows(pdf):
                rid, sid = int(row["request_id"]), row.get("source_id")
                data, etype, msg = _content(row, "pdf", limit)
                if data is not None:
                    try:
                        doc = extract(data)
                    except (PdfError, ValueError) as exc:
                        etype, msg = "CollectionError", f"Failed to open PDF: {exc}"
                if etype is not None:
                    out.append((rid, sid, "error", None, None, None, None, None, None, None, None, None, etype, msg))
                    continue
                for i, p in enumerate(doc["pages"]):
                    images = [dict(zip(("x0", "y0", "x1", "y1"), b)) for b in (p.get("images") or ())]
                    out.append((rid, sid, "page", i, p.get("text") or "", p.get("width"), p.get("height"),
                                p.get("tables"), images, float(p.get("elapsed_s") or 0.0), p.get("error"),
                                None, None, None))
                props = {k: str(v) for k, v in doc["properties"].items() if v is not None}
                out.append((rid, sid, "properties", None, None, None, None, None, None, None, None, props, None, None))
            yield pd.DataFrame(out, columns=PDF_SCHEMA.fieldNames())

    return spread(requests.select(*cols), partitions).mapInPandas(decode, PDF_SCHEMA)


def pdf_pages(parts: DataFrame) -> DataFrame:
    """Page rows in the shape of a PDF page table."""
    return parts.filter(F.col("part") == "page").select(
        "source_id", "page_idx", "text", "width", "height", "tables", "images", "elapsed_s", "error"
    )


def pdf_properties(parts: DataFrame) -> DataFrame:
    """One properties row per decoded PDF, in the shape of a
    document-properties table (``doc_format`` is ``pdf``)."""
    p = F.col("props")
    return parts.filter(F.col("part") == "properties").select(
        "source_id",
        F.lit("pdf").alias("doc_format"),
        *[p.getItem(k).alias(k) for k in ("title", "author", "subject", "keywords", "creator", "producer",
                                           "created", "modified")],
        p.getItem("page_count").cast("int").alias("page_count"),
        (p.getItem("is_encrypted") == "True").alias("is_encrypted"),
        p.getItem("format").alias("format"),
    )
