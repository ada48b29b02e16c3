"""File and HTTP sources on small inputs built here: Word and Excel
containers, a PDF, and a table of requests answered by a fake transport.

Every document, workbook, URL and response below is made up for the test.
"""

from __future__ import annotations

import io
import os
import sys
import tempfile
import zipfile
import zlib

from pyspark import cloudpickle
from pyspark.sql import functions as F
from quarry.functions.pdf_text import extract_pdf
from quarry.operators.payloads import infer_column_types
from quarry.sources import http_fetch, pdf_files

W_NS = 'xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main"'
S_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
R_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def make_docx() -> bytes:
    body = (
        '<w:p><w:pPr><w:pStyle w:val="Title"/></w:pPr><w:r><w:t>Quarterly </w:t></w:r><w:r><w:t>report</w:t></w:r></w:p>'
        "<w:p/>"
        "<w:p><w:r><w:t>a</w:t><w:tab/><w:t>b</w:t><w:br/><w:t>c</w:t></w:r></w:p>"
        "<w:tbl>"
        "<w:tr><w:tc><w:tcPr><w:gridSpan w:val=\"2\"/></w:tcPr><w:p><w:r><w:t>wide</w:t></w:r></w:p></w:tc>"
        "<w:tc><w:tcPr><w:vMerge w:val=\"restart\"/></w:tcPr><w:p><w:r><w:t>tall</w:t></w:r></w:p></w:tc></w:tr>"
        "<w:tr><w:tc><w:p><w:r><w:t>x</w:t></w:r></w:p><w:p><w:r><w:t>y</w:t></w:r></w:p></w:tc>"
        "<w:tc><w:p/></w:tc><w:tc><w:tcPr><w:vMerge/></w:tcPr><w:p/></w:tc></w:tr>"
        "</w:tbl>"
    )
    core = (
        '<cp:coreProperties xmlns:cp="http://schemas.openxmlformats.org/package/2006/metadata/core-properties" '
        'xmlns:dc="http://purl.org/dc/elements/1.1/" xmlns:dcterms="http://purl.org/dc/terms/">'
        "<dc:title>Report</dc:title><dc:creator>A. Writer</dc:creator>"
        "<dcterms:created>2026-11-02T10:00:00Z</dcterms:created></cp:coreProperties>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("word/document.xml", f"<w:document {W_NS}><w:body>{body}</w:body></w:document>")
        zf.writestr("docProps/core.xml", core)
    return buf.getvalue()


def make_xlsx() -> bytes:
    sheet1 = (
        f"<worksheet {S_NS}><sheetData>"
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>score</t></is></c>'
        '<c r="C1" t="s"><v>1</v></c><c r="D1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="A2"><v>1</v></c><c r="B2"><v>2.5</v></c><c r="C2" t="b"><v>1</v></c><c r="D2" t="s"><v>2</v></c></row>'
        '<row r="4"><c r="A4"><v>3</v></c><c r="C4" t="b"><v>0</v></c><c r="D4" t="s"><v>3</v></c></row>'
        "</sheetData></worksheet>"
    )
    sheet2 = f'<worksheet {S_NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>'
    sst = f"<sst {S_NS}><si><t>id</t></si><si><t>ok</t></si><si><t>NA</t></si><si><t>x</t></si></sst>"
    wb = (
        f'<workbook {S_NS} {R_NS}><sheets><sheet name="Data" sheetId="1" r:id="rId1"/>'
        '<sheet name="Notes" sheetId="2" r:id="rId2"/></sheets></workbook>'
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="t" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="t" Target="/xl/worksheets/sheet2.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", wb)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet1)
        zf.writestr("xl/worksheets/sheet2.xml", sheet2)
        zf.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def make_pdf() -> bytes:
    good = zlib.compress(b"BT /F1 10 Tf 12 TL 36 700 Td (Hello \\(world\\)) Tj T* <FEFF00E9007400E9> Tj ET\n"
                         b"q 50 0 0 20 10 30 cm /Im1 Do Q")
    objs = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [3 0 R 5 0 R] /Count 2 >>",
        3: b"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 300 400] /Contents 4 0 R "
           b"/Resources << /XObject << /Im1 7 0 R >> >> >>",
        4: b"<< /Length %d /Filter /FlateDecode >>\nstream\n" % len(good) + good + b"\nendstream",
        5: b"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 612 792] /Contents 6 0 R >>",
        6: b"<< /Length 9 /Filter /FlateDecode >>\nstream\nnot zlib!\nendstream",
        7: b"<< /Type /XObject /Subtype /Image /Width 1 /Height 1 /Length 1 >>\nstream\n\x00\nendstream",
        8: b"<< /Title (Made up) /Author <FEFF004A006F> >>",
    }
    out = bytearray(b"%PDF-1.7\n")
    for n in sorted(objs):
        out += b"%d 0 obj\n" % n + objs[n] + b"\nendobj\n"
    out += b"trailer\n<< /Size 9 /Root 1 0 R /Info 8 0 R >>\nstartxref\n0\n%%EOF\n"
    return bytes(out)


def test_infer_column_types_ignores_nulls(spark):
    cells = spark.createDataFrame(
        [(1, 0, 0, "n", "7"), (1, 1, 0, "n", "NA"), (1, 2, 0, "n", None), (1, 0, 1, "b", "true"), (1, 1, 1, "b", ""),
         (1, 0, 2, "e", "NA"), (1, 0, 3, "d", "1e3"), (1, 1, 3, "d", "2")],
        "payload_id long, row_idx int, field_idx int, header_name string, value string",
    )
    got = {r.header_name: (r.inferred_type, r.null_count) for r in infer_column_types(cells).collect()}
    assert got == {"n": ("long", 2), "b": ("boolean", 1), "e": ("double", 1), "d": ("double", 0)}


def test_pdf_extractor_pages_images_and_failed_page():
    out = extract_pdf(make_pdf())
    p1, p2 = out["pages"]
    assert p1["text"] == "Hello (world)\nété"
    assert (p1["width"], p1["height"]) == (300.0, 400.0)
    assert p1["images"] == [(10.0, 30.0, 60.0, 50.0)]
    assert p1["error"] is None
    assert p2["text"] == "" and p2["error"].startswith("Failed to extract page text")
    assert out["properties"]["title"] == "Made up" and out["properties"]["author"] == "Jo"
    assert out["properties"]["page_count"] == 2


def test_read_pdf_job(spark):
    req = spark.createDataFrame([(1, "p1", make_pdf()), (2, "p2", b"%PDF-1.4 truncated")],
                                "request_id long, source_id string, content binary")
    parts = pdf_files.read_pdf(req, partitions=2).cache()
    pages = pdf_files.pdf_pages(parts).orderBy("page_idx").collect()
    assert [(p.page_idx, p.error is None, len(p.images)) for p in pages] == [(0, True, 1), (1, False, 0)]
    props = pdf_files.pdf_properties(parts).collect()
    assert [(p.source_id, p.page_count, p.is_encrypted, p.format) for p in props] == [("p1", 2, False, "PDF-1.7")]
    assert parts.filter("part = 'error'").select("request_id").collect()[0][0] == 2


def no_wait(_seconds: float) -> None:
    return None


class FakeNetwork:
    """A made-up service: /flaky answers 503 with Retry-After once, then 200;
    /post echoes; everything else is 404."""

    def __call__(self, req: http_fetch.HttpRequest) -> http_fetch.HttpResponse:
        if "/flaky" in req.url and req.attempt == 1:
            return http_fetch.HttpResponse(503, {"Retry-After": "4"}, b"", req.url, 5)
        if "/flaky" in req.url or "/post" in req.url:
            h = {k.lower(): v for k, v in req.headers.items()}
            echo = f"{req.method} {req.url} {h.get('authorization')} {h.get('content-type')}"
            return http_fetch.HttpResponse(200, {"Content-Type": "text/plain"}, echo.encode() + (req.body or b""), req.url, 5)
        if "/down" in req.url:
            return http_fetch.HttpResponse(None, {}, b"", req.url, 5, "ConnectTimeout")
        return http_fetch.HttpResponse(404, {}, b"missing", req.url, 5)


def test_fetch_http_policy_retries_auth_and_bodies(spark):
    rows = [
        (1, "GET", "https://api.example.test/flaky", None, {"q": "1"}, {}, None),
        (2, "POST", "post", "https://api.example.test/v1/", None, {"authorization": "Token own"}, '{"a": 1}'),
        (3, "GET", "http://10.0.0.5/x", None, None, {}, None),
        (4, "GET", "/relative", None, None, {}, None),
        (5, "TRACE", "https://api.example.test/x", None, None, {}, None),
        (6, "POST", "https://api.example.test/down", None, None, {}, "raw text"),
        (7, "get", "https://api.example.test/down", None, None, {}, None),
    ]
    req = spark.createDataFrame(
        rows, "request_id long, method string, url string, base_url string, params map<string,string>, "
              "headers map<string,string>, body string",
    )
    res = http_fetch.fetch_http(
        req, transport=FakeNetwork(), retry=http_fetch.RetryPolicy(max_attempts=3), auth={"type": "bearer", "token": "t0k"},
        sleep=no_wait, partitions=3,
    ).collect()
    by = {}
    for r in res:
        by.setdefault(r.request_id, []).append(r)
    flaky = sorted(by[1], key=lambda r: r.attempt)
    # the retry waits for Retry-After (4 s) rather than the 0.5 s backoff
    assert [(r.attempt, r.status_code, r.retry_delay_s) for r in flaky] == [(1, 503, 4.0), (2, 200, None)]
    assert flaky[1].url == "https://api.example.test/flaky?q=1"
    assert bytes(flaky[1].content).startswith(b"GET https://api.example.test/flaky?q=1 Bearer t0k")
    post = by[2][0]
    # an explicit Authorization header beats the bearer token; JSON goes with its type
    assert post.url == "https://api.example.test/v1/post"
    assert bytes(post.content) == b'POST https://api.example.test/v1/post Token own application/json{"a": 1}'
    assert by[3][0].error.startswith("CollectionError") and by[3][0].attempt is None
    assert by[4][0].error.startswith("ConfigurationError")
    assert by[5][0].error.startswith("ConfigurationError: unsupported method")
    # POST is not retried; GET is, up to the attempt limit
    assert [r.attempt for r in by[6]] == [1]
    assert sorted(r.attempt for r in by[7]) == [1, 2, 3]
    assert sorted(r.retry_delay_s for r in by[7] if r.retry_delay_s is not None) == [0.5, 1.0]


def test_fetch_pages_head_has_no_body(spark):
    urls = spark.createDataFrame([(1, "https://www.example.test/post/1"), (2, "ftp://www.example.test/a")],
                                 "request_id long, url string")
    got = {r.request_id: r for r in http_fetch.fetch_pages(urls, "HEAD", transport=FakeNetwork()).collect()}
    assert bytes(got[1].content) == b"" and got[1].status_code == 200
    assert got[2].error.startswith("ConfigurationError")
    got = {r.request_id: r for r in http_fetch.fetch_pages(urls, "GET", transport=FakeNetwork()).collect()}
    assert got[1].html.startswith("GET https://www.example.test/post/1")
    assert http_fetch.final_responses(
        http_fetch.fetch_pages(urls, transport=FakeNetwork())
        .withColumn("attempt", F.lit(1))
    ).count() == 2


# the fake transport runs on Spark's Python workers, which cannot import this test file
cloudpickle.register_pickle_by_value(sys.modules[__name__])
