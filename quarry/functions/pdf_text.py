"""A small text extractor for PDF files, used one document at a time inside
an Arrow-batched task.

It reads classic cross-reference PDFs whose pages carry text in uncompressed
or Flate-compressed content streams: text shown with ``Tj``, ``TJ``, ``'`` and
``"`` (literal strings as Latin-1, hex strings with a UTF-16 byte-order mark as
UTF-16), line moves as newlines, and image XObjects placed with ``cm`` as
boxes in user space.  Document information (title, author, dates...) and the
encryption flag come from the trailer.  Table detection and layout analysis
are out of its scope; ``tables`` is always null.  A page whose content
cannot be decoded keeps its place with empty text and an error.  Callers with
richer needs pass their own extractor to :func:`quarry.sources.pdf_files.read_pdf`.
"""

from __future__ import annotations

import re
import time
import zlib

_OBJ = re.compile(rb"(\d+)\s+(\d+)\s+obj\b(.*?)\bendobj", re.S)
_REF = re.compile(rb"(\d+)\s+\d+\s+R")
_TOKEN = re.compile(
    rb"\((?:[^()\\]|\\.|\((?:[^()\\]|\\.)*\))*\)|<[0-9A-Fa-f\s]*>|\[|\]|/[^\s/\[\]()<>{}%]+|"
    rb"[+-]?(?:\d+\.?\d*|\.\d+)|[A-Za-z'\"*]+",
    re.S,
)


class PdfError(ValueError):
    """The bytes are not a PDF this extractor can read."""


def _dict_value(d: bytes, key: bytes) -> bytes | None:
    m = re.search(rb"/" + key + rb"(?![A-Za-z])\s*(\[[^\]]*\]|\d+\s+\d+\s+R|\((?:\\.|[^\\)])*\)|<[^<>]*>|/[^\s/\[\]<>]+|[-\d.]+)", d)
    return m.group(1) if m else None


def _literal(s: bytes) -> str:
    """A PDF string token as text."""
    if s.startswith(b"<"):
        raw = bytes.fromhex(re.sub(rb"\s", b"", s[1:-1]).decode("ascii") + ("0" if len(re.sub(rb"\s", b"", s[1:-1])) % 2 else ""))
        if raw.startswith(b"\xfe\xff"):
            return raw[2:].decode("utf-16-be", errors="replace")
        return raw.decode("latin-1")
    body = s[1:-1]
    out = bytearray()
    i = 0
    while i < len(body):
        ch = body[i]
        if ch == 0x5C and i + 1 < len(body):
            nxt = body[i + 1]
            esc = {ord("n"): 10, ord("r"): 13, ord("t"): 9, ord("b"): 8, ord("f"): 12}
            if nxt in esc:
                out.append(esc[nxt])
                i += 2
            elif 0x30 <= nxt <= 0x37:
                j = i + 1
                while j < len(body) and j < i + 4 and 0x30 <= body[j] <= 0x37:
                    j += 1
                out.append(int(body[i + 1:j], 8) & 0xFF)
                i = j
            elif nxt in (10, 13):
                i += 2
            else:
                out.append(nxt)
                i += 2
        else:
            out.append(ch)
            i += 1
    raw = bytes(out)
    if raw.startswith(b"\xfe\xff"):
        return raw[2:].decode("utf-16-be", errors="replace")
    return raw.decode("latin-1")


class _Doc:
    def __init__(self, data: bytes):
        if not data.startswith(b"%PDF-"):
            raise PdfError("missing %PDF header")
        self.version = data[5:8].decode("ascii", errors="replace")
        self.objects: dict[int, bytes] = {}
        for m in _OBJ.finditer(data):
            self.objects[int(m.group(1))] = m.group(3)
        if not self.objects:
            raise PdfError("no objects")
        tm = list(re.finditer(rb"trailer\s*<<(.*?)>>\s*startxref", data, re.S))
        self.trailer = tm[-1].group(1) if tm else b""

    def ref(self, value: bytes | None) -> int | None:
        if value is None:
            return None
        m = _REF.match(value)
        return int(m.group(1)) if m else None

    def dict_of(self, num: int) -> bytes:
        body = self.objects.get(num, b"")
        cut = body.find(b"stream")
        return body[:cut] if cut >= 0 else body

    def stream(self, num: int) -> bytes:
        body = self.objects.get(num)
        if body is None:
            raise PdfError(f"missing object {num}")
        m = re.search(rb"stream\r?\n", body)
        if not m:
            raise PdfError(f"object {num} has no stream")
        d = body[:m.start()]
        length = _dict_value(d, b"Length")
        start = m.end()
        if length is not None and re.fullmatch(rb"\d+", length) and start + int(length) <= len(body):
            raw = body[start:start + int(length)]
        else:
            end = body.rfind(b"endstream")
            raw = body[start:end]
            raw = raw[:-2] if raw.endswith(b"\r\n") else raw[:-1] if raw.endswith((b"\n", b"\r")) else raw
        if b"/FlateDecode" in d:
            try:
                return zlib.decompress(raw)
            except zlib.error as exc:
                raise PdfError(f"cannot inflate content stream: {exc}") from exc
        return raw

    def pages(self) -> list[int]:
        root = self.ref(_dict_value(self.trailer, b"Root"))
        out: list[int] = []
        if root is not None:
            top = self.ref(_dict_value(self.dict_of(root), b"Pages"))
            seen: set[int] = set()

            def walk(n: int) -> None:
                if n in seen:
                    return
                seen.add(n)
                d = self.dict_of(n)
                if re.search(rb"/Type\s*/Page(?![s\w])", d):
                    out.append(n)
                    return
                kids = _dict_value(d, b"Kids")
                for k in _REF.finditer(kids or b""):
                    walk(int(k.group(1)))

            if top is not None:
                walk(top)
        if not out:
            out = sorted(n for n in self.objects if re.search(rb"/Type\s*/Page(?![s\w])", self.dict_of(n)))
        return out


def _numbers(value: bytes | None) -> list[float]:
    return [float(x) for x in re.findall(rb"[-+]?\d*\.?\d+", value or b"")]


def _mul(a: list[float], b: list[float]) -> list[float]:
    return [
        a[0] * b[0] + a[1] * b[2], a[0] * b[1] + a[1] * b[3],
        a[2] * b[0] + a[3] * b[2], a[2] * b[1] + a[3] * b[3],
        a[4] * b[0] + a[5] * b[2] + b[4], a[4] * b[1] + a[5] * b[3] + b[5],
    ]


def _image_names(doc: _Doc, page: bytes) -> set[str]:
    res = _dict_value(page, b"Resources")
    rdict = doc.dict_of(doc.ref(res)) if doc.ref(res) is not None else page
    xo = re.search(rb"/XObject\s*(<<.*?>>|\d+\s+\d+\s+R)", rdict, re.S)
    if not xo:
        return set()
    body = xo.group(1)
    if doc.ref(body) is not None:
        body = doc.dict_of(doc.ref(body))
    names = set()
    for m in re.finditer(rb"/([^\s/<>\[\]]+)\s+(\d+)\s+\d+\s+R", body):
        if b"/Image" in doc.dict_of(int(m.group(2))):
            names.add(m.group(1).decode("latin-1"))
    return names


def _run_content(content: bytes, images: set[str]) -> tuple[str, list[tuple[float, float, float, float]]]:
    text: list[str] = []
    boxes: list[tuple[float, float, float, float]] = []
    ctm = [1.0, 0.0, 0.0, 1.0, 0.0, 0.0]
    stack: list[list[float]] = []
    operands: list = []
    array: list | None = None
    for tok in _TOKEN.findall(content):
        if tok == b"[":
            array = []
            continue
        if tok == b"]":
            operands.append(array or [])
            array = None
            continue
        if array is not None:
            array.append(tok)
            continue
        if tok[:1] in b"(<" or tok[:1] == b"/" or re.match(rb"[+-]?[\d.]", tok):
            operands.append(tok)
            continue
        op = tok
        if op == b"Tj" and operands:
            text.append(_literal(operands[-1]))
        elif op == b"TJ" and operands and isinstance(operands[-1], list):
            for part in operands[-1]:
                if part[:1] in b"(<":
                    text.append(_literal(part))
                elif float(part) < -250:
                    text.append(" ")
        elif op in (b"'", b'"') and operands:
            text.append("\n")
            text.append(_literal(operands[-1]))
        elif op in (b"T*",):
            text.append("\n")
        elif op in (b"Td", b"TD") and len(operands) >= 2:
            try:
                if float(operands[-1]) != 0:
                    text.append("\n")
            except (TypeError, ValueError):
                pass
        elif op == b"ET":
            if text and text[-1] != "\n":
                text.append("\n")
        elif op == b"q":
            stack.append(list(ctm))
        elif op == b"Q":
            ctm = stack.pop() if stack else [1.0, 0.0, 0.0, 1.0, 0.0, 0.0]
        elif op == b"cm" and len(operands) >= 6:
            try:
                m = [float(x) for x in operands[-6:]]
                ctm = _mul(m, ctm)
            except (TypeError, ValueError):
                pass
        elif op == b"Do" and operands:
            name = operands[-1][1:].decode("latin-1") if isinstance(operands[-1], bytes) else ""
            if name in images:
                xs = [ctm[4], ctm[4] + ctm[0], ctm[4] + ctm[2], ctm[4] + ctm[0] + ctm[2]]
                ys = [ctm[5], ctm[5] + ctm[1], ctm[5] + ctm[3], ctm[5] + ctm[1] + ctm[3]]
                boxes.append((min(xs), min(ys), max(xs), max(ys)))
        operands = []
    return "".join(text).strip("\n"), boxes


INFO_KEYS = {
    "title": b"Title", "author": b"Author", "subject": b"Subject", "keywords": b"Keywords",
    "creator": b"Creator", "producer": b"Producer", "created": b"CreationDate", "modified": b"ModDate",
}


def extract_pdf(data: bytes) -> dict:
    """Properties and pages of one PDF.

    Returns ``{"properties": {...}, "pages": [{"text", "width", "height",
    "tables", "images", "elapsed_s", "error"}]}``; raises :class:`PdfError`
    when the file is not a readable PDF at all.
    """
    doc = _Doc(data)
    encrypted = _dict_value(doc.trailer, b"Encrypt") is not None
    props: dict[str, object] = {"format": f"PDF-{doc.version}", "is_encrypted": encrypted}
    info = doc.ref(_dict_value(doc.trailer, b"Info"))
    if info is not None:
        d = doc.dict_of(info)
        for key, name in INFO_KEYS.items():
            v = _dict_value(d, name)
            if v is not None and v[:1] in b"(<":
                props[key] = _literal(v)
    pages = []
    for n in doc.pages():
        t0 = time.perf_counter()
        d = doc.dict_of(n)
        box = _numbers(_dict_value(d, b"MediaBox"))
        width = box[2] - box[0] if len(box) == 4 else None
        height = box[3] - box[1] if len(box) == 4 else None
        text, boxes, error = "", [], None
        try:
            contents = _dict_value(d, b"Contents") or b""
            streams = [int(m.group(1)) for m in _REF.finditer(contents)]
            content = b"\n".join(doc.stream(s) for s in streams)
            text, boxes = _run_content(content, _image_names(doc, d))
            if encrypted:
                text, error = "", "Encrypted content cannot be read without a password"
        except (PdfError, ValueError, IndexError) as exc:
            text, boxes, error = "", [], f"Failed to extract page text: {exc}"
        pages.append({
            "text": text, "width": width, "height": height, "tables": None, "images": boxes,
            "elapsed_s": time.perf_counter() - t0, "error": error,
        })
    props["page_count"] = len(pages)
    return {"properties": props, "pages": pages}
