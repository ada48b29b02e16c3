"""Per-payload Python helpers run inside Arrow-batched pandas UDFs: charset
decoding, CSV record splitting and strict JSON parsing.

These are the only steps of payload ingestion that the JVM cannot express
(charsets Spark lacks, quote-aware CSV records spanning lines, JSON with key
order kept).  Each helper handles one payload; Spark spreads payloads over
tasks, and everything downstream (typing, validation, de-duplication,
flattened value tables) is Spark expressions and aggregates.
"""

from __future__ import annotations

import codecs
import csv
import io
import json
import math
import re
import sys
import uuid

# Cells may be as long as their payload.
csv.field_size_limit(sys.maxsize)

BOM = "﻿"


def decode_bytes(body: bytes | None, encoding: str | None) -> tuple[str | None, bool]:
    """Bytes to text under the declared encoding; unknown or missing names
    mean UTF-8.  When strict decoding fails, the UTF-8 decoding with U+FFFD
    replacements is returned with ``fallback`` True.  A byte-order mark is
    kept as U+FEFF."""
    if body is None:
        return None, False
    name = "utf-8"
    try:
        name = codecs.lookup((encoding or name).strip()).name
        # raises LookupError for codecs such as hex that don't give text
        "a".encode(name)
    except (LookupError, ValueError):
        name = "utf-8"
    if name == "utf-8-sig":
        name = "utf-8"
    try:
        return bytes(body).decode(name, errors="strict"), False
    except ValueError:
        return bytes(body).decode("utf-8", errors="replace"), True


def split_csv(text: str | None, delimiter: str = ",", skip_rows: int = 0) -> tuple[list[str] | None, list[list[str | None]]]:
    """Header and data records of a CSV document.

    One leading U+FEFF is dropped; quotes are '"' with doubled quotes as
    escapes, and quoted fields may hold delimiters and newlines.  Empty lines
    are skipped.  Each record is cut or padded (with None) to the header's
    width.  Returns ``(None, [])`` when there is no header.
    """
    if text is None:
        return None, []
    if text.startswith(BOM):
        text = text[1:]
    reader = csv.reader(io.StringIO(text, newline=""), delimiter=delimiter, quotechar='"', doublequote=True)
    header: list[str] | None = None
    rows: list[list[str | None]] = []
    skipped = 0
    for rec in reader:
        if not rec:
            continue
        if skipped < skip_rows:
            skipped += 1
            continue
        if header is None:
            header = rec
            continue
        width = len(header)
        if len(rec) >= width:
            rows.append(list(rec[:width]))
        else:
            rows.append(list(rec) + [None] * (width - len(rec)))
    return header, rows


def _reject_constant(token: str):
    raise ValueError(f"non-standard JSON literal {token}")


class Number:
    """A number beyond the range of Python's own types, kept as it was written."""

    def __init__(self, token: str):
        self.token = token


#: Stands before the text of such a number while JSON is written; no document holds it.
_MARK = f"\ud800{uuid.uuid4().hex}"
_MARKED = re.compile(f'"{_MARK}([^"]*)"')


def _fraction(token: str) -> float | Number:
    value = float(token)
    return value if math.isfinite(value) else Number(token)


def _integer(token: str) -> int | Number:
    """Long digit strings cost quadratic time to convert."""
    return int(token) if len(token) <= 400 else Number(token)


def load_json(text: str, **options):
    """``json.loads`` in linear time, whatever numbers the text holds."""
    return json.loads(text, parse_float=_fraction, parse_int=_integer, **options)


def parse_json(text: str | None) -> tuple[bool, object]:
    """Strict RFC 8259 parse of a whole document: ``NaN``, ``Infinity``,
    trailing text and cut-off text fail.  A leading U+FEFF and surrounding
    white space are ignored; duplicate keys keep the last value."""
    if text is None:
        return False, None
    t = text
    if t.startswith(BOM):
        t = t[1:]
    t = t.strip()
    try:
        value = load_json(t, parse_constant=_reject_constant)
        compact(value)  # nested too deeply to be written again
    except (ValueError, RecursionError):
        return False, None
    return True, value


def compact(value) -> str:
    """Compact JSON text with keys in document order."""
    text = json.dumps(value, separators=(",", ":"), ensure_ascii=False, default=lambda number: _MARK + number.token)
    if _MARK in text:
        text = _MARKED.sub(r"\1", text)
    return _encodable(text)


def _encodable(text: str) -> str:
    """Lone surrogates, which UTF-8 cannot hold, as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float, Number)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def flatten(value: dict, max_depth: int | None = None) -> list[tuple[str, str]]:
    """Dotted leaf keys of an object, in document order, with compact JSON
    values.  ``max_depth`` nested levels are opened, all of them if it is None.
    Arrays, scalars and unopened objects are leaves; opened empty objects give
    none; a later duplicate dotted key wins."""
    out: dict[str, str] = {}
    levels = [("", iter(value.items()))]
    while levels:
        prefix, items = levels[-1]
        for name, held in items:
            key = _encodable(prefix + name)
            if isinstance(held, dict) and (max_depth is None or len(levels) <= max_depth):
                levels.append((key + ".", iter(held.items())))
                break
            out.pop(key, None)
            out[key] = compact(held)
        else:
            levels.pop()
    return list(out.items())
