"""Column expressions for text: Unicode white space, stripping, word counts.

Python's ``str.strip`` and ``str.split`` treat as white space the characters
listed in ``WHITESPACE_CLASS``.  Spark's ``trim`` only removes spaces and
Java's ``\\s`` misses U+001C..U+001F, so the class is spelt out here and used
in JVM regular expressions, which keeps every strip inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, as a Java regex class.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NON_WHITESPACE_CLASS = "[^" + WHITESPACE_CLASS[1:]

_STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip(col: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def word_count(col: Column | str) -> Column:
    """Number of white-space separated tokens, as ``len(text.split())``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_count(c, F.lit(NON_WHITESPACE_CLASS + "+")), F.lit(0))


def is_blank(col: Column | str) -> Column:
    """True for '' or white space only."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(f"^{WHITESPACE_CLASS}*$")


def normalise_label(col: Column | str) -> Column:
    """Adapter and status labels: stripped and lower-cased."""
    return F.lower(strip(col))


def n_items(col: Column | str) -> Column:
    """Size of an array or map, with null counted as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def header_value(headers: Column | str, name: str) -> Column:
    """Value of an HTTP header, the name compared ignoring case.

    When several keys differ only in case the first entry wins.
    """
    h = F.col(headers) if isinstance(headers, str) else headers
    wanted = name.lower()
    matches = F.filter(F.map_entries(h), lambda e: F.lower(e["key"]) == F.lit(wanted))
    return F.try_element_at(matches, F.lit(1))["value"]


def has_header(headers: Column | str, name: str) -> Column:
    h = F.col(headers) if isinstance(headers, str) else headers
    wanted = name.lower()
    return F.coalesce(F.exists(F.map_keys(h), lambda k: F.lower(k) == F.lit(wanted)), F.lit(False))


def decode_utf8(col: Column | str) -> Column:
    """Bytes to text as UTF-8, each invalid sequence replaced by U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))
