"""Epoch-aligned time arithmetic in microseconds.

Working on ``unix_micros`` keeps bucket edges independent of the session
time zone, so a five-minute or one-day bucket means the same on every
cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def micros(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)


def bucket_start(col: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``col``."""
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(micros(col) / F.lit(width)).cast("long") * F.lit(width))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session zone."""
    day = F.floor(micros(col) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(day)


def iso_utc(col: Column | str) -> Column:
    """ISO-8601 text in UTC with a +00:00 offset, microseconds kept."""
    c = F.col(col) if isinstance(col, str) else col
    utc = F.convert_timezone(None, F.lit("UTC"), c.cast("timestamp_ntz"))
    return F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
