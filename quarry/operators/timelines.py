"""Looking back along the time line of each key without ordering a whole key in
one task: rows are ordered within a day, and days pass on what came before them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.time import MICROS_PER_SECOND

DAY = 86_400 * MICROS_PER_SECOND


def _by_day(rows: DataFrame, keys: Sequence[str], t: str) -> DataFrame:
    """Add ``_key`` and ``_day``.  Structs compare equal where their fields are null."""
    return rows.withColumn("_key", F.struct(F.lit(0).alias("_"), *keys)).withColumn("_day", F.floor(F.col(t) / DAY))


def previous(rows: DataFrame, keys: Sequence[str], t: str, value: Column, out: str, tie: str | None = None) -> DataFrame:
    """Add ``out``, the ``value`` of the row before in the order of ``t`` (epoch
    microseconds) and ``tie`` among rows of equal ``keys``, null for the first."""
    order = [t, tie] if tie else [t]
    days = _by_day(rows.withColumn("_value", value), keys, t)
    last = days.groupBy("_key", "_day").agg(F.max_by("_value", F.struct(*order)).alias("_last"))
    carried = F.lag("_last").over(Window.partitionBy("_key").orderBy("_day")).alias("_carried")
    first = F.row_number().over(Window.partitionBy("_key", "_day").orderBy(*order)) == 1
    within = F.lag("_value").over(Window.partitionBy("_key", "_day").orderBy(*order))
    days = days.withColumn("_first", first).withColumn("_within", within).join(last.select("_key", "_day", carried), ["_key", "_day"])
    return days.withColumn(out, F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_within"))).select(*rows.columns, out)


def running_totals(rows: DataFrame, keys: Sequence[str], t: str, values: Sequence[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over all rows of equal ``keys`` up to
    this one.  Every ``t`` may stand once per key."""
    days = _by_day(rows, keys, t)
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.groupBy("_key", "_day").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    totals = totals.select("_key", "_day", *[F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy("_key", "_day").orderBy(t).rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumns({v: F.sum(v).over(within) for v in values}).join(totals, ["_key", "_day"])
    return days.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select(*rows.columns)
