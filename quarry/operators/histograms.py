"""Cumulative histograms and the quantiles estimated from them.

A histogram is computed with one aggregation: a ``count_if`` per bucket bound
is a partial aggregate, so each task combines its rows before the shuffle and
only one small row per group crosses the network.  Quantiles are then pure
array expressions over that row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bucket upper bounds (seconds) of the attempt-duration histogram.
DURATION_BUCKETS_S = (0.05, 0.1, 0.25, 0.5, 1, 2, 5, 10, 30, 60, 120)
# Bucket upper bounds (bytes) of the payload-size histogram.
PAYLOAD_BUCKETS_BYTES = (1024, 10240, 102400, 1024000, 10240000, 104857600)
# Bucket upper bounds (seconds) of the span-duration histogram.
SPAN_BUCKETS_S = (0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1, 5, 10)

INF_LABEL = "Inf"


def bound_label(bound: float) -> str:
    """Bounds as text: integers without a decimal point, others as written."""
    if float(bound).is_integer():
        return str(int(bound))
    return repr(float(bound))


def cumulative_counts(value: Column, bounds: Sequence[float]) -> list[Column]:
    """One ``count_if(value <= bound)`` aggregate per bound, then +Inf."""
    cols = [F.count_if(value <= F.lit(b)) for b in bounds]
    cols.append(F.count_if(value.isNotNull()))
    return cols


def histogram(
    df: DataFrame,
    value: Column,
    bounds: Sequence[float],
    by: Sequence[str],
    scale: float = 1.0,
) -> DataFrame:
    """Rows ``(*by, le, cumulative, value_sum, value_count)``, every bound
    present (zeros included), ``le`` as text with ``Inf`` last.

    ``value`` is compared against ``bound * scale`` so that, for example,
    millisecond durations can be bucketed against bounds in seconds without
    floating-point division on every row; ``value_sum`` is reported in the
    bound's unit.
    """
    scaled = [b * scale for b in bounds]
    agg = df.groupBy(*by).agg(
        F.array(*cumulative_counts(value, scaled)).alias("_cum"),
        (F.sum(value.cast("double")) / F.lit(scale)).alias("value_sum"),
        F.count(value).alias("value_count"),
    )
    labels = F.array(*[F.lit(bound_label(b)) for b in bounds], F.lit(INF_LABEL))
    return agg.select(
        *by,
        F.inline(F.arrays_zip(labels.alias("le"), F.col("_cum").alias("cumulative"))),
        F.coalesce("value_sum", F.lit(0.0)).alias("value_sum"),
        "value_count",
    )


def quantile_from_cumulative(
    cum: Column, count: Column, bounds: Sequence[float], q: float, inf_value: float
) -> Column:
    """Linear interpolation inside the first bucket whose cumulative count
    reaches ``q * count``, as a histogram quantile.

    ``cum`` holds the cumulative count of every finite bound followed by +Inf.
    The first bucket starts at 0; a rank landing in the +Inf bucket gives
    ``inf_value`` (the top finite bound).  A zero count gives null.
    """
    n = len(bounds)
    rank = F.lit(q) * count.cast("double")
    reached = F.transform(cum, lambda c: c.cast("double") >= rank)
    pos = F.array_position(reached, True).cast("int")  # 1-based bucket index
    upper = F.array(*[F.lit(float(b)) for b in bounds])
    lowers = F.array(F.lit(0.0), *[F.lit(float(b)) for b in bounds[:-1]])
    b1 = F.element_at(upper, pos)
    b0 = F.element_at(lowers, pos)
    c1 = F.element_at(cum, pos).cast("double")
    c0 = F.when(pos > 1, F.element_at(cum, F.greatest(pos - 1, F.lit(1))).cast("double")).otherwise(F.lit(0.0))
    interpolated = b0 + (b1 - b0) * (rank - c0) / (c1 - c0)
    return (
        F.when(count.isNull() | (count == 0), F.lit(None).cast("double"))
        .when(pos == n + 1, F.lit(float(inf_value)))
        .otherwise(interpolated)
    )


def histogram_arrays(
    df: DataFrame, value: Column, bounds: Sequence[float], by: Sequence[str], scale: float = 1.0
) -> DataFrame:
    """The histogram kept as one array row per group: ``(*by, _cum, value_count,
    value_sum)``; the form the quantile expressions read."""
    scaled = [b * scale for b in bounds]
    return df.groupBy(*by).agg(
        F.array(*cumulative_counts(value, scaled)).alias("_cum"),
        F.count(value).alias("value_count"),
        F.sum(value).alias("value_sum"),
    )


def histogram_rows_to_arrays(hist: DataFrame, by: Sequence[str], bounds: Sequence[float]) -> DataFrame:
    """Fold ``(*by, le, cumulative, value_count)`` rows back into one array per
    group, ordered by bound, for quantile estimation."""
    order = F.create_map(
        *[x for i, b in enumerate(bounds) for x in (F.lit(bound_label(b)), F.lit(i))],
        F.lit(INF_LABEL),
        F.lit(len(bounds)),
    )
    return hist.groupBy(*by).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(order[F.col("le")].alias("i"), F.col("cumulative").alias("c")))),
            lambda s: s["c"],
        ).alias("_cum"),
        F.max("value_count").alias("value_count"),
    )
