"""Service health from a table of component probes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import normalise_label
from quarry.functions.time import micros, utc_date
from quarry.operators.timelines import previous, running_totals

# Severity of a component status; anything else (null included) is unhealthy.
STATUS_SEVERITY = {"healthy": 0, "degraded": 1, "unhealthy": 2}
SEVERITY_STATUS = {v: k for k, v in STATUS_SEVERITY.items()}


#: Components that a service can't do without.
REQUIRED_COMPONENTS = ("database", "redis", "kafka", "worker_pool")


def is_unhealthy(status: str = "status") -> Column:
    """Whether a status counts as unhealthy: every one that is not known does."""
    return ~F.coalesce(normalise_label(status).isin("healthy", "degraded"), F.lit(False))


def health_rollup(checks: DataFrame) -> DataFrame:
    """Overall status per service at the end of each UTC day: the worst of
    each component's latest status so far.

    The latest probe per (service, component, day) is a ``max_by`` partial
    aggregate; days without probes carry the previous day's status forward
    with ``last(ignorenulls)`` over a window holding one component's days.
    """
    status = normalise_label("status")
    sev_map = F.create_map(*[x for k, v in STATUS_SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    sev = F.coalesce(F.try_element_at(sev_map, status), F.lit(2))
    day = utc_date("checked_at")
    daily = (
        checks.select("service", "component", day.alias("day"), "checked_at", "check_id", sev.alias("sev"))
        .groupBy("service", "component", "day")
        .agg(F.max_by("sev", F.struct("checked_at", "check_id")).alias("sev"))
    )
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return checks.sparkSession.createDataFrame([], "service string, day date, overall string, components_seen int")
    firsts = daily.groupBy("service", "component").agg(F.min("day").alias("d0"))
    grid = firsts.select(
        "service", "component", F.explode(F.sequence("d0", F.lit(last_day))).alias("day")
    )
    filled = grid.join(daily, ["service", "component", "day"], "left").withColumn(
        "sev",
        F.last("sev", ignorenulls=True).over(
            Window.partitionBy("service", "component").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    names = F.create_map(*[x for k, v in SEVERITY_STATUS.items() for x in (F.lit(k), F.lit(v))])
    return filled.groupBy("service", "day").agg(
        F.max("sev").alias("sev"), F.count(F.lit(1)).cast("int").alias("components_seen")
    ).select("service", "day", names[F.col("sev")].alias("overall"), "components_seen")


def readiness_outages(checks: DataFrame, required: Sequence[str] = REQUIRED_COMPONENTS) -> DataFrame:
    """Periods in which some required component of a service was unhealthy.

    A component keeps the status of its latest check.  Only changes between healthy
    and unhealthy matter: the running total of these changes is the number of failed
    components, and an outage lasts while it is above zero, whichever they are.
    Checks at one instant take effect together.  Returns ``service, started_at,
    ended_at`` (null while the outage goes on) ``, failed_components``.
    """
    known = checks.where(F.col("component").isin(*required) & F.col("checked_at").isNotNull())
    latest = known.groupBy("service", "component", micros("checked_at").alias("t")).agg(
        F.max_by(is_unhealthy().cast("int"), "check_id").alias("down")
    )
    seen = previous(latest, ["service", "component"], "t", F.col("down"), "before")
    changes = seen.withColumn("change", F.col("down") - F.coalesce("before", F.lit(0))).where("change <> 0")
    instants = changes.groupBy("service", "t").agg(
        F.sum("change").alias("change"), F.collect_set(F.when(F.col("change") > 0, F.col("component"))).alias("failed")
    )
    counted = running_totals(instants.withColumn("down", F.col("change")), ["service"], "t", ["down"])
    starts = (F.col("down") > 0) & (F.col("down") == F.col("change"))
    numbered = running_totals(counted.withColumn("outage", starts.cast("int")), ["service"], "t", ["outage"])
    return (
        numbered.groupBy("service", "outage")
        .agg(
            F.timestamp_micros(F.min("t")).alias("started_at"),
            F.timestamp_micros(F.max(F.when(F.col("down") == 0, F.col("t")))).alias("ended_at"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("failed")))).alias("failed_components"),
        )
        .drop("outage")
    )
