"""Changes of the names that a source delivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.time import micros
from quarry.operators.payloads import csv_documents, json_documents
from quarry.operators.timelines import previous


def payload_names(payloads: DataFrame) -> DataFrame:
    """``payload_id, names``: the distinct header fields of each CSV payload and the
    distinct top-level keys of each JSON object, sorted.  Others have no row."""
    headers = csv_documents(payloads.where("format = 'csv'")).select("payload_id", F.col("header").alias("names"))
    keys = json_documents(payloads.where("format = 'json'")).select("payload_id", F.col("j.keys").alias("names"))
    named = headers.unionByName(keys).where(F.size("names") > 0)
    return named.select("payload_id", F.array_sort(F.array_distinct("names")).alias("names"))


def source_schema_drift(payloads: DataFrame) -> DataFrame:
    """Deliveries whose names differ from those of the same source and format before.

    Deliveries are taken in order of arrival, then id; those without names (empty,
    unparsable or no object) are passed over.  Returns ``payload_id, source_id,
    format, previous_payload_id``, and the names ``added`` and ``removed``.
    """
    known = payloads.where("source_id is not null")
    arrived = known.select("payload_id", "source_id", "format", micros("received_at").alias("t"))
    named = arrived.join(payload_names(known), "payload_id")
    before = previous(named, ["source_id", "format"], "t", F.struct("payload_id", "names"), "before", tie="payload_id")
    changed = before.where(F.col("before").isNotNull() & (F.col("names") != F.col("before.names")))
    return changed.select(
        "payload_id",
        "source_id",
        "format",
        F.col("before.payload_id").alias("previous_payload_id"),
        F.array_except("names", "before.names").alias("added"),
        F.array_except("before.names", "names").alias("removed"),
    )
