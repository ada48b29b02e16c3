"""Jobs over raw CSV and JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import payloads as P
from quarry.operators import request_options as R
from quarry.operators import schema_drift as D
from quarry.operators.envelopes import attempt_rows
from quarry.session import run_folder
from quarry.sinks.batches import name_folders_by_value
from quarry.sinks.ledger import write_ledger
from quarry.sources.tables import read_table


def _payloads(spark: SparkSession, folder: str, fmt: str | None = None) -> DataFrame:
    p = read_table(spark, folder, "payloads")
    return p.filter(F.col("format") == fmt) if fmt else p


def _csv_docs(spark: SparkSession, folder: str) -> DataFrame:
    return P.csv_documents(_payloads(spark, folder, "csv"))


def decode_payload_text(spark: SparkSession, folder: str) -> DataFrame:
    """Payload text by declared encoding with UTF-8 fallback."""
    return P.decode_payload_text(_payloads(spark, folder))


def parse_csv_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """CSV payloads as (payload, record, field) rows of raw text."""
    return P.parse_csv_payloads(_csv_docs(spark, folder))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type and null count of each CSV column."""
    return P.infer_column_types(P.parse_csv_payloads(_csv_docs(spark, folder)))


def strip_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """CSV cells stripped of surrounding white space."""
    return P.strip_whitespace(P.parse_csv_payloads(_csv_docs(spark, folder)))


def lowercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased CSV header names and their collisions."""
    return P.lowercase_columns(_csv_docs(spark, folder))


def drop_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First record of each duplicate group per CSV payload."""
    return P.drop_duplicate_rows(P.csv_records(_csv_docs(spark, folder)))


def validate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Row-count and required-column verdict per CSV payload."""
    return P.validate_table(_csv_docs(spark, folder), 1, None, ["id", "email"]).select(
        "payload_id", "row_count", "column_count", "missing_columns", "errors", "is_valid"
    )


def validate_empty_values(spark: SparkSession, folder: str) -> DataFrame:
    """Empty-value verdict per CSV payload, empties not allowed."""
    return P.validate_empty_values(_csv_docs(spark, folder), allow_empty_values=False)


def read_json_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Strict parse of each JSON payload."""
    return P.read_json_payloads(P.json_documents(_payloads(spark, folder, "json")))


def flatten_json(spark: SparkSession, folder: str) -> DataFrame:
    """Dotted leaf keys of JSON object payloads."""
    return P.flatten_json(P.json_documents(_payloads(spark, folder, "json")))


def validate_json(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, size, required-key and null verdict per JSON payload."""
    return P.validate_json(P.json_documents(_payloads(spark, folder, "json")))


def payload_redelivery_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivery groups; the de-duplicated payload table is written."""
    payloads = _payloads(spark, folder)
    groups = P.payload_redelivery_dedupe(payloads)
    target = run_folder(spark, "payloads_dedup")
    payloads.join(groups.select(F.col("kept_payload_id").alias("payload_id")), "payload_id", "left_semi").write.mode(
        "overwrite"
    ).parquet(target)
    return groups


def ingest_csv_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest CSV payloads once each: write parsed rows and one verdict per
    payload, and append a ledger row per payload."""
    payloads = P.first_deliveries(_payloads(spark, folder, "csv"))
    base = run_folder(spark, "csv_ingest")
    docs = P.csv_documents(payloads)
    docs.write.mode("overwrite").parquet(f"{base}/documents")
    docs = spark.read.parquet(f"{base}/documents")
    P.parse_csv_payloads(docs).write.mode("overwrite").parquet(f"{base}/rows")
    v = P.validate_table(docs, 1, None, [])
    meta = payloads.select("payload_id", "request_id", F.coalesce("source_id", F.lit("csv-source")).alias("source_id"),
                           "received_at", F.octet_length("body").alias("bytes"))
    verdicts = v.join(meta, "payload_id").select(
        "payload_id",
        "request_id",
        "source_id",
        "row_count",
        "column_count",
        "is_valid",
        F.size("errors").cast("int").alias("error_count"),
        F.lit(0).alias("warning_count"),
        "errors",
        "received_at",
        "bytes",
    )
    verdicts.write.mode("overwrite").parquet(f"{base}/verdicts")
    verdicts = spark.read.parquet(f"{base}/verdicts")
    rows = attempt_rows(
        verdicts,
        run_id=base,
        key=F.col("payload_id"),
        adapter="csv",
        source_id=F.col("source_id"),
        is_valid=F.col("is_valid"),
        errors=F.col("errors"),
        warnings=F.array().cast("array<string>"),
        error_type=F.lit(None).cast("string"),
        message=F.lit(None).cast("string"),
        payload_bytes=F.col("bytes"),
        created_at=F.col("received_at"),
    )
    write_ledger(rows, f"{base}/ledger")
    return verdicts.select(
        "payload_id", "request_id", "source_id", "row_count", "column_count", "is_valid", "error_count", "warning_count"
    )


def ingest_json_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest JSON payloads once each: write flattened values, and append a
    ledger row per payload, unparsable ones as TransformationError."""
    payloads = P.first_deliveries(_payloads(spark, folder, "json"))
    base = run_folder(spark, "json_ingest")
    docs = P.json_documents(payloads)
    docs.write.mode("overwrite").parquet(f"{base}/documents")
    docs = spark.read.parquet(f"{base}/documents")
    P.flatten_json(docs).write.mode("overwrite").parquet(f"{base}/values")
    parsed = F.coalesce(F.col("j.parsed"), F.lit(False))
    out = docs.select(
        "payload_id",
        "request_id",
        parsed.alias("valid_json"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("data_size_bytes"),
        F.col("j.root_type").alias("top_level_type"),
        F.when(F.col("j.root_type") == "object", F.size("j.flat")).cast("int").alias("flat_key_count"),
        F.when(parsed, "success").otherwise("error").alias("status"),
    )
    meta = payloads.select("payload_id", F.coalesce("source_id", F.lit("json-source")).alias("source_id"), "received_at")
    led = out.join(meta, "payload_id")
    rows = attempt_rows(
        led,
        run_id=base,
        key=F.col("payload_id"),
        adapter="json",
        source_id=F.col("source_id"),
        is_valid=F.col("valid_json"),
        errors=F.array().cast("array<string>"),
        warnings=F.array().cast("array<string>"),
        error_type=F.when(~F.col("valid_json"), F.lit("TransformationError")),
        message=F.when(~F.col("valid_json"), F.lit("Invalid JSON payload")),
        payload_bytes=F.col("data_size_bytes"),
        created_at=F.col("received_at"),
    )
    write_ledger(rows, f"{base}/ledger")
    return out


def ingest_with_request_config(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest CSV and JSON payloads, each under its request's own rules and cleaning
    options: write the cleaned records and a ledger row per payload, and return the
    verdicts.  Payloads that can't be parsed are error attempts."""
    payloads, manifest = _payloads(spark, folder), read_table(spark, folder, "manifest")
    base = run_folder(spark, "configured_ingest")
    found = R.ingest_csv(payloads.where("format = 'csv'"), manifest).withColumn("adapter", F.lit("csv"))
    found = found.unionByName(R.ingest_json(payloads.where("format = 'json'"), manifest).withColumn("adapter", F.lit("json")))
    found.write.parquet(f"{base}/payloads")
    found = spark.read.parquet(f"{base}/payloads")
    R.record_rows(found, "payload_id", "request_id").write.parquet(f"{base}/records")

    received = payloads.select("payload_id", "source_id", "received_at", F.octet_length("body").alias("bytes"))
    rows = attempt_rows(
        found.join(received, "payload_id"),
        run_id=base,
        key=F.col("payload_id"),
        adapter=F.col("adapter"),
        source_id=F.coalesce("source_id", F.concat("adapter", F.lit("-source"))),
        is_valid=F.size("errors") == 0,
        errors=F.col("errors"),
        warnings=F.array().cast("array<string>"),
        error_type=F.col("error_type"),
        message=F.get("errors", F.lit(0)),
        payload_bytes=F.col("bytes"),
        created_at=F.col("received_at"),
    )
    write_ledger(rows, f"{base}/ledger")
    errors = F.size("errors").cast("int")
    return found.select("payload_id", "request_id", (errors == 0).alias("is_valid"), errors.alias("error_count"), "output_size")


def _json_scalar(c):
    """A value as JSON text, via a one-element array."""
    t = F.to_json(F.array(c))
    return t.substr(F.lit(2), F.length(t) - 2)


def _json_string(c):
    return _json_scalar(c.cast("string"))


def export_payloads_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export parsed CSV payloads as JSON lines, one folder per source, with
    typed values and nulls kept; return the objects written per payload."""
    payloads = P.first_deliveries(_payloads(spark, folder, "csv"))
    base = run_folder(spark, "json_export")
    docs = P.csv_documents(payloads)
    docs.write.mode("overwrite").parquet(f"{base}/_documents")
    docs = spark.read.parquet(f"{base}/_documents")
    cells = P.parse_csv_payloads(docs)
    types = P.infer_column_types(cells)
    v = P.na_to_null(F.col("value"))
    typed = cells.join(types, ["payload_id", "header_name"]).select(
        "payload_id",
        "row_idx",
        "field_idx",
        "header_name",
        F.when(v.isNull(), F.lit("null"))
        .when(F.col("inferred_type") == "boolean", F.lower(v))
        .when(F.col("inferred_type") == "long", v.try_cast("long").cast("string"))
        .when(F.col("inferred_type") == "double", _json_scalar(v.try_cast("double")))
        .otherwise(_json_string(v))
        .alias("j"),
    )
    src = payloads.select("payload_id", F.coalesce("source_id", F.lit("csv-source")).alias("source"))
    quoted_name = _json_string(F.col("header_name"))
    objects = (
        typed.groupBy("payload_id", "row_idx")
        .agg(F.array_sort(F.collect_list(F.struct("field_idx", quoted_name.alias("k"), "j"))).alias("f"))
        .join(src, "payload_id")
        .select(
            "payload_id",
            "source",
            F.concat(
                F.lit("{"),
                F.array_join(F.transform("f", lambda s: F.concat(s["k"], F.lit(":"), s["j"])), ","),
                F.lit(',"source_id":'),
                _json_string(F.col("source")),
                F.lit("}"),
            ).alias("value"),
        )
    )
    objects.write.mode("overwrite").parquet(f"{base}/_objects")
    objects = spark.read.parquet(f"{base}/_objects")
    # a source's objects go to one task, so that each folder gets one file, not one per object
    by_source = objects.select("source", "value").hint("rebalance", "source")
    # version 2: tasks move their own files into place, not one after the other at the end
    writer = by_source.write.mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.partitionBy("source").text(f"{base}/objects")
    name_folders_by_value(spark, f"{base}/objects")
    counts = objects.groupBy("payload_id").agg(F.count(F.lit(1)).alias("n"))
    return src.join(counts, "payload_id", "left").select(
        "payload_id", F.coalesce("n", F.lit(0)).cast("long").alias("objects_written"), F.col("source").alias("folder")
    )


def source_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose header or top-level keys changed since the one before."""
    return D.source_schema_drift(_payloads(spark, folder))
