"""CSV and JSON payload ingestion: decoding, parsing, typing, cleaning,
validation and flattening.

Bytes are decoded and split into records (CSV) or parsed (JSON) by one
Arrow-batched pandas UDF per payload column; the rest is Spark: records are
``posexplode``-d into long ``(payload_id, row_idx, field_idx, value)`` rows,
and types, verdicts and duplicates come from grouped aggregates keyed by
payload, which combine map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from quarry.functions import payload_parsing as pp
from quarry.functions.slices import slices
from quarry.functions.text import WHITESPACE_CLASS, strip
from quarry.session import ship_package

# Cell values read as missing (exact match, case kept).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
# Cell values read as booleans.
BOOL_TOKENS = ("True", "False", "true", "false", "TRUE", "FALSE")

_LONG = r"^[+-]?[0-9]+$"
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# ----------------------------------------------------------------- decode


@pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("fallback", T.BooleanType())]))
def _decode_udf(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for body, encoding in slices(*batch):
            out = [pp.decode_bytes(b, e) for b, e in zip(body, encoding)]
            yield pd.DataFrame({"text": [o[0] for o in out], "fallback": [o[1] for o in out]})


def decode_payload_text(payloads: DataFrame) -> DataFrame:
    """Payload text under its declared encoding, with UTF-8 replacement as
    the fallback; ``char_count`` counts characters."""
    ship_package(payloads.sparkSession)
    d = payloads.select("payload_id", _decode_udf(F.col("body"), F.col("encoding")).alias("d"))
    return d.select(
        "payload_id",
        F.col("d.text").alias("text"),
        F.coalesce(F.col("d.fallback"), F.lit(False)).alias("fallback"),
        F.coalesce(F.length("d.text"), F.lit(0)).cast("int").alias("char_count"),
    )


# -------------------------------------------------------------------- CSV


@pandas_udf(
    T.StructType(
        [
            T.StructField("header", T.ArrayType(T.StringType())),
            T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
        ]
    )
)
def _split_csv_udf(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for body, encoding in slices(*batch):
            out = [pp.split_csv(pp.decode_bytes(b, e)[0]) for b, e in zip(body, encoding)]
            yield pd.DataFrame({"header": [o[0] for o in out], "rows": [o[1] for o in out]})


def csv_documents(payloads: DataFrame) -> DataFrame:
    """One row per CSV payload: ``payload_id, header, rows`` (records cut or
    padded to the header width)."""
    ship_package(payloads.sparkSession)
    return payloads.select("payload_id", _split_csv_udf(F.col("body"), F.col("encoding")).alias("c")).select(
        "payload_id", F.col("c.header").alias("header"), F.coalesce(F.col("c.rows"), F.array()).alias("rows")
    )


def csv_records(docs: DataFrame) -> DataFrame:
    """One row per data record: ``payload_id, row_idx, fields``."""
    return docs.select("payload_id", F.posexplode("rows").alias("row_idx", "fields")).select(
        "payload_id", F.col("row_idx").cast("int"), "fields"
    )


def parse_csv_payloads(docs: DataFrame) -> DataFrame:
    """Long form: one row per (payload, record, header field) with the raw
    field text."""
    r = docs.select("payload_id", "header", F.posexplode("rows").alias("row_idx", "fields"))
    return r.select(
        "payload_id",
        F.col("row_idx").cast("int"),
        F.posexplode(F.arrays_zip(F.col("header").alias("h"), F.col("fields").alias("v"))).alias("field_idx", "z"),
    ).select("payload_id", "row_idx", F.col("field_idx").cast("int"), F.col("z.h").alias("header_name"),
             F.col("z.v").alias("value"))


def na_to_null(value: Column, na_values: Sequence[str] = NA_TOKENS) -> Column:
    return F.when(value.isin(*na_values), F.lit(None).cast("string")).otherwise(value)


def infer_column_types(cells: DataFrame, na_values: Sequence[str] = NA_TOKENS) -> DataFrame:
    """Narrowest of boolean, long, double and string for each column of each
    payload, after NA tokens become null; all-null columns are double."""
    v = na_to_null(F.col("value"), na_values)
    c = cells.select("payload_id", "header_name", v.alias("v"))
    agg = c.groupBy("payload_id", "header_name").agg(
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.bool_and(F.coalesce(F.col("v").isin(*BOOL_TOKENS), F.lit(True))).alias("is_bool"),
        F.bool_and(F.coalesce(F.when(F.col("v").isNotNull(), F.col("v").rlike(_LONG) & F.col("v").try_cast("long").isNotNull()), F.lit(True))).alias(
            "is_long"
        ),
        F.bool_and(F.coalesce(F.col("v").rlike(_DOUBLE), F.lit(True))).alias("is_double"),
        F.count("v").alias("non_null"),
    )
    t = (
        F.when(F.col("non_null") == 0, "double")
        .when(F.col("is_bool"), "boolean")
        .when(F.col("is_long"), "long")
        .when(F.col("is_double"), "double")
        .otherwise("string")
    )
    return agg.select("payload_id", "header_name", t.alias("inferred_type"), F.col("null_count").cast("long"))


def strip_whitespace(cells: DataFrame) -> DataFrame:
    """Every cell stripped of leading and trailing Unicode white space."""
    s = strip("value")
    return cells.select(
        "payload_id", "row_idx", "field_idx", s.alias("value"), F.coalesce(s != F.col("value"), F.lit(False)).alias("changed")
    )


def lowercase_columns(docs: DataFrame) -> DataFrame:
    """Lower-cased header names per payload and whether two collide."""
    h = docs.select("payload_id", F.posexplode("header").alias("field_idx", "name")).select(
        "payload_id", F.col("field_idx").cast("int"), F.lower("name").alias("new_name")
    )
    counts = h.groupBy("payload_id", "new_name").agg(F.count(F.lit(1)).alias("n"))
    return h.join(counts, ["payload_id", "new_name"]).select(
        "payload_id", "field_idx", "new_name", (F.col("n") > 1).alias("collides")
    )


def drop_duplicate_rows(records: DataFrame) -> DataFrame:
    """The first record (lowest ``row_idx``) of each group of whole-record
    duplicates within a payload, with the group size.  Grouping on the field
    array treats nulls as equal."""
    g = records.groupBy("payload_id", "fields").agg(
        F.min("row_idx").alias("row_idx"), F.count(F.lit(1)).cast("int").alias("copies")
    )
    return g.select("payload_id", "row_idx", "copies")


def table_facts(docs: DataFrame) -> DataFrame:
    """Row and column counts and empty-value flags per payload, with NA
    tokens as null."""
    na = F.array(*[F.lit(x) for x in NA_TOKENS])
    blank = f"^{WHITESPACE_CLASS}*$"
    return docs.select(
        "payload_id",
        "header",
        F.size("rows").cast("long").alias("row_count"),
        F.coalesce(F.size("header"), F.lit(0)).cast("int").alias("column_count"),
        F.exists("rows", lambda r: F.exists(r, lambda v: v.isNull() | F.array_contains(na, v))).alias("has_nulls"),
        F.exists("rows", lambda r: F.exists(r, lambda v: v.isNotNull() & ~F.array_contains(na, v) & v.rlike(blank))).alias(
            "has_blank"
        ),
    )


def messages(*pairs: tuple[Column, Column]) -> Column:
    return F.filter(F.array(*[F.when(c, m) for c, m in pairs]), lambda x: x.isNotNull())


def validate_table(
    docs: DataFrame, min_rows: int | None = 1, max_rows: int | None = None, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Row-count and required-column verdict per payload."""
    f = table_facts(docs)
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.filter(F.array(*[F.lit(c) for c in required_columns]).cast("array<string>"),
                       lambda c: ~F.array_contains(header, c))
    rules = [((F.col("row_count") == 0) | (F.col("column_count") == 0), F.lit("CSV file is empty"))]
    if min_rows is not None:
        rules.append((F.col("row_count") < min_rows,
                      F.format_string("CSV has %d rows, minimum required is %d", F.col("row_count"), F.lit(min_rows))))
    if max_rows is not None:
        rules.append((F.col("row_count") > max_rows,
                      F.format_string("CSV has %d rows, maximum allowed is %d", F.col("row_count"), F.lit(max_rows))))
    rules.append((F.size(missing) > 0,
                  F.concat(F.lit("CSV is missing required columns: "), F.array_join(F.array_sort(missing), ", "))))
    errors = messages(*rules)
    return f.select(
        "payload_id",
        "row_count",
        "column_count",
        missing.alias("missing_columns"),
        errors.alias("errors"),
        (F.size(errors) == 0).alias("is_valid"),
        "has_nulls",
        "has_blank",
    )


def validate_empty_values(docs: DataFrame, allow_empty_values: bool = False) -> DataFrame:
    """Null or blank cells per payload; an error when empties are not allowed."""
    f = table_facts(docs)
    has = F.col("has_nulls") | F.col("has_blank")
    err = F.when(has & F.lit(not allow_empty_values), F.lit("CSV contains empty values but allow_empty_values is False"))
    return f.select("payload_id", "has_nulls", "has_blank", has.alias("has_empty_values"), err.alias("error"),
                    err.isNull().alias("is_valid"))


# ------------------------------------------------------------------- JSON

_JSON_SCHEMA = T.StructType(
    [
        T.StructField("parsed", T.BooleanType()),
        T.StructField("value_json", T.StringType()),
        T.StructField("root_type", T.StringType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("has_null", T.BooleanType()),
        T.StructField(
            "flat",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value_json", T.StringType())])),
        ),
    ]
)


def _json_facts(text: str | None, max_depth: int | None = None) -> dict:
    ok, value = pp.parse_json(text)
    if not ok:
        return {"parsed": False, "value_json": None, "root_type": None, "keys": None, "has_null": None, "flat": None}
    rt = pp.json_type(value)
    keys = list(value.keys()) if rt == "object" else None
    if rt == "object":
        has_null = any(v is None for v in value.values())
    elif rt == "array":
        has_null = any(v is None for v in value)
    else:
        has_null = False
    flat = [{"key": k, "value_json": v} for k, v in pp.flatten(value, max_depth)] if rt == "object" else None
    return {"parsed": True, "value_json": pp.compact(value), "root_type": rt, "keys": keys, "has_null": has_null,
            "flat": flat}


@pandas_udf(_JSON_SCHEMA)
def _json_udf(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for text, max_depth in slices(*batch):
            found = [_json_facts(t, None if pd.isna(d) else int(d)) for t, d in zip(text, max_depth)]
            yield pd.DataFrame(found, columns=["parsed", "value_json", "root_type", "keys", "has_null", "flat"])


def json_documents(payloads: DataFrame, max_depth: Column | None = None) -> DataFrame:
    """One row per JSON payload: decoded text and the parse facts.  ``max_depth``
    says for each payload how many nested levels its flattened keys open (null: all)."""
    ship_package(payloads.sparkSession)
    depth = F.lit(None).cast("int") if max_depth is None else max_depth
    dec = payloads.select(
        "payload_id", "request_id", _decode_udf(F.col("body"), F.col("encoding"))["text"].alias("text"), depth.alias("depth")
    )
    return dec.select("payload_id", "request_id", "text", _json_udf(F.col("text"), F.col("depth")).alias("j"))


def read_json_payloads(docs: DataFrame) -> DataFrame:
    return docs.select("payload_id", F.coalesce("j.parsed", F.lit(False)).alias("parsed"), F.col("j.value_json").alias("value_json"))


def flatten_json(docs: DataFrame) -> DataFrame:
    return docs.select("payload_id", F.inline("j.flat")).select("payload_id", "key", "value_json")


def validate_json(
    docs: DataFrame, max_size_bytes: int | None = 1048576, required_fields: Sequence[str] = ("id",),
    allow_null_values: bool = False,
) -> DataFrame:
    """Parse, size, required-key and null-value verdict per JSON payload."""
    parsed = F.coalesce(F.col("j.parsed"), F.lit(False))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    is_obj = F.col("j.root_type") == "object"
    keys = F.coalesce(F.col("j.keys"), F.array().cast("array<string>"))
    req = F.array(*[F.lit(x) for x in required_fields]).cast("array<string>")
    missing = F.when(is_obj, F.array_sort(F.filter(req, lambda k: ~F.array_contains(keys, k)))).otherwise(
        F.array().cast("array<string>")
    )
    rules = []
    if max_size_bytes is not None:
        rules.append(size > max_size_bytes)
    if required_fields:
        rules.append(is_obj & (F.size(missing) > 0))
    if not allow_null_values:
        rules.append(F.coalesce(F.col("j.has_null"), F.lit(False)))
    n_err = sum((F.coalesce(r, F.lit(False)).cast("int") for r in rules), F.lit(0))
    errors = F.when(~parsed, F.lit(1)).otherwise(n_err)
    warnings = F.when(parsed & ~is_obj, F.lit(1)).otherwise(F.lit(0))
    return docs.select(
        "payload_id",
        parsed.alias("valid_json"),
        size.alias("data_size_bytes"),
        F.when(parsed, missing).otherwise(F.array().cast("array<string>")).alias("missing_fields"),
        errors.cast("int").alias("error_count"),
        warnings.cast("int").alias("warning_count"),
        (errors == 0).alias("is_valid"),
    )


# ------------------------------------------------------------ redelivery


def first_deliveries(payloads: DataFrame) -> DataFrame:
    """Payloads with redeliveries (same request and bytes) removed, keeping
    the lowest payload id.  The body is hashed so the grouping shuffles a
    digest, not the bytes."""
    digest = F.sha2(F.col("body"), 256)
    keep = payloads.select("payload_id", "request_id", digest.alias("h")).groupBy("request_id", "h").agg(
        F.min("payload_id").alias("payload_id")
    )
    return payloads.join(keep.select("payload_id"), "payload_id", "left_semi")


def payload_redelivery_dedupe(payloads: DataFrame) -> DataFrame:
    """One row per (request, bytes) group: the first delivery (earliest
    received, then lowest id), the group size and the dropped ids."""
    digest = F.sha2(F.col("body"), 256)
    g = payloads.select("payload_id", "request_id", "received_at", digest.alias("h"),
                        F.octet_length("body").alias("n")).groupBy("request_id", "h", "n").agg(
        F.min(F.struct("received_at", "payload_id")).alias("first"),
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.collect_list("payload_id").alias("ids"),
    )
    kept = F.col("first.payload_id")
    return g.select(
        kept.alias("kept_payload_id"),
        "copies",
        F.array_sort(F.filter("ids", lambda i: i != kept)).alias("dropped"),
    )
