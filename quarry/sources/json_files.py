"""JSON files, one value each, from any storage that Spark reads."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.payloads import json_documents


def read_json_files(spark: SparkSession, path: str, expected_keys: Sequence[str] = ()) -> DataFrame:
    """One row per file in the folder ``path`` (or of a glob): ``path, is_valid,
    value_json, missing_keys, warning_count``.

    Files are UTF-8; invalid bytes become U+FFFD.  Damaged and empty files keep their
    row with a null value.  Keys of ``expected_keys`` that an object lacks, and values
    that are no object, are warnings and leave a file valid.
    """
    # the file source lists empty files but reads no row from them
    found = spark.read.format("binaryFile").load(path)
    listed = spark.createDataFrame(pa.table({"file": pa.array(found.inputFiles(), pa.string())}))
    # paths are listed as URIs (file:///a%20b), but the rows name them plainly (file:/a b)
    plain = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    listed = listed.select(F.regexp_replace(plain, "^([A-Za-z0-9.+-]+):///", "$1:/").alias("path"))
    files = listed.join(found.select("path", "content"), "path", "left")
    files = files.select(F.col("path").alias("payload_id"), F.coalesce("content", F.lit(b"")).alias("body"))
    files = files.withColumns({"request_id": F.lit(None).cast("long"), "encoding": F.lit("utf-8")})
    parsed, keys = F.coalesce("j.parsed", F.lit(False)), F.col("j.keys")
    expected = F.array_sort(F.array(*map(F.lit, dict.fromkeys(expected_keys))).cast("array<string>"))
    missing = F.coalesce(F.array_except(expected, keys), F.array().cast("array<string>"))
    warned = parsed & ((F.size(missing) > 0) | (F.col("j.root_type") != "object"))
    return json_documents(files).select(
        F.col("payload_id").alias("path"),
        parsed.alias("is_valid"),
        F.col("j.value_json").alias("value_json"),
        missing.alias("missing_keys"),
        warned.cast("int").alias("warning_count"),
    )
