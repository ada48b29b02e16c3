"""Reading the input tables of a deployment: one Parquet dataset per table
under a folder, e.g. ``<folder>/attempts.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_source(folder: str, name: str) -> str:
    """Path of a table for a file stream.  A stream watches a folder or a
    glob; the brace glob matches the table whether it is stored as one file
    or as a folder of files, and nothing else beside it."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"
