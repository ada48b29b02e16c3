"""Bounded, repeatable samples of labelled rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def per_class(rows: DataFrame, class_col: str, id_col: str, count: int) -> DataFrame:
    """Up to ``count`` rows of each class, those with the lowest id hashes.

    Tasks keep their own lowest rows first, so a class that holds most of the
    table sends no more than ``count`` rows from each.
    """
    order = Window.partitionBy(class_col).orderBy(F.xxhash64(id_col), id_col)
    return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= count).drop("_rank")
