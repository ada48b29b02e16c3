"""A fixed-size bitmap of ids that lets a scan skip most rows it won't need."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def keep_likely(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Rows whose long id may be in the one-column table ``ids``.

    The ids are folded into ``BITS`` bits, so what is broadcast never passes
    ``BITS / 32`` small rows however many ids there are.  Some other rows stay
    too, since ids share bits; an exact join must follow.  Null ids go.
    """
    bitmap = ids.toDF("_id").select(
        F.floor(F.pmod("_id", F.lit(BITS)) / 32).alias("_word"),
        F.expr("shiftleft(1L, cast(_id & 31 as int))").alias("_bit"),
    )
    bitmap = bitmap.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    word = F.floor(F.pmod(id_col, F.lit(BITS)) / 32)
    set_bit = F.expr(f"shiftright(_bits, cast({id_col} & 31 as int)) & 1L") == 1
    return rows.withColumn("_word", word).join(F.broadcast(bitmap), "_word").where(set_bit).drop("_word", "_bits")


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column is called so."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def mark_likely(rows: DataFrame, key: Column, ids: DataFrame, mark: str) -> DataFrame:
    """Add the boolean column ``mark``: whether a row's long ``key`` may be in the
    one-column table ``ids``.  Every row stays, and every id's rows are marked;
    some others are marked too, the more, the more ids there are."""
    slot, part = unused_name(rows, "slot"), unused_name(rows, "part")
    bitmap = ids.toDF("id").select(F.expr(f"pmod(id, {BITS}L) div 64").alias(part), F.expr("shiftleft(1L, cast(id & 63 as int))").alias("bit"))
    bitmap = bitmap.groupBy(part).agg(F.bit_or("bit").alias(mark))
    marked = rows.withColumn(slot, key).withColumn(part, F.expr(f"pmod(`{slot}`, {BITS}L) div 64"))
    marked = marked.join(F.broadcast(bitmap), part, "left")
    found = F.expr(f"shiftrightunsigned(`{mark}`, cast(`{slot}` & 63 as int)) & 1L = 1L")
    return marked.withColumn(mark, F.coalesce(found, F.lit(False))).drop(slot, part)


def collect_bitmap(ids: DataFrame, bits: int = 1 << 27) -> np.ndarray:
    """The same kind of bitmap as bytes on the driver, ``bits / 8`` of them."""
    slot = F.pmod(ids.columns[0], F.lit(bits)) + 1
    parts = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bitmap = np.zeros((bits >> 15, 4096), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def in_bitmap(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each 64-bit id may be in the table that the bitmap is of."""
    slot = ids.view(np.int64) & (8 * len(bitmap) - 1)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
