"""Sharding of documents into parts of equal bytes by Karmarkar-Karp differencing.

Documents with equal texts form groups that stay together.  Differencing keeps
partial partitions and always merges the two with the largest spread, the heavy
shards of one onto the light shards of the other.  Tasks difference their own
groups first; the driver then merges one partial partition per task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialise, ship_package

GROUPS_PER_TASK = 100_000
PIECE_ROWS = 1_000_000


def difference(parts: np.ndarray) -> np.ndarray:
    """Merge partial partitions (a row of shard sums each) into one.

    Returns, for each row and each of its shards, the shard of the merged
    partition that takes it.
    """
    count, shards = parts.shape
    if not count:
        return np.zeros((0, shards), np.int64)
    sums = np.zeros((2 * count - 1, shards), np.int64)
    order = np.argsort(-parts, 1, kind="stable")
    sums[:count] = np.take_along_axis(parts, order, 1)
    heap = [(int(s[-1] - s[0]), k) for k, s in enumerate(sums[:count])]
    heapq.heapify(heap)
    children = np.zeros((count - 1, 2), np.int64)
    places = np.zeros((count - 1, shards), np.int64)
    for node in range(count, 2 * count - 1):
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        merged = sums[a] + sums[b][::-1]
        by_size = np.argsort(-merged, kind="stable")
        sums[node] = merged[by_size]
        children[node - count] = a, b
        places[node - count][by_size] = np.arange(shards)
        heapq.heappush(heap, (int(sums[node][-1] - sums[node][0]), node))
    final = np.zeros((2 * count - 1, shards), np.int64)
    final[-1] = np.arange(shards)
    for node in range(2 * count - 2, count - 1, -1):
        a, b = children[node - count]
        final[a] = final[node][places[node - count]]
        final[b] = final[a][::-1]
    out = np.zeros((count, shards), np.int64)
    np.put_along_axis(out, order, final[:count], 1)
    return out


def _difference_task(shards: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = pd.concat(list(batches), ignore_index=True)
        if not len(groups):
            return
        groups = groups.sort_values(["bytes", "_text", "_sum", "_piece"], ascending=False, ignore_index=True)
        parts = np.zeros((len(groups), shards), np.int64)
        parts[:, 0] = groups["bytes"]
        yield groups.assign(task=TaskContext.get().partitionId(), place=difference(parts)[:, 0])

    return run


def balanced_shards(docs: DataFrame, shards: int = 8, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Adds ``size`` (UTF-8 bytes plus one), ``text_crc32``, ``shard`` and ``slot``,
    the row's place in its shard, without gaps from 0.  Existing columns of these
    names are replaced; all others are kept.

    Equal texts share a shard, null texts too.  Only a group with more bytes than
    half a shard's fair share is cut into pieces by id, since no balance could
    hold otherwise; fewer than ``2 * shards`` groups can be so large.  Null texts
    count one byte and have a null checksum.  Repeated rows are rows of their
    own; no rows give no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    added = ["size", "text_crc32", "shard", "slot"]
    docs = docs.drop(*added)
    group = ["_text", "_sum", "size"]
    text_crc32 = F.crc32(F.col(text_col).cast("binary"))
    sized = docs.select(
        F.struct("*").alias("_whole"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1).alias("size"),
        text_crc32.alias("text_crc32"),
        F.when(F.col(text_col).isNotNull(), F.xxhash64(text_col)).otherwise(0).alias("_text"),
        F.coalesce(text_crc32, F.lit(-1)).alias("_sum"),
        F.xxhash64(id_col, text_col).alias("_row"),
    )
    slim = materialise(sized.select(*group, "_row"), "text_hashes")
    groups = slim.groupBy(*group).agg(F.count("*").alias("rows")).withColumn("bytes", F.col("rows") * F.col("size"))
    total, rows, count = groups.agg(F.sum("bytes"), F.sum("rows"), F.count("*")).first()
    share = (total or 0) // shards + 1
    large = groups.where(F.col("bytes") > share // 2)
    large = large.withColumn("_pieces", (F.col("bytes") * 64 / share + F.col("rows") / PIECE_ROWS).cast("int") + 1)
    large = spark.createDataFrame(large.select(*group, "_pieces").collect(), "_text long, _sum long, size long, _pieces int")

    def cut(table: DataFrame) -> DataFrame:
        piece = F.coalesce(F.pmod("_row", "_pieces"), F.lit(0)).cast("int")
        return table.join(F.broadcast(large), group, "left").withColumn("_piece", piece).drop("_pieces")

    units = cut(slim).groupBy(*group, "_piece").agg(F.count("*").alias("rows"))
    units = units.withColumn("bytes", F.col("rows") * F.col("size"))
    tasks = (count or 0) // GROUPS_PER_TASK + 1
    placed = units.repartition(tasks, "_text", "_piece").mapInPandas(
        _difference_task(shards), "_text long, _sum long, size long, _piece int, rows long, bytes long, task int, place int"
    )
    placed = materialise(placed, "placed_groups")

    sums = placed.groupBy("task", "place").agg(F.sum("bytes").alias("bytes")).toPandas()
    names = np.unique(sums["task"])
    parts = np.zeros((len(names), shards), np.int64)
    parts[np.searchsorted(names, sums["task"]), sums["place"]] = sums["bytes"]
    merged = difference(parts)
    final = [(int(t), p, int(merged[k, p])) for k, t in enumerate(names) for p in range(shards)]
    final = spark.createDataFrame(final, "task int, place int, shard int")
    buckets = (rows or 0) // PIECE_ROWS + 32
    placed = placed.join(F.broadcast(final), ["task", "place"]).select(*group, "_piece", "shard")

    def deal(table: DataFrame) -> DataFrame:
        # buckets hold rows whatever their text, so a text with many copies is numbered by many tasks
        bucket = F.pmod(F.xxhash64("_row"), F.lit(buckets))
        return cut(table).join(placed, [*group, "_piece"]).withColumn("_bucket", bucket)

    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = deal(slim).groupBy("shard", "_bucket").agg(F.count("*").alias("rows"))
    starts = starts.select("shard", "_bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("shard", "_bucket").orderBy("_row", "_text")
    return (
        deal(sized)
        .join(starts, ["shard", "_bucket"])
        .withColumn("slot", (F.col("_start") + F.row_number().over(inside) - 1).cast("long"))
        .select("_whole.*", *added)
    )
