"""Streams equal their batch counterparts across several micro-batches and
a restart from the checkpoint; the ledger sink never stores an id twice."""

from __future__ import annotations

import datetime
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from quarry.sources.tables import read_table
from quarry.streaming.jobs import consume_events, stream_metrics


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files one after another in ``_order``, so a
    file stream (which takes files by modification time) sees several
    micro-batches in that order."""
    bounds = df.approxQuantile("_order_num", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col("_order_num") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("_order_num") <= edges[i + 1])
        part.drop("_order", "_order_num").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def test_stream_metrics_equal_batch_and_survive_restart(spark, small_dir):
    attempts = read_table(spark, small_dir, "attempts")
    work = tempfile.mkdtemp(prefix="quarry-test-")
    src = os.path.join(work, "ledger")
    split_into_files(attempts.withColumn("_order", F.col("id")).withColumn("_order_num", F.col("id").cast("double")), src, 4)
    ck, out = os.path.join(work, "ck"), os.path.join(work, "out")
    files = sorted((f for f in os.listdir(src) if f.endswith(".parquet")), key=lambda f: os.stat(os.path.join(src, f)).st_mtime)
    # first run sees two files, the restart picks up the rest
    first = os.path.join(work, "first")
    os.makedirs(first)
    for f in files[:2]:
        os.link(os.path.join(src, f), os.path.join(first, f))
    stream_metrics(spark, first, ck, out, max_files_per_trigger=1)
    for f in files[2:]:
        os.link(os.path.join(src, f), os.path.join(first, f))
    res = stream_metrics(spark, first, ck, out, max_files_per_trigger=1)
    assert len(os.listdir(out)) >= 4
    batch = (
        attempts.groupBy(F.window("created_at", "5 minutes").start.alias("window_start"),
                         F.lower(F.trim("adapter_type")).alias("adapter_type"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == "error").alias("errors"))
    )
    got = {(r.window_start, r.adapter_type): (r.attempts, r.errors) for r in res.collect()}
    want = {(r.window_start, r.adapter_type): (r.attempts, r.errors) for r in batch.collect()}
    assert got == want


def test_consumer_handles_each_message_once(spark, small_dir):
    events = read_table(spark, small_dir, "completion_events")
    work = tempfile.mkdtemp(prefix="quarry-test-")
    src = os.path.join(work, "topic")
    split_into_files(events.withColumn("_order", F.col("published_at")).withColumn("_order_num", F.unix_micros("published_at").cast("double")), src, 3)
    seen = []
    res = consume_events(
        spark, src, os.path.join(work, "ck"), os.path.join(work, "out"), os.path.join(work, "dead"),
        handler=lambda df, batch_id: seen.append(batch_id), max_files_per_trigger=1,
    )
    again = consume_events(spark, src, os.path.join(work, "ck"), os.path.join(work, "out"), os.path.join(work, "dead"))
    keys = [(r.kafka_partition, r.msg_offset) for r in res.collect()]
    assert len(keys) == len(set(keys))
    dead = spark.read.parquet(os.path.join(work, "dead")).count()
    distinct = events.select("kafka_partition", "msg_offset").distinct().count()
    assert len(keys) + dead == distinct
    assert again.count() == len(keys)
    assert len(seen) >= 3
