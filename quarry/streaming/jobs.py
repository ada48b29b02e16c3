"""Structured Streaming jobs: live ledger metrics and the completion-event
consumer.

Both read their input folder as a file stream, keep their progress in a
checkpoint folder, and write each micro-batch under a folder named for its
batch id.  A batch replayed after a failure overwrites its own folder, so
the written result is the same however often the query is stopped and
restarted; readers take, for every key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import normalise_label


def _run(stream: DataFrame, mode: str, checkpoint: str, out: str) -> None:
    """Run a stream until its available input is consumed, writing each
    micro-batch to its own folder under ``out``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def latest_per_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The row of the latest batch for each key of a batch-partitioned
    result folder (``max_by`` per key; no sort of the whole table)."""
    df = spark.read.parquet(out)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return agg.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


# ------------------------------------------------------------ live metrics


def stream_metrics(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    out: str,
    window: str = "5 minutes",
    watermark: str = "6 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Attempt counts, error ratio and a duration histogram per adapter in
    event-time tumbling windows, over the ledger folder ``source`` read as a
    stream.  Rows up to ``watermark`` late are still counted.  Returns the
    final windows."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    s = reader.parquet(source)
    d = F.col("duration_ms")
    agg = (
        s.withWatermark("created_at", watermark)
        .groupBy(F.window("created_at", window).alias("w"), normalise_label("adapter_type").alias("adapter_type"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("status") == "error").alias("errors"),
            F.sum(F.when(d.isNotNull(), d / F.lit(1000.0))).alias("duration_sum_s"),
            F.count_if(d.isNotNull() & (d <= 1000)).alias("le_1s"),
            F.count_if(d.isNotNull() & (d <= 10000)).alias("le_10s"),
        )
        .select(F.col("w.start").alias("window_start"), "adapter_type", "attempts", "errors", "duration_sum_s", "le_1s", "le_10s")
    )
    _run(agg, "update", checkpoint, out)
    res = latest_per_key(spark, out, ["window_start", "adapter_type"])
    return res.select(
        "window_start",
        "adapter_type",
        "attempts",
        F.col("errors").cast("long"),
        (F.col("errors") / F.col("attempts")).alias("error_ratio"),
        F.coalesce("duration_sum_s", F.lit(0.0)).alias("duration_sum_s"),
        F.col("le_1s").cast("long"),
        F.col("le_10s").cast("long"),
    )


# -------------------------------------------------------- event consumer

EVENT_COLUMNS = ("correlation_id", "source_id", "adapter", "status", "duration_ms")


def consume_events(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    out: str,
    dead_letters: str,
    handler: Callable[[DataFrame, int], None] | None = None,
    dedupe_watermark: str = "1 day",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume completion events from the earliest data: drop redelivered
    messages (same partition and offset), parse the event time, hand each
    micro-batch to ``handler``, and send unparsable events to
    ``dead_letters``.  Returns one row per distinct message."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    s = reader.parquet(source)
    deduped = s.withWatermark("published_at", dedupe_watermark).dropDuplicatesWithinWatermark(
        ["kafka_partition", "msg_offset"]
    )
    parsed = deduped.withColumn("event_ts", F.try_to_timestamp(F.col("event_time")))

    def split(batch: DataFrame, batch_id: int) -> None:
        bad = batch.filter(F.col("event_ts").isNull())
        bad.drop("event_ts").write.mode("overwrite").parquet(f"{dead_letters}/batch_id={batch_id}")
        good = batch.filter(F.col("event_ts").isNotNull()).select(
            "kafka_partition", "msg_offset", *EVENT_COLUMNS, "event_ts"
        )
        if handler is not None:
            handler(good, batch_id)
        good.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    q = (
        parsed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(split)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    res = spark.read.parquet(out)
    # a message replayed in a later batch after a restart is still one row
    first = res.groupBy("kafka_partition", "msg_offset").agg(
        F.min_by(F.struct(*EVENT_COLUMNS, "event_ts"), F.col("batch_id")).alias("r")
    )
    return first.select(
        "kafka_partition", "msg_offset", *[F.col(f"r.{c}").alias(c) for c in (*EVENT_COLUMNS, "event_ts")]
    )
