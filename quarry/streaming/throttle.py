"""Rate limiting of API calls as they arrive, with each client's token bucket kept
in the stream's state.

A call is decided by the state at once.  A call that comes after a later one of its
client (or after the client was forgotten) would have changed decisions already
made.  The stream marks such calls or leaves them out; reading the result then
replays the calls of just those clients in order.  So the result never depends on
how the calls were cut into batches, and stays a plain lookup for all other clients.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from quarry.functions.time import MICROS_PER_SECOND, micros
from quarry.operators.stateful import EXEMPT_PATHS, client_key, is_exempt, throttle
from quarry.session import ship_package

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DECISIONS = "call_id long, key string, allowed boolean, remaining int, reset_us long, in_order boolean"


class TokenBuckets(StatefulProcessor):
    """The bucket of one client: tokens left after its latest call, and that call."""

    def __init__(self, per_window: int, window_seconds: int, burst: int, idle_seconds: int):
        self.rate, self.window_us = per_window / window_seconds, window_seconds * MICROS_PER_SECOND
        self.burst, self.idle_ms = float(burst), idle_seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.bucket = handle.getValueState("bucket", "tokens double, t long, call_id long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        # only the numbers of one client's calls in one micro-batch are held
        calls = pd.concat([part[["t", "call_id", "exempt"]] for part in rows]).sort_values(["t", "call_id"])
        known = self.bucket.get() if self.bucket.exists() else None
        tokens, last = (known[0], (known[1], known[2])) if known else (self.burst, None)
        decided = []
        for t, call_id, exempt in calls.itertuples(index=False):
            if exempt:
                decided.append((call_id, key[0], True, None, None, True))
            elif last is not None and (t, call_id) < last:
                decided.append((call_id, key[0], False, None, None, False))
            else:
                if last is not None:
                    tokens = min(self.burst, tokens + (t - last[0]) / MICROS_PER_SECOND * self.rate)
                allowed = tokens >= 1
                tokens -= allowed
                last = (t, call_id)
                decided.append((call_id, key[0], allowed, math.floor(tokens), t + self.window_us, True))
        if last is not None:
            if known is None:
                self.handle.registerTimer(last[0] // 1000 + self.idle_ms + 1)
            self.bucket.update((float(tokens), int(last[0]), int(last[1])))
        names = ["call_id", "key", "allowed", "remaining", "reset_us", "in_order"]
        yield pd.DataFrame(decided, columns=names).astype({"remaining": "Int32", "reset_us": "Int64"})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        """Forget an idle client, or look again when it will have been idle."""
        forget_at = self.bucket.get()[1] // 1000 + self.idle_ms + 1
        if forget_at <= timerValues.getCurrentWatermarkInMs():
            self.bucket.clear()
        else:
            self.handle.registerTimer(forget_at)
        return iter([])

    def close(self) -> None:
        pass


def stream_throttle(
    spark: SparkSession,
    source: str,
    base: str,
    *,
    limit_by: str = "ip",
    requests_per_window: int = 100,
    window_seconds: int = 60,
    burst_size: int = 100,
    idle_seconds: int = 3600,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Decide all calls in ``source`` that the stream with its checkpoint under ``base``
    has not seen yet, then return the decisions of all calls, as :func:`throttle` does.

    Clients without a call for ``idle_seconds``, in the calls' own time, are forgotten;
    their bucket would be full again.
    """
    if idle_seconds < burst_size / requests_per_window * window_seconds:
        raise ValueError("a client may only be forgotten once its bucket is full")
    ship_package(spark)
    session = spark.newSession()  # the state store is chosen for this stream alone
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    reader = session.readStream.schema(session.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    calls = reader.parquet(source).withWatermark("ts", "10 minutes")
    calls = calls.select("call_id", client_key(limit_by).alias("key"), micros("ts").alias("t"), is_exempt(EXEMPT_PATHS).alias("exempt"), "ts")
    processor = TokenBuckets(requests_per_window, window_seconds, burst_size, idle_seconds)
    decided = calls.groupBy("key").transformWithStateInPandas(processor, DECISIONS, "append", "eventTime")

    def write(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{base}/decisions/batch={batch}")

    query = decided.writeStream.option("checkpointLocation", f"{base}/checkpoint").foreachBatch(write).trigger(availableNow=True)
    query.start().awaitTermination()

    seen = spark.read.schema(f"{DECISIONS}, batch long").parquet(f"{base}/decisions").where("in_order")
    history = spark.read.parquet(source).withColumn("key", client_key(limit_by))
    late = history.join(seen.select("call_id"), "call_id", "left_anti").select(F.col("key").alias("late_key")).distinct()
    again = F.col("key").eqNullSafe(F.col("late_key"))
    replayed = throttle(
        history.join(late, again, "left_semi").drop("key"), limit_by, requests_per_window, window_seconds, burst_size
    )
    settled = seen.join(late, again, "left_anti").withColumn("reset", F.timestamp_micros("reset_us"))
    return settled.select(replayed.columns).unionByName(replayed)
