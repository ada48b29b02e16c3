"""The live throttle equals the batch replay.  All calls are made up."""

from __future__ import annotations

import datetime as dt
import random
import time

import pytest

from quarry.operators.stateful import throttle
from quarry.streaming.throttle import stream_throttle

CALLS = "call_id long, ts timestamp, client_ip string, forwarded_for string, api_key string, path string"


def made_up_calls(rng):
    moments = [rng.choice([rng.uniform(0, 40), rng.uniform(4000, 4020), rng.uniform(90_000, 90_100), 90_050]) for _ in range(900)]
    start = dt.datetime(2026, 1, 1)
    return [
        (k, start + dt.timedelta(seconds=t), rng.choice(["a", "a", "a", "b", None]), rng.choice([None, "", " c , d"]), None, rng.choice(["/ingest", "/ingest", "/health"]))
        for k, t in enumerate(sorted(moments))
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_any_batches_and_a_restart_give_the_batch_result(spark, tmp_path, shuffled):
    rng = random.Random(4)
    rows = made_up_calls(rng)
    expected = sorted(map(str, throttle(spark.createDataFrame(rows, CALLS)).collect()))
    if shuffled:
        rng.shuffle(rows)
    source, base = f"{tmp_path}/calls", f"{tmp_path}/run"
    for k in range(0, 900, 300):
        spark.createDataFrame(rows[k : k + 300], CALLS).coalesce(1).write.mode("append").parquet(source)
        if k == 300:  # the stream stops after two batches and later goes on
            stream_throttle(spark, source, base, max_files_per_trigger=1)
        time.sleep(1.1)
    found = stream_throttle(spark, source, base, max_files_per_trigger=1)
    assert sorted(map(str, found.collect())) == expected
    state = spark.read.format("statestore").option("stateVarName", "bucket").load(f"{base}/checkpoint")
    if not shuffled:
        decided = spark.read.parquet(f"{base}/decisions")
        assert decided.where("in_order").count() == 900
    assert state.count() <= 4


def test_idle_clients_are_forgotten(spark, tmp_path):
    source, base = f"{tmp_path}/calls", f"{tmp_path}/run"
    for k, hours in enumerate((0, 5)):
        row = (k, dt.datetime(2026, 1, 1, hours), f"client{k}", None, None, "/ingest")
        spark.createDataFrame([row], CALLS).coalesce(1).write.mode("append").parquet(source)
        stream_throttle(spark, source, base)
        time.sleep(1.1)
    state = spark.read.format("statestore").option("stateVarName", "bucket").load(f"{base}/checkpoint")
    assert [r.key.key for r in state.collect()] == ["client1"]
