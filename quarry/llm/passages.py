"""Removing passages that occurred earlier in the corpus.

Every window of ``window`` words owns an anchor, the run inside it with the least
hash, so equal windows meet wherever their anchor is sent.  Only stretches whose
anchor occurs more than once are sent.  A shard indexes the distinct stretches it
got and searches each window backwards; windows that also start earlier go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.bitmap import collect_bitmap, in_bitmap
from quarry.llm.fm_index import FmIndex
from quarry.llm.words import shingle_hashes, text_slices, word_hashes
from quarry.session import materialise, ship_package

SHARD_ROWS = 40_000
SALTS = 64


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text with the first and the last window that each owns."""
    if len(words) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = shingle_hashes(words, window // 2)
    width = window - window // 2 + 1
    at = np.lib.stride_tricks.sliding_window_view(runs, width).argmin(1) + np.arange(len(runs) - width + 1)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return runs[at[first]], first, np.append(first[1:], len(at)) - 1


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    for start, end, data, offsets in text_slices(batch.column(1)):
        words, ranges = word_hashes(data, offsets)
        for row in range(start, end):
            yield row, words[ranges[row - start] : ranges[row - start + 1]]


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for row, words in _texts(batch):
                held.append(stretches(words, window)[0])
                size += len(held[-1])
                if size > 1 << 19 or row + 1 == batch.num_rows:
                    values, counts = np.unique(np.concatenate(held), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["anchor", "n"])
                    held, size = [], 0

    return run


def _shared(window: int, bitmap, hot: np.ndarray, want_hot: bool):
    """Stretches whose anchor may occur elsewhere: the frequent ones or the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "doc", "start", "words"]
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            rows: list[tuple] = []
            for row, words in _texts(batch):
                anchors, first, last = stretches(words, window)
                chosen = np.flatnonzero(in_bitmap(bitmap.value, anchors) & (np.isin(anchors.view(np.int64), hot) == want_hot))
                short = words.astype(np.uint32)
                for k in chosen:
                    rows.append((int(anchors[k].view(np.int64)), int(ids[row]), int(first[k]), short[first[k] : last[k] + window].tobytes()))
                if len(rows) > 50_000 or (rows and row + 1 == batch.num_rows):
                    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                    rows = []

    return run


def repeated_windows(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """First and last of the windows of each stretch that start earlier too.

    ``rows`` (``anchor, doc, start, words``) hold every stretch of their anchors.
    """
    rows = rows.sort_values(["doc", "start"], kind="stable").drop_duplicates(["doc", "start"])
    group = rows.groupby(["anchor", "words"], sort=False)
    again = group.cumcount().to_numpy() > 0
    copies = rows[again]
    size = copies["words"].str.len().to_numpy(np.int64) // 4
    found = [pd.DataFrame({"doc": copies["doc"], "first": copies["start"], "last": copies["start"] + size - window})]
    rows = rows[~again]
    rows = rows[rows.duplicated("anchor", keep=False)]
    if len(rows):
        size = rows["words"].str.len().to_numpy(np.int64) // 4
        _, symbols = np.unique(np.frombuffer(b"".join(rows["words"]), np.uint32), return_inverse=True)
        # stretches end with numbers of their own, so no match runs on into the next
        starts = np.cumsum(size + 1) - size - 1
        text = np.empty(int((size + 1).sum()), np.int64)
        ends = starts + size
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside], text[ends] = symbols + len(rows), np.arange(len(rows))
        index = FmIndex(text, int(size.max()) + 1)
        count = size - window + 1
        stretch = np.repeat(np.arange(len(rows)), count)
        offset = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        place = starts[stretch] + offset
        low, high = index.search(text[place[:, None] + np.arange(window)])
        ranges, inverse = np.unique(np.column_stack([low, high]), axis=0, return_inverse=True)
        earliest = np.minimum.reduceat(np.append(index.places, 0), ranges.ravel())[::2]
        repeated = earliest[inverse.ravel()] < place
        # neighbouring windows of a stretch become one row
        at = np.flatnonzero(repeated)
        opens = (np.diff(at, prepend=-2) != 1) | (np.diff(stretch[at], prepend=-1) != 0)
        first, last = at[opens], at[np.append(opens[1:], True)[: len(at)]]
        own = stretch[first]
        start = rows["start"].to_numpy()[own]
        found.append(pd.DataFrame({"doc": rows["doc"].to_numpy()[own], "first": start + offset[first], "last": start + offset[last]}))
    return pd.concat(found, ignore_index=True)


def _search_shard(window: int):
    """Index the rows of a partition, sorted by anchor, a few anchors at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            if len(held) >= SHARD_ROWS:
                whole = held["anchor"] != held["anchor"].iloc[-1]
                yield repeated_windows(held[whole], window)
                held = held[~whole]
        if len(held):
            yield repeated_windows(held, window)

    return run


def _keep(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            sizes = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends, spans = np.cumsum(sizes), spans.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            counts, removed, kept_texts = [], [], []
            for text, size, end in zip(batch.column(1), sizes, ends, strict=True):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                own = spans[end - size : end]
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, own >> 32, 1)
                np.add.at(change, (own & 0xFFFFFFFF) + window, -1)
                gone = np.cumsum(change)[:-1] > 0
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept = words if not size else [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                kept_texts.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def drop_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also start
    earlier: in a document with a smaller id, or before in the same one.

    Windows are judged on the input, not on what is left.  Returns one row per
    input row: ``doc_id, n_words, n_removed`` and ``kept_text``, the kept words
    joined by single spaces.

    Null texts count as empty, and texts shorter than a window stay whole, as do
    rows with a null id.  Rows that repeat an id are one document, so a repeated
    row removes nothing from its copy.  Other columns are ignored; no rows give
    no rows.  Words are compared by 32-bit hashes within windows whose anchors
    agree in 64 bits.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    known = texts.where("doc is not null")
    anchors = known.select("doc", "text").mapInArrow(_anchors(window), "anchor long, n long")
    anchors = materialise(anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"), "shared_anchors")
    total = anchors.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # fewer than 8192 anchors can be this frequent
    hot = np.array([r.anchor for r in anchors.where(F.col("n") > max(total // 8192, 64)).select("anchor").collect()], np.int64)
    bitmap = spark.sparkContext.broadcast(collect_bitmap(anchors.select("anchor")))
    schema = "anchor long, doc long, start long, words binary"
    frequent = known.mapInArrow(_shared(window, bitmap, hot, True), schema)
    # copies of a frequent stretch meet in SALTS places first; one of each goes on
    salted = Window.partitionBy("anchor", "words", F.pmod("doc", F.lit(SALTS))).orderBy("doc", "start")
    frequent = materialise(frequent.withColumn("copy", F.rank().over(salted)), "frequent_stretches")
    last = F.col("start") + F.length("words") / 4 - window
    copies = frequent.where("copy > 1").select("doc", F.col("start").alias("first"), last.cast("long").alias("last"))
    rest = known.mapInArrow(_shared(window, bitmap, hot, False), schema).unionByName(frequent.where("copy = 1").drop("copy"))
    rest = rest.repartition("anchor").sortWithinPartitions("anchor")
    found = rest.mapInPandas(_search_shard(window), "doc long, first long, last long").unionByName(copies)
    spans = found.groupBy("doc").agg(F.collect_list(F.shiftleft("first", 32) + F.col("last")).alias("spans"))
    whole = texts.join(spans, "doc", "left").select("doc", "text", "spans")
    return whole.mapInArrow(_keep(window), "doc_id long, n_words long, n_removed long, kept_text string")
