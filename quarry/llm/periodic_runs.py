"""Stretches of a text that repeat the same few words over and over.

Positions of one text fall into classes by the words that follow them.  Taking the
common lengths of neighbouring suffixes from the longest to the shortest, as in
Kruskal's algorithm, unites classes; two positions that thereby become neighbours
within a class, no further apart than the length they have in common, start a
repetition whose smallest period is their distance.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import mix, shingle_hashes, text_slices, word_hashes
from quarry.session import ship_package

RUNS = "array<struct<start:long,length:long,period:long>>"


def _repeated_windows(words: np.ndarray, ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``size`` words occur twice in their text, and a number
    for these words that no other words and no other text have."""
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    texts = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    windows = shingle_hashes(words, size)
    inside = texts[: len(windows)] == texts[size - 1 :]
    windows = mix(windows + texts[: len(windows)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    places = np.flatnonzero(inside)
    order = places[np.argsort(windows[places])]
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = windows[order[1:]] == windows[order[:-1]]
    repeated = same[1:] | same[:-1]
    codes = np.cumsum(~same[:-1])[repeated]
    places = order[repeated]
    back = np.argsort(places)
    return places[back], codes[back]


def _suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order and the number of symbols that each shares with the next.

    Ranks by the first 1, 2, 4, ... symbols give both.  The last symbol must be unique.
    """
    n = len(symbols)
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() < n - 1:
        step = 1 << (len(ranks) - 1)
        key = ranks[-1].astype(np.int64) * (n + 1)
        key[: n - step] += ranks[-1][step:] + 1
        ranks.append(np.unique(key, return_inverse=True)[1].astype(np.int32))
    order = np.argsort(ranks[-1])
    one, other = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        equal = (ranks[level][one] == ranks[level][other]).astype(np.int64) << level
        common += equal
        one += equal
        other += equal
    return order, common


def _new_neighbours(order: list[int], common: np.ndarray) -> list[tuple[int, int, int]]:
    """``(position, next position, length in common)`` of positions that become
    neighbours when classes unite, the longest length first."""
    edges = np.argsort(-common, kind="stable")
    edges = edges[: np.count_nonzero(common)]
    parent = list(range(len(order)))
    classes: list[list[int] | None] = [[place] for place in order]
    found = []

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    for edge, length in zip(edges.tolist(), common[edges].tolist()):
        large, small = root(edge), root(edge + 1)
        if len(classes[large]) < len(classes[small]):
            large, small = small, large
        parent[small] = large
        members, joining = classes[large], classes[small]
        classes[small] = None
        put = -1
        for k, place in enumerate(joining):
            at = bisect(members, place)
            if at and at - 1 != put:
                found.append((members[at - 1], place, length))
            if at < len(members) and (k + 1 == len(joining) or members[at] < joining[k + 1]):
                found.append((place, members[at], length))
            members.insert(at, place)
            put = at
    return found


def runs_of_words(words: np.ndarray, ranges: np.ndarray, copies: int, least: int) -> np.ndarray:
    """Rows ``(start, length, period)`` by start, then period; starts count all words."""
    window = min(max(least - period, (copies - 1) * period) for period in range(1, least + 1))
    places, codes = _repeated_windows(words, ranges, window)
    if not len(places):
        return np.zeros((0, 3), np.int64)
    # a unique symbol after each stretch of repeated windows ends all matches there
    ends = np.flatnonzero(np.append(np.diff(places) != 1, True))
    symbols = np.insert(codes, ends + 1, codes.max() + 1 + np.arange(len(ends)))
    where = np.insert(places, ends + 1, -1)
    order, common = _suffixes(symbols)
    pairs = np.array(_new_neighbours(order.tolist(), common), np.int64).reshape(-1, 3)
    start, period = where[pairs[:, 0]], where[pairs[:, 1]] - where[pairs[:, 0]]
    length = period + pairs[:, 2] + window - 1
    first = np.isin(start, ranges)
    leftmost = first | (words[start - 1] != words[start + period - 1])
    runs = np.stack([start, length, period], 1)[leftmost & (length >= np.maximum(least, copies * period))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searcher(copies: int, least: int) -> Callable[[pa.Array], pa.Array]:
    def search(texts: pa.Array) -> pa.Array:
        counts, found, kept = [np.zeros(1, np.int64)], [], []
        for _, _, data, offsets in text_slices(texts):
            words, ranges = word_hashes(data, offsets)
            runs = runs_of_words(words, ranges, copies, least)
            rows = np.searchsorted(ranges, runs[:, 0], "right") - 1
            counts.append(np.bincount(rows, minlength=len(offsets) - 1))
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
            stays = np.cumsum(edges)[:-1] == 0
            raw = data.tobytes()
            for row, n_runs in enumerate(counts[-1].tolist()):
                spelled = raw[offsets[row] : offsets[row + 1]].split()
                kept.append(b" ".join(compress(spelled, stays[ranges[row] : ranges[row + 1]].tolist()) if n_runs else spelled))
            runs[:, 0] -= ranges[rows]
            found.append(runs)
        runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
        names = ("start", "length", "period")
        runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(runs[:, k])) for k in range(3)], names)
        runs = pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32), runs)
        collapsed = pa.array(kept, pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([runs, collapsed], ("runs", "collapsed_text"))

    return search


def find_runs(docs: DataFrame, *, text_col: str = "text", copies: int = 4, least: int = 6) -> DataFrame:
    """Add the periodic runs of each text, and the text with one period of each.

    A run is a stretch of words that repeats its first ``period`` words at least
    ``copies`` times, the last time perhaps in part, is ``least`` words long or more,
    and can't be extended either way.  ``runs`` lists ``(start, length, period)`` in
    words from 0, by start, then period.  ``collapsed_text`` leaves out every word
    that some run holds after its first period, and joins the others by one space.

    Null and empty texts have no runs and an empty collapsed text.  Each row stands
    for itself, so repeated rows, ids and other columns don't matter; columns named
    as the two new ones are replaced.  Memory follows the longest text.
    """
    ship_package(docs.sparkSession)
    search = F.arrow_udf(_searcher(copies, least), f"runs {RUNS}, collapsed_text string")
    docs = docs.drop("runs", "collapsed_text")
    found = docs.select("*", F.inline(F.array(search(F.col(text_col)))))
    return found


def run_report(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the number of runs, the run of most repetitions (the first of
    equals), and digests of all runs and of the collapsed text."""
    written = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.aggregate(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    return (
        find_runs(docs.select("doc_id", "text"))
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
        )
    )
