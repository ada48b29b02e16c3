"""Similarity join of documents by the Jaccard index of their word shingles.

Shingle hashes are dealt into groups.  Two sets that differ in at most ``d``
shingles agree entirely in one of any ``d + 1`` groups, so documents that share
no group hash need no comparison and none that could link is missed.  Documents
that do share one are points in an R-tree whose coordinates are the shingle
counts per group: the summed minima of two points (or of two boxes' upper
corners) bound the overlap.  Pairs that pass the bound are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bitmap import keep_likely
from quarry.llm.components import link_groups
from quarry.llm.words import lower_ascii, mix, shingle_hashes, text_slices, word_hashes
from quarry.session import materialise, ship_package

DIMENSIONS = 128
LEAF = 32
BLOCK = 2048
GROUP_ROWS = 8192


def size_classes(limit: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower bounds of size classes up to ``limit``, the groups of each, and how many
    of these may be empty.

    Linked sets lie in the same class or in neighbouring ones.  A class has more
    groups than its sets can have differences, by one and the number that may be
    empty, so linked sets agree in a group that holds something.
    """
    lows = [1]
    while lows[-1] <= limit:
        lows.append(lows[-1] * 100 // percent + 1)
    bounds = np.array(lows, np.int64)
    apart = (bounds[1:] - 1) * (100 - percent) // percent
    expected = (apart + 1) * np.exp(-bounds[:-1] / (apart + 1))
    spare = np.ceil(expected + 5 * np.sqrt(expected)).astype(np.int64)
    return bounds, apart + 1 + spare, spare


def group_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes by which a sorted set meets every set that it may link with.

    There is one for each group that holds something, in the set's own size class and
    the one below.  Only if more groups are empty than may be, the set also has its
    smallest shingles as keys, one more than a linked set can lack.
    """
    bounds, groups, spare = size_classes(len(shingles), percent)
    own = int(np.searchsorted(bounds, len(shingles), "right")) - 1
    mixed, keys = mix(shingles), []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    for size_class in {own, max(own - 1, 0)}:
        n = int(groups[size_class])
        edges = (np.arange(1, n, dtype=np.float64) * (2.0**64 / n)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        held = cuts[1:] > cuts[:-1]
        label = np.arange(n, dtype=np.uint64) + np.uint64(size_class << 40)
        keys.append(mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(label))[held])
        if n - held.sum() > spare[size_class]:
            lacking = len(shingles) * (100 - percent) // 100
            keys.append(mix(shingles[: lacking + 1] + np.uint64(size_class)))
    return np.concatenate(keys)


def _sets(batch: pa.RecordBatch, shingle_words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text of a batch."""
    for first, end, data, offsets in text_slices(batch.column(1)):
        words, ranges = word_hashes(lower_ascii(data), offsets)
        for row in range(first, end):
            own = words[ranges[row - first] : ranges[row - first + 1]]
            yield row, np.unique(shingle_hashes(own, shingle_words))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(_signed(np.concatenate(parts))))


def _chunks(pairs: Iterator[tuple[int, np.ndarray]], limit: int = 1 << 19) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Runs of sets with about ``limit`` shingles, to bound what is held."""
    held, size = [], 0
    for pair in pairs:
        held.append(pair)
        size += len(pair[1])
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def _packed(point: np.ndarray) -> bytes:
    """Counts in one byte each, or in four if one of them needs more."""
    return point.astype(np.uint8 if point.max() < 256 else np.int32).tobytes()


def _points(packed: list[bytes]) -> np.ndarray:
    kinds = {DIMENSIONS: np.uint8, 4 * DIMENSIONS: np.int32}
    return np.array([np.frombuffer(point, kinds[len(point)]) for point in packed], np.int32).reshape(-1, DIMENSIONS)


def _describe(shingle_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in _chunks(_sets(batch, shingle_words)):
                found = [s for _, s in sets]
                rows = pa.array([r for r, _ in sets], pa.int64())
                points = [np.bincount((s & np.uint64(DIMENSIONS - 1)).astype(np.int64), minlength=DIMENSIONS) for s in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows),
                        pa.array([len(s) for s in found], pa.int64()),
                        pa.array(_signed(np.array([mix(s).sum(dtype=np.uint64) for s in found], np.uint64))),
                        pa.array(_signed(np.array([mix(~s).sum(dtype=np.uint64) for s in found], np.uint64))),
                        pa.array([_packed(p) for p in points], pa.binary()),
                        _lists([group_keys(s, percent) if len(s) else s for s in found]),
                    ],
                    ["id", "n_shingles", "high", "low", "point", "keys"],
                )

    return run


def _members(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in _chunks(_sets(batch, shingle_words)):
                rows = pa.array([r for r, _ in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), _lists([s for _, s in sets])], ["id", "shingles"])

    return run


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose exact Jaccard index reaches the threshold."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    return both.where((100 + percent) * shared >= percent * (F.size("x") + F.size("y"))).select("a", "b").distinct()


class PointTree:
    """An R-tree over count vectors, packed by halving the widest coordinate."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.arange(len(points))
        self.nodes: list[tuple[int, int, np.ndarray, int, int, int]] = []
        self.points, self.sizes = points, sizes
        self._pack(0, len(points))

    def _pack(self, start: int, end: int) -> int:
        own = self.order[start:end]
        box = self.points[own]
        at = len(self.nodes)
        self.nodes.append((start, end, box.max(0), int(self.sizes[own].min()), -1, -1))
        if end - start > LEAF:
            widest = int(np.argmax(np.ptp(box, 0)))
            self.order[start:end] = own[np.argsort(box[:, widest], kind="stable")]
            half = (start + end) // 2
            left, right = self._pack(start, half), self._pack(half, end)
            self.nodes[at] = self.nodes[at][:4] + (left, right)
        return at

    def join(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs whose summed coordinate minima allow the threshold."""
        stack = [(0, 0)]
        while stack:
            p, q = stack.pop()
            (s1, e1, top1, least1, l1, r1), (s2, e2, top2, least2, l2, r2) = self.nodes[p], self.nodes[q]
            if (100 + percent) * int(np.minimum(top1, top2).sum()) < percent * (least1 + least2):
                continue
            if l1 < 0 and l2 < 0:
                a, b = self.order[s1:e1], self.order[s2:e2]
                bound = np.minimum(self.points[a][:, None], self.points[b][None]).sum(2)
                fits = (100 + percent) * bound >= percent * (self.sizes[a][:, None] + self.sizes[b][None])
                i, j = np.nonzero(np.triu(fits, 1) if p == q else fits)
                yield a[i], b[j]
            elif p == q:
                stack += [(l1, l1), (l1, r1), (r1, r1)]
            elif l2 < 0 or (l1 >= 0 and e1 - s1 >= e2 - s2):
                stack += [(l1, q), (r1, q)]
            else:
                stack += [(p, l2), (p, r2)]


def _few_between(pairs: np.ndarray, parts: np.ndarray, seed: int) -> np.ndarray:
    """For each component one of its pairs, another for each seed."""
    order = np.argsort(mix(mix(pairs[:, 0].astype(np.uint64) + np.uint64(seed)) + pairs[:, 1].astype(np.uint64)))
    first = [np.unique(parts[order, side], return_index=True)[1] for side in (0, 1)]
    return order[np.unique(np.concatenate(first))]


def _bounded_pairs(percent: int, seed: int | None):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["key", "id"]).sort_values(["key", "id"], kind="stable")
        points = _points(rows["point"].tolist())
        sizes, ids = rows["n_shingles"].to_numpy(), rows["id"].to_numpy()
        part, block = rows["component"].to_numpy(), rows["block"].to_numpy()
        first, second = rows["i"].to_numpy(), rows["j"].to_numpy()
        cuts = np.flatnonzero(np.diff(rows["key"].to_numpy(), prepend=np.nan) != 0).tolist() + [len(rows)]
        found, places = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            for i, j in PointTree(points[start:end], sizes[start:end]).join(percent):
                i, j = i + start, j + start
                new = (part[i] != part[j]) & ((block[i] != block[j]) | (first[i] == second[i]))
                i, j = i[new], j[new]
                found.append(np.column_stack([np.maximum(ids[i], ids[j]), np.minimum(ids[i], ids[j])]))
                places.append(np.column_stack([part[i], part[j]]))
        pairs, once = np.unique(np.concatenate(found), axis=0, return_index=True)
        held = seed is not None and len(pairs) > 2 * len(np.unique(ids))
        if held:
            pairs = pairs[_few_between(pairs, np.concatenate(places)[once], seed)]
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1], "held": held})

    return run


def _tree_pairs(rows: DataFrame, total: int, points: DataFrame, percent: int, seed: int | None) -> DataFrame:
    """Candidate pairs across components from an R-tree per group.

    Small groups share a task; a group above ``BLOCK`` members is cut in blocks
    and every pair of blocks is a task of its own.
    """
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = rows.join(points, "id").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    partner = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("partner")
    rows = rows.select("*", partner).withColumns(
        {
            "i": F.least("block", "partner"),
            "j": F.greatest("block", "partner"),
            "share": F.pmod("key", F.lit(total // GROUP_ROWS + 1)),
        }
    )
    pairs = rows.groupBy("share", "i", "j").applyInPandas(_bounded_pairs(percent, seed), "a long, b long, held boolean")
    return pairs.groupBy("a", "b").agg(F.bool_or("held").alias("held"))


def jaccard_components(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """Link documents whose shingle sets overlap by ``percent`` of their union.

    A set holds the distinct runs of ``shingle_words`` words, A-Z in lower case;
    a text with fewer words is one run.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the smallest id
    reachable over links, itself included.

    Null and blank texts have an empty set and link with nothing.  Rows with a
    null id keep a null component.  Equal texts link; rows that repeat an id are
    one document.  Other columns of ``docs`` are ignored; no rows give no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = materialise(
        texts.mapInArrow(
            _describe(shingle_words, percent),
            "id long, n_shingles long, high long, low long, point binary, keys array<long>",
        ),
        "shingle_sets",
    )
    usable = described.where("n_shingles > 0 and id is not null")
    first = usable.groupBy("high", "low").agg(F.min("id").alias("first"))
    distinct = usable.join(first.select("high", "low", F.col("first").alias("id")), ["high", "low", "id"])
    keyed = distinct.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = materialise(shared.select("key"), "shared_groups")
    members = materialise(keep_likely(keyed, "key", shared).join(shared, "key").distinct(), "group_members")

    likely = keep_likely(texts, "id", members.select("id"))
    sets = materialise(likely.mapInArrow(_members(shingle_words), "id long, shingles array<long>"), "member_sets")
    points = described.select("id", "n_shingles", "point").dropDuplicates(["id"])
    labels = link_groups(
        members,
        lambda pairs: _linked(pairs, sets, percent),
        lambda rows, total, seed: _tree_pairs(rows, total, points, percent, seed),
    )
    whole = (
        described.select("id", "n_shingles", "high", "low")
        .join(first, ["high", "low"], "left")
        .join(labels.withColumnRenamed("node", "first"), "first", "left")
    )
    return whole.select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component_id")
    )
