"""Near-duplicate embeddings by iterative quantisation and multi-index hashing.

A rotation learned from a sample balances the signs of the rotated vectors, and
64 such signs are a vector's code.  Codes are cut into four table keys; vectors
whose keys differ in at most one bit in some table and whose codes are close are
compared by their original values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import materialise, ship_package

BITS, TABLES = 64, 4
KEY_BITS = BITS // TABLES


def learn_rotation(sample: np.ndarray, rounds: int = 40, seed: int = 5) -> np.ndarray:
    """Directions whose signs give balanced codes: principal axes, turned until
    the sample lies as close as possible to the corners of the cube."""
    rng, found = np.random.default_rng(seed), []
    width = sample.shape[1]
    _, axes = np.linalg.eigh(np.cov(sample.T).reshape(width, width) + 1e-9 * np.eye(width))
    flat = sample @ axes
    while sum(r.shape[1] for r in found) < BITS:
        turn, _ = np.linalg.qr(rng.standard_normal((width, width)))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = (left @ right).T
        found.append(axes @ turn)
    return np.concatenate(found, 1)[:, :BITS]


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, padded with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _codes(directions: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = _rows(batch.column(1), len(directions)) @ directions >= 0
            codes = np.packbits(signs, axis=1, bitorder="little").view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes)], ["id", "vector", "copies", "code"])

    return run


def _dot(x: str, y: str) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda a, b: F.coalesce(a * b, F.lit(0.0))), F.lit(0.0), lambda total, v: total + v)


def near_vectors(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    similarity: float = 0.95,
    sample: int = 4096,
    code_distance: int = 20,
) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity``.

    The rotation is learned from ``sample`` vectors; every vector is indexed.
    Pairs further apart than one bit in all four table keys, or than
    ``code_distance`` bits in all, are missed: about one in twenty at a cosine of
    0.95, fewer above.  Returns one row per input row: ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (smallest id reachable over
    links, itself included) and ``kept`` (whether that is the vector itself).

    Null and zero vectors and those holding nulls or non-finite values link with
    nothing.  Shorter vectors count as padded with zeros.  Equal vectors are
    compared once and counted in full, and so are those that differ in length
    alone.  No rows give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    # the largest component becomes 1, so no square leaves the range of doubles;
    # as the element of an array it is found once per vector, not once per component
    largest = F.array(F.array_max(F.transform("vector", F.abs)))
    scaled = F.transform(largest, lambda most: F.transform("vector", lambda v: v / most))
    rows = rows.withColumn("vector", F.when(usable, F.get(scaled, F.lit(0))))
    identity = [F.xxhash64("vector").alias("h1"), F.hash("vector").alias("h2")]
    real = rows.where("vector is not null").select("*", *identity)
    distinct = real.groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = materialise(distinct, "distinct_vectors")
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    chosen = distinct.orderBy(F.xxhash64("id")).limit(sample).select("vector").toArrow().column(0).combine_chunks()
    fit = _rows(chosen, width) if len(chosen) else np.zeros((0, width))
    fit = fit / np.sqrt((fit**2).sum(1, keepdims=True))
    directions = learn_rotation(fit) if len(fit) > 1 else np.eye(width, BITS)
    coded = distinct.select("id", "vector", "copies").mapInArrow(
        _codes(directions), "id long, vector array<double>, copies long, code long"
    )
    coded = materialise(coded, "vector_codes")

    mask = (1 << KEY_BITS) - 1
    keys = F.array(*[F.shiftright("code", KEY_BITS * t).bitwiseAND(F.lit(mask)) + F.lit(t << KEY_BITS) for t in range(TABLES)])
    index = coded.select("id", "code", F.explode(keys).alias("key"))
    flips = F.array(F.lit(0), *[F.lit(1 << b) for b in range(KEY_BITS)])
    probes = index.select(F.col("id").alias("a"), F.col("code").alias("other"), F.explode(flips).alias("flip"), "key")
    probes = probes.select("a", "other", F.col("key").bitwiseXOR(F.col("flip").cast("long")).alias("key"))
    close = F.bit_count(F.col("code").bitwiseXOR(F.col("other"))) <= code_distance
    pairs = probes.join(index, "key").where((F.col("a") > F.col("id")) & close).select("a", F.col("id").alias("b")).distinct()
    side = coded.withColumn("norm", F.sqrt(_dot("vector", "vector")))
    pairs = pairs.join(side.select(F.col("id").alias("a"), F.col("vector").alias("x"), F.col("norm").alias("nx"), F.col("copies").alias("ca")), "a")
    pairs = pairs.join(side.select(F.col("id").alias("b"), F.col("vector").alias("y"), F.col("norm").alias("ny"), F.col("copies").alias("cb")), "b")
    links = pairs.where(_dot("x", "y") / F.col("nx") / F.col("ny") >= similarity).select("a", "b", "ca", "cb")
    links = materialise(links, "vector_links")

    counts = links.select(F.col("a").alias("first"), F.col("cb").alias("n")).unionByName(links.select(F.col("b").alias("first"), F.col("ca").alias("n")))
    counts = counts.groupBy("first").agg(F.sum("n").alias("n"))
    labels = connected_components(links).withColumnRenamed("node", "first")
    groups = distinct.select("h1", "h2", F.col("id").alias("first"), "copies").join(counts, "first", "left").join(labels, "first", "left")
    whole = rows.select("id", *[F.when(F.col("vector").isNotNull(), c).alias(n) for c, n in zip(identity, ("h1", "h2"), strict=True)])
    component = F.coalesce("component", "first", "id")
    return whole.join(groups, ["h1", "h2"], "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
    )
