"""Removing near-repeated lines with MinHash, in DataFrame operations only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.bitmap import keep_likely, unused_name
from quarry.llm.components import link_groups
from quarry.session import materialise

SHINGLE = 5
#: Lines that are four fifths alike share a band of so many values in 999 of 1,000 cases.
BANDS, BAND_VALUES = 14, 4
#: Masks that put the same shingle hashes into different orders.
MASKS = [(k * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64) - (1 << 63) for k in range(BANDS * BAND_VALUES)]
#: A sketch keeps four bits of every MinHash value, so many values to a number.
PER_NUMBER = 14
#: Lines whose values stem from fewer shingles are too short to be judged by a sketch.
SKETCHED_SHINGLES = 32
#: Sketches may fall short of the overlap by so many percent; one pair in 10,000 falls shorter.
SKETCH_MARGIN = 30


def _shingles(line: str) -> Column:
    """All character shingles; a shorter line is one."""
    return F.regexp_extract_all(line, F.lit(rf"(?s)(?=(.{{{SHINGLE}}}|^.{{1,{SHINGLE - 1}}}\z))."), F.lit(1))


def _signatures(lines: DataFrame) -> DataFrame:
    """``id, keys, sketch``: a key per band of MinHash values, and the values in short."""
    hashes = lines.select("id", F.explode(_shingles("line")).alias("shingle")).select("id", F.xxhash64("shingle").alias("hash"))
    least = hashes.groupBy("id").agg(*[F.min(F.col("hash").bitwiseXOR(F.lit(mask))).alias(f"m{k}") for k, mask in enumerate(MASKS)])
    bands = [F.xxhash64(F.lit(k), *[f"m{BAND_VALUES * k + i}" for i in range(BAND_VALUES)]) for k in range(BANDS)]
    bits = [F.shiftleft(F.col(f"m{k}").bitwiseAND(F.lit(15)), 4 * (k % PER_NUMBER)) for k in range(len(MASKS))]
    sketch = F.array(*[reduce(Column.bitwiseOR, bits[k : k + PER_NUMBER]) for k in range(0, len(bits), PER_NUMBER)])
    shingles = F.array_distinct(F.array(*[F.col(f"m{k}").bitwiseXOR(F.lit(mask)) for k, mask in enumerate(MASKS)]))
    return least.select("id", F.array(*bands).alias("keys"), F.when(F.size(shingles) >= SKETCHED_SHINGLES, sketch).alias("sketch"))


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether enough MinHash values of two sketches agree, or one line has none."""
    agree = F.lit(0)
    for k in range(len(MASKS) // PER_NUMBER):
        differ = F.col(x)[k].bitwiseXOR(F.col(y)[k])
        differ = reduce(Column.bitwiseOR, [F.shiftrightunsigned(differ, n) for n in range(1, 4)], differ)
        agree += PER_NUMBER - F.bit_count(differ.bitwiseAND(F.lit(sum(1 << 4 * n for n in range(PER_NUMBER)))))
    return F.coalesce(100 * agree >= (percent - SKETCH_MARGIN) * len(MASKS), F.lit(True))


def dedupe_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Keep one line of every group of near-equal lines across all documents.

    Lines link when their sets of ``SHINGLE``-character shingles overlap by
    ``percent`` of the union.  Of each component the first line by document id
    and position stays.  Adds ``n_lines``, ``n_removed`` and replaces the text by
    its kept lines; all other columns are kept.

    Blank lines always stay; surrounding blanks don't tell lines apart.  Null
    texts stay null with 0 lines.  Rows that repeat an id and its text count as one
    document and lose the same lines.  No rows give no rows.
    """
    docs = docs.drop("n_lines", "n_removed")
    document = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    texts = docs.select(document.alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("pos", "line"))
    lines = texts.select("doc", "pos", F.trim("line").alias("line")).where("line <> ''").withColumn("id", F.xxhash64("line"))
    placed = materialise(lines.select("doc", "pos", "id"), "line_places")
    # the shuffle that finds distinct lines also serves their signatures
    signed = materialise(_signatures(lines.select("id", "line").dropDuplicates(["id"])), "line_signatures")

    keyed = signed.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    shared = materialise(shared, "shared_bands")
    members = materialise(keep_likely(keyed, "key", shared).join(shared, "key"), "band_members")
    texts = keep_likely(lines.select("id", "line"), "id", members.select("id")).dropDuplicates(["id"])
    texts = materialise(texts, "member_lines")
    sketches = keep_likely(signed.select("id", "sketch"), "id", members.select("id"))

    def verify(pairs: DataFrame) -> DataFrame:
        # most candidates overlap far too little, which their sketches tell without their texts
        pairs = pairs.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("x")), "a")
        pairs = pairs.join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("y")), "b")
        pairs = materialise(pairs.where(_may_link("x", "y", percent)).select("a", "b"), "likely_pairs")
        both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("x")), "a")
        both = both.join(texts.select(F.col("id").alias("b"), F.col("line").alias("y")), "b")
        # bound to a variable, each line's shingles are cut only once
        sets = F.struct(*[F.array_distinct(F.transform(_shingles(c), lambda s: F.xxhash64(s))).alias(c) for c in ("x", "y")])
        alike = F.transform(
            F.array(sets), lambda s: (100 + percent) * F.size(F.array_intersect(s["x"], s["y"])) >= percent * (F.size(s["x"]) + F.size(s["y"]))
        )
        return both.where(alike[0]).select("a", "b")

    def pairs_between(rows: DataFrame, _: int, __: int | None) -> DataFrame:
        other = rows.select("key", F.col("id").alias("b"), F.col("component").alias("other"))
        return rows.join(other, "key").where("id > b and component <> other").select(F.col("id").alias("a"), "b", F.lit(False).alias("held")).distinct()

    labels = link_groups(members, verify, pairs_between)
    placed = placed.join(labels.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.select("doc", "pos", F.coalesce("component", "id").alias("component"))
    place = F.struct("doc", "pos")
    first = placed.groupBy("component").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    removed = placed.join(first, "component").where(place != F.col("first")).groupBy("doc").agg(F.collect_set("pos").alias("gone"))

    key, gone = unused_name(docs, "doc"), unused_name(docs, "gone")
    whole = docs.withColumn(key, document).join(removed.select(F.col("doc").alias(key), F.col("gone").alias(gone)), key, "left").drop(key)
    n_lines = F.coalesce(F.size(F.split(text_col, "\n")), F.lit(0))
    positions = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col(gone))
    kept = F.transform(F.array(F.split(text_col, "\n")), lambda lines: F.array_join(F.transform(positions, lambda k: lines[k]), "\n"))[0]
    return whole.select(
        *[F.when(F.col(gone).isNull(), F.col(c)).otherwise(kept).alias(c) if c == text_col else c for c in docs.columns],
        F.when(F.col(text_col).isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_removed"),
    )
