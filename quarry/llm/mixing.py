"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a row of slots.  Slot ``k`` maps to the golden-ratio point
``frac(k * phi)``, which falls into one source's stretch of the cumulative
weights, so every run of slots holds the sources close to their shares.  The
slots of a source are ranked and take the equal-sized word blocks of its
shuffled documents in turn, starting over when the source is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialise

GOLDEN = 0.6180339887498949
BLOCK_WORDS = 1024
CELLS = 1024
CHUNK_SLOTS = 1 << 18
SHUFFLE_BITS = 10


def word_count(text: str) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], volume: float, repeats: float) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources by
    code point, null last, weigh ``weights`` in turn and share ``volume`` times
    all words.  No target passes ``repeats`` times its source; what is cut off is
    shared by weight among the others, until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(order)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(rank - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumns({"source_no": rank, "weight": weight, "most": F.col("source_size") * float(repeats)})
    # sources that reach their limit first; the rest shares what these leave
    fill = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * float(volume)
    left = total - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("most", F.coalesce(level * F.col("weight"), "most"))
    return rows.withColumn("target", target).select("source_no", "source", "source_size", "target")


def _schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``source_no``, ``rank`` and ``slot`` of every slot of the mix.

    A source too small for any golden-ratio point gets one slot at the end.
    """
    spark = targets.sparkSession
    order = Window.orderBy("source_no")
    high = F.sum("target").over(order) / F.sum("target").over(Window.partitionBy())
    stretches = targets.where("target >= 1").withColumn("high", high)
    stretches = stretches.withColumn("low", F.lag("high", 1, 0.0).over(order))
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))
    stretches = stretches.select("source_no", "low", "high", F.explode(cells).alias("cell"))
    point = F.col("slot") * GOLDEN - F.floor(F.col("slot") * GOLDEN)
    points = spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = points.join(stretches, "cell").where("point >= low and point < high").select("slot", "source_no")
    missing = targets.where("target >= 1").join(drawn.select("source_no").distinct(), "source_no", "left_anti")
    drawn = drawn.unionByName(missing.select((F.lit(slots) + F.col("source_no")).alias("slot"), "source_no"))
    drawn = materialise(drawn.withColumn("chunk", F.floor(F.col("slot") / CHUNK_SLOTS)), "mix_slots")
    # ranks: the source's slots in earlier chunks, then those within the chunk
    counts = drawn.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("source_no", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot"))
    return drawn.join(counts, ["source_no", "chunk"]).select("source_no", "slot", (F.col("start") + inside - 1).alias("rank"))


def _positions(docs: DataFrame) -> DataFrame:
    """The first word of each document in its source's shuffled stream."""
    docs = docs.withColumn("bucket", F.shiftrightunsigned("shuffle", 64 - SHUFFLE_BITS))
    sums = docs.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("shuffle", "row").rowsBetween(Window.unboundedPreceding, -1)
    return docs.join(starts, ["source_no", "bucket"]).withColumn("first", F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))


def mix_sources(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    volume: float = 1.5,
    repeats: float = 2,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Mix all documents to the target weights of their sources.

    Returns two tables.  The first has a row per input row: ``doc_id, size``
    (words), ``source_size``, ``target`` (of its source, see
    :func:`source_targets`) and ``taken``, the words that the mix takes, repeats
    counted; at a source's target the last document may be taken in part.  The
    second is the mix itself: ``doc_id, slot, pass, words``, a row for each slot
    that takes words of a document.

    Null and blank texts have no words and are never taken.  Null sources form a
    source of their own.  Rows that repeat an id are rows of their own in the
    first table and share their words' fate by chance of order.  Reruns give the
    same mix; no rows give no rows.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"))
    # repeated rows are told apart by their number within the id
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "size"))
    sized = materialise(sized.withColumn("row", copy), "sized_documents")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialise(source_targets(sizes, weights, volume, repeats), "mix_targets")
    sized = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    words = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    schedule = materialise(_schedule(targets, int(words // BLOCK_WORDS) + 1), "mix_schedule")

    blocks = schedule.groupBy("source_no").agg(F.count("*").alias("blocks"))
    placed = _positions(sized.withColumn("shuffle", F.xxhash64("doc_id", "row", F.lit(seed)))).join(blocks, "source_no")
    due = F.floor("target")
    passes = placed.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(int(-(-repeats // 1)) - 1))))
    start = F.col("first") + F.col("pass") * F.col("source_size")
    passes = passes.withColumns({"start": start, "end": F.least(start + F.col("size"), due), "due": due}).where("start < end")
    # block r holds the words from r * due / blocks on
    block = lambda word: F.floor((word * F.col("blocks") + F.col("blocks") - 1) / F.col("due"))
    edge = lambda rank: F.expr(f"({rank} * due) div blocks")
    spread = passes.withColumn("rank", F.explode(F.sequence(F.greatest(block(F.col("start")) - 1, F.lit(0)), F.least(block(F.col("end")), F.col("blocks") - 1))))
    overlap = F.least("end", edge("(rank + 1)")) - F.greatest("start", edge("rank"))
    spread = spread.withColumn("words", overlap).where("words > 0")
    mix = materialise(spread.join(schedule, ["source_no", "rank"]).select("doc_id", "row", "slot", "pass", "words"), "mix")
    taken = mix.groupBy("doc_id", "row").agg(F.sum("words").alias("taken"))
    whole = sized.join(taken, sized["doc_id"].eqNullSafe(taken["doc_id"]) & (sized["row"] == taken["row"]), "left")
    whole = whole.select(sized["doc_id"], "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return whole, mix
