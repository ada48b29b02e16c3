"""From raw documents to training shards, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.balance import balanced_shards
from quarry.llm.benchmark_leaks import drop_leaking
from quarry.llm.mixing import mix_sources
from quarry.llm.set_join import jaccard_components
from quarry.llm.toxicity import drop_toxic
from quarry.session import materialise
from quarry.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word runs, the one with
    the smallest id stays; of rows that repeat an id and its text, one."""
    groups = jaccard_components(docs, shingle_words=5, percent=80)
    later = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return drop_leaking(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a document that a
    source's target cuts stays if at least half of it is taken.  Rows that share an id,
    or have none, are taken as often as they are on average."""
    taken = mix_sources(docs)[0].groupBy("doc_id").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    times = taken.where("size > 0").select(F.col("doc_id").alias("_id"), times.alias("_times")).where("_times > 0")
    repeated = docs.join(times, docs["doc_id"].eqNullSafe(times["_id"]))
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their place in one of eight shards of equal bytes."""
    return balanced_shards(docs, 8)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), f"corpus_{name}")
    return docs
