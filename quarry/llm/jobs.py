"""Corpus jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.balance import balanced_shards
from quarry.llm.benchmark_leaks import find_leaks
from quarry.llm.collocations import find_collocations
from quarry.llm.context_mixing import score_texts
from quarry.llm.fuzzy_lines import dedupe_lines
from quarry.llm.language import identify_languages
from quarry.llm.mixing import mix_sources
from quarry.llm.near_vectors import near_vectors
from quarry.llm.passages import drop_repeated_passages
from quarry.llm.secrets import secret_report
from quarry.llm.set_join import jaccard_components
from quarry.llm.toxicity import score_toxicity
from quarry.sources.tables import read_table


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of eight shards of nearly equal bytes."""
    shards = balanced_shards(read_table(spark, folder, "documents"), 8)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with their near duplicates counted and grouped."""
    return near_vectors(read_table(spark, folder, "embeddings"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under models of the other documents."""
    return score_texts(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document."""
    return identify_languages(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with one line kept of every group of near-equal lines."""
    return dedupe_lines(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of sources weighing 5, 2 and 1 takes from each document."""
    return mix_sources(read_table(spark, folder, "documents"))[0]


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped where nine tenths of their three-word runs agree."""
    return jaccard_components(read_table(spark, folder, "documents"), shingle_words=3, percent=90)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of each document after earlier passages went."""
    kept = drop_repeated_passages(read_table(spark, folder, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    return secret_report(read_table(spark, folder, "documents"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return find_collocations(read_table(spark, folder, "documents"))
