"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import archives, benchmarks, encoding, graph_search, language, licenses, mixing, neardup, privacy, secrets, topk
from tarmac.llm.tables import read


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """License mentions of every document."""
    return licenses.license_report(read(spark, source_dir, "documents"))


def mixing_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """When and how often each document enters a mix of all sources, flattened until one repeats by half."""
    return mixing.mixing_schedule(read(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by its two-word shingles."""
    return neardup.near_duplicates(read(spark, source_dir, "documents"), shingle_words=2)


def privacy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document."""
    return privacy.privacy_report(read(spark, source_dir, "documents"))


def secrets_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document."""
    return secrets.secrets_report(read(spark, source_dir, "documents"))


def archive_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to web archives and read back."""
    return archives.archive_round_trip(read(spark, source_dir, "pages"))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    tokens = encoding.encoded(read(spark, source_dir, "documents"), decode=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.language_report(read(spark, source_dir, "documents"))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, in whole steps of 1/256."""
    rows = read(spark, source_dir, "embeddings").where(topk.usable(F.col("embedding")))
    steps = rows.select("vec_id", topk.whole_steps(F.col("embedding"), 256).alias("vector"))
    return topk.top_products(steps, F.col("vec_id") % 50 == 0, k=5)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty nearest embeddings found for every twentieth one."""
    rows = read(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return graph_search.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=20)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in passages of the benchmark."""
    return benchmarks.benchmark_report(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
