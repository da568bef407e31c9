"""Prepares a corpus for training: each stage works on what the one before it kept.

``run`` writes every stage's result as Parquet in the shared checkpoint folder and
reads it back for the next one, so a lost executor never costs more than one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import encoding, language, mixing, neardup, privacy
from tarmac.llm.tables import read, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose text has no language."""
    return language.with_language(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return neardup.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them; ``n_chars`` follows the text."""
    return privacy.sanitised(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Flatten the sources' shares: every document stays, and those of small sources come up to 1.5 times."""
    return mixing.mixed(docs, max_repeats=1.5)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, ready for training."""
    return encoding.encoded(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``source_dir``."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
