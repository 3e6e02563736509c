"""Prepare documents for language-model training, from raw texts to packed sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step
before kept and the data folder, and returns the documents that it keeps, with all their
columns; the last returns places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.language_id import in_known_language, learn_languages
from millrace.llm.near_text import without_near_duplicates
from millrace.llm.packing import packed_pieces
from millrace.llm.quality_rules import keep_by_quality
from millrace.llm.source_mix import repeated_by_mix
from millrace.llm.tables import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty, repetitive and outlying documents; short ones can be packed like others."""
    return keep_by_quality(docs, least_words=1)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the languages that the labelled documents are written in."""
    return in_known_language(docs, learn_languages(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word runs."""
    return without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources come near their target weights."""
    return repeated_by_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 4096."""
    return packed_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_id),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
