"""Cleaning a document corpus for training, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the
folder of the other tables, and returns a DataFrame. All but the last return the
columns of ``documents``.

A null or blank text leaves in the first stage. Rows that repeat a document share its fate, so
they all reach the end or all leave; a stage without documents passes on an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import bpe, decontamination, jaccard_join, language_id, line_dedup
from tickerlens.llm.stage import staged, without
from tickerlens.tables import load

#: A document is kept from this expected share of words in one language on.
MIN_LANGUAGE_SHARE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those so mixed that no language holds about a third of the words."""
    return language_id.in_known_language(docs, language_id.fit_labelled(docs), MIN_LANGUAGE_SHARE)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of line runs, and the documents of which nothing is left."""
    cleaned = line_dedup.delete_repeated_lines(docs).filter((F.col("n_deleted") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_deleted") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of lowest id of each group of near-equal documents."""
    return without(docs, jaccard_join.similar_documents(docs).filter("component_id < doc_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, decontamination.benchmark_copies(docs, load(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    return bpe.encode_documents(docs).select("doc_id", "n_tokens", "tokens")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", delete_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark copies", drop_benchmark_copies),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
