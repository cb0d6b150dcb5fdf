"""Corpus queries: each applies one operator to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm import (
    bpe,
    credentials,
    decontamination,
    fertility,
    graded_quality,
    html_text,
    jaccard_join,
    katz,
    language_id,
    licences,
    line_dedup,
    ranked_search,
    vector_codes,
)
from tickerlens.tables import load


def fold_of(column: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.encode_documents(load(spark, data_dir, "documents"), digests=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without fold 2 of 4, whose rows are marked held_out."""
    docs = load(spark, data_dir, "documents")
    model = language_id.fit_labelled(docs.filter(fold_of("doc_id", 4) != 2))
    return (language_id.label_languages(docs, model)
            .select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "n_switches"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed rules and tokenizer bands applied to every document."""
    return fertility.quality_verdicts(load(spark, data_dir, "documents"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document from the rated ones.

    Grades: 0 toxic, 1 poorly written, 2 neither.
    """
    labels = load(spark, data_dir, "labels")
    ratings = labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                            .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))
    return graded_quality.graded_documents(load(spark, data_dir, "documents"), ratings)


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the item and how much of it."""
    return decontamination.benchmark_copies(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document as counts, a digest of those that stand alone, and all spans."""
    found = credentials.credential_spans(load(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(credentials.listed(F.col("found")), 256).alias("base_sha256"),
                        credentials.listed(F.array_sort(F.concat("found", "linked"))).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with later copies of repeated line runs deleted."""
    return line_dedup.delete_repeated_lines(load(spark, data_dir, "documents")).select("doc_id", "text", "n_deleted")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document by family."""
    return licences.licence_notices(load(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-equal documents that each document is in."""
    return jaccard_join.similar_documents(load(spark, data_dir, "documents"))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned without fold 2 of 7, whose rows are marked held_out."""
    scores = katz.score_texts(load(spark, data_dir, "documents"), fold_of("doc_id", 7) != 2)
    return scores.select("doc_id", (fold_of("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every stored web page."""
    return html_text.page_texts(load(spark, data_dir, "pages"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.ranked_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code of every embedding, with what is lost by it."""
    return vector_codes.vector_codes(load(spark, data_dir, "embeddings"))
