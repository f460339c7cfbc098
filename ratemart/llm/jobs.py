"""Corpus jobs over a folder of tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.llm import (
    decontamination,
    filter_audit,
    fingerprints,
    line_duplicates,
    near_duplicates,
    packing,
    page_text,
    quality,
    repeated_passages,
    tokenization,
    toxicity,
    vector_search,
)
from ratemart.sources.tables import new_run_folder, read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as shards and return what the shards hold."""
    path = f"{new_run_folder(spark, 'tokens')}/token_shards"
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    tokenization.write_shards(docs, _tokenizer("word_bpe_49k.json"), 2, path)
    return tokenization.read_shards(spark, path)


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"), 1)


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in the training documents, one row per document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return decontamination.leak_report(decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"])))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = quality.train_quality(docs, read_table(spark, data_dir, "labels", ["doc_id", "quality"]))
    return quality.scored(docs, model.score, quality.HELD_OUT_FOLDS, quality.HELD_OUT_FOLD)


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = toxicity.train_toxicity(docs, read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    return quality.scored(docs, model.score, toxicity.HELD_OUT_FOLDS, toxicity.HELD_OUT_FOLD)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of nearly equal documents that each document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"])).select("doc_id", "class_id")


def distinct_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return line_duplicates.drop_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of all documents and of an edited copy of each."""
    return fingerprints.edited_fingerprints(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_main_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), page_text.train_page_model())


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without passages of 50 bytes that an earlier one holds."""
    return repeated_passages.cut_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, for every order of applying them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return filter_audit.audit_filters(docs, read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"]))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
