"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before it
kept. ``run`` writes every result as Parquet under the shared folder and reads it
back, so a stage that fails can start from the last one that ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratemart.llm.decontamination import cut_passages
from ratemart.llm.line_duplicates import drop_repeated_lines
from ratemart.llm.near_duplicates import drop_near_duplicates
from ratemart.llm.packing import pack_documents
from ratemart.llm.quality import keep_good, train_quality
from ratemart.sources.tables import new_run_folder, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, train_quality(docs, read_table(spark, data_dir, "labels", ["doc_id", "quality"])))


def keep_first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one."""
    return drop_repeated_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return cut_passages(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their place in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 1)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", keep_first_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}.parquet"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
