"""Jobs over the landed snapshot documents ``snapshot_docs`` of a data folder.

Each job takes ``(spark, data_dir)`` and parses the bodies afresh; the parse is
row-local, so a job reads the documents, parses them in the same stage and
only shuffles where it compares documents with each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.plans import snapshots as sn
from ratemart.sources.snapshots import classify
from ratemart.sources.tables import read_table

DOC_COLUMNS = [
    "doc_id",
    "request_id",
    "source_id",
    "request_date",
    "fetched_at",
    "http_status",
    "file_path",
    "file_modified_at",
    "body",
]


def read_docs(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The landed documents, keeping ``columns`` (the body is always read)."""
    cols = columns or DOC_COLUMNS
    if "body" not in cols:
        cols = [*cols, "body"]
    return read_table(spark, data_dir, "snapshot_docs", cols)


def classified_docs(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Every landed document with its parse status and entries."""
    return classify(read_docs(spark, data_dir, columns))


def parse_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rate entries of every accepted document."""
    return sn.parse_snapshots(classified_docs(spark, data_dir, ["doc_id", "source_id"]))


def rejected_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected documents with the first reason and offending entry."""
    return sn.rejected_snapshots(classified_docs(spark, data_dir, ["doc_id"]))


def empty_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that yield nothing without an error."""
    return sn.empty_snapshots(
        classified_docs(spark, data_dir, ["doc_id", "source_id", "request_date", "http_status"])
    )


def skipped_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank-code entries skipped per accepted document."""
    return sn.skipped_entries(classified_docs(spark, data_dir, ["doc_id"]))


def invalid_entries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose value or nominal text does not parse."""
    return sn.invalid_entries(classified_docs(spark, data_dir, ["doc_id"]))


def date_mismatched_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded documents dated differently from their request."""
    return sn.date_mismatched_snapshots(
        classified_docs(spark, data_dir, ["doc_id", "source_id", "request_date"])
    )


def key_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate keys delivered by several accepted documents."""
    return sn.key_collisions(classified_docs(spark, data_dir, ["doc_id", "source_id", "fetched_at"]))


def load_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch attempt, the document it produced and its status."""
    requests = read_table(spark, data_dir, "fetch_requests", ["request_id", "source_id", "logical_date"])
    docs = classified_docs(spark, data_dir, ["doc_id", "request_id", "fetched_at"])
    return sn.load_summary(requests, docs)


def preview_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five entries of each loaded document."""
    return sn.preview_snapshots(classified_docs(spark, data_dir, ["doc_id"]), 5)


def extract_dry_run_job(spark: SparkSession, data_dir: str, request_date: dt.date | None = None) -> DataFrame:
    """What the documents requested for one date (default: today) would load; only these are parsed."""
    docs = read_docs(spark, data_dir, ["doc_id", "source_id", "request_date"])
    day = request_date or dt.date.today()
    return sn.extract_dry_run(classify(docs.where(F.col("request_date") == F.lit(day))), day, 5)


def missing_publication_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishing days of XML sources without a loaded document."""
    sources = read_table(spark, data_dir, "rate_sources", ["source_id", "channel", "weekend_publishing"])
    docs = classified_docs(spark, data_dir, ["source_id", "request_date"])
    return sn.missing_publication_days(sources, docs)
