"""Streaming ingestion: landed files fold into the raw table as they arrive.

Snapshot documents and record batches land as Parquet files in a landing
folder. A Structured Streaming query reads the folder with a fixed schema, and
each micro-batch is applied with ``foreachBatch``: validate, quarantine what is
turned away, upsert into the raw table, then rebuild the dimension, the fact
and the check report. The streaming checkpoint records which files were
processed, so a restart resumes with the next file; the raw table is the only
state, and a replayed micro-batch is harmless because the upsert is
idempotent. Micro-batches run one after another, so there is one writer.

There is no watermark: a snapshot of any age is accepted, and the later
arrival wins. Files are taken in modification-time order; within a
micro-batch, documents are ordered by ``(file_modified_at, file_path)`` and
record batches by ``(received_at, batch_id)``. A record batch must land
whole in one file, since it is accepted or refused as a whole.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemart.jobs.loads import load_documents, load_records
from ratemart.plans import loads
from ratemart.plans import marts as mart_plans
from ratemart.plans import snapshots as sn
from ratemart.sources.commits import table_exists
from ratemart.sources.raw_table import ensure_raw_table, load_time, read_raw_table
from ratemart.sources.snapshots import classify

DOC_SCHEMA = (
    "doc_id bigint, request_id bigint, source_id bigint, request_date date, fetched_at timestamp, "
    "http_status int, fetch_error string, file_path string, file_modified_at timestamp, body string"
)
RECORD_SCHEMA = (
    "batch_id bigint, line_no int, source_id bigint, rate_date date, char_code string, num_code string, "
    "nominal int, name string, value decimal(24,6), received_at timestamp"
)
FILE_ARRIVAL = ["file_modified_at", "file_path"]
#: A file counts however much older than the newest one it is: backfills land years late.
ANY_AGE = "36500d"


def _rebuild(spark: SparkSession, raw_path: str, warehouse: str) -> None:
    mart_plans.build_marts(read_raw_table(spark, raw_path), os.path.join(warehouse, "marts"))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def ingest_snapshot_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start folding landed snapshot files into ``<warehouse>/raw_exchange_rates``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    raw_path = os.path.join(warehouse, "raw_exchange_rates")
    ensure_raw_table(spark, raw_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_documents(spark, batch, raw_path, warehouse, load_time(_now()), FILE_ARRIVAL)
        _rebuild(spark, raw_path, warehouse)

    stream = spark.readStream.schema(DOC_SCHEMA).option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_record_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying landed record batch files to ``<warehouse>/raw_exchange_rates``.

    A batch delivered again, in the same or a later micro-batch, counts once:
    applied batch ids are kept in ``<warehouse>/applied_batches`` and later
    deliveries of them are dropped before validation.
    """
    raw_path = os.path.join(warehouse, "raw_exchange_rates")
    applied_path = os.path.join(warehouse, "applied_batches")
    ensure_raw_table(spark, raw_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch
        if table_exists(spark, applied_path):
            seen = spark.read.parquet(applied_path).select("batch_id")
            fresh = batch.join(seen, "batch_id", "left_anti")
        load_records(spark, fresh, raw_path, warehouse, load_time(_now()))
        accepted = loads.accepted_record_lines(fresh).select("batch_id").distinct()
        # Written after the upsert: a stop in between replays this micro-batch,
        # which re-applies the same latest values.
        accepted.withColumn("micro_batch", F.lit(batch_id)).write.mode("append").parquet(applied_path)
        _rebuild(spark, raw_path, warehouse)

    stream = spark.readStream.schema(RECORD_SCHEMA).option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_load_status(
    spark: SparkSession, landing_dir: str, status_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append one status row per landed snapshot file to ``status_dir`` as files stream in.

    Parsing is row-local, so this is a plain streaming projection written by
    the file sink, whose commit log makes a restart skip finished batches
    without repeating rows.
    """
    docs = spark.readStream.schema(DOC_SCHEMA).option("maxFileAge", ANY_AGE).parquet(landing_dir)
    status = file_status(classify(docs))
    writer = status.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", status_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def file_status(classified: DataFrame) -> DataFrame:
    """Per document: its file, effective date, number of rates and load status."""
    status = (
        F.when(F.col("status") == "no_body", F.lit("failed"))
        .when(F.col("status").isin(*sn.REJECT_REASONS), F.lit("rejected"))
        .when(F.col("status") == "loaded", F.lit("loaded"))
        .otherwise(F.lit("empty"))
    )
    loaded = F.col("status") == "loaded"
    return classified.select(
        "doc_id",
        "file_path",
        F.when(loaded, F.col("rate_date")).alias("rate_date"),
        F.when(loaded, F.size("kept")).otherwise(F.lit(0)).cast("bigint").alias("n_rates"),
        status.alias("status"),
    )
