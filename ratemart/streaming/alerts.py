"""Alerts on sources whose snapshots fail, raised and closed as documents stream in.

The open alert of each source is the stream's state. What happens to alerts is appended to a
table of events by the file sink, whose commit log keeps a restart from reporting anything
twice. ``read_alerts`` sums the events up.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ratemart.sources.snapshots import REJECT_REASONS, classify
from ratemart.streaming.ingest import ANY_AGE, DOC_SCHEMA

EVENT_SCHEMA = "first_doc_id bigint, source_id bigint, event string, at timestamp, n_failed bigint, reason string"
STATE_SCHEMA = "first_doc_id bigint, n_failed bigint, reason string"


def alert_events(docs: pd.DataFrame, alert: tuple | None) -> tuple[list[tuple], tuple | None]:
    """Events of one source's next documents, and the alert that is open after them.

    An alert is ``(first_doc_id, n_failed, reason)``. An event is ``opened``, ``closed``, or
    ``failing`` where an alert stays open with more failures than were reported.
    """
    events, reported = [], alert and alert[1]
    for doc in docs.sort_values(["file_modified_at", "doc_id"]).itertuples():
        if not pd.isna(doc.reason):
            first, failed, reason = alert or (doc.doc_id, 0, doc.reason)
            if not alert:
                reported = 1
                events.append((first, "opened", doc.file_modified_at, 1, reason))
            alert = (first, failed + 1, reason)
        elif alert:
            events.append((alert[0], "closed", doc.file_modified_at, *alert[1:]))
            alert = None
    if alert and alert[1] > reported:
        events.append((alert[0], "failing", docs["file_modified_at"].max(), *alert[1:]))
    return events, alert


def follow_source(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Continue a source's alert with the documents of one micro-batch."""
    events, alert = alert_events(pd.concat(list(parts)), tuple(state.get) if state.exists else None)
    if alert:
        state.update(tuple(alert))
    elif state.exists:
        state.remove()
    if events:
        rows = pd.DataFrame(events, columns=["first_doc_id", "event", "at", "n_failed", "reason"])
        rows.insert(1, "source_id", key[0])
        yield rows


def stream_failure_alerts(
    spark: SparkSession, landing_dir: str, events_dir: str, checkpoint: str, files_per_batch: int = 1000, available_now: bool = True
) -> StreamingQuery:
    """Append what happens to alerts to ``events_dir`` as snapshot files land.

    A document fails if it has no body or is rejected. Files must land in the order of their
    documents' ``file_modified_at``; within a micro-batch the documents are put in order.
    """
    docs = spark.readStream.schema(DOC_SCHEMA).option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    reason = F.when(F.col("status").isin("no_body", *REJECT_REASONS), F.col("status")).alias("reason")
    checked = classify(docs).select("source_id", "doc_id", "file_modified_at", reason)
    events = checked.groupBy("source_id").applyInPandasWithState(follow_source, EVENT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    writer = events.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", events_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, events_dir: str) -> DataFrame:
    """One row per alert; ``closed_at`` is null while it is open."""
    events = spark.read.schema(EVENT_SCHEMA).parquet(events_dir)

    def at(event: str):
        return F.max(F.when(F.col("event") == event, F.col("at")))

    return events.groupBy("first_doc_id", "source_id").agg(
        at("opened").alias("opened_at"), at("closed").alias("closed_at"), F.max("n_failed").alias("n_failed"), F.max("reason").alias("reason")
    )
