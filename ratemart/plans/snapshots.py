"""Reports over landed snapshots: what parses, what is rejected or empty, and why.

All take the output of ``ratemart.sources.snapshots.classify`` (one row per
document, entries in an array on that row), so most of them are row-local
selections with no shuffle at all; only the reports that compare documents
with each other (key collisions, publication days) group or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.sources.snapshots import EMPTY_REASONS, REJECT_REASONS, entries

RATE_KEY = ["source_id", "rate_date", "char_code"]
ACCEPTED = ["loaded", "no_entries"]


def parse_snapshots(classified: DataFrame) -> DataFrame:
    """One typed entry per kept entry of each accepted document."""
    return entries(classified, ["doc_id", "source_id"]).select(
        "doc_id", "pos", "source_id", "rate_date", "char_code", "num_code", "nominal", "name", "value"
    )


def rejected_snapshots(classified: DataFrame) -> DataFrame:
    """Each rejected document with its first reason and the trimmed texts of the offending entry."""
    return classified.where(F.col("status").isin(*REJECT_REASONS)).select(
        "doc_id",
        F.col("status").alias("reason"),
        F.col("offender.code").alias("char_code"),
        F.col("offender.raw_value").alias("raw_value"),
        F.col("offender.raw_nominal").alias("raw_nominal"),
    )


def empty_snapshots(classified: DataFrame) -> DataFrame:
    """Documents that yield no rates and no error, with the reason."""
    return classified.where(F.col("status").isin(*EMPTY_REASONS)).select(
        "doc_id", "source_id", "request_date", F.col("status").alias("reason"), "http_status"
    )


def skipped_entries(classified: DataFrame) -> DataFrame:
    """Per accepted document with blank-code entries: how many were skipped and how many kept."""
    n_kept = F.size("kept").cast("bigint")
    return (
        classified.where(F.col("status").isin(*ACCEPTED))
        .select("doc_id", (F.col("n_entries") - n_kept).alias("n_skipped"), n_kept.alias("n_kept"))
        .where(F.col("n_skipped") > 0)
    )


def invalid_entries(classified: DataFrame) -> DataFrame:
    """Every kept entry whose value or nominal text does not parse, in well-formed, well-dated documents."""
    dated = classified.where(~F.col("status").isin("no_body", "blank", "malformed", "no_date", "bad_date"))
    return (
        dated.select("doc_id", F.explode(F.filter("kept", lambda e: e["bad"])).alias("e"))
        .select(
            "doc_id",
            F.col("e.pos").cast("int").alias("pos"),
            F.col("e.char_code").alias("char_code"),
            F.col("e.raw_value").alias("raw_value"),
            F.col("e.raw_nominal").alias("raw_nominal"),
        )
    )


def date_mismatched_snapshots(classified: DataFrame) -> DataFrame:
    """Loaded documents whose own date differs from the requested date."""
    days = F.datediff("request_date", "rate_date")
    return (
        classified.where((F.col("status") == "loaded") & (F.col("rate_date") != F.col("request_date")))
        .select("doc_id", "source_id", "request_date", "rate_date", days.cast("int").alias("days_apart"))
    )


def key_collisions(classified: DataFrame) -> DataFrame:
    """Rate keys given by two or more accepted documents, with the latest arrival and distinct values.

    Counts and the winner combine partially per task before the shuffle on the key.
    """
    rows = entries(classified, ["doc_id", "source_id", "fetched_at"])
    return (
        rows.groupBy(*RATE_KEY)
        .agg(
            F.countDistinct("doc_id").alias("n_docs"),
            F.max_by("doc_id", F.struct("fetched_at", "doc_id")).alias("winner_doc_id"),
            F.countDistinct("value").alias("n_values"),
        )
        .where(F.col("n_docs") > 1)
    )


def load_summary(requests: DataFrame, classified: DataFrame) -> DataFrame:
    """Per fetch attempt: its document, effective date, number of rates and status.

    A request with several documents reports the latest one; documents are
    reduced to one row per request before the join, so every request appears
    exactly once.
    """
    per_request = (
        classified.where(F.col("request_id").isNotNull())
        .select(
            "request_id",
            F.struct(
                F.col("fetched_at"),
                F.col("doc_id"),
                F.col("status"),
                F.col("rate_date"),
                F.size("kept").cast("bigint").alias("n_kept"),
            ).alias("d"),
        )
        .groupBy("request_id")
        .agg(F.max_by("d", F.struct(F.col("d.fetched_at"), F.col("d.doc_id"))).alias("d"))
    )
    status = (
        F.when(F.col("d").isNull(), F.lit("missing"))
        .when(F.col("d.status") == "no_body", F.lit("failed"))
        .when(F.col("d.status").isin(*REJECT_REASONS), F.lit("rejected"))
        .when(F.col("d.status") == "loaded", F.lit("loaded"))
        .otherwise(F.lit("empty"))
    )
    loaded = status == F.lit("loaded")
    return requests.join(per_request, "request_id", "left").select(
        "request_id",
        "source_id",
        "logical_date",
        F.col("d.doc_id").alias("doc_id"),
        F.when(loaded, F.col("d.rate_date")).alias("rate_date"),
        F.when(loaded, F.col("d.n_kept")).otherwise(F.lit(0)).cast("bigint").alias("n_rates"),
        status.alias("status"),
    )


def preview_snapshots(classified: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` kept entries of each loaded document and how many remain."""
    n_more = F.greatest(F.size("kept") - n, F.lit(0)).cast("bigint")
    return (
        classified.where(F.col("status") == "loaded")
        .select("doc_id", n_more.alias("n_more"), F.explode(F.slice("kept", 1, n)).alias("e"))
        .select(
            "doc_id",
            F.col("e.pos").cast("int").alias("pos"),
            F.col("e.char_code").alias("char_code"),
            F.col("e._nominal").cast("int").alias("nominal"),
            F.col("e._value").alias("value"),
            "n_more",
        )
    )


def extract_dry_run(classified: DataFrame, request_date, n: int = 5) -> DataFrame:
    """What loading the documents requested for ``request_date`` would load, writing nothing."""
    n_rates = F.size("kept").cast("bigint")
    return classified.where(
        (F.col("request_date") == F.lit(request_date)) & (F.col("status") == "loaded")
    ).select(
        "doc_id",
        "source_id",
        "rate_date",
        n_rates.alias("n_rates"),
        F.transform(F.slice("kept", 1, n), lambda e: e["char_code"]).alias("first_codes"),
        F.greatest(n_rates - n, F.lit(0)).alias("n_more"),
    )


def missing_publication_days(sources: DataFrame, classified: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Publishing days of each XML source's requested span that no loaded document carries.

    With ``holidays`` (``source_id``, ``holiday``) those days do not count as missing.

    The span of each source comes from one small aggregate; its days are
    generated with ``sequence`` (one row per source and day), then the loaded
    dates are removed with an anti join and the request counts attached with
    a left join on the per-day counts.
    """
    xml_sources = sources.where(F.col("channel") == "xml").select("source_id", "weekend_publishing")
    requested = classified.select("source_id", "request_date")
    spans = requested.groupBy("source_id").agg(
        F.min("request_date").alias("_first"), F.max("request_date").alias("_last")
    )
    days = (
        spans.join(xml_sources, "source_id")
        .select("source_id", "weekend_publishing", F.explode(F.sequence("_first", "_last")).alias("rate_date"))
        .where(F.coalesce(F.col("weekend_publishing"), F.lit(False)) | (F.weekday("rate_date") < 5))
        .select("source_id", "rate_date")
    )
    carried = classified.where(F.col("status") == "loaded").select("source_id", "rate_date").distinct()
    counts = requested.groupBy("source_id", F.col("request_date").alias("rate_date")).agg(
        F.count(F.lit(1)).alias("n_requests")
    )
    if holidays is not None:
        days = days.join(holidays.select("source_id", F.col("holiday").alias("rate_date")), ["source_id", "rate_date"], "left_anti")
    return (
        days.join(carried, ["source_id", "rate_date"], "left_anti")
        .join(counts, ["source_id", "rate_date"], "left")
        .select("source_id", "rate_date", F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"))
    )

