"""Loading deliveries into the raw rate table, and what loading them changes.

Two kinds of delivery reach the raw table:

* accepted XML snapshot documents, one rate per kept entry, arriving in the
  order ``(fetched_at, doc_id)``;
* typed record batches, arriving in the order ``(received_at, batch_id)``.
  Exact repeats count once, codes are trimmed of all white space and
  upper-cased, lines without a code are dropped, and a batch with a missing
  nominal or value, a value of 10^12 or more, or a code given twice is
  refused whole.

For a key given by several deliveries the latest arrival wins. The functions
here are pure; ``ratemart.sources.raw_table`` writes their results.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.functions import unicode_strip
from ratemart.operators.upsert import RATE_KEY, VALUE_COLUMNS, latest_arrivals, merge_latest
from ratemart.plans import models
from ratemart.sources.snapshots import entries

DOC_ARRIVAL = ["fetched_at", "doc_id"]
RECORD_ARRIVAL = ["received_at", "batch_id"]
#: One order for documents and batches together.
REPLAY_ARRIVAL = ["_at", "_kind", "_id"]
VALUE_LIMIT = 10**12


def document_deliveries(classified: DataFrame, arrival: list[str] = DOC_ARRIVAL) -> DataFrame:
    """Rate rows of every accepted document, with its ``arrival`` columns."""
    carried = list(dict.fromkeys(["doc_id", "source_id", *arrival]))
    rows = entries(classified, carried)
    return rows.select(*RATE_KEY, *VALUE_COLUMNS, *arrival)


def clean_record_lines(records: DataFrame) -> DataFrame:
    """Record lines counted once, codes trimmed and upper-cased, lines without a code dropped.

    Lines equal in ``(batch_id, line_no)`` are copies of each other, so
    deduplicating on those two columns removes exactly the repeated rows.
    """
    code = F.upper(unicode_strip("char_code"))
    return (
        records.dropDuplicates(["batch_id", "line_no"])
        .withColumn("char_code", code)
        .where(F.col("char_code").isNotNull() & (F.col("char_code") != ""))
    )


def batch_violations(lines: DataFrame) -> DataFrame:
    """One row per batch and broken rule with the number of lines breaking it.

    Rules: ``null_nominal``, ``null_value``, ``out_of_range`` (a value of
    10^12 or more in magnitude) and ``repeated_key`` (lines sharing a code
    with another line of the batch). The per-code counts combine partially
    before their shuffle, then roll up to one row per batch.
    """
    per_code = lines.groupBy("batch_id", "char_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("nominal").isNull()).alias("_null_nominal"),
        F.count_if(F.col("value").isNull()).alias("_null_value"),
        F.count_if(F.abs(F.col("value")) >= F.lit(VALUE_LIMIT)).alias("_out_of_range"),
    )
    per_batch = per_code.groupBy("batch_id").agg(
        F.sum("_null_nominal").alias("null_nominal"),
        F.sum("_null_value").alias("null_value"),
        F.sum("_out_of_range").alias("out_of_range"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(F.lit(0))).alias("repeated_key"),
    )
    return (
        per_batch.selectExpr(
            "batch_id",
            "stack(4, 'null_nominal', null_nominal, 'null_value', null_value, "
            "'out_of_range', out_of_range, 'repeated_key', repeated_key) as (reason, n)",
        )
        .where(F.col("n") > 0)
        .select("batch_id", "reason", F.col("n").cast("bigint").alias("n"))
    )


def accepted_record_lines(records: DataFrame) -> DataFrame:
    """Clean lines of every batch that breaks no rule."""
    lines = clean_record_lines(records)
    refused = batch_violations(lines).select("batch_id").distinct()
    return lines.join(refused, "batch_id", "left_anti")


def record_deliveries(records: DataFrame) -> DataFrame:
    """Rate rows of every accepted batch, with its arrival columns."""
    lines = accepted_record_lines(records)
    return lines.select(
        *RATE_KEY,
        "num_code",
        "nominal",
        "name",
        F.col("value").cast("decimal(18,6)").alias("value"),
        *RECORD_ARRIVAL,
    )


def latest_record_per_key(records: DataFrame) -> DataFrame:
    """Per rate key, the line of the latest accepted batch, and how many accepted batches gave the key."""
    lines = accepted_record_lines(records)
    packed = F.struct(*[F.col(c) for c in [*VALUE_COLUMNS, "batch_id"]])
    return (
        lines.groupBy(*RATE_KEY)
        .agg(
            F.max_by(packed, F.struct(*RECORD_ARRIVAL)).alias("_w"),
            F.countDistinct("batch_id").alias("n_deliveries"),
        )
        .select(
            *RATE_KEY,
            F.col("_w.num_code").alias("num_code"),
            F.col("_w.nominal").alias("nominal"),
            F.col("_w.name").alias("name"),
            F.col("_w.value").cast("decimal(18,6)").alias("value"),
            F.col("_w.batch_id").alias("batch_id"),
            "n_deliveries",
        )
    )


def record_revisions(records: DataFrame) -> DataFrame:
    """Rate keys delivered by two or more accepted batches: count, distinct values and time span."""
    lines = accepted_record_lines(records)
    return (
        lines.groupBy(*RATE_KEY)
        .agg(
            F.countDistinct("batch_id").alias("n_batches"),
            F.countDistinct("value").alias("n_values"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("n_batches") > 1)
    )


def upsert_change_log(raw: DataFrame, records: DataFrame) -> DataFrame:
    """What applying the record batches does to each key: inserted, updated or only restamped."""
    winners = latest_record_per_key(records)
    old = raw.select(*RATE_KEY, *[F.col(c).alias(f"_old_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_found"))
    same = reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}").cast(winners.schema[c].dataType)) for c in VALUE_COLUMNS]
    )
    found = F.coalesce(F.col("_found"), F.lit(False))
    change = F.when(~found, F.lit("inserted")).when(same, F.lit("restamped")).otherwise(F.lit("updated"))
    return winners.join(old, RATE_KEY, "left").select(
        *RATE_KEY,
        change.alias("change"),
        F.col("_old_value").alias("old_value"),
        F.col("value").alias("new_value"),
    )


def apply_records(raw: DataFrame, records: DataFrame, loaded_at) -> DataFrame:
    """The raw table after applying every accepted record batch (pure; nothing is written)."""
    return merge_latest(raw, record_deliveries(records), RECORD_ARRIVAL, loaded_at)


def late_row_impact(raw: DataFrame, records: DataFrame, loaded_at) -> DataFrame:
    """Fact rows whose previous rate changes because the record batches insert or revise rows.

    Only series the batches touch can change, so both fact builds are limited
    to those series before their windows; the filter is on the window's
    partition key, so it is applied before the shuffle. Keys that repeat after
    staging in either build are left out.
    """
    touched = record_deliveries(records).select("source_id", "char_code").distinct()

    def fact_of(table: DataFrame, prefix: str) -> DataFrame:
        staged = models.stage_rates(table).join(touched, ["source_id", "char_code"], "left_semi")
        fact = models.daily_rate_fact(models.enrich_rates(staged))
        repeats = F.count(F.lit(1)).over(Window.partitionBy(*models.SERIES_KEY, "rate_date"))
        return (
            fact.withColumn("_n", repeats)
            .where(F.col("_n") == 1)
            .select(
                *RATE_KEY,
                F.col("prev_rate").alias(f"{prefix}_prev_rate"),
                F.col("pct_change").alias(f"{prefix}_pct_change"),
            )
        )

    before = fact_of(raw, "old")
    after = fact_of(apply_records(raw, records, loaded_at), "new")
    return (
        before.join(after, RATE_KEY)
        .where(~F.col("old_prev_rate").eqNullSafe(F.col("new_prev_rate")))
        .select(*RATE_KEY, "old_prev_rate", "new_prev_rate", "old_pct_change", "new_pct_change")
    )


def replay_deliveries(classified: DataFrame, records: DataFrame) -> DataFrame:
    """Documents and record batches as one stream of deliveries in a single arrival order.

    Order: arrival time, then documents before batches, then document or
    batch id.
    """
    docs = document_deliveries(classified).select(
        *RATE_KEY, *VALUE_COLUMNS, F.col("fetched_at").alias("_at"), F.lit(0).alias("_kind"), F.col("doc_id").alias("_id")
    )
    recs = record_deliveries(records).select(
        *RATE_KEY, *VALUE_COLUMNS, F.col("received_at").alias("_at"), F.lit(1).alias("_kind"), F.col("batch_id").alias("_id")
    )
    return docs.unionByName(recs)


def replay_history(classified: DataFrame, records: DataFrame, loaded_at) -> DataFrame:
    """The raw table rebuilt from nothing out of every accepted document and record batch."""
    winners = latest_arrivals(replay_deliveries(classified, records), REPLAY_ARRIVAL)
    return winners.select(*RATE_KEY, *VALUE_COLUMNS, loaded_at.alias("loaded_at"))
