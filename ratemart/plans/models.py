"""The rate models: staging, enriched rates, the daily fact and the dimension.

    raw ─stage─> staged ─lag, delta, %, weekend─> enriched ─project─> fact
                    └──latest row per series──> dimension

Each is a ``DataFrame -> DataFrame`` function, so a caller composes them into a
single Catalyst plan and nothing is materialised between layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.functions import clean_code, is_weekend, nullif_blank, trim_spaces
from ratemart.operators.series import latest_per_key, with_change_metrics

SERIES_KEY = ["source_id", "char_code"]
RATE_KEY = ["source_id", "rate_date", "char_code"]

STAGED_COLUMNS = [
    "source_id",
    "rate_date",
    "char_code",
    "num_code",
    "nominal",
    "currency_name",
    "rate",
    "loaded_at",
]
ENRICHED_COLUMNS = [
    "source_id",
    "rate_date",
    "char_code",
    "num_code",
    "nominal",
    "currency_name",
    "rate",
    "prev_rate",
    "daily_delta",
    "pct_change",
    "is_weekend",
]
FACT_COLUMNS = [
    "source_id",
    "rate_date",
    "char_code",
    "nominal",
    "rate",
    "prev_rate",
    "daily_delta",
    "pct_change",
    "is_weekend",
]
DIMENSION_COLUMNS = ["source_id", "char_code", "num_code", "currency_name", "nominal"]


def stage_rates(raw: DataFrame, *others: str) -> DataFrame:
    """One cleaned row per raw row, with the columns ``others`` taken along.

    Codes are trimmed of spaces and upper-cased, an empty numeric code becomes
    null, ``name`` and ``value`` are renamed. No filter and no deduplication:
    raw keys that become equal after cleaning stay as several rows.
    """
    return raw.select(
        F.col("source_id").cast("bigint").alias("source_id"),
        F.col("rate_date").cast("date").alias("rate_date"),
        clean_code("char_code").alias("char_code"),
        nullif_blank(trim_spaces("num_code")).alias("num_code"),
        F.col("nominal").cast("int").alias("nominal"),
        trim_spaces("name").alias("currency_name"),
        F.col("value").cast("decimal(18,6)").alias("rate"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
        *others,
    )


def one_rate_per_key(raw: DataFrame) -> DataFrame:
    """Staged rates with one row per key: where cleaning makes codes equal, the row loaded last counts.

    Rows loaded at the same moment are told apart by the code as stored.
    """
    stored_code = raw.select("*", F.col("char_code").alias("_stored_code"))
    staged = stage_rates(stored_code, "_stored_code")
    others = [c for c in STAGED_COLUMNS if c not in RATE_KEY]
    latest = staged.groupBy(*RATE_KEY).agg(F.max_by(F.struct(*others), F.struct("loaded_at", "_stored_code")).alias("_row"))
    return latest.select(*RATE_KEY, *[F.col("_row")[c].alias(c) for c in others])


def settled_changes(staged: DataFrame) -> DataFrame:
    """Rates with ``pct_change`` and two marks on keys that occur more than once after staging.

    ``repeated`` marks the rows of such a key, ``after_repeat`` the next observation of its
    series. Which of the rows counts as the earlier one is open there, and so is the change.
    """
    series = Window.partitionBy(*SERIES_KEY).orderBy("rate_date", "rate")
    same = [F.coalesce(step("rate_date").over(series) == F.col("rate_date"), F.lit(False)) for step in (F.lag, F.lead)]
    marked = staged.select(*RATE_KEY, "rate").withColumn("repeated", same[0] | same[1])
    marked = marked.withColumn("after_repeat", F.coalesce(F.lag("repeated").over(series), F.lit(False)))
    return with_change_metrics(marked, SERIES_KEY, "rate_date", "rate")


def enrich_rates(staged: DataFrame) -> DataFrame:
    """Staged rates with previous rate, exact change, percentage change and weekend flag.

    Metrics compare each observation with the previous observation of its
    series, however old; they neither fill gaps nor adjust for ``nominal``.
    """
    return with_change_metrics(staged, SERIES_KEY, "rate_date", "rate").select(
        *ENRICHED_COLUMNS[:-1], is_weekend("rate_date").alias("is_weekend")
    )


def daily_rate_fact(enriched: DataFrame) -> DataFrame:
    """One row per staged rate with its change metrics, without names or numeric codes."""
    return enriched.select(*FACT_COLUMNS)


def currency_dimension(staged: DataFrame) -> DataFrame:
    """One row per series with the attributes of its most recent observation.

    Ordered by ``rate_date`` rather than load time, so a backfill of old dates
    never displaces newer attributes and discontinued codes stay.
    """
    return latest_per_key(staged, SERIES_KEY, "rate_date", ["num_code", "currency_name", "nominal"]).select(
        *DIMENSION_COLUMNS
    )


def fact_from_raw(raw: DataFrame) -> DataFrame:
    """The daily fact computed straight from the raw table."""
    return daily_rate_fact(enrich_rates(stage_rates(raw)))


def browse_fact(staged: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` fact rows by code, then date, then source.

    Only series whose code sorts at or before the ``n``-th smallest staged key
    can contribute, so the window runs over those series alone. The bound is a
    scalar subquery over a top-``n`` scan, which needs no shuffle of the table.
    """
    order = ["char_code", "rate_date", "source_id"]
    bound = staged.select(*order).orderBy(*order).limit(n).agg(F.max("char_code")).scalar()
    candidates = staged.where(F.col("char_code") <= bound)
    fact = daily_rate_fact(enrich_rates(candidates))
    return fact.orderBy(*order).limit(n)
