"""Publication holidays of the sources, and how far a source's rates are behind."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.functions import is_weekend
from ratemart.functions.columns import days_between_weekdays


def holiday_calendar(notices: DataFrame, sources: DataFrame) -> DataFrame:
    """``(source_id, holiday, title, announced_at)``: the days on which a source said it would not publish.

    Notices may overlap and take each other back: for every day the one announced last
    decides, of several at one moment the one with the greatest id. Days on which the source
    never publishes are no holidays; a source missing from ``sources`` publishes Monday to
    Friday.
    """
    last_day = F.coalesce("last_day", "first_day")
    days = notices.where(last_day >= F.col("first_day")).select(
        "source_id", F.explode(F.sequence("first_day", last_day)).alias("holiday"), "closed", "title", "announced_at", "notice_id"
    )
    deciding = days.groupBy("source_id", "holiday").agg(
        F.max_by(F.struct("closed", "title", "announced_at"), F.struct("announced_at", "notice_id")).alias("n")
    )
    weekends = sources.select("source_id", F.col("weekend_publishing").alias("_weekends"))
    return (
        deciding.where("n.closed")
        .join(weekends, "source_id", "left")
        .where(F.coalesce("_weekends", F.lit(False)) | ~is_weekend("holiday"))
        .select("source_id", "holiday", "n.title", "n.announced_at")
    )


def publishing_days(after: Column, until: Column, weekends: Column) -> Column:
    """How many days a source publishes after one day up to and including another, holidays not considered."""
    every_day = F.greatest(F.datediff(until, after), F.lit(0))
    return F.when(weekends, every_day).otherwise(days_between_weekdays(after, F.date_add(until, 1)))


def source_freshness(sources: DataFrame, raw: DataFrame, holidays: DataFrame, day: dt.date) -> DataFrame:
    """Per source active on ``day``: its latest rate date and load time, and the publishing days missed since.

    Days are counted by arithmetic and holidays taken off, so nothing is listed day by day.
    A source without any rate has missed all days since it became active.
    """
    today = F.lit(day)
    active = sources.where((F.col("active_from") <= today) & (F.col("active_to").isNull() | (F.col("active_to") >= today)))
    latest = raw.where(F.col("rate_date") <= today).groupBy("source_id").agg(
        F.max("rate_date").alias("last_rate_date"), F.max("loaded_at").alias("last_loaded_at")
    )
    known = active.join(latest, "source_id", "left").withColumn("_after", F.coalesce("last_rate_date", F.date_sub("active_from", 1)))
    closed = (
        known.select("source_id", "_after")
        .join(holidays.where(F.col("holiday") <= today), "source_id")
        .where("holiday > _after")
        .groupBy("source_id")
        .agg(F.countDistinct("holiday").alias("_closed"))
    )
    missed = publishing_days(F.col("_after"), today, F.col("weekend_publishing")) - F.coalesce("_closed", F.lit(0))
    return known.join(closed, "source_id", "left").select("source_id", "last_rate_date", "last_loaded_at", missed.cast("bigint").alias("missed_days"))
