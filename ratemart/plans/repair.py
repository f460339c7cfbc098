"""Cleaning a raw rate table in place, with everything removed kept in a quarantine table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemart.functions.columns import unicode_strip
from ratemart.plans import models
from ratemart.plans.marts import QualityGateError
from ratemart.plans.quality import failed_checks, quality_report
from ratemart.sources.commits import Change, commit, finish_commits
from ratemart.sources.raw_table import GRAIN, GRAINS, RAW_SCHEMA, commit_log, read_raw_table, with_partition
from ratemart.sources.tables import RAW_COLUMNS, stored

QUARANTINE_SCHEMA = f"{RAW_SCHEMA}, reason string, repair string"


RATE_KEY = ["source_id", "rate_date", "clean_code"]


def mark_removals(raw: DataFrame) -> DataFrame:
    """Raw rows with ``clean_code``, the code as a load writes it, and the ``reason`` to remove them.

    ``blank_code`` goes before ``not_positive``, and both before ``superseded``: among the
    other rows whose codes become equal, only the one loaded last stays. Rows loaded at the
    same moment are told apart by the code as stored. ``reason`` is null for rows that stay.

    Doubled keys are found by a count, which sends only keys. Few rows have one, and only
    those are sent and ordered; the others stay where they were read.
    """
    broken = F.when(F.col("clean_code") == "", "blank_code").when(F.col("value") <= 0, "not_positive")
    marked = raw.withColumn("clean_code", F.upper(unicode_strip("char_code"))).withColumn("reason", broken)
    counts = marked.where("reason is null").groupBy(*RATE_KEY).agg(F.count("*").alias("n"))
    doubled = stored(counts.where("n > 1").select(*[F.col(c).alias(f"_{c}") for c in RATE_KEY]), "doubled")
    in_doubled = F.col("reason").isNull()
    for c in RATE_KEY:
        in_doubled &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    latest_first = Window.partitionBy(*RATE_KEY).orderBy(F.desc("loaded_at"), F.desc("char_code"))
    older = F.when(F.row_number().over(latest_first) > 1, "superseded")
    several = marked.join(doubled, in_doubled, "left_semi").withColumn("reason", older)
    return marked.join(doubled, in_doubled, "left_anti").unionByName(several)


def repaired_rows(marked: DataFrame) -> DataFrame:
    """The rows that stay, with clean codes."""
    return marked.where("reason is null").withColumn("char_code", F.col("clean_code")).select(*RAW_COLUMNS)


def repair_raw_table(spark: SparkSession, path: str, quarantine: str, grain: str = GRAIN) -> DataFrame:
    """Repair the raw table at ``path`` and return it; removed rows are added to ``quarantine``.

    The thirteen checks run on the repaired rows first: if one fails, ``QualityGateError`` is
    raised and both tables stay as they were. Both change in one commit, so that after a stop
    ``finish_commits`` gives either the old or the new state of the two.
    """
    finish_commits(spark, commit_log(path))
    marked = stored(mark_removals(read_raw_table(spark, path, grain)), "marked")
    repaired = repaired_rows(marked)
    staged = models.stage_rates(repaired)
    fact = models.daily_rate_fact(models.enrich_rates(staged))
    failed = failed_checks(quality_report(staged, models.currency_dimension(staged), fact))
    if failed:
        raise QualityGateError(f"the repaired table fails checks: {', '.join(failed)}")
    repair = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    removed = marked.where("reason is not null").select(*RAW_COLUMNS, "reason", F.lit(repair).alias("repair"))
    changes = [Change(quarantine, removed, "repair"), Change(path, with_partition(repaired, grain), GRAINS[grain], whole=True)]
    commit(spark, commit_log(path), changes)
    return read_raw_table(spark, path, grain)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """All rows removed by repairs, as they were, with their reason and the time of the repair."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
