"""What held when: validity periods of currency attributes, and every value a rate key has had."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemart.functions import nullif_blank
from ratemart.plans.models import RATE_KEY, SERIES_KEY
from ratemart.sources.commits import Change, commit, finish_commits, table_exists

PERIOD_COLUMNS = ["num_code", "currency_name", "nominal"]


def currency_history(rates: DataFrame) -> DataFrame:
    """One row per series and longest stretch of observations with equal attributes.

    ``rates`` has one staged row per key. A missing or empty numeric code or name takes the
    last known one of the series, or before any the first known one. A period ends the day
    before the next begins; the last one is open.
    """
    series = Window.partitionBy(*SERIES_KEY).orderBy("rate_date")
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    # Asked only where nothing is known so far, so the first one of all is the next one; found once a series.
    of_all = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def known(name: str) -> Column:
        value = nullif_blank(name)
        return F.coalesce(F.last(value, ignorenulls=True).over(so_far), F.first(value, ignorenulls=True).over(of_all))

    filled = rates.select(*SERIES_KEY, "rate_date", known("num_code").alias("num_code"), known("currency_name").alias("currency_name"), "nominal")
    attributes = F.struct(*PERIOD_COLUMNS)
    starts = filled.withColumn("_same", attributes.eqNullSafe(F.lag(attributes).over(series))).where("not _same")
    return starts.select(
        *SERIES_KEY, F.col("rate_date").alias("valid_from"), F.date_sub(F.lead("rate_date").over(series), 1).alias("valid_to"), *PERIOD_COLUMNS
    )


VERSION_COLUMNS = [*RATE_KEY, "version", "nominal", "value", "loaded_at", "origin", "load_id", "revised"]
VERSION_SCHEMA = (
    "source_id bigint, rate_date date, char_code string, version int, nominal int, value decimal(18,6), "
    "loaded_at timestamp, origin string, load_id bigint, revised boolean, step int"
)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The version log at ``path``."""
    return spark.read.schema(VERSION_SCHEMA).parquet(path).select(*VERSION_COLUMNS)


def _first_versions(raw: DataFrame) -> DataFrame:
    return raw.select(
        *RATE_KEY, F.lit(1).alias("version"), "nominal", "value", "loaded_at",
        F.lit("raw").alias("origin"), F.lit(None).cast("bigint").alias("load_id"), F.lit(False).alias("revised"),
    )


def next_versions(latest: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Versions that ``deliveries`` add to keys whose last versions are ``latest``.

    ``deliveries`` has the rate key, ``nominal``, ``value``, ``loaded_at``, ``origin`` and
    ``load_id``. Loads count in order of time, documents before batches, then by id.
    """
    order = Window.partitionBy(*RATE_KEY).orderBy(F.col("version").isNull(), "loaded_at", F.col("origin").desc(), "load_id")
    base = latest.join(deliveries.select(*RATE_KEY).distinct(), RATE_KEY, "left_semi")
    rows = base.select(*VERSION_COLUMNS[:-1]).unionByName(deliveries.withColumn("version", F.lit(None).cast("int")))
    content = F.struct("value", "nominal")
    before = F.lag(content).over(order)
    numbered = rows.select(
        *RATE_KEY,
        (F.first(F.coalesce("version", F.lit(1))).over(order) + F.row_number().over(order) - 1).cast("int").alias("version"),
        "nominal", "value", "loaded_at", "origin", "load_id",
        (before.isNotNull() & ~content.eqNullSafe(before)).alias("revised"),
        F.col("version").isNull().alias("_new"),
    )
    return numbered.where("_new").drop("_new")


def add_versions(spark: SparkSession, path: str, deliveries: DataFrame, initial: DataFrame | None = None) -> int:
    """Add the versions of new loads to the log at ``path``; returns how many were added.

    A new log starts with the rows of the raw table ``initial``. Earlier versions never
    change: every call writes a partition of its own. Loads that the log already holds are
    left out, so a call repeated after a stop adds nothing twice.
    """
    log = f"{path}_commits"
    finish_commits(spark, log)
    if not table_exists(spark, path):
        rows = _first_versions(initial) if initial is not None else spark.createDataFrame([], VERSION_SCHEMA).drop("step")
        rows.withColumn("step", F.lit(0)).write.mode("overwrite").partitionBy("step").parquet(path)
    held = spark.read.schema(VERSION_SCHEMA).parquet(path)
    new = deliveries.join(held.where("origin <> 'raw'").select("origin", "load_id").distinct(), ["origin", "load_id"], "left_anti")
    new = new.select("nominal", "value", *RATE_KEY, "loaded_at", "origin", "load_id")
    if not new.head(1):
        return 0
    columns = [c for c in VERSION_COLUMNS if c not in RATE_KEY]
    latest = held.groupBy(*RATE_KEY).agg(F.max_by(F.struct(*columns), "version").alias("_v")).select(*RATE_KEY, *[F.col("_v")[c].alias(c) for c in columns])
    step = (held.agg(F.max("step")).first()[0] or 0) + 1
    rows = next_versions(latest, new).withColumn("step", F.lit(step))
    commit(spark, log, [Change(path, rows, "step")])
    return spark.read.schema(VERSION_SCHEMA).parquet(path).where(F.col("step") == step).count()
