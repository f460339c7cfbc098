"""Generic operators over keyed daily series.

A series is identified by key columns and ordered by a date column. All
functions take column names, so the rate models are thin compositions of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemart.functions.columns import unscaled, with_ratio_half_up


def series_window(keys: list[str], order_by: str, tiebreak: list[str] | None = None):
    """Window over one series in date order.

    ``tiebreak`` orders rows that share a date, so a rerun of a lost task sees
    the same order and produces the same values.

    Every series is bounded by the number of days it covers, so hashing on the
    series key spreads the work evenly even when one source dominates the table.
    """
    return Window.partitionBy(*keys).orderBy(order_by, *(tiebreak or []))


def with_change_metrics(
    df: DataFrame,
    keys: list[str],
    order_by: str = "rate_date",
    value: str = "rate",
) -> DataFrame:
    """Add ``prev_rate``, ``daily_delta`` and ``pct_change`` to each observation.

    ``prev_rate`` is the value of the previous observation of the series however
    old it is (no gap filling), null for the first one. The lag is computed once
    and reused, which keeps the plan to one exchange, one sort and one window.
    """
    w = series_window(keys, order_by, [value])
    prev = F.lag(F.col(value)).over(w)
    out = df.withColumn("prev_rate", prev)
    delta = (F.col(value) - F.col("prev_rate")).cast("decimal(19,6)")
    return with_ratio_half_up(
        out.withColumn("daily_delta", delta), "pct_change", unscaled("daily_delta") * 100, unscaled("prev_rate"), 4, 28
    )


def latest_per_key(df: DataFrame, keys: list[str], order_by: str | Column, attributes: list[str]) -> DataFrame:
    """Per key, the ``attributes`` of the row with the greatest ``order_by``.

    Null attributes of that row are kept, never filled from older rows. Expressed
    as ``max_by`` over a struct so the aggregate combines partially before the
    shuffle: each task sends at most one row per key it saw.
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    packed = F.struct(*[F.col(a) for a in attributes])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, order).alias("_latest"))
        .select(*keys, *[F.col("_latest")[a].alias(a) for a in attributes])
    )
