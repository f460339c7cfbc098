"""Keyed upsert as a pure DataFrame operation.

``merge_latest`` folds deliveries into a keyed table: a new key is inserted, an
existing key gets every value column replaced (nulls included) and a new load
time, and nothing is deleted. It is one aggregate over the union of the table
and the deliveries, each row carrying a priority (the table first, then the
deliveries in arrival order), so choosing the winning delivery and merging it
into the table cost one shuffle on the key. A caller that stores the result can have
the rows dealt out by columns of its own, and needs no second shuffle to write them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATE_KEY = ["source_id", "rate_date", "char_code"]
VALUE_COLUMNS = ["num_code", "nominal", "name", "value"]
RAW_COLUMNS = [*RATE_KEY, *VALUE_COLUMNS, "loaded_at"]


def _priority(stage: int, arrival: list[Column]) -> Column:
    # Struct comparison is field by field: stage first, then the arrival order.
    return F.struct(F.lit(stage).alias("stage"), *[c.alias(f"a{i}") for i, c in enumerate(arrival)])


def latest_arrivals(
    deliveries: DataFrame,
    arrival: list[str],
    keys: list[str] = RATE_KEY,
    columns: list[str] = VALUE_COLUMNS,
) -> DataFrame:
    """Per key, the ``columns`` of the delivery latest by ``arrival`` (compared left to right)."""
    order = F.struct(*[F.col(c) for c in arrival])
    packed = F.struct(*[F.col(c) for c in columns])
    return (
        deliveries.groupBy(*keys)
        .agg(F.max_by(packed, order).alias("_w"))
        .select(*keys, *[F.col("_w")[c].alias(c) for c in columns])
    )


def merge_latest(
    table: DataFrame,
    deliveries: DataFrame,
    arrival: list[str],
    loaded_at: Column,
    keys: list[str] = RATE_KEY,
    columns: list[str] = VALUE_COLUMNS,
    dealt_by: list[str] | None = None,
) -> DataFrame:
    """The table after applying ``deliveries``; the latest arrival per key wins.

    ``deliveries`` may hold several rows per key; rows of the table are only
    replaced, never removed, and untouched rows keep their ``loaded_at``. ``dealt_by``
    names those of the ``keys`` by which rows are put together in tasks (else all of them).
    """
    null_arrival = [F.lit(None).cast(deliveries.schema[c].dataType) for c in arrival]
    old = table.select(
        *keys,
        F.struct(*[F.col(c) for c in columns], F.col("loaded_at")).alias("_v"),
        _priority(0, null_arrival).alias("_p"),
    )
    new = deliveries.select(
        *keys,
        F.struct(*[F.col(c).cast(table.schema[c].dataType).alias(c) for c in columns], loaded_at.alias("loaded_at")).alias(
            "_v"
        ),
        _priority(1, [F.col(c) for c in arrival]).alias("_p"),
    )
    rows = old.unionByName(new)
    if dealt_by:
        rows = rows.repartition(*dealt_by)
    return (
        rows.groupBy(*keys)
        .agg(F.max_by("_v", "_p").alias("_v"))
        .select(*keys, *[F.col("_v")[c].alias(c) for c in [*columns, "loaded_at"]])
    )
