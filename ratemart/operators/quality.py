"""Data-quality checks. Every check returns its violating rows; empty means pass.

The report runs many checks and turns each into a failure count. Row-level
checks over one table share a single aggregate (one scan, ``count_if`` per
check); grouping checks combine partially before their shuffle, so a key that
repeats millions of times still sends one partial count per task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Violations = Callable[..., DataFrame]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null, all columns kept, repeats kept."""
    return df.where(F.col(column).isNull())


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Values at or below zero, projected to ``column``; nulls pass."""
    return df.where(F.col(column) <= F.lit(0)).select(column)


def check_unique(df: DataFrame, value: str | Column, name: str = "value") -> DataFrame:
    """Each non-null value occurring more than once, with ``n_records`` its count."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.select(v.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_unique_grain(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each combination of ``columns`` occurring more than once; a null part exempts the row."""
    return (
        df.select(*columns)
        .dropna(subset=columns)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_relationships(
    child: DataFrame,
    columns: list[str] | str,
    parent: DataFrame,
    fields: list[str] | str | None = None,
) -> DataFrame:
    """Child rows whose key is absent from the parent; rows with a null key part pass.

    Written as a left anti join so the planner picks the strategy from measured
    sizes: a small parent is broadcast under the size threshold, a large one is
    joined by sort-merge on the key.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    fields = columns if fields is None else ([fields] if isinstance(fields, str) else list(fields))
    keys = parent.select(*[F.col(f).alias(f"_parent_{i}") for i, f in enumerate(fields)]).distinct()
    cond = reduce(
        lambda a, b: a & b,
        [F.col(c) == F.col(f"_parent_{i}") for i, c in enumerate(columns)],
    )
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return child.where(present).join(keys, cond, "left_anti")


def run_check(df: DataFrame, check: Violations, *args) -> DataFrame:
    """Apply a user-written violation query ``check(df, *args)`` to any table."""
    return df.transform(check, *args)


def sql_check(template: str) -> Violations:
    """Turn SQL text into a check callable.

    ``{model}`` names the checked table and ``{column_name}`` the column, so one
    template applies to any table and column, like a generic data test.
    """

    def check(df: DataFrame, column_name: str) -> DataFrame:
        view = f"_checked_{uuid.uuid4().hex[:10]}"
        df.createOrReplaceTempView(view)
        return df.sparkSession.sql(template.format(model=view, column_name=f"`{column_name}`"))

    return check


@dataclass(frozen=True)
class RowCheck:
    """A check decided row by row: ``violates`` is true on a failing row."""

    check_name: str
    column_name: str
    violates: Column


@dataclass(frozen=True)
class GroupCheck:
    """A check whose failures are the rows of a violations DataFrame."""

    check_name: str
    column_name: str
    violations: DataFrame


def not_null(column: str) -> RowCheck:
    return RowCheck("not_null", column, F.col(column).isNull())


def positive(column: str) -> RowCheck:
    return RowCheck("positive", column, F.col(column) <= F.lit(0))


REPORT_COLUMNS = ["model", "check_name", "column_name", "failures", "passed"]


def summarize_checks(model: str, table: DataFrame, row_checks: list[RowCheck], group_checks: list[GroupCheck]) -> DataFrame:
    """Failure counts of many checks on one table, one row per check.

    All row checks are evaluated in one aggregate over ``table``; each group
    check counts its own violations.
    """
    parts: list[DataFrame] = []
    if row_checks:
        counts = table.agg(
            *[F.count_if(rc.violates).alias(f"_c{i}") for i, rc in enumerate(row_checks)]
        )
        stack = ", ".join(
            f"'{rc.check_name}', '{rc.column_name}', `_c{i}`" for i, rc in enumerate(row_checks)
        )
        parts.append(
            counts.selectExpr(f"stack({len(row_checks)}, {stack}) as (check_name, column_name, failures)")
        )
    for gc in group_checks:
        parts.append(
            gc.violations.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(gc.check_name).alias("check_name"),
                F.lit(gc.column_name).alias("column_name"),
                "failures",
            )
        )
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select(
        F.lit(model).alias("model"),
        "check_name",
        "column_name",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
