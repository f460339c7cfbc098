"""Scalar column expressions.

These stay inside whole-stage codegen: no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing space characters only; tabs and newlines stay.

    Spark's ``trim`` strips only U+0020, which is the SQL-standard behaviour the
    staging layer relies on.
    """
    return F.trim(_col(c))


def clean_code(c: ColumnOrName) -> Column:
    """Staged currency code: upper case, surrounding spaces removed."""
    return F.upper(trim_spaces(c))


def nullif_blank(c: ColumnOrName) -> Column:
    """Null when the value is the empty string, the value otherwise."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def unicode_strip(c: ColumnOrName) -> Column:
    """Remove all surrounding Unicode whitespace, as a document parser does."""
    return F.regexp_replace(_col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def is_weekend(date_col: ColumnOrName) -> Column:
    """True on Saturday and Sunday; no holiday calendar."""
    return F.weekday(_col(date_col)) >= F.lit(5)


def with_ratio_half_up(
    df: DataFrame, name: str, num: Column, den: Column, scale: int, precision: int = 38
) -> DataFrame:
    """Add column ``name`` = ``num / den`` rounded to ``scale`` places, halves away from zero, exactly.

    ``num`` and ``den`` hold whole numbers of at most 28 digits (see
    ``unscaled``). Spark's decimal division rounds its quotient at a scale that
    depends on the operand types, and rounding that again could round twice.
    Instead the quotient is built from exact integer steps: the whole part,
    then ``scale`` digits of the remainder by integral division, then one
    comparison of the last remainder with half the divisor. Each step is its
    own column, so every intermediate value is computed once per row. Null
    when ``den`` is zero or null.
    """
    ten = F.lit(10**scale).cast(f"decimal({scale + 1},0)")
    tmp = [f"_{name}_{k}" for k in ("n", "d", "w0", "w", "s", "f0", "f", "up")]
    n, d, w0, w, sh, f0, f, up = (F.col(c) for c in tmp)
    out = (
        df.withColumn(tmp[0], F.abs(num.cast("decimal(28,0)")))
        .withColumn(tmp[1], F.abs(den.cast("decimal(28,0)")))
        .withColumn(tmp[2], F.floor(F.try_divide(n, d)).cast("decimal(38,0)"))
        .withColumn(tmp[3], F.when(w0 * d > n, w0 - 1).otherwise(w0).cast("decimal(38,0)"))
        .withColumn(tmp[4], ((n - w * d).cast("decimal(38,0)") * ten).cast("decimal(38,0)"))
        .withColumn(tmp[5], F.floor(F.try_divide(sh, d)).cast("decimal(38,0)"))
        .withColumn(tmp[6], F.when(f0 * d > sh, f0 - 1).otherwise(f0).cast("decimal(38,0)"))
        .withColumn(tmp[7], F.when(F.lit(2) * (sh - f * d) >= d, F.lit(1)).otherwise(F.lit(0)))
    )
    magnitude = w.cast(f"decimal({precision - 1},{scale})") + (
        (f + up).cast(f"decimal({scale + 1},0)") / ten
    ).cast(f"decimal({scale + 1},{scale})")
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    value = F.when(d == 0, F.lit(None)).otherwise(signed.cast(f"decimal({precision},{scale})"))
    return out.withColumn(name, value).drop(*tmp)


def unscaled(c: ColumnOrName, scale: int = 6) -> Column:
    """A decimal with ``scale`` places as the whole number of its smallest units."""
    return (_col(c) * F.lit(10**scale)).cast("decimal(28,0)")


def days_between_weekdays(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Number of Monday-to-Friday days strictly between two dates (0 when adjacent)."""

    def weekdays_before(d: Column) -> Column:
        # Weekdays in [1970-01-05 (a Monday), d): five per whole week plus the partial week.
        n = F.datediff(d, F.lit("1970-01-05").cast("date"))
        return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))

    s, e = _col(start), _col(end)
    return F.greatest(weekdays_before(e) - weekdays_before(F.date_add(s, 1)), F.lit(0)).cast("int")
