"""Column helpers against exact Python arithmetic."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, getcontext

from pyspark.sql import functions as F

from ratemart.functions import unscaled, with_ratio_half_up
from ratemart.functions.columns import days_between_weekdays


def test_ratio_rounds_half_away_from_zero_exactly(spark):
    getcontext().prec = 80
    rng = random.Random(7)
    rows = []
    for _ in range(2000):
        a = (Decimal(rng.randint(-(10**12) + 1, 10**12 - 1)) / Decimal(10 ** rng.randint(0, 6))).quantize(Decimal("0.000001"))
        rows.append((a, rng.choice([1, 3, 7, 10, 13, 1000, 1000000, 999999937, 0, -3])))
    rows += [(Decimal("0.000005"), 1000000), (Decimal("-0.000005"), 1000000), (Decimal("999999999999.999999"), 1)]
    df = spark.createDataFrame(rows, "a decimal(18,6), b int")
    units = F.col("b").cast("decimal(28,0)") * F.lit(10**6)
    got = with_ratio_half_up(df, "r", unscaled("a"), units, 10).collect()
    for a, b, r in got:
        want = None if b == 0 else (a / Decimal(b)).quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
        assert r == want, (a, b, r, want)


def test_weekdays_strictly_between(spark):
    pairs = [(dt.date(2024, 1, 5), dt.date(2024, 1, 8)), (dt.date(2024, 1, 1), dt.date(2024, 1, 31)),
             (dt.date(2024, 1, 6), dt.date(2024, 1, 7)), (dt.date(2023, 12, 29), dt.date(2024, 1, 2))]
    df = spark.createDataFrame(pairs, "s date, e date")
    got = [r[0] for r in df.select(days_between_weekdays("s", "e")).collect()]
    want = [sum(1 for k in range(1, (e - s).days) if (s + dt.timedelta(k)).weekday() < 5) for s, e in pairs]
    assert got == want == [0, 21, 0, 1]
