"""Holidays, freshness, attribute periods, drift and payments on rows written by hand (all made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratemart.plans import calendar, history, models, series_stats

AT = dt.datetime(2024, 1, 1)


def day(text):
    return dt.date.fromisoformat(f"2024-{text}")


@pytest.fixture
def sources(spark):
    rows = [(1, False, day("01-01"), None), (2, True, day("03-01"), None), (3, False, day("01-01"), day("02-01"))]
    return spark.createDataFrame(rows, "source_id bigint, weekend_publishing boolean, active_from date, active_to date")


@pytest.fixture
def holidays(spark, sources):
    rows = [
        (1, 1, "03-07", "03-12", "long", True, 0),  # Thursday to Tuesday, over a weekend
        (2, 1, "03-08", None, "taken back", False, 1),
        (3, 1, "03-11", None, "first", True, 2),
        (4, 1, "03-11", None, None, True, 2),  # same moment, greater id
        (5, 1, "03-14", "03-13", "backwards", True, 0),
        (6, 2, "03-09", None, "Saturday", True, 0),
    ]
    notices = [(n, s, day(a), b and day(b), t, c, AT + dt.timedelta(hours=h)) for n, s, a, b, t, c, h in rows]
    schema = "notice_id bigint, source_id bigint, first_day date, last_day date, title string, closed boolean, announced_at timestamp"
    return calendar.holiday_calendar(spark.createDataFrame(notices, schema), sources)


def test_latest_notice_decides_each_day(holidays):
    got = {(r.source_id, r.holiday.isoformat()[5:]): r.title for r in holidays.collect()}
    assert got == {(1, "03-07"): "long", (1, "03-11"): None, (1, "03-12"): "long", (2, "03-09"): "Saturday"}


def test_freshness_leaves_holidays_out(spark, sources, holidays):
    raw = spark.createDataFrame([(1, day("03-06"), AT), (1, day("03-20"), AT), (3, day("03-06"), AT)], "source_id bigint, rate_date date, loaded_at timestamp")
    got = {r.source_id: (r.last_rate_date, r.missed_days) for r in calendar.source_freshness(sources, raw, holidays, day("03-13")).collect()}
    assert got == {1: (day("03-06"), 2), 2: (None, 12)}


def test_gaps_can_leave_holidays_out(spark, sources, holidays):
    staged = spark.createDataFrame([(1, "USD", day(d), 1) for d in ("03-06", "03-08", "03-13")], "source_id bigint, char_code string, rate_date date, rate int")
    assert [r.missing_days for r in series_stats.series_gaps(staged, sources).orderBy("rate_date").collect()] == [1, 2]
    assert series_stats.series_gaps(staged, sources, holidays).count() == 0


def staged_rates(spark, rows):
    full = [(1, day(d), code, num, nominal, name, str(rate), AT) for d, code, num, nominal, name, rate in rows]
    schema = "source_id bigint, rate_date date, char_code string, num_code string, nominal int, name string, value string, loaded_at timestamp"
    return models.one_rate_per_key(spark.createDataFrame(full, schema))


def test_attribute_periods_fill_unknown_values(spark):
    rows = [("01-02", "USD", "", 1, None, 1), ("01-03", "USD", "840", 1, "Dollar", 1), ("01-09", "usd", None, 10, "", 1), ("01-10", "USD", "840", 1, "Dollar", 1)]
    got = history.currency_history(staged_rates(spark, rows)).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.num_code, r.currency_name, r.nominal) for r in got] == [
        (day("01-02"), day("01-08"), "840", "Dollar", 1), (day("01-09"), day("01-09"), "840", "Dollar", 10), (day("01-10"), None, "840", "Dollar", 1),
    ]


def test_drift_is_the_largest_gap_between_shares(spark):
    rows = [(1, "01-02", 1), (1, "01-03", 2), (1, "03-01", 2), (1, "03-02", 1), (1, "03-03", 2), (1, "03-04", 1), (1, "04-01", 2), (1, "04-02", 3)]
    changes = spark.createDataFrame([(s, day(d), x) for s, d, x in rows], "source_id bigint, rate_date date, x int").withColumn("pct_change", F.col("x").cast("decimal(28,4)"))
    got = series_stats.distribution_drift(changes).orderBy("month").collect()
    assert [(r.month.month, r.prev_month.month, r.n_changes, r.n_prev, r.distance) for r in got] == [(3, 1, 4, 2, 0.0), (4, 3, 2, 4, 0.5)]


def test_attribute_periods_look_ahead_once_per_series(spark):
    # A frame from each row to the end of its series would be read afresh for every row.
    plan = history.currency_history(staged_rates(spark, [("01-02", "USD", "", 1, None, 1)]))._jdf.queryExecution().toString()
    assert "Window" in plan and "currentrow$(), unboundedfollowing$()" not in plan


def test_unchanged_runs_pair_their_edges(spark):
    rates = [5, 5, 7, 7, 7, 8, 9, 9, 9, 9]
    rows = [(f"01-{d:02}", code, "", 1, "", rate) for code in ("USD", "EUR") for d, rate in enumerate(rates, 1)]
    staged = staged_rates(spark, rows)
    staged = staged.unionByName(staged.where("char_code = 'USD' and rate_date = '2024-01-05'"))
    runs = series_stats.unchanged_runs(staged, 3)
    got = sorted((r.char_code, r.run_start.day, r.run_end.day, r.n_obs, r.rate) for r in runs.collect())
    assert got == [("EUR", 3, 5, 3, 7), ("EUR", 7, 10, 4, 9), ("USD", 3, 5, 4, 7), ("USD", 7, 10, 4, 9)]
    assert series_stats.unchanged_runs(staged, 1).count() == 8
    # No aggregate besides those that made the rates.
    made, paired = (df._jdf.queryExecution().logical().toString().count("Aggregate") for df in (staged, runs))
    assert made == paired


@pytest.fixture
def changes(spark):
    rows = [(s, code, day(d), x) for s in (1, 2) for code in ("EUR", "USD") for d, x in (("01-02", 1), ("01-03", -2), ("02-01", 3))]
    return spark.createDataFrame(rows, "source_id bigint, char_code string, rate_date date, x int").select("*", F.col("x").cast("decimal(28,4)").alias("pct_change"))


def test_drift_counts_changes_once(changes):
    # Every later step reads the stored counts, none the changes.
    plan = series_stats.distribution_drift(changes)._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" in plan and "LogicalRDD" not in plan and "LocalRelation" not in plan


def test_dashboard_figures_order_series_apart_from_totals(changes):
    figures = series_stats.dashboard_rollup(changes)
    got = {(r.source_id, r.char_code): (r.n_changes, r.n_series, r.n_up, r.n_down, r.median_change, r.mean_size) for r in figures.where("period = 'year'").collect()}
    assert len(got) == 7 and got[1, "USD"] == (3, 1, 2, 1, 1, 2.0) and got[1, None] == (6, 2, 4, 2, 1, 2.0) and got[None, None] == (12, 4, 8, 4, 1, 2.0)
    expanded = [line for line in figures._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand [" in line]
    assert expanded and not any("char_code" in line for line in expanded)
