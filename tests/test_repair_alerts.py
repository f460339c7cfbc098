"""Repairs, failure alerts, consensus prices, balances and dashboard figures on rows written by hand (all made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from ratemart.plans import series_stats
from ratemart.sources.tables import new_run_folder
from ratemart.streaming import alerts, ingest

AT = dt.datetime(2024, 1, 1)


DIRTY = [
    ("2024-01-02", "USD", "1.5", 0),
    ("2024-01-02", " usd\t", "1.6", 1),  # loaded later
    ("2024-01-02", "EUR", "2.5", 3),
    ("2024-01-02", "eur", "2.6", 3),  # same moment, greater code
    ("2024-01-02", "EUR ", "0", 9),  # removed for its value, so it replaces nothing
    ("2024-01-03", "  ", "-1", 0),
    ("2024-02-05", "USD", "-3", 0),  # the only row of its month
]


def content(df):
    return sorted((str(r.rate_date), r.char_code, float(r.value)) for r in df.collect())


GOOD, BAD = '<Rates Date="02.01.2024"></Rates>', "<Rates"


def land(spark, landing, docs):
    rows = [(i, None, source, None, None, 200, None, f"f{i}", AT + dt.timedelta(hours=i), body) for i, source, body in docs]
    spark.createDataFrame(rows, ingest.DOC_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_alerts_stay_open_over_a_restart_and_are_reported_once(spark):
    folder = new_run_folder(spark, "alert-test")
    landing, events = f"{folder}/landing", f"{folder}/events"
    batches = [
        [(1, 1, GOOD), (3, 1, None), (2, 2, BAD), (4, 2, GOOD), (5, 2, BAD)],
        [(6, 1, BAD), (7, 2, BAD)],
        [(8, 1, GOOD), (9, 1, GOOD), (10, 3, GOOD)],
    ]
    for docs in batches:  # every run of the stream goes on where the last one ended
        land(spark, landing, docs)
        alerts.stream_failure_alerts(spark, landing, events, f"{folder}/checkpoint").awaitTermination()
    alerts.stream_failure_alerts(spark, landing, events, f"{folder}/checkpoint").awaitTermination()

    def hour(t):
        return t and int((t - AT).total_seconds() // 3600)

    got = sorted((r.first_doc_id, r.source_id, hour(r.opened_at), hour(r.closed_at), r.n_failed, r.reason) for r in alerts.read_alerts(spark, events).collect())
    assert got == [(2, 2, 2, 4, 1, "malformed"), (3, 1, 3, 8, 2, "no_body"), (5, 2, 5, None, 2, "malformed")]
    reports = [(r.first_doc_id, r.event) for r in spark.read.parquet(events).collect()]
    assert len([r for r in reports if r[1] != "failing"]) == 5 == len({r for r in reports if r[1] != "failing"})


def test_dashboard_counts_equal_changes_and_each_series_once(spark):
    changes = [("USD", "2024-01-30", 1), ("USD", "2024-01-31", 1), ("USD", "2024-02-01", -3), ("EUR", "2024-02-02", 0), ("EUR", "2024-04-01", 4)]
    changes = spark.createDataFrame([(1, c, dt.date.fromisoformat(d), Decimal(x)) for c, d, x in changes], "source_id bigint, char_code string, rate_date date, pct_change decimal(28,4)")
    rows = series_stats.dashboard_rollup(changes).where("source_id is null").collect()
    got = {(r.period, r.period_start.month): (r.n_changes, r.n_series, r.n_up, r.n_down, float(r.median_change), r.mean_size) for r in rows}
    assert got == {
        ("month", 1): (2, 1, 2, 0, 1.0, 1.0),
        ("month", 2): (2, 2, 0, 1, -3.0, 1.5),
        ("month", 4): (1, 1, 1, 0, 4.0, 4.0),
        ("quarter", 1): (4, 2, 2, 1, 0.0, 1.25),
        ("quarter", 4): (1, 1, 1, 0, 4.0, 4.0),
        ("year", 1): (5, 2, 3, 1, 1.0, 1.8),
    }


def test_an_alert_does_not_depend_on_how_documents_are_cut_into_batches():
    docs = pd.DataFrame({"doc_id": range(6), "file_modified_at": pd.Timestamp(AT), "reason": [None, "blank", "bad_date", None, "malformed", None]})
    whole, alert = alerts.alert_events(docs, None)
    assert alert is None and [(e[0], e[1], e[3]) for e in whole] == [(1, "opened", 1), (1, "closed", 2), (4, "opened", 1), (4, "closed", 1)]
    cut = []
    for i in range(6):
        events, alert = alerts.alert_events(docs[i : i + 1], alert)
        cut += [e for e in events if e[1] != "failing"]
    assert cut == whole
