"""A lasting warehouse: locks, stopped runs, refreshed marts and the log of revisions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ratemart.plans import history, models
from ratemart.sources.tables import new_run_folder, table_path

AT = dt.datetime(2030, 1, 1)
RAW = "source_id bigint, rate_date date, char_code string, num_code string, nominal int, name string, value string, loaded_at timestamp"


def rates(spark, rows):
    """Raw rates from made-up (date, code, value) rows of one source."""
    full = [(1, dt.date.fromisoformat(d), c, "", 1, "", str(v), AT) for d, c, v in rows]
    return spark.createDataFrame(full, RAW).withColumn("value", F.col("value").cast("decimal(18,6)"))


OLD = [("2024-01-30", "USD", 10), ("2024-03-05", "USD", 12), ("2024-03-06", "USD", 13), ("2024-01-30", "EUR", 5), ("2024-02-01", "EUR", 6)]


def snapshot(day, *values):
    """A made-up XML snapshot."""
    entries = "".join(f"<Valute><CharCode>{c}</CharCode><Nominal>1</Nominal><Value>{v}</Value></Valute>" for c, v in values)
    return f'<Rates Date="{day}">{entries}</Rates>'


REQUESTS = [(1, "2024-01-02"), (2, "2024-01-03"), (3, "2024-01-03"), (4, "2024-01-04"), (5, "2024-01-05")]
DOCS = [
    (1, 1, snapshot("02.01.2024", ("USD", 10), ("EUR", 5))),
    (2, 2, snapshot("03.01.2024", ("USD", 11))),
    (3, 3, snapshot("02.01.2024", ("USD", 10.5), ("GBP", 3))),
    (4, 4, "<Rates"),
    (5, 5, snapshot("03.01.2024", ("USD", 12))),
    (6, None, snapshot("09.01.2024", ("USD", 99))),
]
RUNS = [("2024-01-02", 1, 0, 1, 1, 2), ("2024-01-03", 2, 0, 2, 1, 4), ("2024-01-04", 1, 1, 0, 0, 4), ("2024-01-05", 1, 0, 0, 1, 4)]


@pytest.fixture
def landed(spark):
    requests = spark.createDataFrame([(i, dt.date.fromisoformat(d)) for i, d in REQUESTS], "request_id bigint, logical_date date")
    docs = spark.createDataFrame([(i, r, 1, AT + dt.timedelta(hours=i), b) for i, r, b in DOCS], "doc_id bigint, request_id bigint, source_id bigint, fetched_at timestamp, body string")
    return requests, docs


def test_history_adds_versions_and_changes_none(spark):
    raw = rates(spark, [("2024-01-02", "USD", 9), ("2024-01-02", "EUR", 5)])
    path = table_path(new_run_folder(spark, "history-test"), "revisions")

    def load(value, hour, origin, number, code="USD"):
        rows = rates(spark, [("2024-01-02", code, value)]).select(*models.RATE_KEY, "nominal", "value")
        return rows.withColumns({"loaded_at": F.lit(AT + dt.timedelta(hours=hour)), "origin": F.lit(origin), "load_id": F.lit(number).cast("bigint")})

    first = load(9, 1, "batch", 7).unionByName(load(8, 1, "document", 9)).unionByName(load(1, 0, "batch", 3, "GBP"))
    assert history.add_versions(spark, path, first, raw) == 3
    before = sorted(map(tuple, history.read_versions(spark, path).collect()), key=str)
    assert history.add_versions(spark, path, first, raw) == 0
    assert history.add_versions(spark, path, first.unionByName(load(9, 2, "document", 10)), raw) == 1
    rows = history.read_versions(spark, path).collect()
    assert set(before) < set(map(tuple, rows))
    got = sorted((r.char_code, r.version, float(r.value), r.origin, r.load_id, r.revised) for r in rows)
    assert got == [
        ("EUR", 1, 5, "raw", None, False), ("GBP", 1, 1, "batch", 3, False), ("USD", 1, 9, "raw", None, False),
        ("USD", 2, 8, "document", 9, True), ("USD", 3, 9, "batch", 7, True), ("USD", 4, 9, "document", 10, False),
    ]
