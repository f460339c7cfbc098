"""Fetching loads against a made-up feed, and upserts into an embedded database."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from ratemart.sources.fetch import fetch_snapshots

AT = dt.datetime(2030, 1, 1, 0, 0, 0, 123456)
RAW = "source_id bigint, rate_date date, char_code string, num_code string, nominal int, name string, value string, loaded_at timestamp"


def raw_rows(spark, rows):
    full = [(1, dt.date(2024, 1, 2), code, num, 1, name, value, AT) for code, num, name, value in rows]
    return spark.createDataFrame(full, RAW).withColumn("value", F.col("value").cast("decimal(18,6)"))


def made_up_feed(folder):
    """A feed that answers by the date asked for and writes down every attempt."""

    def answer(url, timeout):
        day = url[-10:]
        with open(os.path.join(folder, f"{day}-{uuid.uuid4().hex}"), "w"):
            attempts = sum(f.startswith(day) for f in os.listdir(folder))
        if day == "04.01.2024" or (day == "03.01.2024" and attempts < 3):
            return 503, None, "HTTP 503: busy"
        if day == "05.01.2024":
            return 200, b"<Rates", None
        entry = f"<Valute><CharCode>USD</CharCode><Nominal>1</Nominal><Name>Доллар</Name><Value>{day[:2]}</Value></Valute>"
        text = f'<?xml version="1.0" encoding="windows-1251"?><Rates Date="02.01.2024">{entry}</Rates>'
        return 200, text.encode("windows-1251"), None

    return answer


def test_fetched_bodies_are_passed_on_in_small_groups(spark, tmp_path):
    # Made-up documents: the bodies of one task together are far larger than what it may hold at a time.
    requests = spark.range(1000).selectExpr("id as request_id", "1L as source_id", "date_add(date'2020-01-01', int(id)) as logical_date")
    sources = spark.createDataFrame([(1, "https://feed.example/a", "dd.MM.yyyy")], "source_id bigint, feed_url string, date_pattern string")

    class Body(bytes):
        held = most = 0

        def __init__(self, _):
            Body.held += 1
            Body.most = max(Body.most, Body.held)

        def __del__(self):
            Body.held -= 1

    def answer(url, timeout):
        body = Body(b"x" * 1000)
        return 200, body, str(Body.most)

    got = fetch_snapshots(requests, sources, answer, concurrency=1, retries=0)
    rows = got.select("request_id", "fetch_error", F.length("body").alias("n")).collect()
    assert sorted(r.request_id for r in rows) == list(range(1000)) and {r.n for r in rows} == {1000}
    assert max(int(r.fetch_error) for r in rows) <= 300
