"""The Spark snapshot parser against a one-document-at-a-time Python parser."""

from __future__ import annotations

import datetime as dt
import tracemalloc
from decimal import Decimal

import plain_parser
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratemart.plans import snapshots as sn
from ratemart.sources import snapshots
from ratemart.sources.snapshots import classify

# Made-up documents for the test, one per rule, including odd ones.
ODD_BODIES = {
    1: None,
    2: "   \n\t ",
    3: "<Rates Date='01.02.2024'><Valute><CharCode>USD</CharCode>",
    4: "<Rates><Valute><CharCode>USD</CharCode><Nominal>1</Nominal><Value>1</Value></Valute></Rates>",
    5: "<Rates Date=''><Valute><CharCode>USD</CharCode><Nominal>x</Nominal><Value>1</Value></Valute></Rates>",
    6: "<Rates Date='30.02.2024'></Rates>",
    7: "<Rates Date='5.1.2024'><Valute><CharCode> usd </CharCode><Nominal>+10</Nominal><Value>1.5E1</Value>"
    "<Name><![CDATA[A & B]]></Name></Valute><Valute><CharCode>\t</CharCode></Valute></Rates>",
    8: "<Rates Date='05.01.2024'><Valute><CharCode>EUR</CharCode><Nominal>1</Nominal><Value>1,5</Value></Valute>"
    "<Valute><CharCode>USD</CharCode><Nominal>1.0</Nominal><Value>2</Value></Valute></Rates>",
    9: "<Rates Date='05.01.2024'><Valute><CharCode>eur</CharCode><Nominal>1</Nominal><Value>1</Value></Valute>"
    "<Valute><CharCode>EUR</CharCode><Nominal>1</Nominal><Value>2</Value></Valute></Rates>",
    10: "<Rates Date='05.01.2024'><Valute><CharCode>EUR</CharCode><Nominal>1</Nominal><Value>1e12</Value></Valute></Rates>",
    11: "<Rates Date='05.01.2024'><Wrap><Valute><CharCode>EUR</CharCode><Nominal>1</Nominal><Value>1</Value></Valute></Wrap></Rates>",
    12: "<Rates Date='05.01.2024'><Valute><CharCode>EUR</CharCode><Nominal>99999999999</Nominal><Value>1</Value></Valute></Rates>",
    13: "<Rates Date='05.01.2024'><Valute><CharCode>GBP</CharCode><Nominal>1</Nominal><Value>0.1234565</Value>"
    "<Value>9</Value><NumCode>826</NumCode><Name>Pound &amp; sterling</Name></Valute>"
    "<Valute><CharCode>EUR</CharCode><Nominal>1</Nominal><Value>-0.0000005</Value></Valute></Rates>",
}


def _plain_rows(rows):
    """Status, date and kept entries of each document by the Python parser."""
    out = {}
    for doc_id, body in rows:
        status, detail = plain_parser.parse(body)
        if status == "loaded":
            rate_date, kept, _ = detail
            out[doc_id] = (status, rate_date, [(p, c, num, n, name, v) for p, c, num, n, name, v in kept])
        else:
            out[doc_id] = (status, None, [])
    return out


def _spark_rows(df):
    classified = classify(df).select(
        "doc_id",
        "status",
        "rate_date",
        F.transform(
            "kept",
            lambda e: F.struct(e["pos"], e["char_code"], e["num_code"], e["_nominal"], e["name"], e["_value"]),
        ).alias("kept"),
    )
    out = {}
    for r in classified.collect():
        kept = [tuple(x) for x in r.kept] if r.status == "loaded" else []
        out[r.doc_id] = (r.status, r.rate_date if r.status == "loaded" else None, kept)
    return out


def test_odd_documents_follow_each_rule(spark):
    df = spark.createDataFrame(sorted(ODD_BODIES.items()), "doc_id bigint, body string")
    got = _spark_rows(df)
    want = _plain_rows(sorted(ODD_BODIES.items()))
    assert got == want
    assert got[7] == ("loaded", dt.date(2024, 1, 5), [(1, "USD", "", 10, "A & B", Decimal("15.000000"))])
    assert [got[i][0] for i in range(1, 14)] == [
        "no_body", "blank", "malformed", "no_date", "no_date", "bad_date", "loaded", "bad_number",
        "repeated_code", "out_of_range", "no_entries", "out_of_range", "loaded",
    ]
    assert got[13][2][0][5] == Decimal("0.123457") and got[13][2][1][5] == Decimal("-0.000001")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_documents_match_plain_parser(spark, data_root, folder):
    path = f"{data_root}/{folder}/snapshot_docs.parquet"
    docs = spark.read.parquet(path).select("doc_id", "body")
    want = _plain_rows([(r.doc_id, r.body) for r in docs.collect()])
    assert _spark_rows(docs) == want


def test_rejections_name_first_offender(spark):
    df = spark.createDataFrame(sorted(ODD_BODIES.items()), "doc_id bigint, body string")
    rows = {r.doc_id: tuple(r)[1:] for r in sn.rejected_snapshots(classify(df)).collect()}
    assert rows == {
        3: ("malformed", None, None, None),
        6: ("bad_date", None, None, None),
        8: ("bad_number", "EUR", "1,5", "1"),
        9: ("repeated_code", "EUR", "2", "1"),
        10: ("out_of_range", "EUR", "1e12", "1"),
        12: ("out_of_range", "EUR", "1", "99999999999"),
    }


def _rate(code, value="1.5", nominal="1"):
    return f"<Valute><CharCode>{code}</CharCode><Nominal>{nominal}</Nominal><Value>{value}</Value></Valute>"


def _day(*entries, date="02.01.2024"):
    return f'<Rates Date="{date}">{"".join(entries)}</Rates>'


def test_reports_on_made_up_documents(spark):
    """Who failed, what was left out and which documents meet, on documents made up for this test."""
    bodies = [
        _day(_rate("USD"), _rate(" "), _rate("EUR", "2"), _rate("GBP")),
        _day(_rate("USD", "1.50"), _rate("EUR", "3")),
        _day(_rate("USD", "1,5"), _rate("EUR", "2", "x")),
        _day(_rate("CHF"), date="31.12.2023"),
        None,
        " ",
        _day(),
        "<Rates>",
    ]
    day, at = dt.date(2024, 1, 2), dt.datetime(2024, 1, 3)
    # Two documents answer the first request; the last request has none.
    rows = [(i, max(i, 2), 1, day, at + dt.timedelta(hours=i), 200, body) for i, body in enumerate(bodies, start=1)]
    docs = spark.createDataFrame(rows, "doc_id long, request_id long, source_id long, request_date date, fetched_at timestamp, http_status int, body string")
    docs = classify(docs)
    requests = spark.createDataFrame([(i, 1, day) for i in range(2, 10)], "request_id long, source_id long, logical_date date")

    def got(df, *columns):
        return sorted(tuple(r) for r in df.select(*columns).collect())

    assert got(sn.load_summary(requests, docs), "request_id", "n_rates", "status") == [
        (2, 2, "loaded"), (3, 0, "rejected"), (4, 1, "loaded"), (5, 0, "failed"), (6, 0, "empty"), (7, 0, "empty"), (8, 0, "rejected"), (9, 0, "missing"),
    ]
    assert got(sn.empty_snapshots(docs), "doc_id", "reason") == [(5, "no_body"), (6, "blank"), (7, "no_entries")]
    assert got(sn.skipped_entries(docs), "doc_id", "n_skipped", "n_kept") == [(1, 1, 3)]
    assert got(sn.invalid_entries(docs), "doc_id", "pos", "raw_value", "raw_nominal") == [(3, 1, "1,5", "1"), (3, 2, "2", "x")]
    assert got(sn.date_mismatched_snapshots(docs), "doc_id", "days_apart") == [(4, 2)]
    assert got(sn.key_collisions(docs), "char_code", "n_docs", "winner_doc_id", "n_values") == [("EUR", 2, 2, 2), ("USD", 2, 2, 1)]
    assert got(sn.preview_snapshots(docs, 2), "doc_id", "pos", "char_code", "n_more") == [
        (1, 1, "USD", 1), (1, 3, "EUR", 1), (2, 1, "USD", 0), (2, 2, "EUR", 0), (4, 1, "CHF", 0),
    ]


def test_parser_holds_few_documents_as_objects():
    # Made-up documents.
    entry = "<Valute><CharCode>USD</CharCode><Nominal>1</Nominal><Value>2.5</Value></Valute>"
    bodies = pa.array([f'<Rates Date="1.2.2024">{entry * 20}</Rates>'] * 3000)
    tracemalloc.start()
    try:
        parsed = snapshots._read_xml_udf.func(bodies)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(parsed) == 3000 and len(parsed[2999].as_py()["entries"]) == 20
    assert peak < 5 << 20
