"""Loading into the raw table against a plain Python model of the same rules."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import plain_parser
import pytest
from pyspark.sql import functions as F

from ratemart.jobs import loads as load_jobs
from ratemart.operators.series import with_change_metrics
from ratemart.plans import loads
from ratemart.streaming.ingest import DOC_SCHEMA, stream_load_status

AT = dt.datetime(2030, 1, 1, 12, 0, 0)


def _table(df):
    return {(r.source_id, r.rate_date, r.char_code): tuple(r)[3:] for r in df.collect()}


def test_document_load_matches_python_model(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = _table(load_jobs.load_snapshot_docs_job(spark, folder, AT))
    expected = _table(spark.read.parquet(f"{folder}/rates_current.parquet").select(
        "source_id", "rate_date", "char_code", "num_code", "nominal", "name", "value", "loaded_at"))
    docs = spark.read.parquet(f"{folder}/snapshot_docs.parquet").select("doc_id", "source_id", "fetched_at", "body")
    for r in sorted(docs.collect(), key=lambda r: (r.fetched_at, r.doc_id)):
        status, detail = plain_parser.parse(r.body)
        if status != "loaded":
            continue
        rate_date, kept, _ = detail
        for _, code, num, nominal, name, value in kept:
            expected[(r.source_id, rate_date, code)] = (num, nominal, name, value, AT)
    assert got == expected


def test_refused_batch_is_withheld_whole(spark):
    # Made-up record batches: batch 2 repeats a code, batch 3 has a missing value.
    rows = [
        (1, 1, 10, dt.date(2024, 1, 5), " usd\t", "840", 1, "Dollar", 90.5, dt.datetime(2024, 1, 5, 9)),
        (1, 1, 10, dt.date(2024, 1, 5), " usd\t", "840", 1, "Dollar", 90.5, dt.datetime(2024, 1, 5, 9)),
        (2, 1, 10, dt.date(2024, 1, 5), "EUR", "978", 1, "Euro", 99.0, dt.datetime(2024, 1, 6, 9)),
        (2, 2, 10, dt.date(2024, 1, 5), "eur", "978", 1, "Euro", 98.0, dt.datetime(2024, 1, 6, 9)),
        (3, 1, 10, dt.date(2024, 1, 5), "GBP", "826", 1, "Pound", None, dt.datetime(2024, 1, 7, 9)),
        (4, 1, 10, dt.date(2024, 1, 5), "", "000", 1, "Blank", 1.0, dt.datetime(2024, 1, 7, 9)),
        (5, 1, 10, dt.date(2024, 1, 5), "USD", "840", 1, "Dollar", 91.0, dt.datetime(2024, 1, 8, 9)),
    ]
    records = spark.createDataFrame(
        rows,
        "batch_id bigint, line_no int, source_id bigint, rate_date date, char_code string, num_code string, "
        "nominal int, name string, value double, received_at timestamp",
    ).withColumn("value", F.col("value").cast("decimal(24,6)"))
    violations = {(r.batch_id, r.reason): r.n for r in loads.batch_violations(loads.clean_record_lines(records)).collect()}
    assert violations == {(2, "repeated_key"): 2, (3, "null_value"): 1}
    winners = {r.char_code: (r.value, r.batch_id, r.n_deliveries) for r in loads.latest_record_per_key(records).collect()}
    assert {k: (float(v[0]), v[1], v[2]) for k, v in winners.items()} == {"USD": (91.0, 5, 2)}


RATE_SCHEMA = (
    "source_id bigint, rate_date date, char_code string, num_code string, nominal int, "
    "name string, value decimal(18,6), loaded_at timestamp"
)


def test_stream_takes_files_of_any_age(spark, tmp_path):
    # Made-up documents without a body; the second file lands later but was written a month before the first.
    landing, out = str(tmp_path / "landing"), str(tmp_path / "status")
    for i in range(2):
        part = str(tmp_path / f"part{i}")
        spark.createDataFrame([], DOC_SCHEMA).unionByName(spark.range(i, i + 1).selectExpr("id as doc_id"), allowMissingColumns=True).coalesce(1).write.parquet(part)
        os.makedirs(landing, exist_ok=True)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        shutil.copy(os.path.join(part, name), os.path.join(landing, f"{i}.parquet"))
        if i:
            os.utime(os.path.join(landing, f"{i}.parquet"), (1_600_000_000, 1_600_000_000))
        stream_load_status(spark, landing, out, str(tmp_path / "checkpoint")).awaitTermination()
    assert spark.read.parquet(out).count() == 2


def test_change_is_rounded_once_for_large_rates(spark):
    # 100000000000 to 100050050000.000000 is 0.05005 %, a tie at four places.
    rows = [("a", dt.date(2024, 1, 1), "100000000000.000000"), ("a", dt.date(2024, 1, 2), "100050049999.999999"), ("b", dt.date(2024, 1, 1), "100000000000"), ("b", dt.date(2024, 1, 2), "100050050000")]
    rates = spark.createDataFrame(rows, "k string, rate_date date, text string").select("k", "rate_date", F.col("text").cast("decimal(18,6)").alias("rate"))
    got = {r.k: str(r.pct_change) for r in with_change_metrics(rates, ["k"]).collect() if r.pct_change is not None}
    assert got == {"a": "0.0500", "b": "0.0501"}
