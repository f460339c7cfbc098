"""Load jobs: snapshot documents and record batches into the raw table, replay and runs.

Each job takes ``(spark, data_dir)``. ``rates_current`` in that folder is the
raw table as it stood before the run. Without a ``warehouse`` a job makes a fresh
one under the shared checkpoint folder, whose raw table starts from it; given a
warehouse, it loads into the raw table that stands there. Rejected documents and
refused batches are written to a quarantine folder of the warehouse with their reasons.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.jobs.snapshots import read_docs
from ratemart.plans import catch_up, loads, marts, refresh, repair
from ratemart.plans import snapshots as sn
from ratemart.plans.catch_up import RAW_TABLE
from ratemart.sources.commits import WriterLock
from ratemart.sources.raw_table import (
    GRAIN,
    ensure_raw_table,
    load_time,
    read_raw_table,
    upsert_into,
    write_new_raw_table,
)
from ratemart.sources.snapshots import classify
from ratemart.sources.tables import new_run_folder, read_raw_rates, read_table

log = logging.getLogger(__name__)

RECORD_COLUMNS = [
    "batch_id",
    "line_no",
    "source_id",
    "rate_date",
    "char_code",
    "num_code",
    "nominal",
    "name",
    "value",
    "received_at",
]
LOAD_DOC_COLUMNS = ["doc_id", "request_id", "source_id", "request_date", "fetched_at"]


@dataclass
class LoadResult:
    """What a load did: rows applied, the table after it, and what was turned away."""

    applied: int
    table: DataFrame
    rejected: DataFrame


def as_of(spark: SparkSession, data_dir: str, at: dt.datetime | None) -> Column:
    """The load time T: ``at`` when given, else the latest arrival or load time in the inputs.

    Deriving T from the data makes a rerun of the same inputs write exactly
    the same table, which is what a retried or replayed run should do.
    """
    if at is not None:
        return load_time(at)
    latest = [
        read_table(spark, data_dir, "rate_records", ["received_at"]).agg(F.max("received_at").alias("t")),
        read_table(spark, data_dir, "snapshot_docs", ["fetched_at"]).agg(F.max("fetched_at").alias("t")),
        read_table(spark, data_dir, "rates_current", ["loaded_at"]).agg(F.max("loaded_at").alias("t")),
    ]
    t = latest[0].unionByName(latest[1]).unionByName(latest[2]).agg(F.max("t")).first()[0]
    return load_time(t)


def warehouse_with_raw(spark: SparkSession, data_dir: str, label: str) -> tuple[str, str]:
    """A fresh warehouse folder whose raw table starts as ``rates_current`` of ``data_dir``."""
    warehouse = new_run_folder(spark, label)
    raw_path = os.path.join(warehouse, RAW_TABLE)
    ensure_raw_table(spark, raw_path, read_raw_rates(spark, data_dir))
    return warehouse, raw_path


def repair_raw_table_job(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Clean codes, doubled keys and impossible rates out of the raw table; removed rows go to ``removed_rates``.

    The repair holds the warehouse's writer lock, so that no load changes the table meanwhile.
    """
    warehouse = warehouse or new_run_folder(spark, "repair-raw")
    raw_path = os.path.join(warehouse, RAW_TABLE)
    with WriterLock(spark, warehouse):
        ensure_raw_table(spark, raw_path, read_raw_rates(spark, data_dir))
        return repair.repair_raw_table(spark, raw_path, os.path.join(warehouse, "removed_rates"))


def _stage_classified(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    # Parse once and keep the result: the rejection report and the load both read it.
    path = os.path.join(warehouse, "staging", f"classified-{dt.datetime.now():%Y%m%d%H%M%S%f}")
    classify(docs).write.parquet(path)
    return spark.read.parquet(path)


def load_documents(
    spark: SparkSession,
    docs: DataFrame,
    raw_path: str,
    warehouse: str,
    loaded_at: Column,
    arrival: list[str] = loads.DOC_ARRIVAL,
    initial: DataFrame | None = None,
    grain: str = GRAIN,
) -> LoadResult:
    """Validate every document, quarantine the rejects, then upsert the accepted entries.

    ``arrival`` orders the documents; for a key given by several of them the
    latest wins. A raw table that doesn't exist yet starts as ``initial``, partitioned by
    ``grain``.
    """
    classified = _stage_classified(spark, docs, warehouse)
    rejected = sn.rejected_snapshots(classified)
    rejected.write.mode("append").parquet(os.path.join(warehouse, "quarantine", "documents"))
    applied = upsert_into(spark, raw_path, loads.document_deliveries(classified, arrival), arrival, loaded_at, grain, initial)
    return LoadResult(applied, read_raw_table(spark, raw_path, grain), rejected)


def load_records(
    spark: SparkSession,
    records: DataFrame,
    raw_path: str,
    warehouse: str,
    loaded_at: Column,
    initial: DataFrame | None = None,
    grain: str = GRAIN,
) -> LoadResult:
    """Refuse invalid batches (quarantined with reasons), then upsert the accepted lines."""
    refused = loads.batch_violations(loads.clean_record_lines(records))
    refused.write.mode("append").parquet(os.path.join(warehouse, "quarantine", "batches"))
    applied = upsert_into(spark, raw_path, loads.record_deliveries(records), loads.RECORD_ARRIVAL, loaded_at, grain, initial)
    return LoadResult(applied, read_raw_table(spark, raw_path, grain), refused)


def load_snapshot_docs_job(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Parse every landed document and upsert the accepted rates; returns the raw table after the run."""
    warehouse = new_run_folder(spark, "load-docs")
    docs, raw = read_docs(spark, data_dir, LOAD_DOC_COLUMNS), read_raw_rates(spark, data_dir)
    return load_documents(spark, docs, os.path.join(warehouse, RAW_TABLE), warehouse, as_of(spark, data_dir, at), initial=raw).table


def load_record_batches_job(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Validate record batches and upsert the accepted ones; returns the raw table after the run."""
    warehouse = new_run_folder(spark, "load-records")
    records, raw = read_table(spark, data_dir, "rate_records", RECORD_COLUMNS), read_raw_rates(spark, data_dir)
    return load_records(spark, records, os.path.join(warehouse, RAW_TABLE), warehouse, as_of(spark, data_dir, at), raw).table


def validate_record_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record batch, each broken rule and how many lines break it."""
    records = read_table(spark, data_dir, "rate_records", RECORD_COLUMNS)
    return loads.batch_violations(loads.clean_record_lines(records))


def latest_record_per_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning record line per rate key among accepted batches."""
    return loads.latest_record_per_key(read_table(spark, data_dir, "rate_records", RECORD_COLUMNS))


def record_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate keys revised by several accepted record batches."""
    return loads.record_revisions(read_table(spark, data_dir, "rate_records", RECORD_COLUMNS))


def upsert_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, updated or restamped: what the record batches do to each raw key."""
    records = read_table(spark, data_dir, "rate_records", RECORD_COLUMNS)
    return loads.upsert_change_log(read_raw_rates(spark, data_dir), records)


def late_row_impact_job(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Fact rows whose previous rate changes when the record batches are loaded."""
    records = read_table(spark, data_dir, "rate_records", RECORD_COLUMNS)
    return loads.late_row_impact(read_raw_rates(spark, data_dir), records, as_of(spark, data_dir, at))


def replay_landed_history_job(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Rebuild the raw table from every landed document and record batch into a new table."""
    warehouse = new_run_folder(spark, "replay")
    docs = read_docs(spark, data_dir, LOAD_DOC_COLUMNS)
    classified = _stage_classified(spark, docs, warehouse)
    records = read_table(spark, data_dir, "rate_records", RECORD_COLUMNS)
    sn.rejected_snapshots(classified).write.parquet(os.path.join(warehouse, "quarantine", "documents"))
    loads.batch_violations(loads.clean_record_lines(records)).write.parquet(
        os.path.join(warehouse, "quarantine", "batches")
    )
    rows = loads.replay_history(classified, records, as_of(spark, data_dir, at))
    return write_new_raw_table(spark, os.path.join(warehouse, RAW_TABLE), rows)


def docs_requested_between(requests: DataFrame, docs: DataFrame, start, end) -> DataFrame:
    """Documents whose fetch request asked for a logical date in ``[start, end]``."""
    if start > end:
        raise ValueError(f"start {start} is later than end {end}")
    wanted = requests.where(F.col("logical_date").between(F.lit(start), F.lit(end))).select("request_id")
    return docs.join(wanted, "request_id", "left_semi")


@dataclass
class RunResult:
    """A run's load, rejects included, and the marts built after it."""

    load: LoadResult
    build: marts.MartBuild


def run_range(
    spark: SparkSession,
    data_dir: str,
    start,
    end,
    warehouse: str,
    loaded_at: Column,
    initial: DataFrame | None = None,
    gated: bool = False,
) -> RunResult:
    """Load the documents requested for ``[start, end]``, rebuild the marts and test them.

    Bad documents withhold only themselves: the rest load first, and the result reports
    the rejects. If nothing loads and there is no raw table, it and the marts are made
    empty (or from ``initial``). Only one run writes to a warehouse at a time.
    """
    requests = read_table(spark, data_dir, "fetch_requests", ["request_id", "logical_date"])
    docs = docs_requested_between(requests, read_docs(spark, data_dir, LOAD_DOC_COLUMNS), start, end)
    with WriterLock(spark, warehouse):
        load = load_documents(spark, docs, os.path.join(warehouse, RAW_TABLE), warehouse, loaded_at, initial=initial)
        return RunResult(load, marts.build_marts(load.table, os.path.join(warehouse, "marts"), gated=gated))


def _warehouse(spark: SparkSession, data_dir: str, warehouse: str | None, label: str) -> tuple[str, DataFrame | None]:
    # A lasting warehouse has its own raw table; a fresh one starts from the one in the data folder.
    if warehouse:
        return warehouse, None
    return new_run_folder(spark, label), read_raw_rates(spark, data_dir)


def backfill_range_job(
    spark: SparkSession, data_dir: str, start=None, end=None, at: dt.datetime | None = None, warehouse: str | None = None
) -> DataFrame:
    """Backfill a range of logical dates (default: every requested date) and return the fact."""
    if start is None or end is None:
        span = read_table(spark, data_dir, "fetch_requests", ["logical_date"]).agg(
            F.min("logical_date"), F.max("logical_date")
        ).first()
        start, end = start or span[0], end or span[1]
    if start and end and start > end:
        raise ValueError(f"start {start} is later than end {end}")
    folder, initial = _warehouse(spark, data_dir, warehouse, "backfill")
    run = run_range(spark, data_dir, start, end, folder, as_of(spark, data_dir, at), initial)
    rejected = run.load.rejected.count()
    if rejected:
        log.warning("%d documents were rejected, see %s/quarantine/documents", rejected, folder)
    return run.build.fact


def daily_run_job(
    spark: SparkSession, data_dir: str, day: dt.date | None = None, at: dt.datetime | None = None, warehouse: str | None = None
) -> DataFrame:
    """The scheduled run for one logical date (default: today); returns the fact.

    A failing check fails the run with ``QualityGateError``, after the marts and the report
    are published.
    """
    day = day or dt.date.today()
    folder, initial = _warehouse(spark, data_dir, warehouse, "daily")
    run = run_range(spark, data_dir, day, day, folder, as_of(spark, data_dir, at), initial)
    return marts.require_passed(run.build).fact


def catch_up_runs_job(spark: SparkSession, data_dir: str, at: dt.datetime | None = None, warehouse: str | None = None) -> DataFrame:
    """The scheduled load for every requested date that the warehouse lacks; returns the run log.

    The marts are rebuilt and tested after the last run; a failing check fails the job
    after publishing.
    """
    folder = warehouse or new_run_folder(spark, "catch-up")
    requests = read_table(spark, data_dir, "fetch_requests", ["request_id", "logical_date"])
    docs = read_docs(spark, data_dir, LOAD_DOC_COLUMNS)
    runs = catch_up.catch_up(spark, requests, docs, folder, as_of(spark, data_dir, at), read_raw_rates(spark, data_dir))
    raw = read_raw_table(spark, os.path.join(folder, RAW_TABLE))
    marts.require_passed(marts.build_marts(raw, os.path.join(folder, "marts")))
    return runs


def refresh_marts_job(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Publish the marts of the raw table, load all deliveries, and refresh the marts; returns the fact."""
    warehouse = new_run_folder(spark, "refresh")
    folder, raw_path = os.path.join(warehouse, "marts"), os.path.join(warehouse, RAW_TABLE)
    raw = read_raw_rates(spark, data_dir)
    marts.build_marts(raw, folder, by_month=True)
    classified = _stage_classified(spark, read_docs(spark, data_dir, LOAD_DOC_COLUMNS), warehouse)
    deliveries = os.path.join(warehouse, "staging", "deliveries")
    loads.replay_deliveries(classified, read_table(spark, data_dir, "rate_records", RECORD_COLUMNS)).write.parquet(deliveries)
    delivered = spark.read.parquet(deliveries)
    upsert_into(spark, raw_path, delivered, loads.REPLAY_ARRIVAL, as_of(spark, data_dir, at), initial=raw)
    refresh.refresh_marts(spark, read_raw_table(spark, raw_path), delivered, folder)
    return refresh.read_fact(spark, folder)


# Reference SQL (DuckDB dialect) for the record-batch jobs, used by the tests.
# The white-space class lists what Python's str.strip removes.
_WS = r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CLEAN_RECORD_LINES_SQL = f"""
select * replace (upper(regexp_replace(char_code, '^{_WS}+|{_WS}+$', '', 'g')) as char_code)
from rate_records
qualify row_number() over (partition by batch_id, line_no) = 1
"""

VALIDATE_RECORD_BATCHES_SQL = f"""
with l as (select * from ({CLEAN_RECORD_LINES_SQL}) where char_code is not null and char_code <> ''),
c as (select batch_id, char_code, count(*) as n from l group by 1, 2),
v as (
  select batch_id, 'null_nominal' as reason, count(*) filter (where nominal is null) as n from l group by 1
  union all select batch_id, 'null_value', count(*) filter (where value is null) from l group by 1
  union all select batch_id, 'out_of_range', count(*) filter (where abs(value) >= 1000000000000) from l group by 1
  union all select batch_id, 'repeated_key', sum(n) filter (where n > 1) from c group by 1)
select batch_id, reason, cast(n as bigint) as n from v where n > 0
"""

ACCEPTED_RECORD_LINES_SQL = f"""
select * from ({CLEAN_RECORD_LINES_SQL}) l
where char_code is not null and char_code <> ''
  and batch_id not in (select batch_id from ({VALIDATE_RECORD_BATCHES_SQL}))
"""

LATEST_RECORD_PER_KEY_SQL = f"""
select source_id, rate_date, char_code, num_code, nominal, name, cast(value as decimal(18,6)) as value,
       batch_id, n_deliveries
from (select *, row_number() over k as rn, count(distinct batch_id) over (partition by source_id, rate_date, char_code) as n_deliveries
      from ({ACCEPTED_RECORD_LINES_SQL}) a
      window k as (partition by source_id, rate_date, char_code order by received_at desc, batch_id desc))
where rn = 1
"""

RECORD_REVISIONS_SQL = f"""
select source_id, rate_date, char_code, count(distinct batch_id) as n_batches,
       count(distinct value) as n_values, min(received_at) as first_received, max(received_at) as last_received
from ({ACCEPTED_RECORD_LINES_SQL}) a group by 1, 2, 3 having count(distinct batch_id) > 1
"""

UPSERT_CHANGE_LOG_SQL = f"""
select w.source_id, w.rate_date, w.char_code,
       case when r.source_id is null then 'inserted'
            when w.num_code is not distinct from r.num_code and w.nominal is not distinct from r.nominal
             and w.name is not distinct from r.name and w.value is not distinct from r.value then 'restamped'
            else 'updated' end as change,
       r.value as old_value, w.value as new_value
from ({LATEST_RECORD_PER_KEY_SQL}) w
left join rates_current r using (source_id, rate_date, char_code)
"""

_LOAD_TIME_SQL = """(select max(t) from (select max(received_at) as t from rate_records
  union all select max(fetched_at) from snapshot_docs union all select max(loaded_at) from rates_current))"""

LOAD_RECORD_BATCHES_SQL = f"""
with w as ({LATEST_RECORD_PER_KEY_SQL})
select r.source_id, r.rate_date, r.char_code, r.num_code, r.nominal, r.name, r.value, r.loaded_at
from rates_current r anti join w using (source_id, rate_date, char_code)
union all
select source_id, rate_date, char_code, num_code, nominal, name, value, {_LOAD_TIME_SQL} as loaded_at from w
"""

REPAIR_RAW_TABLE_SQL = r"""
with c as (select * replace (upper(regexp_replace(char_code, '^[\s\p{Z}\x{85}\x1c-\x1f]+|[\s\p{Z}\x{85}\x1c-\x1f]+$', '', 'g')) as char_code), char_code as stored
           from rates_current)
select * exclude (stored) from c where char_code <> '' and value > 0
qualify row_number() over (partition by source_id, rate_date, char_code order by loaded_at desc, stored desc) = 1
"""
