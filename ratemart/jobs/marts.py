"""Jobs over the raw rate table ``rates_current`` of a data folder.

Each job takes ``(spark, data_dir)``: the folder holding the input tables.
Jobs that publish tables write them to a fresh run folder under the shared
folder named by ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.operators import quality as q
from ratemart.plans import marts, models
from ratemart.plans.quality import quality_report
from ratemart.sources.tables import (
    new_run_folder,
    publish_table,
    read_raw_rates,
    read_table,
    table_path,
)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stage_rates(read_raw_rates(spark, data_dir))


def stage_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rates: one cleaned row per raw row."""
    return _staged(spark, data_dir)


def enrich_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rates with their change metrics and weekend flag."""
    return models.enrich_rates(_staged(spark, data_dir))


def daily_rate_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily fact, replacing the previous one, and return it."""
    fact = models.fact_from_raw(read_raw_rates(spark, data_dir))
    return publish_table(fact, table_path(new_run_folder(spark, "fact"), marts.FACT_TABLE))


def currency_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the currency dimension, replacing the previous one, and return it."""
    dim = models.currency_dimension(_staged(spark, data_dir))
    return publish_table(dim, table_path(new_run_folder(spark, "dimension"), marts.DIMENSION_TABLE))


def browse_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty fact rows by code, date and source."""
    return models.browse_fact(_staged(spark, data_dir), 20)


def build_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of views, dimension, fact and check report; returns the fact."""
    build = marts.build_marts(read_raw_rates(spark, data_dir), new_run_folder(spark, "marts"))
    return build.fact


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen checks over staging, dimension and fact, written as a report table."""
    staged = _staged(spark, data_dir)
    dim = models.currency_dimension(staged)
    fact = models.daily_rate_fact(models.enrich_rates(staged))
    report = quality_report(staged, dim, fact)
    return publish_table(report, table_path(new_run_folder(spark, "quality"), marts.REPORT_TABLE))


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


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record lines with a null nominal or a null value, one row per line and column."""
    records = read_table(spark, data_dir, "rate_records", RECORD_COLUMNS)
    parts = [
        q.check_not_null(records, c).select(F.lit(c).alias("check_column"), *RECORD_COLUMNS)
        for c in ("nominal", "value")
    ]
    return parts[0].unionByName(parts[1])


def check_positive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rates at or below zero."""
    return q.check_positive(_staged(spark, data_dir), "rate")


def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical dates requested more than once per source, as 'source_id|yyyy-MM-dd'."""
    requests = read_table(spark, data_dir, "fetch_requests", ["source_id", "logical_date"])
    value = F.concat(
        F.col("source_id").cast("string"), F.lit("|"), F.date_format("logical_date", "yyyy-MM-dd")
    )
    return q.check_unique(requests, value, "value")


def check_unique_grain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rate keys that occur more than once."""
    return q.check_unique_grain(_staged(spark, data_dir), models.RATE_KEY)


def check_relationships_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rates whose source is missing from the source table."""
    child = read_raw_rates(spark, data_dir)
    parent = read_table(spark, data_dir, "rate_sources", ["source_id"])
    return q.check_relationships(child, "source_id", parent, "source_id")


# A user-written violation query in SQL: the generic positive-value test,
# applied here to the nominal column, where a zero or negative unit count is an error.
NON_POSITIVE_SQL = "select {column_name} from {model} where {column_name} <= 0"


def nominal_not_power_of_ten(df: DataFrame, column: str) -> DataFrame:
    """Rows whose unit count is not 1, 10, 100, ...: quotes are per power-of-ten units."""
    n = F.col(column)
    ok = (n > 0) & (F.pow(F.lit(10), F.round(F.log10(n))) == n)
    return df.where(n.isNotNull() & ~ok)


def custom_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two user-written checks applied to the raw table, with the check named on each row."""
    raw = read_raw_rates(spark, data_dir)
    sql_rows = q.run_check(raw, q.sql_check(NON_POSITIVE_SQL), "nominal").select(
        F.lit("non_positive").alias("check_name"),
        F.lit("nominal").alias("column_name"),
        F.col("nominal").cast("string").alias("value"),
    )
    fn_rows = q.run_check(raw, nominal_not_power_of_ten, "nominal").select(
        F.lit("nominal_not_power_of_ten").alias("check_name"),
        F.lit("nominal").alias("column_name"),
        F.col("nominal").cast("string").alias("value"),
    )
    return sql_rows.unionByName(fn_rows)


# Reference SQL (DuckDB dialect) stating what the jobs above return, used by the
# tests to compare results. DuckDB divides decimals in floating point, so the
# percentage change is computed from scaled integers with explicit rounding of
# halves away from zero.
STAGED_RATES_SQL = """
select source_id, rate_date, upper(trim(char_code, ' ')) as char_code,
       nullif(trim(num_code, ' '), '') as num_code, nominal,
       trim(name, ' ') as currency_name, value as rate, loaded_at
from rates_current
"""

ENRICHED_RATES_SQL = f"""
with staged as ({STAGED_RATES_SQL}),
lagged as (
  select *, lag(rate) over (partition by source_id, char_code order by rate_date, rate) as prev_rate
  from staged),
scaled as (
  select *, (cast(rate * 1000000 as hugeint) - cast(prev_rate * 1000000 as hugeint)) * 1000000 as n,
         cast(prev_rate * 1000000 as hugeint) as d
  from lagged)
select source_id, rate_date, char_code, num_code, nominal, currency_name, rate, prev_rate,
       cast(rate - prev_rate as decimal(19,6)) as daily_delta,
       case when d is null or d = 0 then null
            else cast(cast(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) as decimal(38,0))
                      * 0.0001 as decimal(28,4)) end as pct_change,
       isodow(rate_date) >= 6 as is_weekend
from scaled
"""

DAILY_RATE_FACT_SQL = f"""
select source_id, rate_date, char_code, nominal, rate, prev_rate, daily_delta, pct_change, is_weekend
from ({ENRICHED_RATES_SQL})
"""

CURRENCY_DIMENSION_SQL = f"""
select source_id, char_code,
       arg_max(struct_pack(num_code, currency_name, nominal), rate_date).num_code as num_code,
       arg_max(struct_pack(num_code, currency_name, nominal), rate_date).currency_name as currency_name,
       arg_max(struct_pack(num_code, currency_name, nominal), rate_date).nominal as nominal
from ({STAGED_RATES_SQL}) group by source_id, char_code
"""

BROWSE_FACT_SQL = f"""
select * from ({DAILY_RATE_FACT_SQL}) order by char_code, rate_date, source_id limit 20
"""

NOT_NULL_RECORDS_SQL = """
select 'nominal' as check_column, * from rate_records where nominal is null
union all
select 'value' as check_column, * from rate_records where value is null
"""

POSITIVE_RATES_SQL = "select value as rate from rates_current where value <= 0"

UNIQUE_REQUEST_DATES_SQL = """
select cast(source_id as varchar) || '|' || strftime(logical_date, '%Y-%m-%d') as value,
       count(*) as n_records
from fetch_requests where source_id is not null and logical_date is not null
group by 1 having count(*) > 1
"""

UNIQUE_STAGED_GRAIN_SQL = f"""
select source_id, rate_date, char_code, count(*) as n_records
from ({STAGED_RATES_SQL})
where source_id is not null and rate_date is not null and char_code is not null
group by 1, 2, 3 having count(*) > 1
"""

ORPHAN_SOURCE_RATES_SQL = """
select * from rates_current r
where r.source_id is not null
  and not exists (select 1 from rate_sources s where s.source_id = r.source_id)
"""

QUALITY_REPORT_SQL = f"""
select model, check_name, column_name, failures, failures = 0 as passed from (
with staged as ({STAGED_RATES_SQL}),
dim as ({CURRENCY_DIMENSION_SQL}),
grain as (select count(*) as n from (
  select 1 from staged where rate_date is not null and char_code is not null and source_id is not null
  group by source_id, rate_date, char_code having count(*) > 1))
select 'staging' as model, 'not_null' as check_name, 'rate_date' as column_name,
       (select count(*) from staged where rate_date is null) as failures
union all select 'staging', 'not_null', 'char_code', (select count(*) from staged where char_code is null)
union all select 'staging', 'not_null', 'rate', (select count(*) from staged where rate is null)
union all select 'staging', 'unique_grain', 'rate_date,char_code', (select n from grain)
union all select 'dimension', 'not_null', 'char_code', (select count(*) from dim where char_code is null)
union all select 'dimension', 'unique', 'char_code', (select count(*) from (
  select 1 from dim where char_code is not null group by source_id, char_code having count(*) > 1))
union all select 'dimension', 'not_null', 'nominal', (select count(*) from dim where nominal is null)
union all select 'fact', 'not_null', 'rate_date', (select count(*) from staged where rate_date is null)
union all select 'fact', 'not_null', 'char_code', (select count(*) from staged where char_code is null)
union all select 'fact', 'relationships', 'char_code', (select count(*) from staged s
  where s.char_code is not null and s.source_id is not null and not exists (
    select 1 from dim d where d.source_id = s.source_id and d.char_code = s.char_code))
union all select 'fact', 'not_null', 'rate', (select count(*) from staged where rate is null)
union all select 'fact', 'positive', 'rate', (select count(*) from staged where rate <= 0)
union all select 'fact', 'unique_grain', 'rate_date,char_code', (select n from grain)
)
"""
