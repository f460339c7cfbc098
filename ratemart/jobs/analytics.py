"""Series analytics jobs over the raw rate table, the sources and the fetch log.

Each job takes ``(spark, data_dir)``, the folder holding the input tables, and
returns a lazy DataFrame. Parameters that a user would pass (a quote code, a
date and a start currency) default to values chosen from the data by a small
aggregate, so the jobs run against any data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemart.jobs.marts import ENRICHED_RATES_SQL, STAGED_RATES_SQL
from ratemart.operators.graph import shortest_hops
from ratemart.plans import models
from ratemart.plans import series_stats as st
from ratemart.sources.tables import read_raw_rates, read_table, shared_root


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stage_rates(read_raw_rates(spark, data_dir))


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_rate_fact(models.enrich_rates(_staged(spark, data_dir)))


def series_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped publishing days between consecutive observations of each series."""
    sources = read_table(spark, data_dir, "rate_sources", ["source_id", "weekend_publishing"])
    return st.series_gaps(_staged(spark, data_dir), sources)


def nominal_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redenominations: observations whose nominal differs from the previous one."""
    return st.nominal_changes(_staged(spark, data_dir))


def unchanged_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stale quotes: five or more consecutive observations with the same rate."""
    return st.unchanged_runs(_staged(spark, data_dir), 5)


def discontinued_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series silent for more than 30 days before their source's latest date."""
    return st.discontinued_series(_staged(spark, data_dir), 30)


def series_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One descriptive row per series."""
    return st.series_catalog(_staged(spark, data_dir))


def monthly_rate_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month: count, first, last, lowest, highest and mean rate."""
    return st.monthly_rate_summary(_staged(spark, data_dir))


def largest_daily_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the ten largest absolute percentage changes, ties kept."""
    return st.largest_daily_moves(_fact(spark, data_dir), 10)


def unit_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged rate per single unit of its currency."""
    return st.unit_rates(_staged(spark, data_dir))


def most_quoted_code(staged: DataFrame) -> str:
    """The code with the most staged rows (ties: the smallest), a natural common quote."""
    row = (
        staged.groupBy("char_code")
        .count()
        .where(F.col("char_code").isNotNull())
        .orderBy(F.desc("count"), "char_code")
        .first()
    )
    return row["char_code"] if row else ""


def cross_rates_job(spark: SparkSession, data_dir: str, quote_code: str | None = None) -> DataFrame:
    """Every code of each source priced in one quote code (default: the most quoted code)."""
    staged = _staged(spark, data_dir)
    return st.cross_rates(staged, quote_code or most_quoted_code(staged))


def forward_filled_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rate for every calendar day of each series, carrying the last known rate."""
    return st.forward_filled_calendar(_staged(spark, data_dir))


def omitted_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes dropped from one publication date of a source to the next."""
    return st.omitted_codes(_staged(spark, data_dir))


def rolling_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of daily percentage changes over the latest twenty observations."""
    return st.rolling_volatility(_fact(spark, data_dir), 20)


def change_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily percentage changes between code pairs of one source, 30+ shared dates."""
    return st.change_correlation(_staged(spark, data_dir))


def approx_change_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, approximate 1st, 50th and 99th percentiles of daily percentage changes."""
    return st.approx_change_quantiles(_fact(spark, data_dir))


def approx_distinct_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, an estimate of the number of series publishing."""
    return st.approx_distinct_series(_staged(spark, data_dir))


def conversion_edges(staged: DataFrame, sources: DataFrame, day) -> DataFrame:
    """Undirected edges base currency <-> code for every source quote on ``day``."""
    bases = sources.where(F.col("base_currency").isNotNull()).select("source_id", "base_currency")
    quotes = (
        staged.where(F.col("rate_date") == F.lit(day))
        .select("source_id", "char_code")
        .join(bases, "source_id")
        .select(F.col("base_currency").alias("src"), F.col("char_code").alias("dst"))
        .distinct()
    )
    return quotes.unionByName(quotes.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def conversion_hops(staged: DataFrame, sources: DataFrame, day, start: str) -> DataFrame:
    """Fewest source quotes converting ``start`` into every reachable code on ``day``."""
    hops = shortest_hops(conversion_edges(staged, sources, day), start)
    return hops.select(F.col("node").alias("char_code"), "hops")


def conversion_hops_job(spark: SparkSession, data_dir: str, day=None, start: str | None = None) -> DataFrame:
    """Shortest conversion paths on a date (default: the latest date with a priced source).

    The default start is the smallest base currency among the sources that
    publish on that date.
    """
    shared_root(spark)
    staged = _staged(spark, data_dir)
    sources = read_table(spark, data_dir, "rate_sources", ["source_id", "base_currency"])
    priced = staged.join(sources.where(F.col("base_currency").isNotNull()), "source_id")
    if day is None:
        day = priced.agg(F.max("rate_date")).first()[0]
    if start is None:
        start = priced.where(F.col("rate_date") == F.lit(day)).agg(F.min("base_currency")).first()[0]
    return conversion_hops(staged, sources, day, start or "")


def record_arrival_lag(records: DataFrame) -> DataFrame:
    """Per source: batches, late batches (more than 7 days), longest and lower-median lag in days.

    Lags are first reduced to one row per batch. The exact lower median is
    ``percentile_disc(0.5)``, whose state per group is a map of distinct lag
    values to counts, bounded by the calendar rather than by the row count.
    """
    batches = records.groupBy("batch_id").agg(
        F.first("source_id", ignorenulls=True).alias("source_id"),
        F.datediff(F.to_date(F.max("received_at")), F.min("rate_date")).alias("lag_days"),
    )
    return batches.groupBy("source_id").agg(
        F.countDistinct("batch_id").alias("n_batches"),
        F.count_if(F.col("lag_days") > 7).alias("n_late"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.expr("percentile_disc(0.5) within group (order by lag_days)").cast("int").alias("median_lag_days"),
    )


def record_arrival_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late record deliveries arrive relative to the date they price."""
    records = read_table(spark, data_dir, "rate_records", ["batch_id", "source_id", "rate_date", "received_at"])
    return record_arrival_lag(records)


def fetch_retry_stats(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Per source: requests, failed requests, distinct and retried dates, highest attempt.

    Documents are reduced to one flag per request before the join, so a request
    fetched several times is still counted once.
    """
    bodies = (
        docs.where(F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.max(F.col("body").isNotNull()).alias("_has_body"))
    )
    joined = requests.join(bodies, "request_id", "left")
    return joined.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(~F.coalesce(F.col("_has_body"), F.lit(False))).alias("n_failed"),
        F.countDistinct("logical_date").alias("n_dates"),
        F.countDistinct(F.when(F.col("attempt") > 1, F.col("logical_date"))).alias("n_retried_dates"),
        F.max("attempt").cast("int").alias("max_attempt"),
    )


def fetch_retry_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch attempts per source from the fetch log and the landed documents."""
    requests = read_table(spark, data_dir, "fetch_requests", ["request_id", "source_id", "logical_date", "attempt"])
    docs = read_table(spark, data_dir, "snapshot_docs", ["request_id", "body"])
    return fetch_retry_stats(requests, docs)


# Reference SQL (DuckDB dialect) for the jobs above, used by the tests.
_STAGED = f"({STAGED_RATES_SQL})"
_FACT = f"({ENRICHED_RATES_SQL})"

SERIES_GAPS_SQL = f"""
with l as (
  select source_id, char_code, rate_date,
         lag(rate_date) over (partition by source_id, char_code order by rate_date, rate) as prev_date
  from {_STAGED} s),
d as (
  select l.*, coalesce(r.weekend_publishing, false) as wk from l
  left join rate_sources r using (source_id) where prev_date is not null)
select source_id, char_code, prev_date, rate_date,
       cast((select count(*) from generate_series(prev_date + 1, rate_date - 1, interval 1 day) g(x)
             where wk or isodow(x) <= 5) as int) as missing_days
from d
where rate_date - prev_date > 1
  and (select count(*) from generate_series(prev_date + 1, rate_date - 1, interval 1 day) g(x)
       where wk or isodow(x) <= 5) > 0
"""

NOMINAL_CHANGES_SQL = f"""
select source_id, char_code, rate_date, prev_nominal, nominal, prev_rate, rate from (
  select source_id, char_code, rate_date, nominal, rate,
         lag(nominal) over w as prev_nominal, lag(rate) over w as prev_rate,
         row_number() over w as rn
  from {_STAGED} s window w as (partition by source_id, char_code order by rate_date, rate))
where rn > 1 and nominal is distinct from prev_nominal
"""

UNCHANGED_RUNS_SQL = f"""
with l as (
  select *, case when lag(rate) over w is not distinct from rate then 0 else 1 end as st
  from {_STAGED} s window w as (partition by source_id, char_code order by rate_date, rate)),
r as (select *, sum(st) over (partition by source_id, char_code order by rate_date, rate
                              rows between unbounded preceding and current row) as run from l)
select source_id, char_code, min(rate_date) as run_start, max(rate_date) as run_end,
       count(*) as n_obs, any_value(rate) as rate
from r group by source_id, char_code, run having count(*) >= 5
"""

DISCONTINUED_SERIES_SQL = f"""
with s as (select source_id, char_code, max(rate_date) as last_date from {_STAGED} x group by 1, 2),
m as (select source_id, max(last_date) as source_last from s group by 1)
select source_id, char_code, last_date, source_last, cast(source_last - last_date as int) as days_silent
from s join m using (source_id) where source_last - last_date > 30
"""

SERIES_CATALOG_SQL = f"""
select source_id, char_code, min(rate_date) as first_date, max(rate_date) as last_date, count(*) as n_obs,
       arg_min(rate, rate_date) as first_rate, arg_max(rate, rate_date) as last_rate
from {_STAGED} s group by 1, 2
"""

MONTHLY_RATE_SUMMARY_SQL = f"""
select source_id, char_code, cast(date_trunc('month', rate_date) as date) as month, count(*) as n_obs,
       arg_min(rate, rate_date) as first_rate, arg_max(rate, rate_date) as last_rate,
       min(rate) as min_rate, max(rate) as max_rate, cast(sum(rate) as double) / count(*) as mean_rate
from {_STAGED} s group by 1, 2, 3
"""

LARGEST_DAILY_MOVES_SQL = f"""
select rate_date, source_id, char_code, pct_change, cast(rk as int) as rank from (
  select *, rank() over (partition by rate_date order by abs(pct_change) desc) as rk
  from {_FACT} f where pct_change is not null)
where rk <= 10
"""

UNIT_RATES_SQL = f"""
select source_id, rate_date, char_code, nominal, rate,
       case when nominal = 0 then null else cast(cast(
         sign(cast(rate * 1000000 as hugeint)) * sign(nominal) *
         ((2 * abs(cast(rate * 1000000 as hugeint)) * 10000 + abs(nominal)) // (2 * abs(nominal)))
       as decimal(38,0)) / 10000000000 as decimal(28,10)) end as unit_rate
from {_STAGED} s
"""

CROSS_RATES_SQL = f"""
with s as {_STAGED},
q as (select char_code as qc from s where char_code is not null
      group by 1 order by count(*) desc, char_code limit 1),
p as (
  select c.source_id, c.rate_date, c.char_code, q.qc as quote_code, c.rate, c.nominal,
         x.rate as q_rate, x.nominal as q_nominal,
         cast(c.rate * 1000000 as hugeint) * x.nominal as a,
         cast(x.rate * 1000000 as hugeint) * c.nominal as b
  from s c cross join q join s x
    on x.source_id = c.source_id and x.rate_date = c.rate_date and x.char_code = q.qc
  where c.char_code <> q.qc)
select source_id, rate_date, char_code, quote_code,
       case when q_rate = 0 or nominal = 0 or q_nominal = 0 then null
            else cast(cast(sign(a) * sign(b) * ((2 * abs(a) * 100000000 + abs(b)) // (2 * abs(b)))
                           as decimal(38,0)) / 100000000 as decimal(38,8)) end as cross_rate
from p
"""

FORWARD_FILLED_CALENDAR_SQL = f"""
with l as (
  select source_id, char_code, rate_date, rate, nominal,
         lead(rate_date) over (partition by source_id, char_code order by rate_date, rate) as nxt
  from {_STAGED} s)
select source_id, char_code, cast(g.day as date) as day, rate_date as as_of_date, rate, nominal,
       cast(g.day as date) <> rate_date as filled
from l, generate_series(rate_date, case when nxt is null then rate_date
                                        else greatest(rate_date, nxt - 1) end, interval 1 day) g(day)
"""

OMITTED_CODES_SQL = f"""
with q as (select distinct source_id, rate_date, char_code from {_STAGED} s),
d as (select source_id, rate_date, lead(rate_date) over (partition by source_id order by rate_date) as nxt
      from (select distinct source_id, rate_date from q))
select q.source_id, d.nxt as rate_date, q.char_code, q.rate_date as prev_date
from q join d using (source_id, rate_date)
where d.nxt is not null and not exists (
  select 1 from q q2 where q2.source_id = q.source_id and q2.rate_date = d.nxt and q2.char_code = q.char_code)
"""

ROLLING_VOLATILITY_SQL = f"""
select source_id, char_code, rate_date,
       cast(count(pct_change) over w as int) as n_values,
       stddev_samp(cast(pct_change as double)) over w as volatility
from {_FACT} f
window w as (partition by source_id, char_code order by rate_date, rate rows between 19 preceding and current row)
"""

SETTLED_CHANGES_SQL = f"""
select s.source_id, s.char_code, s.rate_date, s.pct_change, k.n > 1 as repeated, coalesce(k.before > 1, false) as after_repeat
from {_FACT} s
join (select *, lag(n) over (partition by source_id, char_code order by rate_date) as before
      from (select source_id, char_code, rate_date, count(*) as n from {_STAGED} group by all)) k
using (source_id, char_code, rate_date)
"""

CHANGE_CORRELATION_SQL = f"""
with c as ({SETTLED_CHANGES_SQL}),
g as (select source_id, char_code, rate_date, cast(pct_change as double) as x from c
      where pct_change is not null and not after_repeat and not exists (
        select 1 from c r where r.repeated and r.source_id = c.source_id and r.rate_date = c.rate_date))
select a.source_id, a.char_code as code_a, b.char_code as code_b, count(*) as n_dates,
       case when stddev_pop(a.x) = 0 or stddev_pop(b.x) = 0 then null else corr(a.x, b.x) end as correlation
from g a join g b on a.source_id = b.source_id and a.rate_date = b.rate_date and a.char_code < b.char_code
group by 1, 2, 3 having count(*) >= 30
"""

CONVERSION_HOPS_SQL = f"""
with recursive s as {_STAGED},
p as (select s.*, r.base_currency from s join rate_sources r using (source_id)
      where r.base_currency is not null),
d as (select max(rate_date) as day from p),
st as (select min(base_currency) as code from p where rate_date = (select day from d)),
e as (select distinct base_currency as a, char_code as b from p where rate_date = (select day from d)),
ue as (select a, b from e union select b, a from e),
walk(code, hops) as (
  select code, 0 from st
  union
  select ue.b, walk.hops + 1 from walk join ue on ue.a = walk.code where walk.hops < 64)
select code as char_code, cast(min(hops) as int) as hops from walk group by 1
"""

RECORD_ARRIVAL_LAG_SQL = """
with b as (select batch_id, any_value(source_id) as source_id,
                  cast(max(received_at) as date) - min(rate_date) as lag_days
           from rate_records group by 1)
select source_id, count(distinct batch_id) as n_batches, count(*) filter (where lag_days > 7) as n_late,
       cast(max(lag_days) as int) as max_lag_days,
       cast(quantile_disc(lag_days, 0.5) as int) as median_lag_days
from b group by 1
"""

FETCH_RETRY_STATS_SQL = """
with d as (select request_id, bool_or(body is not null) as has_body from snapshot_docs
           where request_id is not null group by 1)
select r.source_id, count(*) as n_requests,
       count(*) filter (where not coalesce(d.has_body, false)) as n_failed,
       count(distinct r.logical_date) as n_dates,
       count(distinct r.logical_date) filter (where r.attempt > 1) as n_retried_dates,
       cast(max(r.attempt) as int) as max_attempt
from fetch_requests r left join d using (request_id) group by 1
"""
