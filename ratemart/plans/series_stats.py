"""Analytics over staged rate series.

A series is ``(source_id, char_code)`` after staging, its observations ordered
by ``rate_date``. Every function here takes staged rates (or the fact) and
returns a DataFrame; nothing is collected to the driver.

Partitioning: the per-series window is hashed on the series key. One series
holds at most one row per calendar day, so no task ever holds more than a few
thousand rows of one series, however large the table or the biggest source.
Per-date rankings use Spark's top-k window limit, which keeps at most the top
rows of each date in every task before the shuffle, so a date holding millions
of series still sends only a handful of rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.functions import unscaled, with_ratio_half_up
from ratemart.functions.columns import days_between_weekdays
from ratemart.operators.correlation import pairwise_correlation
from ratemart.plans.models import RATE_KEY, SERIES_KEY, settled_changes
from ratemart.sources.tables import stored

_ORDER = "rate_date"
#: True where ``pct_change`` is not null. Said by its inputs, as Spark would otherwise write
#: out the whole exact division in the filter.
HAS_CHANGE = "daily_delta is not null and prev_rate <> 0"


def _series_window():
    # ``rate`` breaks ties between repeated staged keys so reruns agree.
    return Window.partitionBy(*SERIES_KEY).orderBy(_ORDER, "rate")


def series_gaps(staged: DataFrame, sources: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Consecutive observations with at least one publishing day skipped between them.

    Publishing days are every day for sources that publish on weekends, else
    Monday to Friday; a source missing from ``sources`` counts as weekdays only.
    With ``holidays`` (``source_id``, ``holiday``) those days are left out too.
    Only pairs more than one day apart are joined with the source table.
    """
    w = _series_window()
    pairs = (
        staged.select(*SERIES_KEY, _ORDER, "rate")
        .withColumn("prev_date", F.lag(_ORDER).over(w))
        .where(F.datediff(_ORDER, "prev_date") > 1)
    )
    flags = sources.select("source_id", F.col("weekend_publishing").alias("_weekends"))
    missing = F.when(
        F.coalesce(F.col("_weekends"), F.lit(False)),
        (F.datediff(_ORDER, "prev_date") - 1).cast("int"),
    ).otherwise(days_between_weekdays("prev_date", _ORDER))
    if holidays is not None:
        # At most one entry per calendar day and source.
        closed = holidays.groupBy("source_id").agg(F.collect_set("holiday").alias("_closed"))
        flags = flags.join(closed, "source_id", "full")
        between = F.filter("_closed", lambda day: (day > F.col("prev_date")) & (day < F.col(_ORDER)))
        missing = missing - F.when(F.col("_closed").isNull(), 0).otherwise(F.size(between))
    return (
        pairs.join(flags, "source_id", "left")
        .select(*SERIES_KEY, "prev_date", _ORDER, missing.alias("missing_days"))
        .where(F.col("missing_days") > 0)
    )


def nominal_changes(staged: DataFrame) -> DataFrame:
    """Observations whose nominal differs from the previous observation's (redenominations)."""
    w = _series_window()
    return (
        staged.select(*SERIES_KEY, _ORDER, "nominal", "rate")
        .withColumn("_prev_date", F.lag(_ORDER).over(w))
        .withColumn("prev_nominal", F.lag("nominal").over(w))
        .withColumn("prev_rate", F.lag("rate").over(w))
        .where(F.col("_prev_date").isNotNull() & ~F.col("nominal").eqNullSafe(F.col("prev_nominal")))
        .select(*SERIES_KEY, _ORDER, "prev_nominal", "nominal", "prev_rate", "rate")
    )


def unchanged_runs(staged: DataFrame, min_obs: int = 5) -> DataFrame:
    """Maximal runs of consecutive observations with an equal rate, at least ``min_obs`` long.

    Gaps and islands: a run starts where the rate differs from the previous observation and
    ends where it differs from the next. Only these edges are paired, so a task holds no state
    for the many observations that are a run of their own.
    """
    w, rate = _series_window(), F.struct("rate")
    starts, ends = (~rate.eqNullSafe(step(rate).over(w)) for step in (F.lag, F.lead))
    numbered = staged.select(*SERIES_KEY, _ORDER, "rate").select(
        "*", starts.alias("_starts"), ends.alias("_ends"), F.row_number().over(w).cast("bigint").alias("_at")
    )
    edges = numbered.where("_starts or _ends" if min_obs < 2 else "_starts <> _ends")
    by_place = Window.partitionBy(*SERIES_KEY).orderBy("_at")
    last = F.struct(_ORDER, "_at")
    return (
        edges.withColumn("_last", F.when(F.col("_ends"), last).otherwise(F.lead(last).over(by_place)))
        .where("_starts")
        .select(
            *SERIES_KEY,
            F.col(_ORDER).alias("run_start"),
            F.col(f"_last.{_ORDER}").alias("run_end"),
            (F.col("_last._at") - F.col("_at") + 1).alias("n_obs"),
            "rate",
        )
        .where(F.col("n_obs") >= min_obs)
    )


def discontinued_series(staged: DataFrame, silent_days: int = 30) -> DataFrame:
    """Series whose last observation is more than ``silent_days`` before their source's last date.

    Both maxima combine partially before their shuffles; the join is between
    two aggregates of one row per series and one row per source.
    """
    last = staged.groupBy(*SERIES_KEY).agg(F.max(_ORDER).alias("last_date"))
    source_last = last.groupBy("source_id").agg(F.max("last_date").alias("source_last"))
    days = F.datediff("source_last", "last_date")
    return (
        last.join(source_last, "source_id")
        .where(days > silent_days)
        .select(*SERIES_KEY, "last_date", "source_last", days.cast("int").alias("days_silent"))
    )


def series_catalog(staged: DataFrame) -> DataFrame:
    """First and last date, observation count, and the first and last rate of each series."""
    return staged.groupBy(*SERIES_KEY).agg(
        F.min(_ORDER).alias("first_date"),
        F.max(_ORDER).alias("last_date"),
        F.count(F.lit(1)).alias("n_obs"),
        F.min_by("rate", _ORDER).alias("first_rate"),
        F.max_by("rate", _ORDER).alias("last_rate"),
    )


def monthly_rate_summary(staged: DataFrame) -> DataFrame:
    """Per series and calendar month: count, first, last, lowest, highest and mean rate."""
    return (
        staged.withColumn("month", F.trunc(_ORDER, "month"))
        .groupBy(*SERIES_KEY, "month")
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.min_by("rate", _ORDER).alias("first_rate"),
            F.max_by("rate", _ORDER).alias("last_rate"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            # Exact decimal sum, divided once in double precision.
            (F.sum("rate").cast("double") / F.count(F.lit(1))).alias("mean_rate"),
        )
    )


def largest_daily_moves(fact: DataFrame, top: int = 10) -> DataFrame:
    """Per date, the series ranked by absolute percentage change, ranks up to ``top``, ties kept.

    ``rank`` followed by a filter on it is planned as a window group limit:
    each task keeps its own top rows per date before the shuffle.
    """
    w = Window.partitionBy(_ORDER).orderBy(F.abs(F.col("pct_change")).desc())
    return (
        fact.where(HAS_CHANGE)
        .select(_ORDER, *SERIES_KEY, "pct_change")
        .withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= top)
        .select(_ORDER, *SERIES_KEY, "pct_change", F.col("rank").cast("int").alias("rank"))
    )


def unit_rates(staged: DataFrame) -> DataFrame:
    """Every staged rate per single unit: ``rate / nominal`` to 10 places; null when nominal is 0."""
    rows = staged.select("source_id", _ORDER, "char_code", "nominal", "rate")
    units = F.col("nominal").cast("decimal(28,0)") * F.lit(10**6)
    return with_ratio_half_up(rows, "unit_rate", unscaled("rate"), units, 10, 28)


def cross_rates(staged: DataFrame, quote_code: str) -> DataFrame:
    """Each code of a source priced in ``quote_code`` on the dates both are published.

    ``(rate_c / nominal_c) / (rate_q / nominal_q)`` is evaluated exactly as
    ``rate_c * nominal_q / (rate_q * nominal_c)`` on whole numbers, then rounded
    to 8 places. The quote side holds one row per source and date, so the
    equi-join on ``(source_id, rate_date)`` has no fan-out.
    """
    quotes = staged.where(F.col("char_code") == F.lit(quote_code)).select(
        "source_id",
        _ORDER,
        F.col("rate").alias("_q_rate"),
        F.col("nominal").alias("_q_nominal"),
    )
    others = staged.where(F.col("char_code") != F.lit(quote_code)).select(
        "source_id", _ORDER, "char_code", "rate", "nominal"
    )
    num = unscaled("rate") * F.col("_q_nominal").cast("decimal(10,0)")
    den = unscaled("_q_rate") * F.col("nominal").cast("decimal(10,0)")
    zero = (F.col("_q_rate") == 0) | (F.col("nominal") == 0) | (F.col("_q_nominal") == 0)
    pairs = others.join(quotes, ["source_id", _ORDER])
    priced = with_ratio_half_up(pairs, "_ratio", num, den, 8)
    return priced.select(
        "source_id",
        _ORDER,
        "char_code",
        F.lit(quote_code).alias("quote_code"),
        F.when(zero, F.lit(None)).otherwise(F.col("_ratio")).cast("decimal(38,8)").alias("cross_rate"),
    )


def forward_filled_calendar(staged: DataFrame) -> DataFrame:
    """One row per series and calendar day between its first and last observation.

    Each observation expands into the days up to the next observation, so the
    expansion is a generator inside the window's stage with no extra shuffle.
    """
    w = _series_window()
    nxt = F.lead(_ORDER).over(w)
    last_day = F.when(nxt.isNull(), F.col(_ORDER)).otherwise(
        F.greatest(F.col(_ORDER), F.date_sub(nxt, 1))
    )
    return (
        staged.select(*SERIES_KEY, _ORDER, "rate", "nominal")
        .withColumn("_last_day", last_day)
        .withColumn("day", F.explode(F.sequence(F.col(_ORDER), F.col("_last_day"))))
        .select(
            *SERIES_KEY,
            "day",
            F.col(_ORDER).alias("as_of_date"),
            "rate",
            "nominal",
            (F.col("day") != F.col(_ORDER)).alias("filled"),
        )
    )


def omitted_codes(staged: DataFrame) -> DataFrame:
    """Codes a source quoted on its previous publication date but not on the next one.

    Publication dates per source are few (one per day), so numbering them is a
    small window; the quotes themselves meet only in two equi-joins.
    """
    quoted = staged.select("source_id", _ORDER, "char_code").distinct()
    dates = quoted.select("source_id", _ORDER).distinct()
    following = dates.withColumn(
        "_next", F.lead(_ORDER).over(Window.partitionBy("source_id").orderBy(_ORDER))
    ).where(F.col("_next").isNotNull())
    carried = quoted.join(following, ["source_id", _ORDER]).select(
        "source_id", F.col("_next").alias(_ORDER), "char_code", F.col(_ORDER).alias("prev_date")
    )
    return carried.join(quoted, ["source_id", _ORDER, "char_code"], "left_anti")


def rolling_volatility(fact: DataFrame, window_obs: int = 20) -> DataFrame:
    """Sample standard deviation of the non-null ``pct_change`` over the latest ``window_obs`` observations."""
    w = _series_window().rowsBetween(-(window_obs - 1), Window.currentRow)
    pct = F.col("pct_change").cast("double")
    return fact.select(
        *SERIES_KEY,
        _ORDER,
        F.count(pct).over(w).cast("int").alias("n_values"),
        F.stddev_samp(pct).over(w).alias("volatility"),
    )


def change_correlation(staged: DataFrame, least_shared: int = 30) -> DataFrame:
    """Correlation of daily percentage changes between all pairs of codes of a source.

    Dates on which a staged key of the source repeats are left out for all its pairs, and
    the next observation of the repeated code for the pairs of that code.
    """
    changes = settled_changes(staged).where(HAS_CHANGE).where("not after_repeat")
    repeated = staged.groupBy(*RATE_KEY).count().where("count > 1").select("source_id", _ORDER).distinct()
    usable = changes.join(repeated, ["source_id", _ORDER], "left_anti")
    pairs = pairwise_correlation(usable, ["source_id"], "char_code", _ORDER, "pct_change", F.year(_ORDER), least_shared)
    return pairs.select(
        "source_id", F.col("item_a").alias("code_a"), F.col("item_b").alias("code_b"), F.col("n_shared").alias("n_dates"), "correlation"
    )


def approx_change_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per source, approximate 1st, 50th and 99th percentiles of ``pct_change``, with the exact count.

    ``percentile_approx`` keeps a bounded quantile sketch per source and task,
    so a source holding a third of all rows costs no more memory than any other.
    """
    q = F.percentile_approx("pct_change", [0.01, 0.5, 0.99], accuracy)
    return (
        fact.where(HAS_CHANGE)
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "source_id",
            "n",
            F.col("_q")[0].cast("decimal(28,4)").alias("p01"),
            F.col("_q")[1].cast("decimal(28,4)").alias("p50"),
            F.col("_q")[2].cast("decimal(28,4)").alias("p99"),
        )
    )


def approx_distinct_series(staged: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per date, an estimate of the number of distinct series (HyperLogLog++, relative error ``rsd``)."""
    return staged.groupBy(_ORDER).agg(
        F.approx_count_distinct(F.struct(*SERIES_KEY), rsd).cast("bigint").alias("n_series")
    )


def distribution_drift(changes: DataFrame) -> DataFrame:
    """How far each month's percentage changes of a source are spread differently from the month before.

    ``changes`` has ``source_id``, ``rate_date`` and ``pct_change``. ``distance`` is the
    greatest gap between the shares of changes up to any value (the Kolmogorov-Smirnov
    statistic); the month before is the latest earlier one with changes. Equal values are
    counted before anything is sorted, and a task sorts two months of one source at most.
    The counts are stored, as three steps read them.
    """
    counted = changes.groupBy("source_id", F.trunc("rate_date", "month").alias("month"), "pct_change").agg(F.count("*").alias("n"))
    counted = stored(counted, "change_counts")
    months = counted.groupBy("source_id", "month").agg(F.sum("n").alias("n_changes"))
    by_month = Window.partitionBy("source_id").orderBy("month")
    pairs = months.select(
        "*", F.lag("month").over(by_month).alias("prev_month"), F.lag("n_changes").over(by_month).alias("n_prev")
    ).where("prev_month is not null")
    now = counted.join(pairs, ["source_id", "month"]).withColumn("_now", F.col("n"))
    before = counted.withColumnRenamed("month", "prev_month").join(pairs, ["source_id", "prev_month"]).withColumn("_before", F.col("n"))
    key = ["source_id", "month", "prev_month", "n_changes", "n_prev"]
    both = now.unionByName(before, allowMissingColumns=True).groupBy(*key, "pct_change").agg(F.sum("_now").alias("_now"), F.sum("_before").alias("_before"))
    up_to = Window.partitionBy("source_id", "month").orderBy("pct_change")
    share = [F.coalesce(F.sum(c).over(up_to), F.lit(0)) / F.col(n) for c, n in (("_now", "n_changes"), ("_before", "n_prev"))]
    return both.withColumn("_gap", F.abs(share[0] - share[1])).groupBy(*key).agg(F.max("_gap").alias("distance"))


PERIODS = ["month", "quarter", "year"]


def _periods(date: str):
    """Name and first day of each period that holds ``date``, one row per period."""
    return F.inline(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc(date, p).alias("period_start")) for p in PERIODS]))


def dashboard_rollup(changes: DataFrame) -> DataFrame:
    """Changes per month, quarter and year, for each series, each source and all sources.

    ``changes`` has at most one row per series and date, none with a null ``pct_change``.
    A series has few changes in a period, so they are ordered as one short list. For sources
    and for all of them, equal changes are counted per month before they are ordered for the
    median, so even the group of all sources holds only different values, of four decimal places.
    """
    change, place = F.col("pct_change"), ["period", "period_start", "source_id"]
    middle = F.ceil(F.count("*") / 2).cast("int")
    series = changes.select(*SERIES_KEY, "pct_change", _periods(_ORDER)).groupBy(*place, "char_code").agg(
        F.count("*").alias("n_changes"),
        F.lit(1).cast("bigint").alias("n_series"),
        F.count_if(change > 0).alias("n_up"),
        F.count_if(change < 0).alias("n_down"),
        F.element_at(F.sort_array(F.collect_list(change)), middle).alias("median_change"),
        (F.sum(F.abs(change)).cast("double") / F.count("*")).alias("mean_size"),
    )
    series = stored(series, "series_figures")

    months = changes.groupBy("source_id", F.trunc(_ORDER, "month").alias("month"), "pct_change").agg(F.count("*").alias("_n"))
    # The numbers of series come along as rows without a change.
    values = months.select("source_id", "pct_change", "_n", _periods("month")).unionByName(
        series.groupBy(*place).agg(F.count("*").alias("_series"), F.lit(0).alias("_n")), allowMissingColumns=True
    )
    every = ["period", "period_start", "pct_change"]
    counted = values.groupingSets([[*every, "source_id"], every], *every, "source_id").agg(
        F.grouping("source_id").alias("_level"), F.sum("_n").alias("_n"), F.sum("_series").alias("_series")
    )
    group = [*place, "_level"]
    same = Window.partitionBy(*group)
    ranked = counted.withColumn("_rank", F.sum("_n").over(same.orderBy("pct_change"))).withColumn("_all", F.sum("_n").over(same))
    n = F.col("_n")
    totals = ranked.groupBy(*group).agg(
        F.sum(n).alias("n_changes"),
        F.sum("_series").alias("n_series"),
        F.sum(F.when(change > 0, n).otherwise(0)).alias("n_up"),
        F.sum(F.when(change < 0, n).otherwise(0)).alias("n_down"),
        F.min(F.when(F.col("_rank") * 2 >= F.col("_all"), change)).alias("median_change"),
        (F.sum(F.abs(change) * n).cast("double") / F.sum(n)).alias("mean_size"),
    )
    return series.unionByName(totals.drop("_level").withColumn("char_code", F.lit(None).cast("string")))
