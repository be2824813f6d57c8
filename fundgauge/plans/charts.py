"""Monthly series and cumulative return curves for the funds in chart requests.

A chart's date bounds are compared with the first day of each month: a start date of 15 January
excludes January, and an end date of 1 March includes all of March. A chart lists at most twenty
funds, so the work per chart stays small regardless of how often its funds are requested.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    flatten,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from fundgauge.functions.dates import filter_months_between
from fundgauge.functions.labels import month_label
from fundgauge.functions.returns import cumulative_percent, growth_factor, mean_return
from fundgauge.functions.statistics import correlation
from fundgauge.operators.skew import (
    salted_join,
    sort_for_explode,
    repartition_for_explode,
)
from fundgauge.plans import requests
from fundgauge.plans.monthly import (
    build_fund_histories,
    build_growth_histories,
    load_returns,
    get_monthly_rates,
    cumulative_month_window,
)
from fundgauge.plans.rankings import (
    CHART_TOP_N,
    PRESET_LOOKBACKS,
    select_top_funds_by_preset,
)
from fundgauge.plans.staging import MACRO
from fundgauge.session import checkpoint_dataframe
from fundgauge.settings import AS_OF, INDEX_TICKER
from fundgauge.sources.warehouse import read_table

MIN_COMMON_MONTHS = 12

_SERIES_METRICS = (
    "nominal_return",
    "real_return",
    "index_return",
    "alpha_vs_index",
    "key_rate",
)
_CHART_OPTIONS = ("from_date", "to_date", "show_index", "show_inflation")


def join_chart_histories(
    charts: DataFrame, histories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Return one row per accepted chart and fund, with ``history`` filtered to its date range."""
    requested_funds = requests.filter_accepted(charts).select(
        "request_id", *_CHART_OPTIONS, explode("ticker_list").alias("fund_ticker")
    )
    chart_funds = salted_join(
        requested_funds, histories, ["fund_ticker"], ["request_id"], how
    )
    return chart_funds.withColumn("history", _months_in_period("history"))


def build_monthly_benchmarks(monthly: DataFrame, macro: DataFrame) -> DataFrame:
    """Return the monthly index return, key rate and inflation.

    Only months with both a fund price and an index return are included.
    """
    return (
        monthly.groupBy("report_month")
        .agg(
            F.max("index_return").alias("index_return"),
            F.max("key_rate").alias("key_rate"),
        )
        .filter(isnotnull("index_return"))
        .join(
            broadcast(get_monthly_rates(macro).drop("key_rate")), "report_month", "left"
        )
    )


def build_fund_series(charts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return monthly metrics for each chart's funds, sorted by request, ticker and month."""
    chart_funds = join_chart_histories(
        charts, build_fund_histories(monthly, *_SERIES_METRICS)
    )
    # History arrays are already ordered by month, so sorting before the explode is sufficient.
    return sort_for_explode(chart_funds, ["request_id", "fund_ticker"]).select(
        "request_id", "fund_ticker", inline("history")
    )


def build_benchmark_series(charts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the :func:`build_monthly_benchmarks` rows in each chart's date range.

    The result is sorted by request and month.
    """
    return (
        sort_for_explode(requests.filter_accepted(charts), ["request_id"])
        .withColumn("benchmark", _collect_sorted_months(benchmark))
        .select("request_id", inline(_months_in_period("benchmark")))
    )


def build_growth_curves(
    chart_funds: DataFrame,
    benchmark: DataFrame,
    chart_key: str,
    index_ticker: str = INDEX_TICKER,
) -> DataFrame:
    """Build cumulative return series per ``chart_key`` from the funds' growth histories.

    The axis contains the months in which any of the chart's funds has a return. Every series,
    including that of an unknown fund, has a point in each month and stays flat where its return is
    missing. The index and inflation are included if requested and if the date range contains at
    least one benchmark month.

    Series are shuffled once as arrays, then exploded and compounded within each partition.
    """
    fund_series = _build_series_struct("fund", col("fund_ticker"), "history", "nominal")
    charts = (
        repartition_for_explode(chart_funds, [chart_key])
        .groupBy(chart_key)
        .agg(
            collect_list(fund_series).alias("funds"),
            *(first(option).alias(option) for option in _CHART_OPTIONS),
        )
        .withColumn(
            "market", _collect_sorted_months(_compute_benchmark_factors(benchmark))
        )
        .withColumn("market", _months_in_period("market"))
    )
    has_benchmark = size("market") > 0
    comparison_series = array(
        when(
            has_benchmark & col("show_index"),
            _build_series_struct("index", lit(index_ticker), "market", "index"),
        ),
        when(
            has_benchmark & col("show_inflation"),
            _build_series_struct("inflation", lit("inflation"), "market", "inflation"),
        ),
    )
    month_axis = sort_array(array_distinct(flatten(array_compact("funds.months"))))
    factor_sql = "coalesce(get(factors, int(array_position(months, month)) - 1), 1D)"
    all_series = concat("funds", array_compact(comparison_series))
    series_keys = [chart_key, "series_kind", "series"]
    return (
        charts.select(chart_key, month_axis.alias("axis"), all_series.alias("lines"))
        .select(chart_key, "axis", inline("lines"))
        .withColumn("steps", expr(f"transform(axis, month -> {factor_sql})"))
        .select(
            *series_keys, "steps", posexplode("axis").alias("earlier", "report_month")
        )
        .withColumn("so_far", expr("slice(steps, 1, earlier + 1)"))
        .select(
            *series_keys,
            "report_month",
            cumulative_percent("so_far").alias("cumulative_pct"),
        )
    )


def compute_basket_growth(charts: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compute the monthly mean return of each chart's funds and its cumulative growth."""
    chart_funds = join_chart_histories(
        charts, build_fund_histories(monthly, "nominal_return")
    )
    basket_returns = (
        repartition_for_explode(chart_funds, ["request_id"])
        .select("request_id", inline("history"))
        .groupBy("request_id", "report_month")
        .agg(
            count("*").alias("member_count"),
            mean_return("sum(nominal_return)", "count(*)").alias("basket_return"),
        )
    )
    factors = collect_list(growth_factor("basket_return")).over(
        cumulative_month_window("request_id")
    )
    return basket_returns.withColumn("factors", factors).select(
        *basket_returns.columns, cumulative_percent("factors").alias("cumulative_pct")
    )


def count_ticker_pairs(charts: DataFrame) -> DataFrame:
    """Count the accepted charts containing each ticker pair (at most 190 pairs per chart)."""
    ticker_lists = (
        requests.filter_accepted(charts)
        .groupBy(sort_array("ticker_list").alias("tickers"))
        .count()
    )
    remaining_tickers = F.slice(
        "tickers", col("position") + 2, requests.MAX_CHART_TICKERS
    )
    return (
        ticker_lists.select("*", posexplode("tickers").alias("position", "ticker_a"))
        .select("ticker_a", explode(remaining_tickers).alias("ticker_b"), "count")
        .groupBy("ticker_a", "ticker_b")
        .agg(F.sum("count").alias("request_count"))
    )


def correlate_pairs(pairs: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compute the return correlation for each fund pair with enough overlapping months."""
    histories = checkpoint_dataframe(
        build_fund_histories(
            monthly, col("nominal_return").cast("double").alias("value")
        ).filter(size("history") >= MIN_COMMON_MONTHS)
    )
    pairs = checkpoint_dataframe(pairs)
    with_a = salted_join(
        pairs, histories.toDF("ticker_a", "a"), ["ticker_a"], ["ticker_b"]
    )
    with_both = salted_join(
        with_a, histories.toDF("ticker_b", "b"), ["ticker_b"], ["ticker_a"]
    )
    paired_returns = (
        with_both.withColumn("b", map_from_entries("b"))
        .select(*pairs.columns, "b", inline("a"))
        .withColumn("other", try_element_at("b", "report_month"))
        .filter(isnotnull("other"))
    )
    return (
        paired_returns.groupBy(*pairs.columns)
        .agg(
            count("*").alias("months_count"),
            correlation("value", "other").alias("correlation"),
        )
        .filter(col("months_count") >= MIN_COMMON_MONTHS)
    )


def fund_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly series of the funds in each chart request and log rejected requests.

    One row per request, listed fund and month with a return, sorted in that order. A request must
    list one to twenty tickers; unknown tickers produce no rows.
    """
    charts = _load_charts(spark, data_dir)
    requests.log_rejected(charts, "chart")
    return build_fund_series(charts, load_returns(spark, data_dir))


def benchmark_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index return, key rate and inflation for each chart request's date range.

    One row per accepted request and month, sorted in that order. A month is included if any fund
    has a price and the index has a return, regardless of which funds the request lists.
    """
    benchmark = build_monthly_benchmarks(
        load_returns(spark, data_dir), MACRO.load(spark, data_dir)
    )
    return build_benchmark_series(_load_charts(spark, data_dir), benchmark)


def comparison_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fund, index and inflation growth curves on a shared month axis per chart request.

    One row per request, series and month, with the percentage return since the chart's start.
    """
    monthly = load_returns(spark, data_dir, reused=True)
    chart_funds = join_chart_histories(
        _load_charts(spark, data_dir), build_growth_histories(monthly), "left"
    )
    benchmark = build_monthly_benchmarks(monthly, MACRO.load(spark, data_dir))
    return build_growth_curves(chart_funds, benchmark, "request_id")


def leader_curves(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return growth curves for each preset period's top five funds, the index and inflation.

    The chart starts on the same day of the month as ``today``, so it usually begins one month later
    than the ranking period used to select its funds.
    """
    monthly = load_returns(spark, data_dir, reused=True)
    preset_months = col("preset_months")
    options = {
        "from_date": when(preset_months > 0, add_months(lit(today), -preset_months)),
        "to_date": lit(None).cast("date"),
        "show_index": lit(True),
        "show_inflation": lit(True),
    }
    top_funds = (
        select_top_funds_by_preset(monthly, today, PRESET_LOOKBACKS, CHART_TOP_N)
        .withColumns(options)
        .withColumn("history", _months_in_period("history"))
    )
    benchmark = build_monthly_benchmarks(monthly, MACRO.load(spark, data_dir))
    return build_growth_curves(top_funds, benchmark, "preset_months").select(
        preset_months,
        "series_kind",
        "series",
        "report_month",
        month_label("report_month").alias("month_label"),
        "cumulative_pct",
    )


def basket_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the growth curve of an equal-weight basket of each chart's funds, rebalanced monthly.

    One row per request and month. A fund with no return in a month is excluded for that month.
    """
    return compute_basket_growth(
        _load_charts(spark, data_dir), load_returns(spark, data_dir)
    )


def pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full-history return correlations for funds that are charted together.

    One row per pair that shares an accepted chart and at least twelve months of returns. A high
    correlation means that holding both offers little diversification.
    """
    pairs = count_ticker_pairs(_load_charts(spark, data_dir))
    return correlate_pairs(pairs, load_returns(spark, data_dir))


def _load_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.check_charts(read_table(spark, data_dir, "chart_requests"))


def _months_in_period(months_col: str) -> Column:
    return filter_months_between(months_col, "from_date", "to_date")


def _collect_sorted_months(monthly: DataFrame) -> Column:
    """Collect a monthly table into a sorted array, returned as a scalar subquery.

    The input has one row per calendar month, which bounds the array size.
    """
    return monthly.agg(sort_array(collect_list(struct(*monthly.columns)))).scalar()


def _compute_benchmark_factors(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        "report_month",
        growth_factor("index_return").alias("index"),
        growth_factor("monthly_inflation").alias("inflation"),
    )


def _build_series_struct(
    kind: str, name: Column, months_col: str, factor_field: str
) -> Column:
    return struct(
        lit(kind).alias("series_kind"),
        name.alias("series"),
        col(f"{months_col}.report_month").alias("months"),
        col(f"{months_col}.{factor_field}").alias("factors"),
    )
