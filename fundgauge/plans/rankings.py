"""Rank funds by their inflation-adjusted (real) return.

A lookback of n months starts n months before the current month, so it spans up to n + 1. Only
months with a real return count, and a fund needs at least 0.8 * n of them. Unregistered funds are
included, and ties are broken by ticker in ascending order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    expr,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from fundgauge.functions.dates import month_number, month_start
from fundgauge.functions.labels import percent_label
from fundgauge.functions.returns import (
    round_for_ranking,
    compound,
    cumulative_return,
    mean_return,
)
from fundgauge.operators.ordering import top_n_per_group, with_rank
from fundgauge.operators.skew import salted_join
from fundgauge.plans import requests
from fundgauge.plans.monthly import (
    month_window,
    growth_factors,
    build_growth_histories,
    load_returns,
    load_returns_since,
)
from fundgauge.plans.requests import (
    DEFAULT_LIMIT,
    DEFAULT_LOOKBACK,
    MAX_LIMIT,
    MAX_LOOKBACK,
)
from fundgauge.plans.staging import FUND_INFO
from fundgauge.settings import AS_OF
from fundgauge.sources.warehouse import read_table

# Dashboard periods in months; 0 means all history, which is ranked on the default lookback.
PRESET_LOOKBACKS = (3, 6, 12, 36, 0)
CHART_TOP_N = 5
STANDARD_LOOKBACKS = (3, 6, 12, 36, 60)

_RESULT_COLUMNS = (
    "place",
    "fund_ticker",
    "fund_name",
    "cumulative_nominal",
    "cumulative_real",
    "months_count",
)


def has_min_coverage(months_count: Column, lookback_months: Column | int) -> Column:
    """Check whether ``months_count`` covers at least 80% of the lookback."""
    return months_count * 5 >= lookback_months * 4


def lookback_start(today: Column, lookback: Column) -> Column:
    """Return the first month of a lookback period."""
    return add_months(month_start(today), -lookback)


def build_ranking_histories(monthly: DataFrame) -> DataFrame:
    """Build growth histories with a ``has_real`` flag on the months that count in a ranking."""
    return build_growth_histories(monthly, isnotnull("real_return").alias("has_real"))


def with_compounded_returns(histories: DataFrame) -> DataFrame:
    """Compound each ranking history from its row's ``first_month`` onward."""
    eligible_months = expr(
        "filter(history, m -> m.report_month >= first_month AND m.has_real)"
    )
    return _with_ranking_score(histories.withColumn("counted", eligible_months))


def compute_lookback_returns(periods: DataFrame, today: date) -> DataFrame:
    """Compound each ranking history over its row's ``lookback_months``."""
    first_month = lookback_start(lit(today), col("lookback_months"))
    return with_compounded_returns(periods.withColumn("first_month", first_month))


def select_top_funds(
    totals: DataFrame, group_keys: Sequence[str], limit: int
) -> DataFrame:
    """Return each group's top funds with their ``place``, among those with enough coverage."""
    eligible = totals.filter(
        has_min_coverage(col("months_count"), col("lookback_months"))
    )
    return _top_n_by_score(eligible, group_keys, limit)


def select_top_funds_by_preset(
    monthly: DataFrame, today: date, presets: Sequence[int], limit: int
) -> DataFrame:
    """Return the top funds for each ``preset_months`` period, retaining the ``history`` column."""
    preset = col("preset_months")
    periods = (
        build_ranking_histories(monthly)
        .withColumn("preset_months", explode(lit(list(presets))))
        .withColumn(
            "lookback_months", when(preset > 0, preset).otherwise(DEFAULT_LOOKBACK)
        )
    )
    return select_top_funds(
        compute_lookback_returns(periods, today), ["preset_months"], limit
    )


def with_fund_names(ranked: DataFrame, funds: DataFrame) -> DataFrame:
    """Add ``fund_name``, which is null for unregistered funds."""
    names = funds.selectExpr("fund_ticker", "fund_name_ru AS fund_name")
    return ranked.join(names, "fund_ticker", "left")


def rank_funds(
    monthly: DataFrame, funds: DataFrame, today: date, lookback: int, limit: int
) -> DataFrame:
    """Rank funds, best first. Raises ``ValueError`` if the lookback or limit is out of range."""
    _validate_lookback_and_limit(lookback, limit)
    recent = monthly.filter(
        col("report_month") >= _lookback_start_date(today, lookback)
    )
    ranked = select_top_funds_by_preset(recent, today, [lookback], limit)
    result = _with_cumulative_returns(with_fund_names(ranked, funds)).select(
        *_RESULT_COLUMNS
    )
    return result.orderBy("place").limit(limit)


def process_ranking_requests(
    validated: DataFrame, monthly: DataFrame, funds: DataFrame
) -> DataFrame:
    """Process validated ranking requests, computing each distinct period only once.

    Returns are compounded once per start month, whose cardinality is bounded by the calendar. The
    lookback then only sets the minimum coverage, so candidates can be pruned to the top funds for
    each start month and month count.
    """
    period_keys = ["first_month", "lookback_months"]
    accepted = requests.filter_accepted(validated).withColumn(
        "first_month", lookback_start(col("today"), col("lookback_months"))
    )
    periods = accepted.select(*period_keys).distinct()
    start_months = periods.groupBy("first_month").agg(
        F.min("lookback_months").alias("shortest")
    )

    def has_enough_history(start: Column) -> Column:
        overlaps_history = (
            start["first_month"] <= element_at("history", -1)["report_month"]
        )
        return overlaps_history & has_min_coverage(size("history"), start["shortest"])

    histories_by_start = (
        build_ranking_histories(monthly)
        .withColumn("starts", start_months.agg(collect_list(struct("*"))).scalar())
        .withColumn(
            "first_month",
            explode(F.filter("starts", has_enough_history)["first_month"]),
        )
    )
    totals = with_compounded_returns(histories_by_start)
    candidates = _top_n_by_score(totals, ["first_month", "months_count"], MAX_LIMIT)
    top_ranked = select_top_funds(
        candidates.join(periods, "first_month"), period_keys, MAX_LIMIT
    )
    ranked = _with_cumulative_returns(with_fund_names(top_ranked, funds))
    rankings = ranked.groupBy(*period_keys).agg(
        sort_array(collect_list(struct(*_RESULT_COLUMNS))).alias("table")
    )
    joined = salted_join(accepted, rankings, period_keys, spread_by=["request_id"])
    return joined.select("request_id", inline(F.slice("table", 1, col("top_n"))))


def compute_historical_top_funds(
    monthly: DataFrame, lookback: int, limit: int
) -> DataFrame:
    """Return the top funds as of each ``ranking_month``, without looking ahead to later months.

    ``monthly`` is read twice.
    """
    # A fund still meets the minimum coverage for a while after its last valid month, so pad each
    # valid month with empty ones up to the next, or until over 20% of the window would be empty.
    gap = month_number(lead("report_month").over(month_window())) - month_number(
        "report_month"
    )
    factors = struct(*growth_factors())
    window = (
        Window.partitionBy("fund_ticker").orderBy("month_no").rangeBetween(-lookback, 0)
    )
    periods = (
        monthly.filter(isnotnull("real_return"))
        .withColumns(
            {"factors": factors, "reach": least(gap - 1, lit(lookback // 5 + 1))}
        )
        .withColumn("offset", explode(sequence(lit(0), "reach")))
        .select(
            "fund_ticker",
            add_months("report_month", "offset").alias("ranking_month"),
            (month_number("report_month") + col("offset")).alias("month_no"),
            when(col("offset") == 0, col("factors")).alias("factors"),
            lit(lookback).alias("lookback_months"),
        )
    )
    totals = _with_ranking_score(
        periods.withColumn("counted", collect_list("factors").over(window))
    )
    valid_months = monthly.filter(isnotnull("real_return")).select(
        col("report_month").alias("ranking_month")
    )
    ranked = select_top_funds(totals, ["ranking_month"], limit)
    return ranked.join(valid_months.distinct(), "ranking_month", "left_semi")


def compute_top_fund_forward_returns(monthly: DataFrame) -> DataFrame:
    """Compute the mean next-month return of each month's top funds and of all funds."""
    monthly = monthly.filter(isnotnull("nominal_return"))
    forward_returns = monthly.withColumn(
        "ranking_month", add_months("report_month", -1)
    )
    count = F.count("nominal_return")
    mean = mean_return("sum(nominal_return)", "count(nominal_return)")
    top_fund_stats = (
        compute_historical_top_funds(monthly, DEFAULT_LOOKBACK, CHART_TOP_N)
        .join(forward_returns, ["ranking_month", "fund_ticker"], "left")
        .groupBy("ranking_month")
        .agg(count.alias("leader_count"), mean.alias("leader_return"))
    )
    market_stats = forward_returns.groupBy("ranking_month").agg(
        count.alias("fund_count"),
        mean.alias("market_return"),
        F.max("index_return").alias("index_return"),
    )
    return top_fund_stats.join(market_stats, "ranking_month")


def top_funds(
    spark: SparkSession,
    data_dir: str,
    today: date = AS_OF,
    lookback: int = DEFAULT_LOOKBACK,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Rank the top funds by real return over the last ``lookback`` months.

    One row per rank, best first. The lookback must be 1 to 60 months and the limit 1 to 50. A fund
    needs real returns for 80% of the lookback, so a few strong months alone cannot rank it first.
    """
    _validate_lookback_and_limit(lookback, limit)
    recent = load_returns_since(spark, data_dir, _lookback_start_date(today, lookback))
    return rank_funds(recent, FUND_INFO.load(spark, data_dir), today, lookback, limit)


def top_funds_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funds using each request's date, lookback and limit, and log rejected requests.

    One row per request and rank. A request's UTC date sets the start of its lookback but not the
    end: every request includes months up to the latest currently available.
    """
    validated = requests.check_rankings(read_table(spark, data_dir, "ranking_requests"))
    requests.log_rejected(validated, "ranking")
    return process_ranking_requests(
        validated, load_returns(spark, data_dir), FUND_INFO.load(spark, data_dir)
    )


def ranking_tables(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Build the dashboard's top-ten table for each preset period, with returns as labels.

    One row per period and rank. ``on_chart`` flags the five funds charted by default.
    """
    longest_lookback = max(*PRESET_LOOKBACKS, DEFAULT_LOOKBACK)
    recent = load_returns_since(
        spark, data_dir, _lookback_start_date(today, longest_lookback)
    )
    ranked = select_top_funds_by_preset(recent, today, PRESET_LOOKBACKS, DEFAULT_LIMIT)
    return _with_cumulative_returns(
        with_fund_names(ranked, FUND_INFO.load(spark, data_dir))
    ).select(
        "preset_months",
        "place",
        "fund_ticker",
        coalesce("fund_name", lit("")).alias("fund_name"),
        percent_label("cumulative_nominal").alias("nominal_label"),
        percent_label("cumulative_real").alias("real_label"),
        (col("place") <= CHART_TOP_N).alias("on_chart"),
    )


def compound_by_fund(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Compute every fund's cumulative returns and rank over each standard lookback.

    One row per lookback and fund, so any fund's rank can be looked up. Equal rounded returns share
    a rank, and funds below the minimum coverage have a null rank.
    """
    lookback = col("lookback_months")
    recent = load_returns_since(
        spark, data_dir, _lookback_start_date(today, max(STANDARD_LOOKBACKS))
    )
    periods = build_ranking_histories(recent).withColumn(
        "lookback_months", explode(lit(list(STANDARD_LOOKBACKS)))
    )
    has_coverage = has_min_coverage(col("months_count"), lookback)
    totals = _with_cumulative_returns(
        compute_lookback_returns(periods, today).filter("months_count > 0")
    ).select(
        lookback,
        "fund_ticker",
        "months_count",
        "cumulative_nominal",
        "cumulative_real",
        has_coverage.alias("is_covered"),
        when(has_coverage, col("cumulative_real")).alias("score"),
    )
    ranked = with_rank(totals, ["lookback_months"], "score", spread_by=["fund_ticker"])
    return ranked.select(*totals.drop("score").columns, col("rank").alias("real_rank"))


def ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each month's trailing twelve-month top ten, with each fund's previous-month rank.

    One row per month and rank. Later months are excluded, but values reflect the latest revisions.
    """
    monthly = load_returns(spark, data_dir, reused=True)
    ranked = compute_historical_top_funds(monthly, DEFAULT_LOOKBACK, DEFAULT_LIMIT)
    fund_window = Window.partitionBy("fund_ticker").orderBy(
        month_number("ranking_month")
    )
    previous_month_window = fund_window.rangeBetween(-1, -1)
    return _with_cumulative_returns(ranked).select(
        "ranking_month",
        "place",
        "fund_ticker",
        "cumulative_real",
        "months_count",
        F.max("place").over(previous_month_window).alias("previous_place"),
    )


def leader_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether each month's top five went on to outperform other funds and the index.

    One row per ranking month, with the following month's mean returns. This shows whether the
    ranking is useful for selecting funds.
    """
    return compute_top_fund_forward_returns(load_returns(spark, data_dir, reused=True))


def _validate_lookback_and_limit(lookback: int, limit: int) -> None:
    if not 1 <= lookback <= MAX_LOOKBACK:
        raise ValueError(f"lookback must be 1 to {MAX_LOOKBACK} months, not {lookback}")
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be 1 to {MAX_LIMIT} funds, not {limit}")


def _lookback_start_date(today: date, lookback: int) -> date:
    year_offset, month_index = divmod(today.month - 1 - lookback, 12)
    return date(today.year + year_offset, month_index + 1, 1)


def _with_ranking_score(periods: DataFrame) -> DataFrame:
    """Add the number of ``counted`` months and the ``score`` used to rank funds."""
    compounded = periods.withColumns(
        {
            "months_count": size("counted").cast("bigint"),
            "growth": compound("counted.real"),
        }
    )
    return compounded.withColumn("score", round_for_ranking("growth"))


def _with_cumulative_returns(totals: DataFrame) -> DataFrame:
    kinds = ("nominal", "real")
    return totals.withColumns(
        {f"cumulative_{k}": cumulative_return(f"counted.{k}") for k in kinds}
    )


def _top_n_by_score(
    totals: DataFrame, group_keys: Sequence[str], limit: int
) -> DataFrame:
    return top_n_per_group(totals, group_keys, [desc("score"), "fund_ticker"], limit)
