"""Fund risk metrics: volatility, drawdowns and index sensitivity. Outliers are not corrected."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lead,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from fundgauge.functions.dates import month_start
from fundgauge.functions.returns import simple_return
from fundgauge.functions.statistics import correlation, slope, sample_stddev
from fundgauge.plans.monthly import (
    load_returns,
    cumulative_month_window,
    previous_month_value,
)
from fundgauge.plans.prices import trade_date_window, with_daily_return
from fundgauge.plans.staging import FUND_PRICES

MIN_MONTHS = 12
TRADING_DAYS_A_YEAR = 252

# Weight given to the previous daily variance in each EWMA update.
EWMA_DECAY = 0.94


def compute_risk_metrics(monthly: DataFrame) -> DataFrame:
    """Compute annualised volatility, tracking error and Sharpe ratio, each from 12+ months."""

    def annualise(metric: Column, value_col: str) -> Column:
        return when(count(value_col) >= MIN_MONTHS, metric * math.sqrt(12))

    # Annual percentage units keep the excess return an exact decimal and do not affect the ratio.
    excess_return = (col("nominal_return") * 1200 - col("key_rate")).cast("double")
    return (
        monthly.filter(isnotnull("nominal_return"))
        .withColumn("excess", excess_return)
        .groupBy("fund_ticker")
        .agg(
            count("*").alias("months_count"),
            annualise(sample_stddev("nominal_return"), "nominal_return").alias(
                "volatility"
            ),
            annualise(sample_stddev("alpha_vs_index"), "alpha_vs_index").alias(
                "tracking_error"
            ),
            annualise(
                try_divide(avg("excess"), sample_stddev("excess")), "excess"
            ).alias("sharpe_ratio"),
        )
        .filter(col("months_count") >= MIN_MONTHS)
    )


def fit_market_regressions(monthly: DataFrame) -> DataFrame:
    """Fit an OLS regression of fund returns on index returns for each fund with 12+ months."""
    fund = col("nominal_return").cast("double")
    index = col("index_return").cast("double")
    beta = slope(fund, index)
    return (
        monthly.dropna(subset=["nominal_return", "index_return"])
        .groupBy("fund_ticker")
        .agg(
            count("*").alias("months_count"),
            beta.alias("beta"),
            (avg(fund) - beta * avg(index)).alias("intercept"),
            F.pow(correlation(fund, index), 2).alias("r_squared"),
        )
        .filter(col("months_count") >= MIN_MONTHS)
    )


def compute_capture_ratios(monthly: DataFrame) -> DataFrame:
    """Compute the ratio of mean fund return to mean index return in up- and down-market months.

    Returns that span a gap are excluded because the matching index return covers only one month.
    A fund needs at least twelve remaining months.
    """

    def build_capture_aggs(direction: str, condition: str) -> list[Column]:
        filter_sql = f"FILTER (WHERE {condition})"
        fund_sum, index_sum = (
            f"double(sum({kind}_return) {filter_sql})" for kind in ("nominal", "index")
        )
        return [
            expr(f"count(*) {filter_sql} AS {direction}_months"),
            expr(f"{fund_sum} / {index_sum} AS {direction}_capture"),
        ]

    capture_aggs = [
        *build_capture_aggs("up", "index_return > 0"),
        *build_capture_aggs("down", "index_return < 0"),
    ]
    return (
        monthly.withColumn("month_before", previous_month_value("report_month"))
        .filter(
            "alpha_vs_index IS NOT NULL AND month_before = add_months(report_month, -1)"
        )
        .groupBy("fund_ticker")
        .agg(count("*").alias("months_count"), *capture_aggs)
        .filter(col("months_count") >= MIN_MONTHS)
        .drop("months_count")
    )


def compute_drawdowns(prices: DataFrame) -> DataFrame:
    """Return one row per day a fund closed at its running maximum, with the subsequent trough.

    The recovery date is the next peak date. Non-positive closing prices are ignored.
    """
    quote = struct("close_price", "trade_date")
    running_window = trade_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_peak = lead("peak_date").over(
        Window.partitionBy("fund_ticker").orderBy("peak_date")
    )
    return (
        prices.filter("close_price > 0")
        .withColumn("peak", F.max(quote).over(running_window))
        .groupBy("fund_ticker", col("peak.trade_date").alias("peak_date"))
        .agg(
            F.max("close_price").alias("peak_close"),
            F.min(quote)["trade_date"].alias("trough_date"),
            F.min(quote)["close_price"].alias("trough_close"),
        )
        .withColumn("recovery_date", next_peak)
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Return each fund's maximum drawdown, the earliest on ties; dates are null if it is zero."""
    trough = col("trough_close")
    peak = col("peak_close")
    date_cols = ("peak_date", "trough_date", "recovery_date")
    worst = F.min(struct(trough / peak, *date_cols, trough, peak))
    max_drawdowns = (
        compute_drawdowns(prices).groupBy("fund_ticker").agg(worst.alias("worst"))
    )
    return max_drawdowns.select("fund_ticker", "worst.*").select(
        "fund_ticker",
        simple_return("trough_close", "peak_close").alias("max_drawdown"),
        *(when(trough < peak, col(name)).alias(name) for name in date_cols),
    )


def compute_ewma_volatility(prices: DataFrame, decay: float = EWMA_DECAY) -> DataFrame:
    """Compute each fund's EWMA volatility as of the last daily return of every month.

    The recurrence is linear, so each month aggregates to a decay factor and a variance
    contribution. Only these monthly terms are folded in order, and history is never truncated.
    """
    return_no = col("return_no")
    fund_month_window = Window.partitionBy("fund_ticker", "report_month")
    # The first return seeds the variance; later returns are weighted by 1 - decay.
    weight = when(return_no == 1, 1.0).otherwise(1 - decay) * F.pow(
        decay, col("seen") - return_no
    )
    monthly_terms = (
        with_daily_return(prices)
        .filter(isnotnull("daily_return"))
        .withColumns(
            {
                "report_month": month_start("trade_date"),
                "return_no": row_number().over(trade_date_window()),
            }
        )
        .withColumn("seen", F.max(return_no).over(fund_month_window))
        .groupBy("fund_ticker", "report_month")
        .agg(
            F.max(return_no).cast("bigint").alias("returns_seen"),
            F.pow(decay, count("*")).alias("kept"),
            F.sum(weight * col("daily_return") * col("daily_return")).alias("added"),
        )
    )
    steps = collect_list(struct("kept", "added")).over(
        cumulative_month_window("fund_ticker")
    )
    variance = aggregate("steps", lit(0.0), lambda acc, x: acc * x["kept"] + x["added"])
    return monthly_terms.withColumn("steps", steps).select(
        "fund_ticker",
        "report_month",
        "returns_seen",
        sqrt(variance * TRADING_DAYS_A_YEAR).alias("volatility"),
    )


def fund_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's volatility, Sharpe ratio against the key rate, and tracking error.

    One row per fund with at least twelve monthly returns, annualised over its full history.
    """
    return compute_risk_metrics(load_returns(spark, data_dir))


def fund_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund's market beta by regressing its monthly returns on index returns.

    One row per fund with at least twelve months of both returns. A beta of 1 moves with the market,
    and ``r_squared`` is the proportion of the fund's variance explained by the market.
    """
    return fit_market_regressions(load_returns(spark, data_dir))


def capture_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's upside and downside capture ratios against the index.

    One row per fund. Ratios of 1 track the index; higher upside and lower downside outperform it.
    """
    return compute_capture_ratios(load_returns(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's largest peak-to-trough decline and its recovery date.

    One row per fund, from daily closes. ``recovery_date`` is null until the price regains the peak.
    """
    return compute_max_drawdowns(FUND_PRICES.load(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's annualised EWMA volatility of daily returns at every month end.

    Each new return has a 6% weight, so the estimate adapts to a regime change within weeks.
    """
    return compute_ewma_volatility(FUND_PRICES.load(spark, data_dir))
