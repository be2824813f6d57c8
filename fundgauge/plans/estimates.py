"""Market-wide estimates from mergeable sketches: each task shuffles a few kilobytes per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from fundgauge.functions.dates import month_number, month_start, utc_date
from fundgauge.functions.text import normalize_ticker
from fundgauge.plans.prices import with_daily_return
from fundgauge.plans.staging import FUND_PRICES
from fundgauge.sources.warehouse import read_table

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2**15 HyperLogLog buckets give distinct counts a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15

# Tracking this many tickers keeps the count error within 0.1% of the month's rows.
TRACKED_TICKERS = 2_000
HEAVY_HITTER_MIN_SHARE = 0.015


def estimate_return_quantiles(prices: DataFrame) -> DataFrame:
    """Count the daily returns in each month and estimate their :data:`QUANTILES`."""
    estimates = percentile_approx(
        "daily_return", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_daily_return(prices)
        .filter(isnotnull("daily_return"))
        .groupBy(month_start("trade_date").alias("report_month"))
        .agg(
            count("*").alias("return_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_active_funds(typed_prices: DataFrame) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct counts of funds with a price.

    HyperLogLog sketches ignore duplicates, so raw rows do not need staging. The windows run over
    one sketch per calendar month.
    """
    ticker_hash = when(col("is_usable"), xxhash64("fund_ticker"))
    monthly_sketches = (
        typed_prices.groupBy(month_start("trade_date").alias("report_month"))
        .agg(hll_sketch_agg(ticker_hash, DISTINCT_SKETCH_BITS).alias("sketch"))
        .withColumn("funds_in_month", hll_sketch_estimate("sketch"))
        .filter("funds_in_month > 0")
        .withColumn("month_no", month_number("report_month"))
    )

    def estimate_distinct_since(start_offset: int) -> Column:
        window = Window.orderBy("month_no").rangeBetween(
            start_offset, Window.currentRow
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(window))

    return monthly_sketches.select(
        "report_month",
        "funds_in_month",
        estimate_distinct_since(-11).alias("funds_in_year"),
        estimate_distinct_since(Window.unboundedPreceding).alias("funds_ever"),
    )


def find_heavy_hitters(
    raw_prices: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return tickers estimated to make up at least ``min_share`` of the rows loaded in a month."""
    most_frequent = call_function(
        "approx_top_k",
        normalize_ticker("secid"),
        lit(int(2 / min_share)),
        lit(TRACKED_TICKERS),
    )
    estimates = inline("frequent").alias("fund_ticker", "row_estimate")
    return (
        raw_prices.groupBy(month_start(utc_date("ingested_at")).alias("load_month"))
        .agg(most_frequent.alias("frequent"), count("*").alias("month_rows"))
        .select("load_month", estimates, "month_rows")
        .filter(col("row_estimate") >= col("month_rows") * min_share)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of daily returns across all funds for each month.

    The 5th and 95th percentiles indicate how volatile a month was. Each estimate's rank error is at
    most 0.1% of the month's return count, which is exact.
    """
    return estimate_return_quantiles(FUND_PRICES.load(spark, data_dir))


def approx_active_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many funds had a price in each month, in the trailing 12 months and to date.

    One row per month with any price. A sudden drop suggests that a load missed some funds.
    """
    return estimate_active_funds(FUND_PRICES.load_typed(spark, data_dir))


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers overrepresented in the raw price table in each load month, e.g. due to reloads.

    A ticker is listed if it is estimated to make up at least 1.5% of the rows loaded in a UTC
    month, including unparseable rows. These tickers would benefit most from compaction.
    """
    return find_heavy_hitters(read_table(spark, data_dir, "raw_fund_prices"))
