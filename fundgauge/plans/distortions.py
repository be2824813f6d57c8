"""Detect stale funds, duplicate price series and survivorship bias.

These distort rankings even when every metric is correct. A fund that has stopped trading stays
ranked until it is missing a fifth of the period's months. A fund quoted under several tickers
occupies several ranks. Funds that are still registered may overstate market returns if poor
performers were delisted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    datediff,
    expr,
    flatten,
    isnotnull,
    isnull,
    size,
    sort_array,
    struct,
    year,
)

from fundgauge.functions.dates import month_start
from fundgauge.functions.returns import excess_return, mean_return
from fundgauge.operators.skew import salted_join
from fundgauge.plans.monthly import MONTH_KEY, load_returns
from fundgauge.plans.prices import build_trading_calendar
from fundgauge.plans.staging import FUND_INFO, FUND_PRICES, INDEX_PRICES
from fundgauge.session import checkpoint_dataframe
from fundgauge.settings import AS_OF, INDEX_TICKER

# A fund is stale once its last price is more than this many days older than the index's last day.
STALE_AFTER_DAYS = 7

# With fewer distinct close prices than this, two funds' shared months could match by chance.
MIN_DISTINCT_CLOSES = 10


def find_stale_funds(
    funds: DataFrame,
    typed_prices: DataFrame,
    calendar: DataFrame,
    after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Return funds with no usable price, or lagging the last trading day by over ``after_days``."""
    last_price_dates = typed_prices.groupBy("fund_ticker").agg(
        expr("max(CASE WHEN is_usable THEN trade_date END) AS last_day")
    )
    return (
        funds.selectExpr("fund_ticker", "fund_name_ru AS fund_name")
        .join(last_price_dates, "fund_ticker", "left")
        .withColumn(
            "days_behind",
            datediff(calendar.agg(F.max("trade_date")).scalar(), "last_day"),
        )
        .filter(isnull("last_day") | (col("days_behind") > after_days))
    )


def find_duplicate_price_series(
    prices: DataFrame, min_closes: int = MIN_DISTINCT_CLOSES
) -> DataFrame:
    """Find funds with months whose dates and closes exactly match a ticker that sorts earlier.

    Months are compared individually, since even duplicate series can be missing different days.
    Each fund-month is hashed with SHA-256 and mapped to the minimum ticker with that digest, which
    keeps the candidates per fund few regardless of the number of duplicates. All months that match
    a candidate are then counted, and together must contain at least ``min_closes`` distinct closes.
    """
    daily_closes = sort_array(collect_list(struct("trade_date", "close_price")))
    monthly_digests = checkpoint_dataframe(
        prices.repartition("fund_ticker")
        .groupBy("fund_ticker", month_start("trade_date").alias("report_month"))
        .agg(daily_closes.alias("days"))
        .selectExpr(
            *MONTH_KEY,
            "sha2(string(days), 256) AS digest",
            "days.close_price AS closes",
        )
    )
    canonical = monthly_digests.groupBy("digest").agg(
        F.min("fund_ticker").alias("twin_ticker"), count("*").alias("copies")
    )
    duplicates = salted_join(
        monthly_digests, canonical.filter("copies > 1"), ["digest"], ["fund_ticker"]
    )
    candidates = duplicates.filter("fund_ticker != twin_ticker").select(
        "fund_ticker", "twin_ticker"
    )
    candidate_months = checkpoint_dataframe(
        monthly_digests.join(candidates.distinct(), "fund_ticker")
    )
    digest_lookup = monthly_digests.selectExpr("fund_ticker AS twin_ticker", "digest")
    return (
        salted_join(
            candidate_months,
            digest_lookup,
            ["twin_ticker", "digest"],
            ["fund_ticker"],
            "left_semi",
        )
        .groupBy("fund_ticker", "twin_ticker")
        .agg(
            count("*").alias("shared_months"),
            F.min("report_month").alias("first_month"),
            F.max("report_month").alias("last_month"),
            size(array_distinct(flatten(collect_list("closes")))).alias("evidence"),
        )
        .filter(col("evidence") >= min_closes)
        .drop("evidence")
    )


def compute_survivorship_bias(monthly: DataFrame, funds: DataFrame) -> DataFrame:
    """Compare the mean monthly real return of all funds and still-registered funds by year."""
    registered = funds.selectExpr("fund_ticker", "true AS is_registered")
    fund_returns = (
        monthly.filter(isnotnull("real_return"))
        .join(registered, "fund_ticker", "left")
        .withColumn("surviving", expr("CASE WHEN is_registered THEN real_return END"))
    )

    def compute_mean(col_name: str) -> Column:
        return mean_return(f"sum({col_name})", f"count({col_name})")

    yearly = fund_returns.groupBy(year("report_month").alias("report_year")).agg(
        count("real_return").alias("fund_months"),
        count("surviving").alias("survivor_months"),
        compute_mean("real_return").alias("market_return"),
        compute_mean("surviving").alias("survivor_return"),
    )
    return yearly.withColumn(
        "survivor_bias", excess_return("survivor_return", "market_return")
    )


def stale_funds(
    spark: SparkSession,
    data_dir: str,
    after_days: int = STALE_AFTER_DAYS,
    index_ticker: str = INDEX_TICKER,
    today: date = AS_OF,
) -> DataFrame:
    """List registered funds whose prices are missing or lag behind the index.

    One row per stale fund, with its last price date and the lag in calendar days. Dates after
    ``today`` are treated as data entry errors and ignored for both the funds and the index.
    """
    is_not_future = col("trade_date") <= today
    calendar = build_trading_calendar(
        INDEX_PRICES.load(spark, data_dir), index_ticker
    ).filter(is_not_future)
    prices = FUND_PRICES.load_typed(spark, data_dir)
    prices = prices.withColumn("is_usable", col("is_usable") & is_not_future)
    return find_stale_funds(
        FUND_INFO.load(spark, data_dir), prices, calendar, after_days
    )


def twin_funds(
    spark: SparkSession, data_dir: str, min_closes: int = MIN_DISTINCT_CLOSES
) -> DataFrame:
    """Find tickers that duplicate another ticker's prices and displace other funds in rankings.

    One row per fund and matching ticker that sorts earlier, with a summary of the matching months.
    Together those months must contain at least ``min_closes`` distinct close prices.
    """
    return find_duplicate_price_series(FUND_PRICES.load(spark, data_dir), min_closes)


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the excess return of still-registered funds over all funds, by year.

    Returns are means of monthly real returns. A positive bias means delisted funds underperformed.
    """
    return compute_survivorship_bias(
        load_returns(spark, data_dir), FUND_INFO.load(spark, data_dir)
    )
