"""Monthly performance table: nominal, real and index-relative returns for each fund.

Monthly returns are measured from the fund's previous month-end close, so they compound to the total
price change. After a gap, the entire change is attributed to the month in which prices resume.
Dividends are ignored.

Staging deduplicates reloaded prices to at most one row per fund and day. Every per-fund window and
array, here and in all reports, is therefore bounded by the number of calendar days.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    lag,
    max_by,
    sort_array,
    struct,
)

from fundgauge.functions import returns
from fundgauge.functions.dates import month_number, month_start
from fundgauge.operators.latest import latest_per_key
from fundgauge.plans.staging import FUND_PRICES, INDEX_PRICES, MACRO
from fundgauge.session import checkpoint_dataframe
from fundgauge.settings import INDEX_TICKER
from fundgauge.sources.warehouse import Warehouse

MONTHLY_TABLE = "monthly_performance"
MONTHLY_INPUTS = (FUND_PRICES, INDEX_PRICES, MACRO)
MONTH_KEY = ("fund_ticker", "report_month")
TURNOVER_COLUMN = "total_monthly_volume_rub"
METRIC_COLUMNS = (
    "nominal_return",
    "index_return",
    "real_return",
    "alpha_vs_index",
    "key_rate",
    TURNOVER_COLUMN,
)


def month_ends(
    prices: DataFrame, series_keys: Sequence[str] = ("fund_ticker",)
) -> DataFrame:
    """Aggregate staged prices by month: first and last date, close, day count and turnover."""
    return prices.groupBy(
        *series_keys, month_start("trade_date").alias("report_month")
    ).agg(
        F.min("trade_date").alias("first_day"),
        F.max("trade_date").alias("month_end_date"),
        max_by("close_price", "trade_date").alias("month_end_price"),
        count("*").alias("trading_days"),
        F.sum("volume_rub").alias(TURNOVER_COLUMN),
    )


def get_month_end_closes(typed_prices: DataFrame) -> DataFrame:
    """Return ``first_day`` and the last date and close per fund and month from typed raw rows.

    Omitting turnover avoids deduplicating each day, so tasks shuffle monthly instead of daily rows.
    """
    closes = latest_per_key(
        typed_prices.withColumn("report_month", month_start("trade_date")),
        MONTH_KEY,
        ["trade_date", *FUND_PRICES.precedence],
        "is_usable",
        first_day=expr("min(CASE WHEN is_usable THEN trade_date END)"),
    )
    return closes.selectExpr(
        *MONTH_KEY,
        "first_day",
        "trade_date AS month_end_date",
        "close_price AS month_end_price",
    )


def month_window(series_keys: Sequence[str] = ("fund_ticker",)) -> WindowSpec:
    """Return a window partitioned by ``series_keys`` and ordered by month."""
    return Window.partitionBy(*series_keys).orderBy("report_month")


def previous_month_value(
    column: Column | str, series_keys: Sequence[str] = ("fund_ticker",)
) -> Column:
    """Return the column's value in the series' previous available month, skipping gaps."""
    return lag(column).over(month_window(series_keys))


def monthly_return(series_keys: Sequence[str] = ("fund_ticker",)) -> Column:
    """Compute the return on ``month_end_price`` since the series' previous available month."""
    window_sql = f"PARTITION BY {', '.join(series_keys)} ORDER BY report_month"
    return returns.simple_return(
        "month_end_price", f"lag(month_end_price) OVER ({window_sql})"
    )


def cumulative_month_window(*series_keys: str) -> WindowSpec:
    """Return a window over a series' months up to and including the current one."""
    return month_window(series_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def get_monthly_rates(macro: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Get ``key_rate`` and ``monthly_inflation`` from staged macro rows, at most one per month."""
    return macro.filter("day(report_month) = 1").select(
        *per,
        "report_month",
        "key_rate",
        returns.monthly_inflation("inflation_rate").alias("monthly_inflation"),
    )


def build_monthly_market(
    index_prices: DataFrame,
    macro: DataFrame,
    index_ticker: str = INDEX_TICKER,
    per: Sequence[str] = (),
) -> DataFrame:
    """Build a table of ``index_return``, ``key_rate`` and ``monthly_inflation`` by month.

    Values are not forward-filled, and a null month-end index close gives a null index return for
    that month and the next. Years have four digits, so there are under 120,000 rows for each value
    of the ``per`` columns.
    """
    series_keys = [*per, "index_ticker"]
    benchmark = index_prices.filter(col("index_ticker") == index_ticker)
    index_returns = month_ends(benchmark.repartition(*series_keys), series_keys).select(
        *per, "report_month", monthly_return(series_keys).alias("index_return")
    )
    # Merging with an aggregation tells the optimizer that months are unique, so Spark can prune
    # this entire branch from queries that use none of its columns.
    combined = index_returns.unionByName(
        get_monthly_rates(macro, per), allowMissingColumns=True
    )
    metrics = ("index_return", "key_rate", "monthly_inflation")
    return combined.groupBy(*per, "report_month").agg(
        *(F.max(name).alias(name) for name in metrics)
    )


def compute_performance(
    month_ends: DataFrame, market: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute the monthly table from fund month ends and :func:`build_monthly_market` output.

    Turnover is included if ``month_ends`` has it. The ``per`` columns are extra partition and join
    keys for computing several independent tables at once.
    """
    fund_returns = month_ends.withColumn(
        "nominal_return", monthly_return([*per, "fund_ticker"])
    )
    return join_market_metrics(fund_returns, market, MONTH_KEY, per)


def join_market_metrics(
    fund_returns: DataFrame,
    market: DataFrame,
    keep: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Join market data to rows with ``nominal_return``; select ``keep`` columns and all metrics."""
    return fund_returns.join(broadcast(market), [*per, "report_month"], "left").select(
        *per,
        *keep,
        "nominal_return",
        "index_return",
        returns.real_return("nominal_return", "monthly_inflation").alias("real_return"),
        returns.excess_return("nominal_return", "index_return").alias("alpha_vs_index"),
        "key_rate",
        *([TURNOVER_COLUMN] if TURNOVER_COLUMN in fund_returns.columns else []),
    )


def build_monthly_table(prices: DataFrame, market: DataFrame) -> DataFrame:
    """Build the full monthly table from staged prices; aggregation and window share one shuffle."""
    return compute_performance(month_ends(prices.repartition("fund_ticker")), market)


def build_fund_histories(monthly: DataFrame, *metrics: Column | str) -> DataFrame:
    """Collect each fund's months with a return, and their metrics, into a sorted ``history`` array.

    Each request then matches a single row in an equi-join, whereas a range join would shuffle a row
    for every month of every request.
    """
    history = sort_array(collect_list(struct("report_month", *metrics)))
    months_with_return = monthly.filter(isnotnull("nominal_return"))
    return months_with_return.groupBy("fund_ticker").agg(history.alias("history"))


def growth_factors() -> list[Column]:
    """Return the monthly ``nominal`` and ``real`` growth factor columns."""
    kinds = ("nominal", "real")
    return [returns.growth_factor(f"{kind}_return").alias(kind) for kind in kinds]


def build_growth_histories(monthly: DataFrame, *metrics: Column | str) -> DataFrame:
    """Run :func:`build_fund_histories`, including each month's :func:`growth_factors`."""
    return build_fund_histories(monthly, *growth_factors(), *metrics)


def load_market(warehouse: Warehouse, index_ticker: str = INDEX_TICKER) -> DataFrame:
    """Run :func:`build_monthly_market` on the warehouse's raw tables."""
    return build_monthly_market(
        INDEX_PRICES.read(warehouse), MACRO.read(warehouse), index_ticker
    )


def source_tag(warehouse: Warehouse, index_ticker: str = INDEX_TICKER) -> str:
    """Return the tag prefix for a monthly table built from the current raw tables."""
    sources = [index_ticker, *(spec.source_tag(warehouse) for spec in MONTHLY_INPUTS)]
    return f"raw-{hashlib.sha256(repr(sources).encode()).hexdigest()[:32]}-"


def is_published(warehouse: Warehouse) -> bool:
    """Return whether the monthly table is published and up to date for the default index."""
    tags = warehouse.table(MONTHLY_TABLE).tags()
    return bool(tags) and tags[-1].startswith(source_tag(warehouse))


def load_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published monthly table if it is up to date, otherwise build it from raw tables."""
    warehouse = Warehouse.at(spark, data_dir)
    if is_published(warehouse):
        return warehouse.read(MONTHLY_TABLE)
    return build_monthly_table(FUND_PRICES.read(warehouse), load_market(warehouse))


def load_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load month-end closes from published staged prices, or via :func:`get_month_end_closes`."""
    warehouse = Warehouse.at(spark, data_dir)
    if FUND_PRICES.is_published(warehouse):
        return month_ends(warehouse.read(FUND_PRICES.name)).drop(
            "trading_days", TURNOVER_COLUMN
        )
    return get_month_end_closes(FUND_PRICES.read_contenders(warehouse))


def load_returns(
    spark: SparkSession,
    data_dir: str,
    closes: DataFrame | None = None,
    reused: bool = False,
) -> DataFrame:
    """Load the monthly table without turnover, much cheaper to compute than :func:`load_monthly`.

    To scan the raw prices only once, pass ``closes`` if they are already loaded, and set ``reused``
    if the result will be read more than once.
    """
    warehouse = Warehouse.at(spark, data_dir)
    if is_published(warehouse):
        return warehouse.read(MONTHLY_TABLE).drop(TURNOVER_COLUMN)
    if closes is None:
        closes = load_closes(spark, data_dir)
    performance = compute_performance(closes, load_market(warehouse))
    return checkpoint_dataframe(performance) if reused else performance


def load_returns_since(
    spark: SparkSession, data_dir: str, first_month: date
) -> DataFrame:
    """Load returns from ``first_month`` onward, pruning earlier years of the published table."""
    warehouse = Warehouse.at(spark, data_dir)
    if is_published(warehouse):
        return (
            warehouse.table(MONTHLY_TABLE).read_since(first_month).drop(TURNOVER_COLUMN)
        )
    return load_returns(spark, data_dir).filter(col("report_month") >= first_month)


def get_month_ends_with_previous(prices: DataFrame, ticker_col: str) -> DataFrame:
    """Return each month end with the previous available month-end close and the months elapsed."""
    months_since = month_number("report_month") - month_number(
        previous_month_value("report_month", [ticker_col])
    )
    return month_ends(prices.repartition(ticker_col), [ticker_col]).select(
        ticker_col,
        "report_month",
        "month_end_date",
        "month_end_price",
        "trading_days",
        previous_month_value("month_end_price", [ticker_col]).alias(
            "prev_month_end_price"
        ),
        months_since.alias("months_since_prev"),
    )


def fund_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the two closes used for each monthly fund return, and the gap between them.

    One row per fund and month with a price. When ``months_since_prev`` exceeds 1, the return spans
    multiple months.
    """
    return get_month_ends_with_previous(
        FUND_PRICES.load(spark, data_dir), "fund_ticker"
    )


def index_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the two closes used for each monthly index return, to diagnose missing returns."""
    return get_month_ends_with_previous(
        INDEX_PRICES.load(spark, data_dir), "index_ticker"
    )
