"""Reports on daily prices: returns, OHLC bars, forward-filled prices, and anomalous jumps.

Trading days are the days on which the index has a row, with or without a close.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    median,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    try_sum,
    when,
    year,
)

from fundgauge.functions.dates import month_start
from fundgauge.functions.text import read_price, parse_units
from fundgauge.operators.latest import latest_per_key
from fundgauge.plans.staging import FUND_PRICES, INDEX_PRICES
from fundgauge.settings import INDEX_TICKER

MOVING_WINDOW_DAYS = 20


def trade_date_window() -> WindowSpec:
    """Return a window partitioned by fund and ordered by trade date."""
    return Window.partitionBy("fund_ticker").orderBy("trade_date")


def is_month_end() -> Column:
    """Flag each fund's last staged row of the month, which is used for monthly returns."""
    next_row_month = month_start(lead("trade_date").over(trade_date_window()))
    return ~month_start("trade_date").eqNullSafe(next_row_month)


def with_daily_return(prices: DataFrame) -> DataFrame:
    """Add the unrounded return since the previous available close; null if that close is zero."""
    prev_close = col("prev_close")
    daily_return = try_divide(
        (col("close_price") - prev_close).cast("double"), prev_close.cast("double")
    )
    lagged = prices.withColumn(
        "prev_close", lag("close_price").over(trade_date_window())
    )
    return lagged.withColumn("daily_return", daily_return)


def stage_full_quotes(typed_prices: DataFrame, quote_cols: Sequence[str]) -> DataFrame:
    """Deduplicate prices as in staging, also keeping ``quote_cols``: open, high, low or units.

    Unparseable values in these columns become null. They break remaining ties in the order given.
    """
    parsed_cols = {name: read_price(f"raw_{name}") for name in ("open", "high", "low")}
    parsed_cols["units"] = parse_units("raw_volume")
    precedence = [*FUND_PRICES.precedence, *quote_cols]
    quotes = typed_prices.withColumns(parsed_cols)
    return latest_per_key(quotes, FUND_PRICES.keys, precedence, "is_usable")


def build_trading_calendar(
    index_prices: DataFrame, index_ticker: str = INDEX_TICKER
) -> DataFrame:
    """Return trading days numbered by ``day_no``; four-digit years mean under four million rows."""
    day_no = row_number().over(Window.partitionBy("index_ticker").orderBy("trade_date"))
    benchmark = index_prices.filter(col("index_ticker") == index_ticker)
    return benchmark.select("trade_date", day_no.alias("day_no"))


def forward_fill_prices(
    prices: DataFrame, calendar: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill each fund's close over ``calendar``, from its first price to its last.

    Each price is exploded over the days until the next one, which turns an as-of join into an
    equi-join with the calendar. The range is clamped to the calendar bounds, so an outlier date
    generates no rows outside them. The ``keep`` columns are filled along with the close.
    """
    calendar_bounds = calendar.agg(
        struct(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    )
    valid_until = coalesce(
        date_sub(lead("trade_date").over(trade_date_window()), 1), "trade_date"
    )
    min_stale_days = datediff(greatest("trade_date", "calendar.first"), "trade_date")
    max_stale_days = datediff(least("held_until", "calendar.last"), "trade_date")
    filled = (
        prices.withColumn("held_until", valid_until)
        .withColumn("calendar", calendar_bounds.scalar())
        .filter(min_stale_days <= max_stale_days)
        .withColumn("stale_days", explode(sequence(min_stale_days, max_stale_days)))
        .withColumnRenamed("trade_date", "price_date")
        .withColumn("trade_date", date_add("price_date", "stale_days"))
    )
    return filled.join(broadcast(calendar), "trade_date").select(
        "fund_ticker",
        *calendar.columns,
        "price_date",
        "close_price",
        "stale_days",
        *keep,
    )


def find_price_gaps(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find each range of consecutive trading days missing between two prices of a fund.

    Uses gaps-and-islands on the missing days: within a run, the difference between ``day_no`` from
    :func:`build_trading_calendar` and the row number is constant, so it serves as the group key.
    """
    return (
        forward_fill_prices(prices, calendar)
        .filter("stale_days > 0")
        .withColumn("run", col("day_no") - row_number().over(trade_date_window()))
        .groupBy("fund_ticker", "run")
        .agg(
            F.min("trade_date").alias("gap_start"),
            F.max("trade_date").alias("gap_end"),
            count("*").alias("missing_days"),
        )
        .drop("run")
    )


def compute_yearly_liquidity(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute yearly liquidity over all trading days in a fund's history, even unpriced ones."""
    turnover = when(
        expr("stale_days = 0 AND volume_rub > 0"), col("volume_rub").cast("double")
    )
    return (
        forward_fill_prices(
            with_daily_return(prices), calendar, keep=["volume_rub", "daily_return"]
        )
        .groupBy("fund_ticker", year("trade_date").alias("report_year"))
        .agg(
            count("*").alias("market_days"),
            count(turnover).alias("traded_days"),
            median(coalesce(turnover, lit(0.0))).alias("median_turnover"),
            (avg(F.abs("daily_return") / turnover) * 1_000_000).alias("price_impact"),
        )
    )


def classify_jumps(prices: DataFrame) -> DataFrame:
    """Return closes that at least doubled or halved, classified by ``jump_kind``.

    A ``rebound`` returns to the level before a spike. A ``spike`` reverts at the next close, while
    a ``shift`` persists. A jump on the last day has no next close and is marked ``open``.
    """
    with_adjacent_closes = prices.withColumns(
        {
            "earlier_close": lag("close_price", 2).over(trade_date_window()),
            "prev_close": lag("close_price").over(trade_date_window()),
            "next_close": lead("close_price").over(trade_date_window()),
            "is_month_end": is_month_end(),
        }
    )
    is_rebound = isnotnull("earlier_close") & ~_is_price_jump(
        "earlier_close", "close_price"
    )
    jump_kind = (
        when(is_rebound, "rebound")
        .when(isnull("next_close"), "open")
        .when(~_is_price_jump("prev_close", "next_close"), "spike")
        .otherwise("shift")
    )
    return with_adjacent_closes.filter(
        _is_price_jump("prev_close", "close_price")
    ).select(
        "fund_ticker",
        "trade_date",
        "prev_close",
        "close_price",
        "next_close",
        jump_kind.alias("jump_kind"),
        "is_month_end",
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's daily return and 20-day moving averages of its close and turnover.

    One row per staged price. Windows are row-based, so returns and averages span gaps; the averages
    are null until the fund has 20 prices.
    """
    moving_window = trade_date_window().rowsBetween(
        1 - MOVING_WINDOW_DAYS, Window.currentRow
    )
    is_window_full = row_number().over(trade_date_window()) >= MOVING_WINDOW_DAYS

    def moving_average(col_name: str) -> Column:
        return when(
            is_window_full, avg(col(col_name).cast("double")).over(moving_window)
        )

    return with_daily_return(FUND_PRICES.load(spark, data_dir)).select(
        "fund_ticker",
        "trade_date",
        "close_price",
        "daily_return",
        moving_average("close_price").alias("avg_close_20"),
        moving_average("volume_rub").alias("avg_turnover_20"),
    )


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily quotes into monthly OHLC bars, with units traded and turnover.

    One row per fund and month. Daily rows are deduplicated using the staging precedence.
    Inconsistent values are not corrected.
    """
    quotes = stage_full_quotes(
        FUND_PRICES.load_typed(spark, data_dir), ["open", "high", "low", "units"]
    )
    return quotes.groupBy(
        "fund_ticker", month_start("trade_date").alias("report_month")
    ).agg(
        min_by("open", when(isnotnull("open"), col("trade_date"))).alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        max_by("close_price", "trade_date").alias("close_price"),
        try_sum("units").alias("units"),
        F.sum("volume_rub").alias("turnover"),
        count("*").alias("trading_days"),
    )


def daily_price_grid(
    spark: SparkSession, data_dir: str, index_ticker: str = INDEX_TICKER
) -> DataFrame:
    """Forward-fill each fund's close over every trading day in its history.

    One row per fund and day, for valuing holdings on a common calendar. ``stale_days`` is the age
    of the close. Filling stops at the fund's last price.
    """
    calendar = build_trading_calendar(INDEX_PRICES.load(spark, data_dir), index_ticker)
    return forward_fill_prices(
        FUND_PRICES.load(spark, data_dir), calendar.drop("day_no")
    )


def fund_liquidity(
    spark: SparkSession, data_dir: str, index_ticker: str = INDEX_TICKER
) -> DataFrame:
    """Report each fund's liquidity by year.

    One row per fund and year, with the number of days traded, median turnover (counting days
    without trades as zero) and ``price_impact``, the mean absolute return per million traded.
    """
    calendar = build_trading_calendar(INDEX_PRICES.load(spark, data_dir), index_ticker)
    return compute_yearly_liquidity(
        FUND_PRICES.load(spark, data_dir), calendar.drop("day_no")
    )


def price_gaps(
    spark: SparkSession, data_dir: str, index_ticker: str = INDEX_TICKER
) -> DataFrame:
    """Find missing trading days within each fund's history, as date ranges to backfill.

    An incremental sync only fetches days after the latest stored date, so it never fills these.
    """
    calendar = build_trading_calendar(INDEX_PRICES.load(spark, data_dir), index_ticker)
    return find_price_gaps(FUND_PRICES.load(spark, data_dir), calendar)


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag closes that doubled or halved in one step, and whether they affect a monthly return.

    A spike is usually a mistyped close and a shift an unadjusted split. At a month end, either one
    affects the rankings.
    """
    return classify_jumps(FUND_PRICES.load(spark, data_dir))


def _is_price_jump(left_col: str, right_col: str) -> Column:
    return (col(left_col) != col(right_col)) & (
        greatest(left_col, right_col) >= least(left_col, right_col) * 2
    )
