"""Infer unit splits and reverse splits, which the feed neither reports nor adjusts for.

A ten-for-one split looks like a 90% loss in the monthly table. It differs from a crash or a
mistyped close in three ways: the price changes by a ratio of integers, the change persists, and
unit volume moves in the opposite direction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    datediff,
    exp,
    expr,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    log10,
    max_by,
    median,
    product,
    rint,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    variance,
    when,
)

from fundgauge.functions.dates import month_start
from fundgauge.functions.returns import RETURN_TYPE, simple_return
from fundgauge.plans.monthly import previous_month_value
from fundgauge.plans.prices import trade_date_window, stage_full_quotes
from fundgauge.plans.staging import FUND_PRICES

# The market alone may move a price by up to this factor between two quotes. A smaller change counts
# as a split only if it exceeds these thresholds, in standard errors, in both price and unit volume.
MAX_MARKET_MOVE = 1.4
PRICE_TOLERANCE_SIGMAS = 5
UNITS_TOLERANCE_SIGMAS = 3

# Lower bound on a fund's estimated daily volatility.
MIN_VOLATILITY = 0.002

# The median absolute deviation of the standard normal distribution.
_NORMAL_MAD = 0.6745

# Unit volume is compared over this many quotes before and after a candidate split.
VOLUME_QUOTES = 10


def with_split_ratio(quotes: DataFrame) -> DataFrame:
    """Add ``split_ratio``: new units per old unit on the first day after a split, otherwise null.

    ``quotes`` are staged prices with ``units``. Confirming a split takes two quotes on each side,
    so one on a fund's latest date is detected a day later. Without volume data, only large splits
    are detected.
    """
    log_price = log(col("close_price").cast("double"))
    log_units = coalesce(
        log("units"), log(col("volume_rub").cast("double")) - log_price
    )
    log_quotes = quotes.withColumns({"level": log_price, "log_units": log_units})

    def log_price_at(offset: int) -> Column:
        return lead("level", offset).over(trade_date_window())

    after_window = trade_date_window().rowsBetween(0, VOLUME_QUOTES - 1)
    before_window = trade_date_window().rowsBetween(-VOLUME_QUOTES, -1)
    mean_variances = (
        try_divide(variance("log_units").over(window), count("log_units").over(window))
        for window in (before_window, after_window)
    )
    changes = log_quotes.withColumns(
        {
            "fall": log_price_at(-1) - col("level"),
            "wider_fall": log_price_at(-2) - log_price_at(1),
            "units_rise": avg("log_units").over(after_window)
            - avg("log_units").over(before_window),
            "units_error": sqrt(sum(mean_variances)),
            "days_apart": datediff(
                "trade_date", lag("trade_date").over(trade_date_window())
            ),
        }
    )
    log_drop, noise = col("fall"), col("noise")
    volatility = (
        median(F.abs(log_drop)).over(Window.partitionBy("fund_ticker")) / _NORMAL_MAD
    )
    scaled_volatility = greatest(volatility, lit(MIN_VOLATILITY)) * sqrt("days_apart")

    def confirms_split(evidence_col: str) -> Column:
        return F.abs(col(evidence_col) - log_drop) < F.abs(evidence_col)

    is_significant = (F.abs(log_drop) > PRICE_TOLERANCE_SIGMAS * noise) & (
        least(F.abs("units_rise"), F.abs(log_drop))
        > UNITS_TOLERANCE_SIGMAS * col("units_error")
    )
    is_split = (
        ((F.abs(log_drop) > math.log(MAX_MARKET_MOVE)) | is_significant)
        & confirms_split("wider_fall")
        & coalesce(confirms_split("units_rise"), lit(True))
    )
    return changes.withColumn("noise", scaled_volatility).select(
        *quotes.columns,
        when(is_split, _simplest_ratio(log_drop, noise)).alias("split_ratio"),
    )


def restate_monthly_returns(quotes: DataFrame) -> DataFrame:
    """Compute each fund's published and split-adjusted monthly returns, given the split ratios."""
    monthly = quotes.groupBy(
        "fund_ticker", month_start("trade_date").alias("report_month")
    ).agg(
        max_by("close_price", "trade_date").alias("close"),
        count("split_ratio").alias("split_count"),
        coalesce(product("split_ratio"), lit(1.0)).alias("split_ratio"),
    )
    nominal = simple_return("close", "before")
    restated = expr("try_divide(double(close) * split_ratio, double(before)) - 1")
    adjusted = when(col("split_count") == 0, nominal).otherwise(
        restated.try_cast(RETURN_TYPE)
    )
    return monthly.withColumn("before", previous_month_value("close")).select(
        "fund_ticker",
        "report_month",
        nominal.alias("nominal_return"),
        adjusted.alias("adjusted_return"),
        "split_count",
        "split_ratio",
    )


def unit_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inferred unit splits and reverse splits, to be checked against announcements.

    ``split_ratio`` is new units per old unit: 10 for a 10-for-1 split, 0.2 for a 1-for-5 reverse
    split.
    """
    return (
        with_split_ratio(
            stage_full_quotes(FUND_PRICES.load_typed(spark, data_dir), ["units"])
        )
        .withColumn("prev_close", lag("close_price").over(trade_date_window()))
        .filter(isnotnull("split_ratio"))
        .select("fund_ticker", "trade_date", "prev_close", "close_price", "split_ratio")
    )


def split_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each fund's monthly returns for unit splits and reverse splits.

    Returns one row per fund and month, with the published and split-adjusted returns.
    """
    quotes = stage_full_quotes(FUND_PRICES.load_typed(spark, data_dir), ["units"])
    return restate_monthly_returns(with_split_ratio(quotes))


def _simplest_ratio(log_ratio: Column, noise: Column) -> Column:
    """Return the ratio of integers that best fits a price change with standard deviation ``noise``.

    Candidates round the observed ratio to integers, halves, thirds and so on down to the noise
    level, and to multiples of 5, 10, 50 and so on up to its own magnitude. The cost penalizes both
    approximation error and large terms, so 249.3 resolves to 250 and 1.248 to 5-for-4.
    """
    magnitude = exp(F.abs(log_ratio))
    powers_of_ten = transform(
        sequence(lit(0), floor(log10(magnitude))), lambda n: 10**n
    )
    rounding_steps = concat(powers_of_ten, transform(powers_of_ten, lambda x: 5 * x))

    def score_ratio(step: Column | int, old_units: Column | int) -> Column:
        num_steps = greatest(rint(magnitude * old_units / step), lit(1.0))
        new_units = num_steps * step
        z_score = log(new_units / old_units / magnitude) / noise
        ratio = when(log_ratio > 0, new_units / old_units).otherwise(
            old_units / new_units
        )
        cost = z_score**2 / 2 + 2 * log(num_steps * old_units)
        return struct(cost.alias("cost"), ratio.alias("ratio"))

    candidates = concat(
        transform(
            sequence(lit(1), ceil(1 / noise)), lambda units: score_ratio(1, units)
        ),
        transform(rounding_steps, lambda step: score_ratio(step, 1)),
    )
    return array_min(candidates)["ratio"]
