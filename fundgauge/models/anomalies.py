"""Detect daily quotes that are outliers relative to their fund's own history.

Each fund's daily returns are regressed on the index's, and its turnover is compared with its own
median. Centre and scale use the median and IQR, so outliers do not mask themselves by inflating
the scale.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    datediff,
    get,
    greatest,
    last,
    lead,
    lit,
    log,
    percentile,
    sqrt,
    struct,
    when,
)

from fundgauge.plans.prices import trade_date_window, is_month_end
from fundgauge.plans.staging import FUND_PRICES, INDEX_PRICES
from fundgauge.settings import INDEX_TICKER

# Scores are in standard deviations. A non-positive close gets an infinite score.
REVIEW_THRESHOLD = 8.0

# Daily log returns of at least this magnitude are excluded when estimating a fund's beta.
MAX_FITTED_MOVE = 0.2

# Prior and minimum scales, in log space. Each fund's scale is shrunk towards the prior, which has
# the weight of PRIOR_QUOTES pseudo-observations.
PRIOR_QUOTES = 5
PRIOR_PRICE_SCALE, MIN_PRICE_SCALE = 0.015, 0.002
PRIOR_TURNOVER_SCALE = 1.0
MIN_TURNOVER_SCALE = 0.25

# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def index_levels(
    index_prices: DataFrame, dates: DataFrame, index_ticker: str = INDEX_TICKER
) -> DataFrame:
    """Forward-fill the log of the index's positive closes to each ``trade_date`` in ``dates``."""
    closes = index_prices.filter(col("index_ticker") == index_ticker)
    levels = (
        closes.select("trade_date", log("close_price").alias("level"))
        .unionByName(dates.select("trade_date"), allowMissingColumns=True)
        .groupBy("trade_date")
        .agg(F.max("level").alias("level"))
    )
    filled_level = last("level", ignorenulls=True).over(Window.orderBy("trade_date"))
    return levels.select("trade_date", filled_level.alias("index_level"))


def score_quotes(prices: DataFrame, levels: DataFrame) -> DataFrame:
    """Compute anomaly scores for staged prices, using ``levels`` from :func:`index_levels`.

    Each close is compared with the previous two and the smaller absolute residual is used, so the
    reversion after a bad close is not flagged too. With fewer than two previous closes, later ones
    are used as a fallback. ``reason`` is set for quotes that need review.
    """
    fund_window = Window.partitionBy("fund_ticker")
    log_returns = (
        prices.join(broadcast(levels), "trade_date", "left")
        .withColumns({"level": log("close_price"), "traded": log("volume_rub")})
        .withColumns(
            {
                "move_1": _scaled_change("level", 1),
                "move_2": _scaled_change("level", 2),
                "index_1": coalesce(_scaled_change("index_level", 1), lit(0.0)),
                "index_2": coalesce(_scaled_change("index_level", 2), lit(0.0)),
                "is_month_end": is_month_end(),
            }
        )
    )
    regressor = when(F.abs("move_1") < MAX_FITTED_MOVE, col("index_1"))
    shrinkage = PRIOR_QUOTES * PRIOR_PRICE_SCALE**2
    beta = F.sum(regressor * col("move_1")).over(fund_window) / (
        F.sum(regressor**2).over(fund_window) + shrinkage
    )
    residuals = log_returns.withColumn("beta", coalesce(beta, lit(0.0))).withColumns(
        {
            f"residual_{n}": col(f"move_{n}") - col("beta") * col(f"index_{n}")
            for n in (1, 2)
        }
    )
    with_stats = residuals.withColumns(
        {
            "usual_move": _robust_stats(
                "residual_1", PRIOR_PRICE_SCALE, MIN_PRICE_SCALE
            ),
            "usual_trade": _robust_stats(
                "traded", PRIOR_TURNOVER_SCALE, MIN_TURNOVER_SCALE
            ),
        }
    )
    lead_residuals = [
        -lead(f"residual_{n}", n).over(trade_date_window()) for n in (1, 2)
    ]
    non_null_residuals = array_compact(
        array("residual_1", "residual_2", *lead_residuals)
    )
    first = get("known", 0)
    second = get("known", 1)
    residual = when(F.abs(second) < F.abs(first), second).otherwise(first)
    scored = with_stats.withColumn("known", non_null_residuals).withColumns(
        {
            "price_score": _robust_z_score(residual, col("usual_move")),
            "turnover_score": _robust_z_score(col("traded"), col("usual_trade")),
        }
    )

    is_invalid_close = col("close_price") <= 0
    max_abs_score = greatest(F.abs("price_score"), F.abs("turnover_score"), lit(0.0))
    score = when(is_invalid_close, math.inf).otherwise(max_abs_score)
    reason = (
        when(is_invalid_close, "no_positive_close")
        .when(F.abs("price_score") >= REVIEW_THRESHOLD, "price")
        .when(F.abs("turnover_score") >= REVIEW_THRESHOLD, "turnover")
    )
    return scored.select(
        *prices.columns,
        "price_score",
        "turnover_score",
        score.alias("anomaly_score"),
        reason.isNotNull().alias("needs_review"),
        reason.alias("reason"),
        "is_month_end",
    )


def quote_anomaly_scores(
    spark: SparkSession, data_dir: str, index_ticker: str = INDEX_TICKER
) -> DataFrame:
    """Score daily quotes for anomalies, since a bad month-end quote would distort the rankings.

    Returns one row per staged price. Scores are per-fund robust z-scores, after adjusting for the
    index return. A score of eight or more sets ``needs_review``.
    """
    dates = FUND_PRICES.load_typed(spark, data_dir)
    levels = index_levels(INDEX_PRICES.load(spark, data_dir), dates, index_ticker)
    return score_quotes(FUND_PRICES.load(spark, data_dir), levels)


def _scaled_change(level_col: str, lag: int) -> Column:
    """Return the change over ``lag`` quotes, scaled to one trading day; weekends are not gaps."""
    days = datediff("trade_date", F.lag("trade_date", lag).over(trade_date_window()))
    trading_days = greatest((days - 2) * 5 / 7, lit(1.0))
    return (col(level_col) - F.lag(level_col, lag).over(trade_date_window())) / sqrt(
        trading_days
    )


def _robust_stats(value_col: str, prior_scale: float, min_scale: float) -> Column:
    """Return each fund's median (``centre``) and IQR-based ``scale``, shrunk towards the prior."""
    fund_window = Window.partitionBy("fund_ticker")
    quartiles = percentile(value_col, [0.25, 0.5, 0.75]).over(fund_window)
    count = F.count(value_col).over(fund_window)
    sample_scale = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
    scale = (sample_scale * count + prior_scale * PRIOR_QUOTES) / (count + PRIOR_QUOTES)
    return struct(
        quartiles[1].alias("centre"), greatest(scale, lit(min_scale)).alias("scale")
    )


def _robust_z_score(value: Column, stats: Column) -> Column:
    return (value - stats["centre"]) / stats["scale"]
