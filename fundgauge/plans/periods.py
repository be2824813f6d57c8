"""Cumulative fund returns: since inception, by calendar year, and over rolling periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    product,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from fundgauge.functions.dates import month_number
from fundgauge.functions.returns import (
    cumulative_percent,
    cumulative_return,
    excess_return,
    growth_factor,
)
from fundgauge.plans.monthly import (
    month_window,
    load_closes,
    load_returns,
    cumulative_month_window,
)
from fundgauge.plans.rankings import has_min_coverage
from fundgauge.session import checkpoint_dataframe

HOLDING_MONTHS = (3, 6, 12, 36)

# Relative error that rounding one monthly return to four decimals can add to a compounded return.
TOLERANCE_PER_MONTH = 0.0001

_RETURN_KINDS = ("nominal", "real", "index")


def compute_growth_since_inception(monthly: DataFrame) -> DataFrame:
    """Compute each fund's cumulative percentage return by calendar month, forward-filling gaps."""
    cumulative_window = cumulative_month_window("fund_ticker")
    next_month = lead("report_month").over(month_window())
    months_until_next = coalesce(
        month_number("next_month") - month_number("report_month"), lit(1)
    )
    return (
        monthly.withColumns(
            {
                "nominal_factors": _collect_growth_factors("nominal").over(
                    cumulative_window
                ),
                "real_factors": _collect_growth_factors("real").over(cumulative_window),
                "next_month": next_month,
            }
        )
        .withColumn("offset", explode(sequence(lit(0), months_until_next - 1)))
        .select(
            "fund_ticker",
            add_months("report_month", "offset").alias("report_month"),
            (col("offset") == 0).alias("has_price"),
            cumulative_percent("nominal_factors").alias("nominal_pct"),
            cumulative_percent("real_factors").alias("real_pct"),
        )
    )


def compute_trailing_year_returns(monthly: DataFrame) -> DataFrame:
    """Compute trailing 12-month returns per fund and month, using months with a real return."""
    trailing_window = _month_range_window(-11, 0)
    has_real_return = isnotnull("real_return")
    factors = {
        f"{kind}_factors": _collect_growth_factors(kind, has_real_return).over(
            trailing_window
        )
        for kind in _RETURN_KINDS
    }
    return (
        _with_month_number(monthly)
        .withColumns(
            {"months_count": count("real_return").over(trailing_window), **factors}
        )
        .filter(has_min_coverage(col("months_count"), 12))
        .select("fund_ticker", "report_month", "months_count", *_cumulative_returns())
    )


def compute_calendar_year_returns(monthly: DataFrame) -> DataFrame:
    """Compute calendar-year returns over the months in which a fund has one, skipping nulls."""
    excess = excess_return("cumulative_nominal", "cumulative_index")
    return (
        monthly.filter(isnotnull("nominal_return"))
        .groupBy("fund_ticker", year("report_month").alias("report_year"))
        .agg(
            count("*").alias("months_count"),
            *(
                _collect_growth_factors(kind).alias(f"{kind}_factors")
                for kind in _RETURN_KINDS
            ),
        )
        .select("fund_ticker", "report_year", "months_count", *_cumulative_returns())
        .withColumn("excess_return", excess)
    )


def compute_holding_period_returns(
    monthly: DataFrame, holding_months: Sequence[int] = HOLDING_MONTHS
) -> DataFrame:
    """Compute the real return (``result``) per fund, starting ``report_month`` and holding period.

    The first month, the last month and at least 80% of all months must have a real return.
    """

    def build_period_struct(length: int) -> Column:
        holding_window = _month_range_window(0, length - 1)
        is_eligible = (
            F.max("month_no").over(holding_window) == col("month_no") + length - 1
        ) & has_min_coverage(count("*").over(holding_window), length)
        factors = when(is_eligible, collect_list("factor").over(holding_window))
        return struct(lit(length).alias("holding_months"), factors.alias("factors"))

    return (
        _with_month_number(monthly.filter(isnotnull("real_return")))
        .withColumn("factor", growth_factor("real_return"))
        .withColumn(
            "periods",
            array(*(build_period_struct(length) for length in holding_months)),
        )
        .select("fund_ticker", "report_month", inline("periods"))
        .filter(isnotnull("factors"))
        .withColumn("result", cumulative_return("factors"))
    )


def reconcile_returns(monthly: DataFrame, closes: DataFrame) -> DataFrame:
    """Compare each fund's compounded returns with its growth from first to last month-end close."""
    chained_growth = product(growth_factor("nominal_return"))
    chained_df = (
        monthly.filter(isnotnull("nominal_return"))
        .groupBy("fund_ticker")
        .agg(count("*").alias("months_count"), chained_growth.alias("chained_growth"))
    )
    close = col("month_end_price").cast("double")
    direct_growth = try_divide(
        max_by(close, "report_month"), min_by(close, "report_month")
    )
    direct_df = closes.groupBy("fund_ticker").agg(direct_growth.alias("direct_growth"))
    abs_error = F.abs(col("chained_growth") - col("direct_growth"))
    tolerance = TOLERANCE_PER_MONTH * col("months_count") * F.abs("direct_growth")
    return chained_df.join(direct_df, "fund_ticker", "left").withColumn(
        "reconciles", coalesce(abs_error <= tolerance, lit(False))
    )


def fund_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fund's nominal and real growth since its first price, forward-filling gaps.

    One row per fund and calendar month in its history; ``has_price`` is false for filled months.
    """
    return compute_growth_since_inception(load_returns(spark, data_dir))


def rolling_year_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fund's trailing twelve-month returns for windows with at least ten valid months.

    The window is twelve calendar months, and a month is valid if it has a real return. Nominal,
    real and index returns cover the same months, so they are directly comparable.
    """
    return compute_trailing_year_returns(load_returns(spark, data_dir))


def calendar_year_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fund's nominal, real and index-relative returns by calendar year.

    Partial years are included, so check ``months_count`` when interpreting the returns.
    """
    return compute_calendar_year_returns(load_returns(spark, data_dir))


def holding_period_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each fund beat inflation per holding period, across all start months.

    One row per fund and period of 3, 6, 12 or 36 months, with the worst and best real return. This
    shows how sensitive a fund's performance is to the start month.
    """
    best_then_earliest = F.min(struct(-col("result"), "report_month"))
    periods = compute_holding_period_returns(load_returns(spark, data_dir))
    return periods.groupBy("fund_ticker", "holding_months").agg(
        count("*").alias("period_count"),
        count_if(col("result") > 0).alias("winning_periods"),
        F.min("result").alias("worst_real"),
        F.max("result").alias("best_real"),
        best_then_earliest["report_month"].alias("best_start"),
    )


def return_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fund's monthly returns compound to its total price change.

    One row per fund with a return. The two may differ by the accumulated monthly rounding error. An
    intermediate zero close breaks the compounding and is reported as a mismatch.
    """
    closes = checkpoint_dataframe(load_closes(spark, data_dir))
    return reconcile_returns(load_returns(spark, data_dir, closes), closes)


def _collect_growth_factors(kind: str, condition: Column | None = None) -> Column:
    factor = growth_factor(f"{kind}_return")
    return collect_list(factor if condition is None else when(condition, factor))


def _cumulative_returns() -> list[Column]:
    return [
        cumulative_return(f"{kind}_factors").alias(f"cumulative_{kind}")
        for kind in _RETURN_KINDS
    ]


def _with_month_number(monthly: DataFrame) -> DataFrame:
    return monthly.withColumn("month_no", month_number("report_month"))


def _month_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy("fund_ticker")
        .orderBy("month_no")
        .rangeBetween(start_offset, end_offset)
    )
