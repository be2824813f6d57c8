"""Market-wide reports. Each month or year spans all funds, so these avoid single-task sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    substring_index,
    when,
)

from fundgauge.functions.labels import month_label
from fundgauge.functions.returns import mean_return
from fundgauge.operators.ordering import with_rank, with_running_weight
from fundgauge.plans.monthly import (
    TURNOVER_COLUMN,
    load_monthly,
    load_returns,
    month_ends,
)
from fundgauge.plans.periods import compute_calendar_year_returns
from fundgauge.plans.rankings import has_min_coverage
from fundgauge.plans.staging import FUND_INFO, FUND_PRICES

ALL = "all"
UNRANKED = 0


def compute_monthly_breadth(monthly: DataFrame) -> DataFrame:
    """Count funds beating inflation and the index each month, with median and weighted returns.

    The median is exact, computed from cumulative counts of each month's distinct returns.
    """
    nominal_return = col("nominal_return")
    weight = when(col(TURNOVER_COLUMN) > 0, col(TURNOVER_COLUMN))
    histogram = (
        monthly.filter(nominal_return.isNotNull())
        .groupBy("report_month", nominal_return)
        .agg(
            count("*").alias("funds"),
            F.sum((col("real_return") > 0).cast("int")).alias("beat_inflation"),
            F.sum((col("alpha_vs_index") > 0).cast("int")).alias("beat_index"),
            F.sum(weight).alias("turnover"),
            F.sum(weight * nominal_return).alias("weighted"),
        )
    )
    cumulative_counts = with_running_weight(
        histogram, ["report_month"], [nominal_return], col("funds")
    )

    def value_at_sql(position: str) -> str:
        contains_position = f"{position} - weight_before BETWEEN 0 AND funds - 1"
        return f"max(CASE WHEN {contains_position} THEN nominal_return END)"

    middle_sum_sql = f"{value_at_sql('(group_weight - 1) DIV 2')} + {value_at_sql('group_weight DIV 2')}"
    return cumulative_counts.groupBy("report_month").agg(
        F.sum("funds").alias("fund_count"),
        F.sum("beat_inflation").alias("beat_inflation"),
        F.sum("beat_index").alias("beat_index"),
        mean_return(middle_sum_sql, "2").alias("median_return"),
        mean_return("sum(weighted)", "sum(turnover)").alias("weighted_return"),
    )


def compute_turnover_totals(prices: DataFrame, funds: DataFrame) -> DataFrame:
    """Aggregate turnover by listing tier and by month, year and all time.

    Periods are rolled up within each fund first. This leaves one row per fund and period, so the
    row count is an exact distinct count of funds.
    """
    month = month_label("report_month")
    periods = array(month, substring_index(month, "-", 1), lit(ALL))
    level = coalesce(col("list_level").cast("string"), lit("unknown"))
    tiers = array(coalesce("level", lit("unregistered")), lit(ALL))
    return (
        month_ends(prices.repartition("fund_ticker"))
        .withColumn("period_label", explode(periods))
        .groupBy("fund_ticker", "period_label")
        .agg(
            F.sum(TURNOVER_COLUMN).alias("turnover"),
            F.sum("trading_days").alias("price_days"),
        )
        .join(funds.select("fund_ticker", level.alias("level")), "fund_ticker", "left")
        .withColumn("tier", explode(tiers))
        .groupBy("tier", "period_label")
        .agg(
            F.sum("turnover").cast("decimal(26,2)").alias("turnover"),
            F.sum("price_days").alias("price_days"),
            count("*").alias("fund_count"),
        )
    )


def count_quintile_transitions(monthly: DataFrame) -> DataFrame:
    """Count fund transitions between real-return quintiles in consecutive years.

    Quintile 1 is the best, tied returns share a quintile, and 0 means no longer ranked.
    """
    annual_returns = (
        compute_calendar_year_returns(monthly)
        .filter(has_min_coverage(col("months_count"), 12))
        .select("fund_ticker", col("report_year").alias("from_year"), "cumulative_real")
    )
    quintile = expr("CAST(1 + 5 * (rank - 1) DIV ranked_count AS INT)")
    next_year_window = (
        Window.partitionBy("fund_ticker").orderBy("from_year").rangeBetween(1, 1)
    )
    next_quintile = coalesce(
        F.max("from_quintile").over(next_year_window), lit(UNRANKED)
    )
    transitions = (
        with_rank(
            annual_returns, ["from_year"], "cumulative_real", spread_by=["fund_ticker"]
        )
        .withColumn("from_quintile", quintile)
        .withColumn("to_quintile", next_quintile)
        .groupBy("from_year", "from_quintile", "to_quintile")
        .agg(count("*").alias("fund_count"))
    )
    years_with_successor = transitions.select((col("from_year") - 1).alias("from_year"))
    cohort_size = F.sum("fund_count").over(
        Window.partitionBy("from_year", "from_quintile")
    )
    return transitions.join(years_with_successor, "from_year", "left_semi").withColumn(
        "fund_share", col("fund_count") / cohort_size
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly counts of funds that beat inflation and the index, with average returns.

    One row per month. The median reflects the typical fund, while the turnover-weighted mean
    reflects where money was traded. A count is null when its benchmark is missing.
    """
    return compute_monthly_breadth(load_monthly(spark, data_dir))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover by listing level, year and month, with subtotals and a grand total.

    One row per ``tier`` and ``period_label``, either of which may be ``all``. Funds without a level
    are grouped as ``unknown``, and funds missing from the registry as ``unregistered``.
    """
    return compute_turnover_totals(
        FUND_PRICES.load(spark, data_dir), FUND_INFO.load(spark, data_dir)
    )


def rank_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year fund transitions between real-return quintiles.

    One row per year and transition. If past returns had no predictive power, each quintile would be
    distributed evenly across the next year's. A fund needs ten months in a year to be ranked.
    """
    return count_quintile_transitions(load_returns(spark, data_dir))
