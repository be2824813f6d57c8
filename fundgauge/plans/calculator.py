"""Calculate fund investment returns for lump sums and instalments, and compare with benchmarks.

An investment covers the fund's months that have a return and whose first day falls in the
requested period. Each request is joined to its fund's history array and evaluated within that row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_size,
    coalesce,
    col,
    element_at,
    exp,
    isnotnull,
    lit,
    max_by,
    size,
    transform,
    when,
)

from fundgauge.functions.dates import month_number, filter_months_between
from fundgauge.functions.labels import percent_label
from fundgauge.functions.returns import (
    compound,
    cumulative_return,
    final_value,
    growth_factor,
)
from fundgauge.functions.savings import plan_balance, solve_log_growth_rate
from fundgauge.operators.skew import salted_join
from fundgauge.plans.monthly import build_growth_histories, load_closes, load_returns
from fundgauge.plans.requests import OK, filter_accepted, check_investments
from fundgauge.plans.staging import FUND_INFO
from fundgauge.session import checkpoint_dataframe
from fundgauge.settings import AS_OF
from fundgauge.sources.warehouse import read_table

# Default values for the calculator form.
DEFAULT_AMOUNT = 100_000.0
DEFAULT_MONTHS = 12

_RESULT_COLUMNS = (
    "cumulative_nominal",
    "cumulative_real",
    "nominal_final_value",
    "real_final_value",
)


def calculate_investment_returns(
    requests: DataFrame, histories: DataFrame
) -> DataFrame:
    """Calculate the returns for each request, with a ``status`` of invalid, no_data or ok.

    ``histories`` are growth histories. A month with no inflation data is excluded from the real
    return, including its price change, so that return may cover fewer months than ``months_count``.
    """
    is_valid = col("status") == OK
    evaluated = _with_results(
        _join_period_months(check_investments(requests), histories, "left")
    )
    status = (
        when(~is_valid, "invalid")
        .when(col("months_count") == 0, "no_data")
        .otherwise(OK)
    )
    return evaluated.select(
        "request_id",
        "ticker",
        "amount",
        "from_date",
        "to_date",
        status.alias("status"),
        *(
            when(is_valid, col(name)).alias(name)
            for name in ("months_count", *_RESULT_COLUMNS)
        ),
    )


def compare_with_benchmarks(
    requests: DataFrame, monthly_returns: DataFrame
) -> DataFrame:
    """Return the unrounded fund, index and deposit values for each valid request with data."""
    histories = build_growth_histories(
        monthly_returns,
        when(isnotnull("index_return"), growth_factor("index_return")).alias("index"),
        (1 + col("key_rate").cast("double") / 1200).alias("deposit"),
    )
    investments = _filter_requests_with_data(requests, histories).withColumns(
        {
            "index": array_compact("months.index"),
            "deposit": array_compact("months.deposit"),
        }
    )
    amount = col("amount")
    return investments.select(
        "request_id",
        "months_count",
        (amount * compound("months.nominal")).alias("fund_value"),
        (amount * compound("index")).alias("index_value"),
        (amount * compound("deposit")).alias("deposit_value"),
        size("index").cast("bigint").alias("index_months"),
        size("deposit").cast("bigint").alias("deposit_months"),
    )


def calculate_instalment_returns(
    requests: DataFrame, monthly_returns: DataFrame
) -> DataFrame:
    """Value each valid request with data as equal instalments paid at the start of each month."""
    instalment = col("amount") / col("months_count")
    return (
        _filter_requests_with_data(requests, build_growth_histories(monthly_returns))
        .withColumn("unit_balance", plan_balance("months.nominal"))
        .withColumns(
            {"instalment": instalment, "plan_value": instalment * col("unit_balance")}
        )
    )


def get_price_date_ranges(closes: DataFrame) -> DataFrame:
    """Return each fund's first and last price dates and latest close from month-end closes."""
    return closes.groupBy("fund_ticker").agg(
        F.min("first_day").alias("first_day"),
        F.max("month_end_date").alias("last_day"),
        max_by("month_end_price", "month_end_date").alias("last_close"),
    )


def investment_calculator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the nominal and inflation-adjusted final value of each requested investment.

    Returns one row per request. ``status`` is invalid if a parameter is missing or the amount is
    not positive, no_data if the period has no monthly return, and ok otherwise.
    """
    histories = build_growth_histories(load_returns(spark, data_dir))
    return calculate_investment_returns(_load_requests(spark, data_dir), histories)


def calculator_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested investment with the index and with a deposit at the key rate.

    Returns one row per valid request with data. All three values use the fund's own months so that
    they are comparable; the counts show how many of those months have index and key rate data.
    """
    return compare_with_benchmarks(
        _load_requests(spark, data_dir), load_returns(spark, data_dir)
    )


def savings_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each requested lump sum with paying the same amount in monthly instalments.

    Returns one row per valid request with data. An instalment is paid at the start of each month
    that has a return, so a total loss affects only the instalments paid up to that point.
    """
    plans = calculate_instalment_returns(
        _load_requests(spark, data_dir), load_returns(spark, data_dir)
    )
    lump_sum = col("amount") * compound("months.nominal")
    return plans.select(
        "request_id",
        "months_count",
        "instalment",
        "plan_value",
        lump_sum.alias("lump_sum_value"),
    )


def savings_plan_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each savings plan's internal rate of return (IRR) as a growth factor.

    Instalments have different holding periods, so plans are only comparable by such a rate.
    A growth factor of 1 means no gain; it is null for a plan with a final value of zero.
    """
    plans = calculate_instalment_returns(
        _load_requests(spark, data_dir), load_returns(spark, data_dir)
    )
    last_month = month_number(element_at("months", -1)["report_month"])
    holding_periods = transform(
        "months.report_month", lambda m: last_month - month_number(m) + 1
    )
    yields = plans.withColumn("ages", holding_periods).withColumn(
        "log_growth", solve_log_growth_rate("ages", "unit_balance")
    )
    return yields.select(
        "request_id",
        "months_count",
        "plan_value",
        exp("log_growth").alias("monthly_growth"),
        exp(col("log_growth") * 12).alias("annual_growth"),
    )


def fund_fact_sheets(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Report each registered fund's latest price and the value of 100000 invested a year ago.

    Returns one row per fund, including funds without prices. Results match the calculator's.
    """
    default_request = {
        "amount": lit(DEFAULT_AMOUNT),
        "from_date": add_months(lit(today), -DEFAULT_MONTHS),
        "to_date": lit(today),
    }
    closes = checkpoint_dataframe(load_closes(spark, data_dir))
    fact_sheets = (
        FUND_INFO.load(spark, data_dir)
        .join(get_price_date_ranges(closes), "fund_ticker", "left")
        .join(
            build_growth_histories(load_returns(spark, data_dir, closes)),
            "fund_ticker",
            "left",
        )
        .withColumns(default_request)
        .withColumn("months", _months_in_period())
    )
    return _with_results(fact_sheets).select(
        "fund_ticker",
        col("fund_name_ru").alias("fund_name"),
        "list_level",
        "first_day",
        "last_day",
        "last_close",
        "months_count",
        *_RESULT_COLUMNS,
        percent_label("cumulative_real").alias("real_label"),
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "calculator_requests")


def _months_in_period() -> Column:
    return filter_months_between("history", "from_date", "to_date")


def _join_period_months(
    checked_requests: DataFrame, histories: DataFrame, how: str
) -> DataFrame:
    by_ticker = histories.withColumnRenamed("fund_ticker", "ticker")
    joined = salted_join(checked_requests, by_ticker, ["ticker"], ["request_id"], how)
    return joined.withColumn("months", _months_in_period())


def _filter_requests_with_data(requests: DataFrame, histories: DataFrame) -> DataFrame:
    joined = _join_period_months(
        filter_accepted(check_investments(requests)), histories, "inner"
    )
    with_counts = joined.withColumn("months_count", size("months").cast("bigint"))
    return with_counts.filter("months_count > 0")


def _with_results(investments: DataFrame) -> DataFrame:
    count = coalesce(array_size("months"), lit(0)).cast("bigint")
    results = {
        "cumulative_nominal": cumulative_return("months.nominal"),
        "cumulative_real": cumulative_return("months.real"),
        "nominal_final_value": final_value("amount", "months.nominal"),
        "real_final_value": final_value("amount", "months.real"),
    }
    return investments.withColumns(
        {
            "months_count": count,
            **{name: when(count > 0, results[name]) for name in results},
        }
    )
