"""Process a single request passed as arguments, reusing the batch request plans.

A request that batch validation would flag as rejected raises ``ValueError`` here.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fundgauge.plans import charts, requests
from fundgauge.plans.calculator import calculate_investment_returns
from fundgauge.plans.monthly import build_growth_histories, load_returns
from fundgauge.plans.registry import process_search_requests
from fundgauge.plans.staging import FUND_INFO, MACRO
from fundgauge.sources.schemas import SCHEMAS


def calculate(
    spark: SparkSession,
    data_dir: str,
    ticker: str,
    amount: float,
    from_date: date,
    to_date: date,
) -> DataFrame:
    """Calculate the final value of an investment in one fund, before and after inflation."""
    period = {"from_date": from_date, "to_date": to_date}
    request = _build_request(
        spark, "calculator_requests", ticker=ticker, amount=amount, **period
    )
    validated = _require_accepted(requests.check_investments(request))
    monthly = load_returns(spark, data_dir).filter(
        col("fund_ticker") == validated["ticker"]
    )
    return calculate_investment_returns(request, build_growth_histories(monthly)).drop(
        "request_id"
    )


def series(
    spark: SparkSession,
    data_dir: str,
    tickers: str,
    from_date: date | None = None,
    to_date: date | None = None,
) -> DataFrame:
    """Return the monthly time series for up to twenty comma-separated tickers."""
    request = _build_chart_request(
        spark, tickers=tickers, from_date=from_date, to_date=to_date
    )
    monthly = _filter_chart_funds(load_returns(spark, data_dir), request)
    return charts.build_fund_series(request, monthly).drop("request_id")


def benchmark(
    spark: SparkSession,
    data_dir: str,
    from_date: date | None = None,
    to_date: date | None = None,
) -> DataFrame:
    """Return the monthly index return, key rate and inflation for one period."""
    benchmarks = charts.build_monthly_benchmarks(
        load_returns(spark, data_dir), MACRO.load(spark, data_dir)
    )
    if from_date:
        benchmarks = benchmarks.filter(col("report_month") >= from_date)
    if to_date:
        benchmarks = benchmarks.filter(col("report_month") <= to_date)
    return benchmarks.orderBy("report_month")


def curves(
    spark: SparkSession,
    data_dir: str,
    tickers: str,
    from_date: date | None = None,
    to_date: date | None = None,
    show_index: bool = True,
    show_inflation: bool = True,
) -> DataFrame:
    """Build growth curves for up to twenty comma-separated tickers, the index and inflation."""
    request = _build_chart_request(
        spark,
        tickers=tickers,
        from_date=from_date,
        to_date=to_date,
        show_index=show_index,
        show_inflation=show_inflation,
    )
    monthly = load_returns(spark, data_dir, reused=True)
    histories = charts.join_chart_histories(
        request, build_growth_histories(_filter_chart_funds(monthly, request)), "left"
    )
    benchmarks = charts.build_monthly_benchmarks(monthly, MACRO.load(spark, data_dir))
    growth_curves = charts.build_growth_curves(
        histories, benchmarks, "request_id"
    ).drop("request_id")
    return growth_curves.orderBy("series_kind", "series", "report_month")


def search(spark: SparkSession, data_dir: str, text: str) -> DataFrame:
    """Find up to eight funds whose ticker or name contains ``text``."""
    request = _build_request(spark, "search_requests", search_text=text)
    matches = process_search_requests(request, FUND_INFO.load(spark, data_dir))
    return matches.drop("request_id").orderBy("place")


def _build_request(spark: SparkSession, table: str, **values: object) -> DataFrame:
    values["request_id"] = 0
    schema = StructType.fromDDL(SCHEMAS[table])
    columns = (lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema)
    return spark.range(1, numPartitions=1).select(*columns)


def _build_chart_request(spark: SparkSession, **values: object) -> DataFrame:
    return requests.check_charts(_build_request(spark, "chart_requests", **values))


def _require_accepted(validated: DataFrame) -> Row:
    request = validated.first()
    if request["status"] != requests.OK:
        raise ValueError(f"request refused: {request['status']}")
    return request


def _filter_chart_funds(monthly: DataFrame, request: DataFrame) -> DataFrame:
    """Filter to the requested funds with a predicate pushed down to the published table scan."""
    return monthly.filter(
        col("fund_ticker").isin(_require_accepted(request)["ticker_list"])
    )
