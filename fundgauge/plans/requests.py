"""Validate user requests. Invalid requests are flagged without failing the rest of the batch."""

from __future__ import annotations

import logging
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from fundgauge.functions.dates import utc_date
from fundgauge.functions.text import is_non_empty, normalize_input, ticker_entries
from fundgauge.operators.skew import salted_join
from fundgauge.plans.staging import FUND_INFO
from fundgauge.sources.warehouse import read_table

logger = logging.getLogger(__name__)

# Defaults and limits for request parameters.
DEFAULT_LOOKBACK = 12
MAX_LOOKBACK = 60
DEFAULT_LIMIT = 10
MAX_LIMIT = 50
MAX_CHART_TICKERS = 20

OK = "ok"


def check_rankings(requests: DataFrame) -> DataFrame:
    """Validate ranking requests, applying defaults and adding the request date and a ``status``."""
    lookback = coalesce("lookback_months", lit(DEFAULT_LOOKBACK))
    limit = coalesce("top_n", lit(DEFAULT_LIMIT))
    status = (
        when(~lookback.between(1, MAX_LOOKBACK), "bad_lookback")
        .when(~limit.between(1, MAX_LIMIT), "bad_limit")
        .otherwise(OK)
    )
    return requests.select(
        "request_id",
        utc_date("requested_at").alias("today"),
        lookback.alias("lookback_months"),
        limit.alias("top_n"),
        status.alias("status"),
    )


def check_charts(requests: DataFrame) -> DataFrame:
    """Validate chart requests, adding a deduplicated ``ticker_list`` and a ``status``.

    The ticker limit applies to ``entry_count``, which includes duplicates.
    """
    count = size("entries")
    status = (
        when(count == 0, "empty")
        .when(count > MAX_CHART_TICKERS, "too_many")
        .otherwise(OK)
    )
    return requests.withColumn("entries", ticker_entries("tickers")).select(
        "request_id",
        status.alias("status"),
        count.alias("entry_count"),
        array_distinct("entries").alias("ticker_list"),
        "from_date",
        "to_date",
        coalesce("show_index", lit(True)).alias("show_index"),
        coalesce("show_inflation", lit(True)).alias("show_inflation"),
    )


def check_investments(requests: DataFrame) -> DataFrame:
    """Validate calculator requests, normalizing the ticker and adding a ``status``."""
    amount = col("amount")
    is_valid_amount = coalesce(
        (amount > 0) & (amount <= sys.float_info.max), lit(False)
    )
    status = (
        when(~is_non_empty("ticker"), "no_ticker")
        .when(~is_valid_amount, "bad_amount")
        .when(isnull("from_date") | isnull("to_date"), "no_period")
        .otherwise(OK)
    )
    normalized = requests.select(
        "request_id",
        normalize_input("ticker").alias("ticker"),
        amount,
        "from_date",
        "to_date",
    )
    return normalized.withColumn("status", status)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(col("status") == OK).drop("status")


def log_rejected(validated: DataFrame, request_type: str) -> dict[str, int]:
    """Log and return the number of rejected requests by reason."""
    reasons = validated.filter(col("status") != OK).groupBy("status").count()
    counts = dict(sorted(reasons.collect()))
    if counts:
        logger.warning(
            "refused %d %s requests: %s", sum(counts.values()), request_type, counts
        )
    return counts


def with_unknown_tickers(charts: DataFrame, funds: DataFrame) -> DataFrame:
    """Add ``unknown_tickers`` to validated chart requests: those not in ``funds``, in list order."""
    requested_tickers = charts.select(
        "request_id", posexplode("ticker_list").alias("position", "fund_ticker")
    )
    unmatched = salted_join(
        requested_tickers,
        funds.select("fund_ticker"),
        ["fund_ticker"],
        ["request_id"],
        "left_anti",
    )
    ordered_tickers = sort_array(collect_list(struct("position", "fund_ticker")))[
        "fund_ticker"
    ]
    unknown = unmatched.groupBy("request_id").agg(
        ordered_tickers.alias("unknown_tickers")
    )
    return charts.join(unknown, "request_id", "left").withColumn(
        "unknown_tickers", coalesce("unknown_tickers", array())
    )


def parse_ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each chart request's parsed ticker list and any unregistered tickers.

    One row per request, with a ``status`` of ok, empty or too_many. An unknown ticker does not
    cause the request to be rejected, but explains a flat line on its chart.
    """
    charts = check_charts(read_table(spark, data_dir, "chart_requests"))
    return with_unknown_tickers(charts, FUND_INFO.load(spark, data_dir)).select(
        "request_id", "status", "entry_count", "ticker_list", "unknown_tickers"
    )


def refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rejected ranking, chart and calculator request with its rejection reason."""
    validators = {
        "ranking_requests": check_rankings,
        "chart_requests": check_charts,
        "calculator_requests": check_investments,
    }
    rejected = (
        validate(read_table(spark, data_dir, table))
        .filter(col("status") != OK)
        .select(
            lit(table).alias("table_name"), "request_id", col("status").alias("reason")
        )
        for table, validate in validators.items()
    )
    return reduce(DataFrame.unionByName, rejected)
