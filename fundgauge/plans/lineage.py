"""Build a continuous return series for a fund that has traded under several tickers.

Each month's source ticker is the one with the latest price in that month. When the source changes,
the old ticker's return up to its last price is chained with the new ticker's return from its first
price on or after that date, so a difference in price levels is never counted as a return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from fundgauge.functions.dates import month_start
from fundgauge.functions.returns import chained_return
from fundgauge.functions.text import PRICE_TYPE
from fundgauge.operators.skew import repartition_for_two_sorts
from fundgauge.plans.monthly import (
    TURNOVER_COLUMN,
    join_market_metrics,
    load_market,
    previous_month_value,
)
from fundgauge.plans.registry import ticker_lineage
from fundgauge.plans.staging import FUND_PRICES_BY_TICKER
from fundgauge.session import written
from fundgauge.settings import INDEX_TICKER
from fundgauge.sources.warehouse import Warehouse

_FAMILY_MONTH_KEY = ["family_ticker", "report_month"]


def compute_family_returns(
    prices: DataFrame, families: DataFrame, market: DataFrame
) -> DataFrame:
    """Build the monthly table by ``family_ticker``. A ticker not in ``families`` is its own family.

    Members are aggregated by month before any window function, so a family can be of any size.
    Tickers with a ``family_size`` of one skip that shuffle and the transition lookup shuffles.
    """
    daily_closes = sort_array(collect_list(struct("trade_date", "close_price")))
    ticker_months = written(
        repartition_for_two_sorts(prices, "fund_ticker")
        .groupBy("fund_ticker", month_start("trade_date").alias("report_month"))
        .agg(daily_closes.alias("closes"), F.sum("volume_rub").alias(TURNOVER_COLUMN))
        .withColumn("last", element_at("closes", -1))
        .join(
            families.select("fund_ticker", "family_ticker", "family_size"),
            "fund_ticker",
            "left",
        )
        .withColumn("family_ticker", coalesce("family_ticker", "fund_ticker"))
    )
    is_linked = expr("(family_size > 1) IS TRUE")
    linked = ticker_months.filter(is_linked)
    standalone = ticker_months.filter(~is_linked)
    source = struct("fund_ticker", "last")
    latest_source = min_by(
        source, expr("struct(-unix_date(last.trade_date), fund_ticker)")
    )
    family_months = written(
        linked.groupBy(_FAMILY_MONTH_KEY)
        .agg(
            latest_source.alias("source"), F.sum(TURNOVER_COLUMN).alias(TURNOVER_COLUMN)
        )
        .unionByName(
            standalone.select(
                *_FAMILY_MONTH_KEY, source.alias("source"), TURNOVER_COLUMN
            )
        )
        .withColumn("holder", previous_month_value("source", ["family_ticker"]))
    )
    is_transition = expr("(source.fund_ticker != holder.fund_ticker) IS TRUE")
    changed = family_months.filter(is_transition)
    unchanged = family_months.filter(~is_transition)
    transitions = changed.join(
        _get_transition_quotes(changed, linked), _FAMILY_MONTH_KEY, "left"
    )
    # Without a ticker change, the second leg has equal start and end prices, so its return is zero.
    has_transition_quote = isnotnull("handover")
    unit_price = lit(1).cast(PRICE_TYPE)
    combined = transitions.unionByName(unchanged, allowMissingColumns=True)
    family_returns = combined.withColumns(
        {
            "source_ticker": col("source.fund_ticker"),
            "old_end": coalesce("handover.close_price", "source.last.close_price"),
            "new_start": when(
                has_transition_quote, col("takeover.close_price")
            ).otherwise(unit_price),
            "new_end": when(
                has_transition_quote, col("source.last.close_price")
            ).otherwise(unit_price),
            TURNOVER_COLUMN: col(TURNOVER_COLUMN).cast("decimal(26,2)"),
        }
    ).withColumn(
        "nominal_return",
        chained_return(
            ("holder.last.close_price", "old_end"), ("new_start", "new_end")
        ),
    )
    return join_market_metrics(
        family_returns, market, ["family_ticker", "report_month", "source_ticker"]
    )


def lineage_returns(
    spark: SparkSession, data_dir: str, index_ticker: str = INDEX_TICKER
) -> DataFrame:
    """Return one monthly series per family of linked tickers, preserving history across renames.

    One row per family and month with a price, with the monthly table's metrics and the
    ``source_ticker`` that provides the month-end close. Turnover is summed across all members.
    """
    warehouse = Warehouse.at(spark, data_dir)
    families = ticker_lineage(spark, data_dir)
    market = load_market(warehouse, index_ticker)
    return compute_family_returns(
        FUND_PRICES_BY_TICKER.read(warehouse), families, market
    )


def _get_transition_quotes(changed: DataFrame, ticker_months: DataFrame) -> DataFrame:
    """Return the old ticker's last quote and the new ticker's first quote on or after that date."""
    join_keys = ["fund_ticker", "report_month"]
    old_ticker_quotes = (
        changed.withColumn("fund_ticker", col("holder.fund_ticker"))
        .join(ticker_months.select(*join_keys, "last"), join_keys, "left")
        .selectExpr(
            "family_ticker",
            "report_month AS changed_in",
            "source.fund_ticker",
            "coalesce(last, holder.last) AS handover",
        )
    )
    candidate_months = array_distinct(
        array(month_start("handover.trade_date"), "changed_in")
    )
    eligible_quotes_sql = (
        "filter(closes, quote -> quote.trade_date >= handover.trade_date)"
    )
    return (
        old_ticker_quotes.withColumn("report_month", explode(candidate_months))
        .join(ticker_months.select(*join_keys, "closes"), join_keys)
        .groupBy("family_ticker", col("changed_in").alias("report_month"), "handover")
        .agg(expr(f"min(get({eligible_quotes_sql}, 0)) AS takeover"))
    )
