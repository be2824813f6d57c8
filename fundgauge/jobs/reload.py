"""Reload date ranges for selected funds, since the incremental sync never revisits past dates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit, struct, when

from fundgauge.functions.text import read_date
from fundgauge.jobs.journal import record_step
from fundgauge.operators.skew import salted_join
from fundgauge.plans.prices import find_price_gaps, build_trading_calendar
from fundgauge.plans.staging import FUND_PRICES, INDEX_PRICES
from fundgauge.session import written
from fundgauge.settings import AS_OF, BACKFILL_START, INDEX_TICKER
from fundgauge.sources import paging
from fundgauge.sources.schemas import QUOTE_FIELDS, DATE_RANGE_SCHEMA
from fundgauge.sources.warehouse import Warehouse


def reload_ranges(
    warehouse: Warehouse,
    ranges_df: DataFrame,
    today: date = AS_OF,
    backfill_start: date = BACKFILL_START,
) -> DataFrame:
    """Append the requested dates from each ticker's latest fetch; return one outcome per range.

    ``ranges_df`` has ``fund_ticker`` and the inclusive ``from_date`` and ``till_date``, which default
    to the backfill start and yesterday when null. A record is appended once even if ranges overlap,
    and is skipped if a job has already appended its date from the same fetch. A ticker whose latest
    fetch is missing or incomplete is marked as failed and does not block other tickers.
    """
    ranges_df = written(
        ranges_df.select(
            "fund_ticker",
            coalesce("from_date", lit(backfill_start)).alias("from_date"),
            coalesce("till_date", lit(today - timedelta(days=1))).alias("till_date"),
        )
    )
    pages_df = warehouse.read("price_pages")
    prices_table = warehouse.table(FUND_PRICES.raw_table)
    # Only the longest range per start date matters, which caps each ticker's array at one per day.
    ticker_ranges_df = (
        ranges_df.groupBy(col("fund_ticker").alias("request_key"), "from_date")
        .agg(F.max("till_date").alias("till_date"))
        .groupBy("request_key")
        .agg(collect_list(struct("from_date", "till_date")).alias("spans"))
    )
    requests_df = written(
        ticker_ranges_df.join(paging.get_latest_fetches(pages_df), "request_key")
    )
    fetches_df, quotes_df = paging.read_fetches(
        paging.parallelize_page_scan(pages_df), requests_df, keep=["spans"]
    )
    in_range_df = quotes_df.withColumn("day", read_date("tradedate")).filter(
        "exists(spans, span -> day BETWEEN span.from_date AND span.till_date)"
    )
    new_quotes_df = written(
        paging.exclude_appended_quotes(
            in_range_df.drop("spans"), prices_table.without_seed().read()
        )
    )

    to_append_df = new_quotes_df.select(*QUOTE_FIELDS, "ingested_at")
    filled_gaps_df = FUND_PRICES.stage(to_append_df).join(
        FUND_PRICES.read(warehouse), list(FUND_PRICES.keys), "left_anti"
    )
    rows_written = new_quotes_df.count()
    if rows_written:
        prices_table.append(to_append_df)
    outcomes_df = warehouse.table("reload_outcomes").replace(
        _build_range_outcomes(ranges_df, fetches_df, new_quotes_df, filled_gaps_df)
    )
    failed_count = outcomes_df.filter("status = 'failed'").count()
    metrics = {"rows_written": rows_written, "failed_ranges": failed_count}
    record_step(warehouse, "reload", FUND_PRICES.raw_table, failed_count > 0, **metrics)
    return outcomes_df


def reload_price_ranges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges_path: str | None = None,
    today: date = AS_OF,
    backfill_start: date = BACKFILL_START,
    index_ticker: str = INDEX_TICKER,
) -> DataFrame:
    """Reload date ranges from the landed pages, defaulting to the gaps in the stored prices.

    ``ranges_path`` points to a Parquet table of ``fund_ticker``, ``from_date`` and ``till_date``.
    Returns one row per range with its status, the number of rows loaded, and the number of
    previously missing dates that now have a price.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    if ranges_path:
        ranges_df = spark.read.schema(DATE_RANGE_SCHEMA).parquet(ranges_path)
    else:
        calendar_df = build_trading_calendar(INDEX_PRICES.read(warehouse), index_ticker)
        gaps_df = find_price_gaps(FUND_PRICES.read(warehouse), calendar_df)
        ranges_df = gaps_df.selectExpr(
            "fund_ticker", "gap_start AS from_date", "gap_end AS till_date"
        )
    return reload_ranges(warehouse, ranges_df, today, backfill_start)


def _build_range_outcomes(
    ranges_df: DataFrame,
    fetches_df: DataFrame,
    loaded_df: DataFrame,
    filled_gaps_df: DataFrame,
) -> DataFrame:
    """Summarize each range, pre-aggregating by ticker and date so it joins one bounded-size row."""
    load_events_df = loaded_df.selectExpr(
        "request_key AS fund_ticker", "day", "1 AS loaded", "0 AS filled"
    )
    daily_counts_df = (
        load_events_df.union(
            filled_gaps_df.selectExpr("fund_ticker", "trade_date", "0", "1")
        )
        .groupBy("fund_ticker", "day")
        .agg(F.sum("loaded").alias("loaded"), F.sum("filled").alias("filled"))
        .groupBy("fund_ticker")
        .agg(collect_list(struct("day", "loaded", "filled")).alias("days"))
    )
    fetch_status_df = fetches_df.selectExpr("request_key AS fund_ticker", "is_complete")
    ticker_stats_df = fetch_status_df.join(daily_counts_df, "fund_ticker", "full")

    def sum_over_range(field_name: str) -> Column:
        in_range_sql = (
            "filter(days, entry -> entry.day BETWEEN from_date AND till_date)"
        )
        return expr(
            f"coalesce(aggregate({in_range_sql}.{field_name}, 0L, (sum, n) -> sum + n), 0)"
        )

    return salted_join(
        ranges_df, ticker_stats_df, ["fund_ticker"], ["from_date", "till_date"], "left"
    ).select(
        *ranges_df.columns,
        when(col("is_complete"), "loaded").otherwise("failed").alias("status"),
        sum_over_range("loaded").alias("rows_loaded"),
        sum_over_range("filled").alias("days_filled"),
    )
