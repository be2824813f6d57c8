"""Incrementally sync each registered fund's prices through yesterday.

A run requests only dates after each fund's last stored date, so it can be repeated or restarted at
any time. These high-water marks are kept in ``last_days``, so that only new raw files are scanned.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    when,
)

from fundgauge.functions.text import normalize_ticker, read_date
from fundgauge.jobs.journal import record_step
from fundgauge.plans.feeds import get_last_stored_dates, plan_sync
from fundgauge.session import written
from fundgauge.settings import AS_OF, BACKFILL_START
from fundgauge.sources import paging
from fundgauge.sources.bookmarks import Bookmark
from fundgauge.sources.schemas import QUOTE_FIELDS
from fundgauge.sources.tables import Table
from fundgauge.sources.warehouse import Warehouse


def build_current_plan(
    warehouse: Warehouse, today: date, backfill_start: date
) -> DataFrame:
    """Build the sync plan from the currently stored registry and prices."""
    bookmark = Bookmark(warehouse, "raw_fund_prices", "last_days")
    registry_df = warehouse.read("raw_fund_info")
    watermarks_table = warehouse.table("last_days")
    if bookmark.has_news and not registry_df.isEmpty():
        watermarks_df = get_last_stored_dates(bookmark.rows).unionByName(
            watermarks_table.read()
        )
        watermarks_table.replace(
            watermarks_df.groupBy("fund_ticker").agg(
                F.max("last_day").alias("last_day")
            )
        )
        bookmark.advance()
    return plan_sync(registry_df, watermarks_table.read(), today, backfill_start)


def run_sync(
    warehouse: Warehouse, today: date = AS_OF, backfill_start: date = BACKFILL_START
) -> DataFrame:
    """Append each fund's planned dates from its latest landed fetch; return one outcome per fund.

    A fund whose latest fetch is missing or incomplete is marked as failed: no prices are written
    for it, and it does not block other funds. Outcomes are stored in ``sync_outcomes`` unless the
    registry is empty.
    """
    pages_df = warehouse.read("price_pages")
    prices_table = warehouse.table("raw_fund_prices")
    plan_df = written(
        build_current_plan(warehouse, today, backfill_start)
        .withColumn("request_key", col("fund_ticker"))
        .join(paging.get_latest_fetches(pages_df), "request_key", "left")
    )
    fund_count, earliest_fetch_micros = plan_df.selectExpr(
        "count(*)", "unix_micros(min(fetched_at) FILTER (WHERE needs_request))"
    ).first()

    # A literal bound can be pushed down, so scans skip data landed and loaded for earlier syncs.
    min_fetched_at = timestamp_micros(lit(earliest_fetch_micros).cast("bigint"))
    fetches_df, quotes_df = paging.read_fetches(
        paging.parallelize_page_scan(pages_df).filter(
            col("fetched_at") >= min_fetched_at
        ),
        plan_df.filter("needs_request"),
        keep=["from_date", "till_date"],
    )
    quotes_df = quotes_df.withColumn("day", read_date("tradedate"))
    in_range_df = written(quotes_df.filter("day BETWEEN from_date AND till_date"))
    new_quotes_df = _drop_already_appended(
        in_range_df, prices_table.without_seed(), min_fetched_at
    )
    if not new_quotes_df.isEmpty():
        prices_table.append(new_quotes_df.select(*QUOTE_FIELDS, "ingested_at"))

    outcomes_df = _build_fund_outcomes(plan_df, fetches_df, new_quotes_df)
    if fund_count:
        outcomes_df = warehouse.table("sync_outcomes").replace(outcomes_df)
    totals = summarize_sync(outcomes_df).first()
    has_failures = totals.tickers_succeeded < totals.tickers
    record_step(warehouse, "sync", "raw_fund_prices", has_failures, **totals.asDict())
    return outcomes_df


def summarize_sync(outcomes_df: DataFrame) -> DataFrame:
    """Return one row of totals. Funds that were skipped or loaded no rows count as successful."""
    return outcomes_df.agg(
        count_if(col("status") != "failed").alias("tickers_succeeded"),
        count("*").alias("tickers"),
        coalesce(F.sum("rows_loaded"), lit(0)).alias("rows_loaded"),
    )


def sync_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = AS_OF,
    backfill_start: date = BACKFILL_START,
) -> DataFrame:
    """Sync every registered fund's prices through yesterday; return one outcome per fund.

    Reads the landed ``price_pages`` instead of calling the service. Each fund's ``status`` is
    ``loaded``, ``skipped`` (no dates to request) or ``failed``.
    """
    return run_sync(
        Warehouse.for_job(spark, data_dir, output_dir), today, backfill_start
    )


def _drop_already_appended(
    quotes_df: DataFrame, prices_table: Table, min_fetched_at: Column
) -> DataFrame:
    """Drop quotes with a mismatched ticker that an earlier run appended from the same fetch.

    These rows do not advance the requested fund's high-water mark, so they are planned again.
    """
    is_ticker_mismatch = normalize_ticker("secid") != col("request_key")
    mismatched_df = quotes_df.filter(is_ticker_mismatch)
    if not prices_table.exists() or mismatched_df.isEmpty():
        return quotes_df
    new_mismatched_df = paging.exclude_appended_quotes(
        mismatched_df, prices_table.read().filter(col("ingested_at") >= min_fetched_at)
    )
    return quotes_df.filter(~is_ticker_mismatch).unionByName(written(new_mismatched_df))


def _build_fund_outcomes(
    plan_df: DataFrame, fetches_df: DataFrame, loaded_df: DataFrame
) -> DataFrame:
    load_stats_df = loaded_df.groupBy("request_key").agg(
        count("*").alias("rows_loaded"), F.max("day").alias("last_loaded_day")
    )
    fetch_status_df = plan_df.join(
        fetches_df.select("request_key", "is_complete"), "request_key", "left"
    )
    status = (
        when(~col("needs_request"), "skipped")
        .when(col("is_complete"), "loaded")
        .otherwise("failed")
    )
    return fetch_status_df.join(load_stats_df, "request_key", "left").select(
        "fund_ticker",
        "sync_mode",
        status.alias("status"),
        coalesce("rows_loaded", lit(0)).alias("rows_loaded"),
        coalesce("last_loaded_day", "last_day").alias("last_day"),
    )
