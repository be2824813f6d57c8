"""Merge new raw rows into stored tables without reading the older raw rows again.

Besides the monthly table four tables are kept: ``clean_prices`` with each day's winning row,
``month_ends`` with each fund month's close and turnover, ``fund_calendars`` with the months that
each fund has, and ``market_months`` with the index and macro figures last merged. Only the
partitions that a batch touches are read, and only the rows that change are written.

What is recomputed follows from the batch itself, not from what it changed, and a bookmark moves
past the batch only at the very end. A merge that stopped anywhere is completed by running it again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from fundgauge.functions.dates import month_start, utc_date, utc_midnight
from fundgauge.operators.latest import join_stored_rows, change_kind
from fundgauge.operators.skew import repartition_small_scan
from fundgauge.plans import monthly
from fundgauge.plans.monthly import (
    METRIC_COLUMNS,
    MONTH_KEY,
    MONTHLY_TABLE,
    TURNOVER_COLUMN,
)
from fundgauge.plans.staging import FUND_PRICES, INDEX_PRICES, MACRO
from fundgauge.session import written
from fundgauge.settings import INDEX_TICKER, MONTHS_MERGED_SINCE, PRICES_MERGED_SINCE
from fundgauge.sources.bookmarks import Bookmark
from fundgauge.sources.tables import Table
from fundgauge.sources.warehouse import Warehouse

_PRICE_VALUE_COLUMNS = ("close_price", "volume_rub")


def merge_prices(
    warehouse: Warehouse,
    typed_batch: DataFrame,
    run_no: int | None = None,
    tag: str | None = None,
) -> None:
    """Upsert those winners of a batch into the clean prices that beat the stored rows.

    The staging rules decide, not the order of arrival, so batches may come twice or in any order.
    An upserted row notes the ``run_no`` and, in ``before_run``, the figures that this run found.
    The first batch is the starting table and belongs to no run.
    """
    table = warehouse.table("clean_prices")
    if not table.exists():
        table.replace(FUND_PRICES.winners(typed_batch), tag)
    elif tag not in table.tags():
        batch = written(FUND_PRICES.winners(typed_batch))
        stored = _read_stored_prices(table, batch, FUND_PRICES.keys)
        table.upsert(_select_rows_to_upsert(batch, stored, run_no), tag)


def merge_monthly(
    warehouse: Warehouse, typed_batch: DataFrame, market: DataFrame, source: str = ""
) -> DataFrame:
    """Apply a batch of typed prices and the current market months to the monthly table.

    Returns the rows that changed, with their ``change_kind`` and the struct ``stored`` of their
    earlier figures. ``market`` is used several times and should be cheap to read. ``source`` begins
    the tags of the changes, and says which raw rows the table stands for after them.
    """
    month_ends = warehouse.table("month_ends")
    table = warehouse.table(MONTHLY_TABLE)
    days = _merge_prices_and_read_months(warehouse.table("clean_prices"), typed_batch)
    summed = monthly.month_ends(days).select(
        *MONTH_KEY, "month_end_price", TURNOVER_COLUMN
    )
    touched = month_ends.upsert(summed)

    revised = _find_revised_months(warehouse.read("market_months"), market)
    needed = _plan_month_reads(warehouse.table("fund_calendars"), touched, revised)
    affected = needed.filter("is_affected")
    ends = month_ends.read_near(needed).join(needed, list(MONTH_KEY), "left_semi")
    redone = monthly.compute_performance(ends, market).join(
        affected, list(MONTH_KEY), "left_semi"
    )
    stored = table.read_near(affected).join(affected, list(MONTH_KEY), "left_semi")

    def compared(rows: DataFrame) -> DataFrame:
        kind = change_kind(METRIC_COLUMNS)
        return join_stored_rows(rows, stored, MONTH_KEY).withColumn("change_kind", kind)

    tag = source + uuid.uuid4().hex
    changes = compared(redone).filter("change_kind != 'unchanged'")
    upserted = table.upsert(changes.select(*MONTH_KEY, *METRIC_COLUMNS), tag)
    warehouse.table("market_months").replace(market, tag)
    return compared(upserted)


def staged_prices_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = PRICES_MERGED_SINCE,
) -> DataFrame:
    """Merge all raw prices that are new into the clean prices, a load month at a time.

    Loads before ``since`` go in as one batch, which on the first run makes the starting table.
    Returns the final table. A row's ``change_kind`` compares it with the table as it was before the
    latest run that had anything to merge, however often that run was stopped.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    arrived = Bookmark(warehouse, FUND_PRICES.raw_table, "clean_prices")
    run_no = arrived.finished_runs + arrived.has_news
    typed = FUND_PRICES.typed(repartition_small_scan(arrived.rows))
    loaded = col("ingested_at")
    is_old = loaded < utc_midnight(since)

    load_month = when(~is_old, month_start(utc_date("ingested_at")))
    months = {
        month for (month,) in arrived.rows.select(load_month).distinct().collect()
    }
    if None in months or not warehouse.table("clean_prices").exists():
        merge_prices(
            warehouse, typed.filter(is_old), run_no, f"{arrived.tag}-before-{since}"
        )
    for month in sorted(months - {None}):
        first = max(month, since)
        end = (month + timedelta(days=31)).replace(day=1)
        batch = typed.filter(
            (loaded >= utc_midnight(first)) & (loaded < utc_midnight(end))
        )
        merge_prices(warehouse, batch, run_no, f"{arrived.tag}-from-{first}")
    arrived.advance()

    merged = warehouse.read("clean_prices").withColumnRenamed("before_run", "stored")
    kind = when(col("run_no") == run_no, change_kind(_PRICE_VALUE_COLUMNS)).otherwise(
        "unchanged"
    )
    return merged.select(*FUND_PRICES.columns, "ingested_at", kind.alias("change_kind"))


def mart_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = MONTHS_MERGED_SINCE,
    index_ticker: str = INDEX_TICKER,
) -> DataFrame:
    """Merge all loads that are new into the monthly table; return the rows that changed.

    If nothing was merged here before, the table is first built from the loads before ``since``.
    Later runs go by their bookmark alone.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    source = monthly.source_tag(warehouse, index_ticker)
    arrived = Bookmark(warehouse, FUND_PRICES.raw_table, MONTHLY_TABLE)
    prices = FUND_PRICES.typed(repartition_small_scan(arrived.rows))
    index = INDEX_PRICES.read_typed(warehouse)
    macro = MACRO.read_typed(warehouse)

    def market(index_rows: DataFrame, macro_rows: DataFrame) -> DataFrame:
        staged = INDEX_PRICES.winners(index_rows), MACRO.winners(macro_rows)
        return written(monthly.build_monthly_market(*staged, index_ticker))

    is_old = col("ingested_at") < utc_midnight(since)
    first_build = f"{arrived.tag}-{since}-"
    merges = warehouse.table("market_months")
    if not merges.exists():
        old_market = market(index.filter(is_old), macro.filter(is_old))
        merge_monthly(warehouse, prices.filter(is_old), old_market, first_build)
    if any(tag.startswith(first_build) for tag in merges.tags()):
        prices = prices.filter(~is_old)
    changes = merge_monthly(warehouse, prices, market(index, macro), source)
    arrived.advance()
    return changes.select(
        *MONTH_KEY,
        *METRIC_COLUMNS,
        "change_kind",
        col("stored.nominal_return").alias("old_nominal_return"),
        col("stored.real_return").alias("old_real_return"),
    )


def _merge_prices_and_read_months(table: Table, typed_batch: DataFrame) -> DataFrame:
    """As :func:`merge_prices`; also returns all days of the touched months, from the same scan."""
    batch = FUND_PRICES.winners(typed_batch)
    if not table.exists():
        return table.replace(batch)
    batch = written(batch)
    stored = written(_read_stored_prices(table, batch, MONTH_KEY))
    improved = table.upsert(_select_rows_to_upsert(batch, stored))
    return stored.join(improved, list(FUND_PRICES.keys), "left_anti").unionByName(
        improved
    )


def _read_stored_prices(
    table: Table, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The clean prices of a batch's fund days or fund months. Only their partitions are read."""
    month = {"report_month": month_start("trade_date")}
    stored = table.read_near(batch).withColumns(month)
    return stored.join(batch.withColumns(month), list(keys), "left_semi").drop(*month)


def _select_rows_to_upsert(
    batch: DataFrame, stored: DataFrame, run_no: int | None = None
) -> DataFrame:
    """The winners of a batch that are new or beat the stored row of their day."""
    precedence = FUND_PRICES.precedence
    this_run = lit(run_no).cast("int")
    beats_stored = struct(*precedence) > struct(
        *(f"stored.{name}" for name in precedence)
    )
    before_run = when(col("stored.run_no") == this_run, col("stored.before_run")).when(
        isnotnull("stored"),
        struct(*(f"stored.{name}" for name in _PRICE_VALUE_COLUMNS)),
    )
    rivals = join_stored_rows(batch, stored, FUND_PRICES.keys)
    return rivals.filter(isnull("stored") | beats_stored).select(
        *batch.columns, this_run.alias("run_no"), before_run.alias("before_run")
    )


def _find_revised_months(before: DataFrame, after: DataFrame) -> list[date]:
    """The months, at most all of the calendar's, whose row is not the same in both tables."""
    versions = before.unionByName(after).groupBy(*after.columns).count()
    return sorted({row.report_month for row in versions.filter("count = 1").collect()})


def _plan_month_reads(
    calendars: Table, touched: DataFrame, revised: list[date]
) -> DataFrame:
    """Enter the ``touched`` fund months in the calendars, and list the month ends that are needed.

    A month ``is_affected`` if it is touched, follows a touched one, or has ``revised`` market
    figures. The month before an affected one is needed too, however long ago that was.
    """
    no_months = array().cast("array<date>")
    reached = written(
        touched.groupBy("fund_ticker")
        .agg(collect_list("report_month").alias("touched"))
        .join(calendars.read().toDF("fund_ticker", "known"), "fund_ticker", "full")
        .withColumns({name: coalesce(name, no_months) for name in ("touched", "known")})
        .withColumn("months", sort_array(array_union("known", "touched")))
        .withColumn(
            "revised", array_intersect("months", lit(revised).cast("array<date>"))
        )
        .filter("size(touched) + size(revised) > 0")
    )
    calendars.upsert(reached.filter("months != known").select("fund_ticker", "months"))
    affected = """filter(months, (month, place) -> array_contains(revised, month)
        OR array_contains(touched, month) OR array_contains(touched, get(months, place - 1)))"""
    needed = """filter(months, (month, place) ->
        array_contains(affected, month) OR array_contains(affected, get(months, place + 1)))"""
    return written(
        reached.withColumn("affected", expr(affected))
        .withColumn("report_month", explode(expr(needed)))
        .selectExpr(*MONTH_KEY, "array_contains(affected, report_month) AS is_affected")
    )
