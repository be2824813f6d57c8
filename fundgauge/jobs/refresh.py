"""The daily refresh job."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundgauge.jobs.ingest import INDEX_FEED, load_macro, load_quotes, load_registry
from fundgauge.jobs.publish import publish_checks, publish_monthly, publish_staged
from fundgauge.jobs.sync import run_sync
from fundgauge.plans.monthly import source_tag
from fundgauge.plans.staging import STAGING_SPECS
from fundgauge.session import run_concurrently
from fundgauge.settings import AS_OF, BACKFILL_START, INDEX_TICKER
from fundgauge.sources.warehouse import Warehouse


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = AS_OF,
    backfill_start: date = BACKFILL_START,
    index_ticker: str = INDEX_TICKER,
) -> DataFrame:
    """Load all four feeds, publish the monthly table, run quality checks and return the table.

    The price sync uses the updated registry, so newly listed funds are backfilled and delisted funds
    keep their history. The staged tables are stored, so the raw rows are cleaned once for both the
    monthly table and the checks. Failed tickers, fetches and checks are recorded in the journal and
    do not block publication. Every step is atomic and idempotent, so an interrupted job can be rerun.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)

    def load_funds() -> None:
        load_registry(warehouse)
        run_sync(warehouse, today, backfill_start)

    run_concurrently(
        spark,
        load_funds,
        lambda: load_quotes(warehouse, INDEX_FEED, index_ticker),
        lambda: load_macro(warehouse),
    )
    tag_prefix = source_tag(warehouse, index_ticker)
    staged_dfs = run_concurrently(
        spark, *(partial(publish_staged, warehouse, spec) for spec in STAGING_SPECS)
    )
    published_df = publish_monthly(
        warehouse, dict(zip(STAGING_SPECS, staged_dfs)), tag_prefix, index_ticker
    )
    publish_checks(warehouse)
    return published_df
