"""Publish the staged tables, the monthly table and the data quality report."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if, inline

from fundgauge.jobs.journal import record_step
from fundgauge.plans.monthly import (
    MONTHLY_INPUTS,
    MONTHLY_TABLE,
    build_monthly_market,
    build_monthly_table,
    source_tag,
)
from fundgauge.plans.quality import run_staging_checks
from fundgauge.plans.staging import (
    FUND_INFO,
    FUND_PRICES,
    INDEX_PRICES,
    MACRO,
    STAGING_SPECS,
    StagingSpec,
)
from fundgauge.settings import INDEX_TICKER
from fundgauge.sources.warehouse import Warehouse


class MalformedValueError(ValueError):
    """Raised in strict mode when a raw value cannot be parsed as the expected date or number."""


class _ObservedStaging:
    """A staged DataFrame with an observation that counts rejected raw rows during execution."""

    def __init__(self, warehouse: Warehouse, staging: StagingSpec) -> None:
        self._warehouse = warehouse
        self._name = staging.raw_table
        self._typed = staging.read_contenders(warehouse)
        self._seen = Observation()
        observed_df = self._typed.observe(
            self._seen, count_if("is_unreadable").alias("unreadable")
        )
        self.rows = staging.staged(observed_df)

    def report(self) -> None:
        """Record the rejected row count in the journal. Call after an action has run on ``rows``."""
        try:
            rejected_count = self._seen.get["unreadable"]
        except (Py4JJavaError, KeyError):
            # Spark drops the observed metrics when it prunes an empty or unused plan branch.
            rejected_count = self._typed.filter("is_unreadable").count()
        record_step(
            self._warehouse,
            "stage",
            self._name,
            rejected_count > 0,
            unreadable_rows=rejected_count,
        )


def create_staged_views(warehouse: Warehouse) -> None:
    """Register the four staged tables as temporary views over the rows loaded so far."""
    for staging in STAGING_SPECS:
        staging.read(warehouse).createOrReplaceTempView(staging.name)


def require_parseable(warehouse: Warehouse, staging: StagingSpec) -> None:
    """Raise :class:`MalformedValueError` if staging would reject any row as malformed."""
    errors_df = staging.set_aside(warehouse.read(staging.raw_table)).select(
        inline("faults")
    )
    if error := errors_df.first():
        raise MalformedValueError(
            f"{staging.raw_table}.{error.column_name} holds the unreadable text {error.bad_text!r}"
        )


def publish_staged(warehouse: Warehouse, staging: StagingSpec) -> DataFrame:
    """Write one staged table, record its rejected row count and return the published table."""
    tag = staging.source_tag(warehouse) + uuid.uuid4().hex
    observed = _ObservedStaging(warehouse, staging)
    published_df = warehouse.table(staging.name).replace(observed.rows, tag)
    observed.report()
    return published_df


def publish_monthly(
    warehouse: Warehouse,
    staged_dfs: Mapping[StagingSpec, DataFrame],
    tag_prefix: str,
    index_ticker: str,
) -> DataFrame:
    """Build and write the monthly table from staged inputs, and return the published table.

    ``tag_prefix`` is the :func:`source_tag` captured before the inputs were read. Readers see the
    previous version until the new one is complete.
    """
    market_df = build_monthly_market(
        staged_dfs[INDEX_PRICES], staged_dfs[MACRO], index_ticker
    )
    monthly_df = build_monthly_table(staged_dfs[FUND_PRICES], market_df)
    return warehouse.table(MONTHLY_TABLE).replace(
        monthly_df, tag_prefix + uuid.uuid4().hex
    )


def rebuild_monthly(
    warehouse: Warehouse, index_ticker: str = INDEX_TICKER, strict: bool = False
) -> DataFrame:
    """Run :func:`publish_monthly` in one pass over the raw tables, without storing staged rows.

    Malformed rows are skipped and reported; with ``strict`` they fail the build instead.
    """
    if strict:
        for staging in MONTHLY_INPUTS:
            require_parseable(warehouse, staging)
    tag_prefix = source_tag(warehouse, index_ticker)
    observed_inputs = {
        staging: _ObservedStaging(warehouse, staging) for staging in MONTHLY_INPUTS
    }
    staged_dfs = {
        staging: observed.rows for staging, observed in observed_inputs.items()
    }
    published_df = publish_monthly(warehouse, staged_dfs, tag_prefix, index_ticker)
    for observed in observed_inputs.values():
        observed.report()
    return published_df


def run_checks(warehouse: Warehouse) -> DataFrame:
    """Run every data quality check on the staged form of the current raw tables."""
    return run_staging_checks(
        *(staging.read(warehouse) for staging in (FUND_INFO, FUND_PRICES, MACRO))
    )


def publish_checks(warehouse: Warehouse) -> DataFrame:
    """Write the results of :func:`run_checks` and record failed checks in the journal."""
    report_df = warehouse.table("quality_report").replace(run_checks(warehouse))
    qualified_name = concat_ws(".", "table_name", "column_name", "check_name")
    failure_counts = dict(
        report_df.filter("NOT passed").select(qualified_name, "failures").collect()
    )
    record_step(
        warehouse,
        "check",
        "quality_report",
        bool(failure_counts),
        failed_checks=len(failure_counts),
        **failure_counts,
    )
    return report_df


def stg_fund_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the raw registry as one typed row per fund.

    Ties within a load are broken by descending name, so the result never depends on row order.
    """
    return publish_staged(Warehouse.for_job(spark, data_dir, output_dir), FUND_INFO)


def stg_fund_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage raw fund prices as one typed row per fund and date, keeping the latest load.

    Within a load, the trading board with the higher volume takes precedence. A reloaded row with a
    missing close or a malformed value does not overwrite the earlier price.
    """
    return publish_staged(Warehouse.for_job(spark, data_dir, output_dir), FUND_PRICES)


def stg_index_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage raw index values as one typed row per index and date, keeping the latest load.

    Unlike fund prices, a newer null close overwrites the value, since the provider withdrew it.
    """
    return publish_staged(Warehouse.for_job(spark, data_dir, output_dir), INDEX_PRICES)


def stg_macro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage raw inflation and key rates as one typed row per month, keeping the latest load.

    Rates remain annual percentages. Months that were never published are not filled in.
    """
    return publish_staged(Warehouse.for_job(spark, data_dir, output_dir), MACRO)


def monthly_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_ticker: str = INDEX_TICKER,
    strict: bool = False,
) -> DataFrame:
    """Publish each fund's monthly returns and turnover, and register the staged tables as views.

    The table has one row per fund and month with a price, including unregistered funds. Rankings,
    charts and the calculator all read it. With ``strict``, malformed raw values fail the build.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    create_staged_views(warehouse)
    return rebuild_monthly(warehouse, index_ticker, strict)


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the eight data quality checks on the staged tables and publish their failure counts.

    There are five not-null checks, two uniqueness checks and a referential integrity check from
    prices to the fund registry. Failures are recorded in the journal and do not modify the data.
    """
    return publish_checks(Warehouse.for_job(spark, data_dir, output_dir))
