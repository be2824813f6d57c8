"""Process investment calculator requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundgauge.plans.calculator import calculate_investment_returns
from fundgauge.plans.monthly import build_growth_histories, load_returns
from fundgauge.plans.requests import check_investments
from fundgauge.session import written
from fundgauge.sources.warehouse import Warehouse
from fundgauge.streaming.runner import process_available_batches


def stream_calculator(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append one result per new investment request and return all results so far.

    Fund histories are materialized once, so all batches in a run see the same monthly snapshot.
    """
    warehouse = Warehouse.for_job(spark, data_dir, output_dir)
    histories_df = written(build_growth_histories(load_returns(spark, data_dir)))
    answers_table = warehouse.table("calculator_answers")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Filter to the requested funds, or even a single request would shuffle every history.
        tickers_df = (
            check_investments(batch_df).selectExpr("ticker AS fund_ticker").distinct()
        )
        requested_histories_df = histories_df.join(
            tickers_df, "fund_ticker", "left_semi"
        )
        answers_table.append(
            calculate_investment_returns(batch_df, requested_histories_df), tag
        )

    requests_df = warehouse.read_stream("calculator_requests", files_per_batch)
    process_available_batches(
        warehouse, "calculator_answers", requests_df, process_batch
    )
    return answers_table.read()
