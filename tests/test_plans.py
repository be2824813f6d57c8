"""Check that physical plans have the properties needed to scale to large tables."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, spark_partition_id
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from fundgauge import api
from fundgauge.definitions import list_definition_names
from fundgauge.plans.staging import FUND_PRICES
from fundgauge.sources.warehouse import Warehouse
from tests.support import day, append_input_file, make_quote, utc, write_tables

REPORTS = [
    name
    for name in list_definition_names()
    if name in api.__all__
    and getattr(api, name).__module__.startswith("fundgauge.plans")
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_exchange_inputs(df):
    with contextlib.redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    return "\n".join(re.findall(r"Exchange\nInput .*", explain_output.getvalue()))


@pytest.fixture
def plans_of(spark, monkeypatch, as_on_a_cluster):
    """Return a function that combines a result's plan with those of checkpoints and writes."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plans = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def parquet_spy(writer, path):
        plans.append(get_executed_plan(writer._df) + get_exchange_inputs(writer._df))
        return original_parquet(writer, path)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda result_df: "\n".join([*plans, get_executed_plan(result_df)])


def find_price_scans(plan):
    return re.findall(r"FileScan parquet \[(.*?)\].*raw_fund_prices", plan)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_equi_joins_no_python_udfs_and_at_most_one_price_scan(
    spark, awkward_dir, plans_of, name
):
    plan = plans_of(getattr(api, name)(spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert len(find_price_scans(plan)) <= 1


def test_monthly_table_shuffles_prices_twice_after_partial_aggregation(
    spark, awkward_dir, plans_of
):
    plan = plans_of(api.monthly_performance(spark, awkward_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(.*fund_ticker", plan)) == 2
    assert re.search(r"fund_ticker.*partial_max", plan)
    assert (
        re.sub(r"#\d+", "", *find_price_scans(plan))
        == "secid,tradedate,close,value,ingested_at"
    )


def test_calculator_pushes_ticker_filter_down_to_published_table(
    spark, tmp_path, plans_of
):
    folder = write_tables(
        tmp_path, raw_fund_prices=[make_quote("AAA", "2024-01-31", 1)]
    )
    api.monthly_performance(spark, folder, folder)
    plan = get_executed_plan(
        api.calculate(spark, folder, "aaa", 1, day("2024-01-01"), day("2024-03-01"))
    )
    assert "EqualTo(fund_ticker,AAA)" in plan and not find_price_scans(plan)


def test_ranking_prunes_old_partitions_of_published_table(spark, tmp_path, plans_of):
    prices = [make_quote("AAA", f"{year}-04-30", 1) for year in range(2018, 2025)]
    folder = write_tables(tmp_path, raw_fund_prices=prices)
    assert len(api.monthly_performance(spark, folder, folder).inputFiles()) == 7
    ranking_df = api.top_funds(spark, folder, day("2024-06-18"), lookback=3)
    assert "GreaterThanOrEqual(report_month,2024-03-01)" in get_executed_plan(
        ranking_df
    )
    assert re.findall(r"partition=(\d{4})", " ".join(ranking_df.inputFiles())) == [
        "2024"
    ]


def test_benchmark_months_are_exploded_across_multiple_partitions(spark, sample_dir):
    tasks_df = api.benchmark_series(spark, sample_dir).withColumn(
        "task", spark_partition_id()
    )
    assert len(set(tasks_df.toArrow()["task"].to_pylist())) > 4


@pytest.mark.parametrize(
    "job", [api.sync_prices, api.ingest_fund_prices, api.reload_price_ranges]
)
def test_response_bodies_are_scanned_once_and_never_shuffled(
    spark, awkward_dir, plans_of, job
):
    plan = plans_of(job(spark, awkward_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*body#", plan)) == 1
    assert not re.search(r"Exchange\nInput .*body#", plan)


@pytest.mark.parametrize("job", [api.sync_prices, api.ingest_fund_prices])
def test_parallel_page_decoding_matches_single_task(
    spark, sample_dir, plans_of, monkeypatch, job
):
    single_task_rows = sorted(map(repr, job(spark, sample_dir).collect()))
    monkeypatch.setattr("fundgauge.sources.paging._PAGE_BYTES_PER_TASK", 1)
    parallel_df = job(spark, sample_dir)
    assert sorted(map(repr, parallel_df.collect())) == single_task_rows
    plan = plans_of(parallel_df)
    assert "Coalesce" in plan and not re.search(r"Exchange\nInput .*body#", plan)


def test_compaction_sorts_once_in_bounded_chunks(
    spark, tmp_path, plans_of, monkeypatch
):
    monkeypatch.setattr("fundgauge.operators.skew.ROWS_PER_PORTION", 100)
    prices = [make_quote(f"F{i}", "2024-01-02", 1) for i in range(2_000)]
    folder = write_tables(tmp_path, raw_fund_prices=prices)
    plan = plans_of(api.compact_raw_prices(spark, folder, folder))
    compacted_df = Warehouse.at(spark, folder).read("compacted_fund_prices")
    sizes = [
        size
        for _, size in compacted_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(sizes) == 2_000 and max(sizes) < 150
    assert plan.count("- Sort [") == 1


def test_new_raw_rows_invalidate_published_prices(spark, tmp_path, plans_of):
    def get_count_and_source():
        returns_df = api.daily_returns(spark, folder)
        return returns_df.count(), (
            "derived"
            if find_price_scans(get_executed_plan(returns_df))
            else "published"
        )

    folder = write_tables(
        tmp_path, raw_fund_prices=[make_quote("AAA", "2024-01-29", 1)]
    )
    api.stg_fund_prices(spark, folder, folder)
    assert get_count_and_source() == (1, "published")
    append_input_file(folder, "raw_fund_prices", [make_quote("AAA", "2024-01-30", 2)])
    assert get_count_and_source() == (2, "derived")
    api.stg_fund_prices(spark, folder, folder)
    assert get_count_and_source() == (2, "published")
    raw_table = Warehouse.at(spark, folder).table("raw_fund_prices")
    raw_table.append(raw_table.read().withColumn("secid", lit("BBB")))
    assert get_count_and_source() == (4, "derived")


def test_staging_distributes_hot_ticker_across_partitions(spark, as_on_a_cluster):
    row_id = col("id")
    raw_df = spark.range(200_000).select(
        lit("HOT").alias("secid"),
        date_from_unix_date((row_id % 1_600).cast("int"))
        .cast("string")
        .alias("tradedate"),
        row_id.cast("string").alias("close"),
        lit("1").alias("value"),
        lit(utc("2024-01-01")).alias("ingested_at"),
    )
    staged_df = FUND_PRICES.stage(raw_df).withColumn("task", spark_partition_id())
    sizes = [size for _, size in staged_df.groupBy("task").count().collect()]
    assert sum(sizes) == 1_600 and max(sizes) < 1_600 / 6
