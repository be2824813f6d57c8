"""Check that streams match batch results regardless of arrival order, batch size and restarts."""

import os

import pytest

from fundgauge import api
from fundgauge.sources.warehouse import Warehouse
from tests.brute_force import cast_metrics_to_float, extract_quotes
from tests.support import (
    assert_same_rows,
    query_definition_rows,
    make_fund,
    read_input_table,
    append_input_file,
    make_page,
    make_quote,
    rows,
    collect_as_strings,
    write_tables,
)

STREAMS = [
    (api.stream_latest_quotes, "latest_quotes"),
    (api.stream_load_monitor, "load_counts"),
    (api.stream_monthly_performance, "monthly_performance"),
    (api.stream_calculator, "investment_calculator"),
]
FEEDS = ("price_pages", "index_pages", "macro_responses")


@pytest.mark.parametrize(("stream", "name"), STREAMS)
def test_single_micro_batch_matches_batch_result(spark, sample_dir, stream, name):
    assert_same_rows(stream(spark, sample_dir), query_definition_rows(name, sample_dir))


@pytest.mark.parametrize(("stream", "name"), STREAMS)
def test_out_of_order_micro_batches_match_batch_result_after_restarts(
    spark, awkward_dir, tmp_path, with_stops, stream, name
):
    def run_stream():
        return stream(spark, awkward_dir, str(tmp_path), files_per_batch=1)

    result_df, restart_count = with_stops(run_stream, changes=2, after_commit=True)
    assert restart_count >= 2
    assert_same_rows(result_df, query_definition_rows(name, awkward_dir))


def test_responses_are_appended_exactly_once(spark, data_dir, tmp_path, with_stops):
    def run_stream():
        return api.stream_ingest_prices(
            spark, data_dir, str(tmp_path), files_per_batch=1
        )

    result_df, restart_count = with_stops(run_stream, changes=2, after_commit=True)
    assert restart_count
    assert_same_rows(
        result_df,
        cast_metrics_to_float(
            extract_quotes(read_input_table(data_dir, "price_pages"))
        ),
    )


def test_incremental_refresh_ingests_only_new_files(spark, data_dir, tmp_path):
    new_rows = {
        "raw_fund_prices": extract_quotes(read_input_table(data_dir, "price_pages")),
        "raw_index_prices": extract_quotes(
            read_input_table(data_dir, "index_pages"), "IDX"
        ),
        "raw_macro": rows(api.ingest_macro(spark, data_dir)),
    }
    folder = write_tables(
        tmp_path, **{name: read_input_table(data_dir, name) for name in new_rows}
    )
    for offset in (1, 0):
        for feed in FEEDS:
            append_input_file(folder, feed, read_input_table(data_dir, feed)[offset::2])
        api.incremental_refresh(spark, folder, folder)
    published_df = api.incremental_refresh(spark, folder, folder)

    tables = {
        name: read_input_table(data_dir, name) + new_rows[name] for name in new_rows
    }
    assert_same_rows(
        published_df, query_definition_rows("monthly_performance", data_dir, **tables)
    )
    warehouse = Warehouse.at(spark, folder)
    assert {n: warehouse.read(n).count() for n in tables} == {
        n: len(tables[n]) for n in tables
    }


def test_incremental_checks_recover_from_failure_at_every_table(
    spark, tmp_path, with_stops
):
    closes = [
        ("2024-01-02", 1),
        ("2024-01-03", 2),
        ("2024-01-03", 3),
        ("2024-01-04", None),
    ]
    folder = write_tables(
        tmp_path,
        raw_fund_info=[make_fund("A")],
        raw_fund_prices=[make_quote("GONE", "2024-01-02", 1)],
        price_pages=[make_page(1, "GONE", closes), make_page(2, "A", closes)],
    )
    report_df, restart_count = with_stops(
        lambda: api.incremental_checks(spark, folder, folder)
    )
    assert restart_count >= 5 and report_df.count() == 8
    assert collect_as_strings(report_df.filter("NOT passed")) == [
        ("stg_fund_prices", "fund_ticker", "relationships", "1", "2", "False")
    ]


def test_streams_read_appended_loads_and_files_with_old_mtimes(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_fund_prices=[make_quote("A", "2024-01-01", 8)],
        price_pages=[make_page(1, "A", [("2024-01-03", 11)])],
    )
    api.stream_ingest_prices(spark, folder, folder)
    assert collect_as_strings(
        api.stream_latest_quotes(spark, folder, folder), "day_return"
    ) == [("0.3750",)]

    append_input_file(folder, "raw_fund_prices", [make_quote("A", "2024-01-02", 10)])
    for path in (tmp_path / "raw_fund_prices.parquet").iterdir():
        os.utime(path, (1e9, 1e9))
    assert collect_as_strings(
        api.stream_latest_quotes(spark, folder, folder), "day_return"
    ) == [("0.1000",)]
