"""Tests for multi-table jobs, run both uninterrupted and with a failure before each write."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from fundgauge import api
from fundgauge.jobs.publish import MalformedValueError
from fundgauge.plans.monthly import is_published
from fundgauge.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    assert_same_rows,
    day,
    query_definition_rows,
    make_fund,
    read_input_table,
    append_input_file,
    make_quote,
    rows,
    collect_as_strings,
    utc,
    write_tables,
)

RAW_SERIES_TABLES = ("raw_fund_prices", "raw_index_prices", "raw_macro")


def get_monthly_rows_before(input_dir, cutoff):
    """Return monthly rows built from data ingested before the cutoff, keyed by ticker and month."""
    tables = {
        name: [
            row
            for row in read_input_table(input_dir, name)
            if row["ingested_at"] < utc(cutoff)
        ]
        for name in RAW_SERIES_TABLES
    }
    monthly_rows = query_definition_rows("monthly_performance", input_dir, **tables)
    return {(row["fund_ticker"], row["report_month"]): row for row in monthly_rows}


def build_refreshed_tables(spark, input_dir):
    registry = brute_force.get_latest_registry(
        read_input_table(input_dir, "registry_responses")
    )
    sync_plan = query_definition_rows("sync_plan", input_dir, raw_fund_info=registry)
    new_rows = {
        "raw_fund_prices": brute_force.simulate_sync(
            sync_plan, read_input_table(input_dir, "price_pages")
        )[1],
        "raw_index_prices": brute_force.extract_complete_quotes(
            read_input_table(input_dir, "index_pages"), "IDX"
        ),
        "raw_macro": rows(api.ingest_macro(spark, input_dir)),
    }
    return {
        "raw_fund_info": registry,
        **{
            name: read_input_table(input_dir, name) + new_rows[name]
            for name in new_rows
        },
    }


def assert_refreshed(spark, input_dir, output_dir, published_df):
    tables = build_refreshed_tables(spark, input_dir)
    assert_same_rows(
        published_df, query_definition_rows("monthly_performance", input_dir, **tables)
    )
    warehouse = Warehouse(spark, input_dir, output_dir)
    assert_same_rows(
        warehouse.read("quality_report"),
        query_definition_rows("quality_report", input_dir, **tables),
    )
    assert {name: warehouse.read(name).count() for name in tables} == {
        name: len(tables[name]) for name in tables
    }


def test_daily_refresh(spark, sample_dir, tmp_path):
    assert_refreshed(
        spark,
        sample_dir,
        str(tmp_path),
        api.daily_refresh(spark, sample_dir, str(tmp_path)),
    )


def test_daily_refresh_recovers_from_failure_at_each_table(
    spark, awkward_dir, tmp_path, with_stops
):
    published_df, failure_count = with_stops(
        lambda: api.daily_refresh(spark, awkward_dir, str(tmp_path))
    )
    assert failure_count == 18
    assert_refreshed(spark, awkward_dir, str(tmp_path), published_df)


def test_build_reports_malformed_rows_and_fails_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    published_rows = rows(api.monthly_performance(spark, awkward_dir, str(tmp_path)))
    malformed_count = sum(
        row["unreadable_rows"]
        for row in query_definition_rows("load_counts", awkward_dir)
    )
    (entry,) = (
        api.journal(spark, str(tmp_path))
        .filter("table_name = 'raw_fund_prices'")
        .collect()
    )
    assert (
        entry["figures"] == {"unreadable_rows": malformed_count}
        and entry["needs_attention"]
    )
    with pytest.raises(MalformedValueError, match="raw_fund_prices"):
        api.monthly_performance(spark, awkward_dir, str(tmp_path), strict=True)
    assert_same_rows(
        Warehouse.at(spark, str(tmp_path)).read("monthly_performance"), published_rows
    )


def test_incremental_merge_returns_changes_and_matches_full_rebuild(
    spark, data_dir, tmp_path
):
    old_rows = get_monthly_rows_before(data_dir, "2024-06-01")
    new_rows = get_monthly_rows_before(data_dir, "2100-01-01")
    expected = [
        {
            **row,
            "change_kind": "updated" if key in old_rows else "inserted",
            "old_nominal_return": old_rows.get(key, {}).get("nominal_return"),
            "old_real_return": old_rows.get(key, {}).get("real_return"),
        }
        for key, row in new_rows.items()
        if old_rows.get(key) != row
    ]
    assert_same_rows(
        api.mart_incremental_merge(spark, data_dir, str(tmp_path)), expected
    )
    assert api.mart_incremental_merge(spark, data_dir, str(tmp_path)).isEmpty()
    assert_same_rows(
        Warehouse.at(spark, str(tmp_path)).read("monthly_performance"),
        list(new_rows.values()),
    )


def test_merge_interrupted_between_tables_matches_full_rebuild(
    spark, awkward_dir, tmp_path, with_stops
):
    def run_merge():
        return api.mart_incremental_merge(spark, awkward_dir, str(tmp_path))

    _, failure_count = with_stops(run_merge, changes=2)
    assert failure_count == 11
    merged_df = Warehouse.at(spark, str(tmp_path)).read("monthly_performance")
    assert_same_rows(
        merged_df, query_definition_rows("monthly_performance", awkward_dir)
    )


def test_price_upsert_is_idempotent_across_failures_and_retries(
    spark, sample_dir, tmp_path, with_stops
):
    merged_df, failure_count = with_stops(
        lambda: api.staged_prices_upsert(spark, sample_dir, str(tmp_path)),
        4,
        after_commit=True,
    )
    assert failure_count == 5
    assert_same_rows(
        merged_df, query_definition_rows("staged_prices_upsert", sample_dir)
    )


def test_merges_resume_from_bookmark_without_skipping_loads(spark, tmp_path):
    def make_same_day_load(trade_date, close):
        return [make_quote("A", trade_date, close, loaded=trade_date)]

    warehouse_dir = write_tables(
        tmp_path / "a b", raw_fund_prices=make_same_day_load("2024-04-30", 100)
    )
    api.mart_incremental_merge(spark, warehouse_dir, warehouse_dir, day("2024-05-01"))
    api.staged_prices_upsert(
        spark, warehouse_dir, f"{tmp_path}/prices", day("2024-04-01")
    )
    append_input_file(
        warehouse_dir, "raw_fund_prices", make_same_day_load("2024-05-31", 200)
    )
    append_input_file(
        warehouse_dir, "raw_fund_prices", make_same_day_load("2024-06-03", 210)
    )

    changes_df = api.mart_incremental_merge(
        spark, warehouse_dir, warehouse_dir, day("2024-06-01")
    )
    assert sorted(collect_as_strings(changes_df, "nominal_return")) == [
        ("0.0500",),
        ("1.0000",),
    ]
    assert is_published(Warehouse.at(spark, warehouse_dir))
    prices_df = api.staged_prices_upsert(
        spark, warehouse_dir, f"{tmp_path}/prices", day("2024-06-01")
    )
    change_kinds = collect_as_strings(prices_df.orderBy("trade_date"), "change_kind")
    assert change_kinds == [("unchanged",), ("inserted",), ("inserted",)]


def test_merge_prunes_files_for_fund_reload_and_daily_load(
    spark, tmp_path, monkeypatch
):
    def make_price_history(ticker, base_close, ingested_at):
        trade_dates = [
            f"{year}-{month}-15" for year in range(2018, 2024) for month in ("03", "09")
        ]
        return [
            make_quote(ticker, trade_date, base_close + n, loaded=ingested_at)
            for n, trade_date in enumerate(trade_dates)
        ]

    tickers = [f"F{i}" for i in range(40)]
    initial_prices = [
        row
        for ticker in tickers
        for row in make_price_history(ticker, 10, "2024-01-01")
    ]
    warehouse_dir = write_tables(tmp_path, raw_fund_prices=initial_prices)
    api.mart_incremental_merge(spark, warehouse_dir, warehouse_dir)
    existing_files = {
        path.as_uri().replace("%3D", "=") for path in tmp_path.glob("**/*.parquet")
    }
    daily_load = [
        make_quote(ticker, "2023-10-02", 50, loaded="2024-06-02") for ticker in tickers
    ]
    append_input_file(
        warehouse_dir,
        "raw_fund_prices",
        make_price_history("F0", 20, "2024-06-02") + daily_load,
    )

    scanned_files = set()
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        scanned_files.update(existing_files.intersection(writer._df.inputFiles()))
        return original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    api.mart_incremental_merge(spark, warehouse_dir, warehouse_dir)
    for table in ("clean_prices", "month_ends", "monthly_performance"):
        scanned_count, total_count = (
            sum(f"/{table}/" in file for file in files)
            for files in (scanned_files, existing_files)
        )
        assert 0 < scanned_count < 0.3 * total_count
    assert not any("raw_fund_prices" in file for file in scanned_files)
    merged_df = Warehouse.at(spark, warehouse_dir).read("monthly_performance")
    assert_same_rows(
        merged_df, query_definition_rows("monthly_performance", warehouse_dir)
    )


def test_reports_ignore_stale_monthly_table(spark, tmp_path):
    prices = [make_quote("A", "2024-04-30", 100), make_quote("A", "2024-05-30", 110)]
    warehouse_dir = write_tables(
        tmp_path, raw_fund_info=[make_fund("A")], raw_fund_prices=prices
    )
    api.monthly_performance(spark, warehouse_dir, warehouse_dir, index_ticker="OTHER")
    assert not is_published(Warehouse.at(spark, warehouse_dir))
    api.monthly_performance(spark, warehouse_dir, warehouse_dir)
    append_input_file(
        warehouse_dir, "raw_fund_prices", [make_quote("A", "2024-05-31", 220)]
    )
    assert collect_as_strings(
        api.return_reconciliation(spark, warehouse_dir), "reconciles"
    ) == [("True",)]
    fact_sheets_df = api.fund_fact_sheets(spark, warehouse_dir)
    assert collect_as_strings(fact_sheets_df, "last_close", "cumulative_nominal") == [
        ("220.0000", "1.2000")
    ]


def test_monthly_table_point_in_time_snapshots(spark, data_dir):
    current_rows = get_monthly_rows_before(data_dir, "2100-01-01")
    return_columns = ("nominal_return", "index_return", "real_return")
    expected = [
        {
            "known_at": utc(cutoff).date(),
            **row,
            "restated": any(
                row[name] not in (None, current_rows[key][name])
                for name in return_columns
            ),
        }
        for cutoff in ("2023-07-01", "2024-01-01", "2024-04-01")
        for key, row in get_monthly_rows_before(data_dir, cutoff).items()
    ]
    assert_same_rows(api.mart_as_known_at(spark, data_dir), expected)


def test_compaction_preserves_staging_and_sync_plan(spark, data_dir, tmp_path):
    api.compact_raw_prices(spark, data_dir, str(tmp_path))
    compacted_rows = rows(
        Warehouse.at(spark, str(tmp_path)).read("compacted_fund_prices")
    )
    source_rows = {
        tuple(row.items()) for row in read_input_table(data_dir, "raw_fund_prices")
    }
    assert {tuple(row.items()) for row in compacted_rows} < source_rows
    for name in ("stg_fund_prices", "sync_plan"):
        assert_same_rows(
            query_definition_rows(name, data_dir, raw_fund_prices=compacted_rows),
            query_definition_rows(name, data_dir),
        )


def test_compaction_keeps_same_rows_with_skew_handling(spark, tmp_path, monkeypatch):
    def run_compaction():
        counts = rows(api.compact_raw_prices(spark, warehouse_dir, warehouse_dir))
        return counts, rows(
            Warehouse.at(spark, warehouse_dir).read("compacted_fund_prices")
        )

    # The malformed close prices and dates are synthetic test data.
    prices = [
        make_quote(secid, trade_date, close, loaded=ingested_at)
        for i in range(40)
        for secid, trade_date in (
            (f"F{i}", "2024-01-02"),
            (f" f{i}", "2024-01-02 00:00:00"),
        )
        for close, ingested_at in (
            (1, "2024-01-03"),
            ("junk", "2024-01-04"),
            (None, "2024-01-05"),
        )
    ]
    prices += [
        make_quote("HOT", trade_date, n % 7)
        for n in range(200)
        for trade_date in ("2024-01-02", "junk")
    ]
    prices += [
        make_quote(None, "2024-01-02", 1),
        make_quote("IDLE", "2024-01-02", None),
    ] * 2
    warehouse_dir = write_tables(tmp_path, files=3, raw_fund_prices=prices)
    baseline = run_compaction()
    monkeypatch.setattr("fundgauge.operators.skew.ROWS_PER_PORTION", 50)
    for actual, expected in zip(run_compaction(), baseline):
        assert len(actual) == 43
        assert_same_rows(actual, expected)


def test_staging_reads_compacted_table_and_new_files(spark, tmp_path):
    reloaded_prices = [
        make_quote("A", "2024-01-02", close, loaded=f"2024-01-0{close}")
        for close in (3, 4)
    ]
    warehouse_dir = write_tables(tmp_path, raw_fund_prices=reloaded_prices)
    (original_file,) = tmp_path.glob("raw_fund_prices.parquet/*")
    api.compact_raw_prices(spark, warehouse_dir, warehouse_dir)
    append_input_file(
        warehouse_dir, "raw_fund_prices", [make_quote("A", "2024-01-03", 5)]
    )
    returns_df = api.daily_returns(spark, warehouse_dir)
    assert sorted(collect_as_strings(returns_df, "close_price")) == [
        ("4.0000",),
        ("5.0000",),
    ]
    assert original_file.as_uri() not in returns_df.inputFiles()


def test_quarantine_preserves_full_source_rows(spark, awkward_dir, tmp_path):
    api.cast_rejects(spark, awkward_dir, str(tmp_path))
    quarantined_rows = rows(Warehouse.at(spark, str(tmp_path)).read("unreadable_rows"))
    for (table,), rejected_rows in brute_force.group_records(
        quarantined_rows, "table_name"
    ).items():
        source_rows = read_input_table(awkward_dir, table)
        for row in rejected_rows:
            assert {name: row[name] for name in source_rows[0]} in source_rows
            assert all(
                row[error["column_name"]] == error["bad_text"]
                for error in row["faults"]
            )
