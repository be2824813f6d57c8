"""Check that full-history price reports limit shuffle volume and match staging on edge cases.

All tickers and quotes here, including the malformed ones, are synthetic test data.
"""

import pytest
from pyspark.sql.functions import spark_partition_id

from fundgauge import api
from fundgauge.operators.latest import repartition_candidates, latest_per_key
from fundgauge.plans.feeds import diff_feed_against_stored
from fundgauge.plans.staging import FUND_PRICES
from fundgauge.session import written
from tests.support import (
    make_arrow_table,
    day,
    make_fund,
    make_page,
    make_quote,
    collect_as_strings,
    write_tables,
)

TICKERS = [f"F{i}" for i in range(40)]
DAYS = [
    f"2024-{month:02}-{day_no:02}" for month in range(1, 6) for day_no in range(1, 21)
]
QUOTES = [
    make_quote(ticker, date, 10, 1, loaded=date) for ticker in TICKERS for date in DAYS
]


def collect_shuffle_stats(df):
    """Execute a DataFrame and return the column names and row count of each shuffle."""
    df.collect()
    stats = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            stats.append((list(node.schema().fieldNames()), row_count))
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return stats


def format_sorted_rows(df, *columns):
    return sorted(
        " ".join(value or "-" for value in row)
        for row in collect_as_strings(df, *columns)
    )


@pytest.fixture(params=[0, 4, 10_000], ids=["all hot", "some hot", "none hot"])
def any_hot_tickers(request, monkeypatch):
    monkeypatch.setattr("fundgauge.operators.skew.ROWS_PER_KEY", request.param)


@pytest.mark.parametrize("hot_key", ["'HOT'", "NULL"])
def test_hot_key_is_deduplicated_before_repartitioning(spark, as_on_a_cluster, hot_key):
    df = spark.range(40_000).selectExpr(
        f"if(id < 800, string(id), {hot_key}) AS key",
        "id % 2 AS day",
        "id",
        "id < 39999 AS is_ok",
    )
    candidates_df = repartition_candidates(df, ["key", "day"], ["id"], "is_ok")
    sizes = [
        size
        for _, size in candidates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 802 and max(sizes) < 200
    latest_df = latest_per_key(candidates_df, ["key", "day"], ["id"], "is_ok").filter(
        "id >= 800"
    )
    assert format_sorted_rows(latest_df, "day", "id") == ["0 39998", "1 39997"]


def test_point_in_time_mart_shuffles_each_price_once(spark, tmp_path, as_on_a_cluster):
    snapshots_df = api.mart_as_known_at(
        spark, write_tables(tmp_path, raw_fund_prices=QUOTES)
    )
    assert sum(
        row_count for _, row_count in collect_shuffle_stats(snapshots_df)
    ) == len(QUOTES)


def test_point_in_time_mart_handles_edge_cases(spark, tmp_path, any_hot_tickers):
    prices = [
        *[make_quote("A", "2024-01-31", 100, 1, loaded="2024-02-01")] * 2,
        make_quote("A", "2024-01-31", "n/a", 9, loaded="2024-02-02"),
        make_quote("A", "2024-01-31", None, 9, loaded="2024-03-02"),
        make_quote("A", "2024-02-28", 110, 2, loaded="2024-02-29"),
        make_quote("A", "2024-02-28", 999, None, loaded="2024-02-29"),
        make_quote(" a", "2024-02-28", 120, 3, loaded="2024-03-01"),
        {**make_quote("A", "2024-02-28", 500, 9), "ingested_at": None},
        make_quote("B", "2024-02-30", 1, 1, loaded="2024-02-01"),
        make_quote(None, "2024-01-31", 10, loaded="2024-02-01"),
        make_quote(None, "2024-02-27", 20, loaded="2024-03-05"),
        {**make_quote(None, "2024-02-28", 30), "ingested_at": None},
    ]
    folder = write_tables(tmp_path, files=2, raw_fund_prices=prices)
    as_of_dates = [
        day("2024-04-01"),
        day("2024-03-01"),
        day("2024-04-01"),
        day("2020-01-01"),
    ]
    snapshots_df = api.mart_as_known_at(spark, folder, as_of_dates)
    assert format_sorted_rows(
        snapshots_df.drop("index_return", "real_return", "alpha_vs_index", "key_rate")
    ) == [
        "2024-03-01 - 2024-01-01 - - False",
        "2024-03-01 A 2024-01-01 - 1.00 False",
        "2024-03-01 A 2024-02-01 0.1000 2.00 True",
        "2024-04-01 - 2024-01-01 - - False",
        "2024-04-01 - 2024-02-01 1.0000 - True",
        "2024-04-01 A 2024-01-01 - 1.00 False",
        "2024-04-01 A 2024-02-01 0.2000 3.00 False",
    ]
    assert api.mart_as_known_at(spark, folder, []).isEmpty()


def test_lineage_returns_shuffle_each_price_once_and_only_linked_closes(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    stats = []

    def written_spy(df):
        stats.extend(collect_shuffle_stats(df))
        return written(df)

    monkeypatch.setattr("fundgauge.plans.lineage.written", written_spy)
    linked_funds = [make_fund(ticker, isin="X1") for ticker in ("F1", "NEW")]
    prices = [*QUOTES, make_quote("NEW", "2024-05-31", 10)]
    folder = write_tables(tmp_path, raw_fund_info=linked_funds, raw_fund_prices=prices)
    stats.extend(collect_shuffle_stats(api.lineage_returns(spark, folder)))
    assert sum(
        row_count for columns, row_count in stats if "trade_date" in columns
    ) == len(prices)
    assert (
        sum(row_count for columns, row_count in stats if "closes" in columns) == 5 + 1
    )
    assert max(row_count for columns, row_count in stats if "holder" in columns) == 1


def test_lineage_returns_handle_edge_cases(spark, tmp_path, any_hot_tickers):
    registry = [
        make_fund("OLD", isin="X1"),
        *[make_fund("NEW", isin="x1")] * 2,
        make_fund("SOLE"),
        make_fund(None),
    ]
    prices = [
        *[make_quote("OLD", "2024-01-31", 100, 1)] * 2,
        make_quote("OLD", "2024-02-10", 50, 9),
        make_quote("old ", "2024-02-10", 110, 2, loaded="2024-05-02"),
        make_quote("OLD", "2024-02-20", "n/a", 9),
        make_quote("NEW", "2024-02-11", None, 9),
        make_quote("NEW", "2024-02-12", 10),
        {**make_quote("NEW", "2024-02-12", 99, 9), "ingested_at": None},
        make_quote("NEW", "2024-02-28", 12, 3),
        *(
            make_quote(ticker, "2024-01-31", 4)
            for ticker in ("SOLE", "UNLISTED", None, None)
        ),
        *(
            make_quote(ticker, "2024-03-29", 5, 1)
            for ticker in ("SOLE", "UNLISTED", None, None)
        ),
    ]
    folder = write_tables(
        tmp_path, files=2, raw_fund_info=registry, raw_fund_prices=prices
    )
    returns_df = api.lineage_returns(spark, folder)
    assert format_sorted_rows(
        returns_df.drop("index_return", "real_return", "alpha_vs_index", "key_rate")
    ) == [
        "- 2024-01-01 - - -",
        "- 2024-03-01 - 0.2500 1.00",
        "NEW 2024-01-01 OLD - 1.00",
        "NEW 2024-02-01 NEW 0.3200 5.00",
        "SOLE 2024-01-01 SOLE - -",
        "SOLE 2024-03-01 SOLE 0.2500 1.00",
        "UNLISTED 2024-01-01 UNLISTED - -",
        "UNLISTED 2024-03-01 UNLISTED 0.2500 1.00",
    ]


def test_reconciliation_does_not_shuffle_prices_older_than_feed(
    spark, tmp_path, as_on_a_cluster
):
    pages = [
        make_page(1, "F1", [("2024-05-19", 11)]),
        make_page(2, "F2", [("2024-04-25", 12)]),
    ]
    folder = write_tables(tmp_path, raw_fund_prices=QUOTES, price_pages=pages)
    diff_df = api.feed_reconciliation(spark, folder)
    assert max(
        row_count for _, row_count in collect_shuffle_stats(diff_df)
    ) == 2 + 20 + len(pages)
    assert format_sorted_rows(diff_df, "fund_ticker", "finding") == [
        "F1 revised",
        "F2 missing",
    ]


@pytest.mark.parametrize("one_bucket", [False, True])
def test_reconciliation_handles_edge_cases(spark, monkeypatch, one_bucket):
    if one_bucket:
        monkeypatch.setattr("fundgauge.plans.feeds._TICKER_BUCKETS", 1)
    stored = [
        *[make_quote("A", "2024-01-02", 1), make_quote("A", "2024-01-03", 2)] * 2,
        make_quote(" a", "2024-01-03", 3, loaded="2024-05-02"),
        make_quote("A", "2024-03-01", 4),
        make_quote("A", "2024-04-01", None),
        make_quote("A", "2024-04-02", "n/a"),
        make_quote("ENDED", "2024-01-04", 1),
        make_quote("UNFED", "2024-01-04", 1),
        make_quote(None, "2024-01-02", 1, 5),
        make_quote(None, "2025-01-02", 1),
    ]
    feed = [
        *[make_quote("A", "2024-01-02", 1), make_quote("A", "2024-01-03", 2)] * 2,
        make_quote("A", "2024-02-01", 5),
        make_quote("A", "2024-02-30", 5),
        make_quote("A", "2024-03-15", 6),
        make_quote("ENDED", "2024-01-05", 1),
        make_quote("UNSTORED", "2024-01-02", 1),
        make_quote(None, "2023-12-29", 7),
        make_quote(None, "2024-01-02", 1),
    ]
    raw_dfs = (
        spark.createDataFrame(make_arrow_table("raw_fund_prices", quotes))
        for quotes in (stored, feed)
    )
    stored, feed = map(FUND_PRICES.stage, raw_dfs)
    assert format_sorted_rows(diff_feed_against_stored(stored, feed)) == [
        "- 2023-12-29 missing - 7.0000 - -",
        "- 2024-01-02 revised 1.0000 1.0000 5.00 -",
        "A 2024-01-03 revised 3.0000 2.0000 - -",
        "A 2024-02-01 missing - 5.0000 - -",
    ]
    assert diff_feed_against_stored(stored, feed.limit(0)).isEmpty()
    assert diff_feed_against_stored(stored.limit(0), feed).isEmpty()


@pytest.mark.parametrize("job", [api.stg_fund_prices, api.compact_raw_prices])
def test_published_and_compacted_prices_produce_same_reports(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr("fundgauge.operators.skew.ROWS_PER_KEY", 1)
    prices = [
        make_quote("A", "2024-01-31", 4),
        make_quote("A", "2024-02-05", 5),
        make_quote("B", "2024-02-06", 9),
    ]
    folder = write_tables(
        tmp_path,
        raw_fund_info=[make_fund("A", isin="X1"), make_fund("B", isin="X1")],
        raw_fund_prices=prices,
        price_pages=[make_page(1, "A", [("2024-02-01", 6)])],
    )
    job(spark, folder, folder)
    assert format_sorted_rows(api.feed_reconciliation(spark, folder)) == [
        "A 2024-02-01 missing - 6.0000 - -"
    ]
    returns_df = api.lineage_returns(spark, folder)
    assert format_sorted_rows(returns_df, "source_ticker", "nominal_return") == [
        "A -",
        "B 0.2500",
    ]
