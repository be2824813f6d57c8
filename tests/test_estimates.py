"""Test that sketch-based estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

from pyspark.sql.functions import add_months, col, desc, lit, when

from fundgauge import api
from fundgauge.plans.estimates import estimate_active_funds, find_heavy_hitters
from tests.support import day, query_definition_rows, read_input_table, rows, utc


def test_return_quantiles_are_within_error_bounds(spark, data_dir):
    returns_by_month = defaultdict(list)
    for row in query_definition_rows("daily_returns", data_dir):
        if row["daily_return"] is not None:
            returns_by_month[row["trade_date"].replace(day=1)].append(
                row["daily_return"]
            )
    actual = rows(api.approx_return_quantiles(spark, data_dir))
    counts = {row["report_month"]: row["return_count"] for row in actual}
    assert counts == {month: len(values) for month, values in returns_by_month.items()}
    for row in actual:
        values, count = (
            sorted(returns_by_month[row["report_month"]]),
            row["return_count"],
        )
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                values[min_rank - 1] - 1e-9
                <= row[column]
                <= values[max_rank - 1] + 1e-9
            )


def test_active_fund_counts_are_within_error_bounds(spark, data_dir):
    fund_months = [
        (row["report_month"], row["fund_ticker"])
        for row in query_definition_rows("fund_month_end", data_dir)
    ]
    actual = rows(api.approx_active_funds(spark, data_dir))
    assert sorted(row["report_month"] for row in actual) == sorted(
        {month for month, _ in fund_months}
    )
    for row in actual:
        for column, window_days in (
            ("funds_in_month", 1),
            ("funds_in_year", 350),
            ("funds_ever", 10**6),
        ):
            exact_count = len(
                {
                    ticker
                    for month, ticker in fund_months
                    if 0 <= (row["report_month"] - month).days < window_days
                }
            )
            assert abs(row[column] - exact_count) <= max(1, 0.05 * exact_count)


def test_active_fund_counts_when_cardinality_exceeds_sketch_size(spark):
    quotes_df = spark.range(300_000).select(
        col("id").cast("string").alias("fund_ticker"),
        add_months(lit(day("2024-01-15")), (col("id") % 2).cast("int")).alias(
            "trade_date"
        ),
        lit(True).alias("is_usable"),
    )
    february = estimate_active_funds(quotes_df).orderBy(desc("report_month")).first()
    assert math.isclose(february.funds_in_month, 150_000, rel_tol=0.03)
    assert math.isclose(february.funds_ever, 300_000, rel_tol=0.03)


def assert_heavy_hitters(actual, raw_rows):
    counts = Counter(
        (r["ingested_at"].date().replace(day=1), r["secid"].strip(" ").upper())
        for r in raw_rows
    )
    monthly_totals = Counter(month for month, _ in counts.elements())
    actual_by_key = {(row["load_month"], row["fund_ticker"]): row for row in actual}
    assert {
        key for key, count in counts.items() if count >= 0.02 * monthly_totals[key[0]]
    } <= set(actual_by_key)
    for key, row in actual_by_key.items():
        assert row["month_rows"] == monthly_totals[key[0]] <= 100 * counts[key]
        assert abs(row["row_estimate"] - counts[key]) <= 0.01 * row["month_rows"]


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    assert_heavy_hitters(
        rows(api.approx_heavy_tickers(spark, data_dir)),
        read_input_table(data_dir, "raw_fund_prices"),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    row_id = col("id")
    ticker = when(row_id % 50 == 0, -1).when(row_id % 3 == 0, -2).otherwise(row_id)
    raw_df = spark.range(150_000).select(
        ticker.cast("string").alias("secid"),
        lit(utc("2024-01-15")).alias("ingested_at"),
    )
    assert_heavy_hitters(rows(find_heavy_hitters(raw_df)), rows(raw_df))
