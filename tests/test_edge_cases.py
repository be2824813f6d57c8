"""Edge-case tests that check one rule each on small synthetic inputs verifiable by hand."""

import math
from datetime import date, timedelta

import pytest

from fundgauge import api
from fundgauge.sources.warehouse import Warehouse
from tests.support import (
    make_fund,
    make_quote,
    rows,
    collect_as_strings,
    utc,
    write_tables,
)


def make_daily_quotes(ticker, closes, first=date(2024, 1, 1)):
    """Build quotes for consecutive days, skipping days whose close is None."""
    daily_closes = (
        (first + timedelta(offset), close) for offset, close in enumerate(closes)
    )
    return [
        make_quote(ticker, trade_date, close)
        for trade_date, close in daily_closes
        if close is not None
    ]


def months_until_may(count):
    month_indices = range(2024 * 12 + 5 - count, 2024 * 12 + 5)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]


def make_monthly_quotes(ticker, closes):
    """Build quotes for consecutive months ending in May 2024."""
    monthly_closes = zip(months_until_may(len(closes)), closes)
    return [
        make_quote(ticker, month, close)
        for month, close in monthly_closes
        if close is not None
    ]


ZERO_INFLATION_ROWS = [
    {
        "period": str(month),
        "inflation_yoy": "0",
        "key_rate": "12",
        "ingested_at": utc("2024-06-01"),
    }
    for month in months_until_may(24)
]


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_report(report, prices, **tables):
        input_dir = tmp_path_factory.mktemp("case")
        write_tables(
            input_dir, raw_fund_prices=prices, raw_macro=ZERO_INFLATION_ROWS, **tables
        )
        return report(spark, str(input_dir))

    return run_report


def make_investment_request(ticker, amount):
    period = {"from_date": date(2020, 1, 1), "to_date": date(2024, 6, 1)}
    metadata = {"request_id": 1, "requested_at": utc("2024-06-01")}
    return {
        "calculator_requests": [
            {**metadata, "ticker": ticker, "amount": amount, **period}
        ]
    }


def test_deduplication_keeps_highest_volume_board_and_ignores_invalid_reloads(run):
    board_quotes = [
        make_quote("A", "2024-01-02", 10, 5),
        make_quote(" a", "2024-01-02 00:00:00", 9, 7),
    ]
    invalid_reloads = [
        make_quote("A", "2024-01-02", close, 99, "2024-06-01")
        for close in (None, "n/a")
    ]
    staged_df = run(
        api.stg_fund_prices,
        [*board_quotes, make_quote("A", "2024-01-02", 50), *invalid_reloads],
    )
    assert collect_as_strings(staged_df) == [("A", "2024-01-02", "9.0000", "7.00")]


def test_twelve_month_ranking_requires_ten_monthly_returns(run):
    ranking_df = run(
        api.top_funds,
        make_monthly_quotes("NINE", range(1, 11))
        + make_monthly_quotes("TEN", [5] * 11),
    )
    assert collect_as_strings(ranking_df) == [
        ("1", "TEN", None, "0.0000", "0.0000", "10")
    ]


def test_total_loss_is_not_reversed_by_later_prices(run):
    prices = make_monthly_quotes("A", [100, 0, 50, 55])
    result_df = run(
        api.investment_calculator, prices, **make_investment_request("A", 200.0)
    )
    assert collect_as_strings(result_df, "months_count", "cumulative_nominal") == [
        ("2", "-1.0000")
    ]
    (plan,) = rows(run(api.savings_plan, prices, **make_investment_request("A", 200.0)))
    assert (plan["plan_value"], plan["lump_sum_value"]) == pytest.approx((110, 0))


def test_growth_curve_forward_fills_gap_then_applies_full_return(run):
    curve_df = run(
        api.fund_growth_curve, make_monthly_quotes("A", [100, 110, None, 121])
    ).orderBy("report_month")
    assert collect_as_strings(curve_df, "has_price", "nominal_pct") == [
        ("True", "0.00"),
        ("True", "10.00"),
        ("False", "10.00"),
        ("True", "21.00"),
    ]


def test_quote_on_non_trading_day_does_not_split_price_gap(run):
    index_prices = make_daily_quotes("IDX", [1, 1, None, 1, 1, 1, 1])
    gaps_df = run(
        api.price_gaps,
        make_daily_quotes("A", [5, None, 5, None, 5, None, 5]),
        raw_index_prices=index_prices,
    )
    assert sorted(collect_as_strings(gaps_df)) == [
        ("A", "2024-01-02", "2024-01-04", "2"),
        ("A", "2024-01-06", "2024-01-06", "1"),
    ]


def test_classifies_price_jumps(run):
    jumps_df = run(
        api.price_jumps, make_daily_quotes("A", [10, 100, 10, 11, 22, 23, 45, 0])
    ).orderBy("trade_date")
    assert collect_as_strings(jumps_df, "trade_date", "jump_kind") == [
        ("2024-01-02", "spike"),
        ("2024-01-03", "rebound"),
        ("2024-01-05", "shift"),
        ("2024-01-08", "open"),
    ]


def test_max_drawdown_ties_use_earliest_trough_and_its_latest_peak_date(run):
    prices = make_daily_quotes("A", [10, 9, 10, 0, 5, 10, 20, 10]) + make_daily_quotes(
        "B", [1, 1, 2]
    )
    assert sorted(collect_as_strings(run(api.max_drawdown, prices))) == [
        ("A", "-0.5000", "2024-01-03", "2024-01-05", "2024-01-06"),
        ("B", "0.0000", None, None, None),
    ]


def test_ewma_volatility_carries_across_month_boundary(run):
    result_df = run(
        api.ewma_volatility,
        make_daily_quotes("A", [100, 110, 88], first=date(2024, 1, 30)),
    )
    variances = [0.1**2, 0.94 * 0.1**2 + 0.06 * 0.2**2]
    volatilities = [
        row["volatility"] for row in rows(result_df.orderBy("report_month"))
    ]
    assert volatilities == pytest.approx(
        [math.sqrt(252 * variance) for variance in variances]
    )


def test_capture_ratios_exclude_returns_spanning_gaps(run):
    index_prices = make_monthly_quotes("IDX", [100, 125] * 8 + [100])
    prices = make_monthly_quotes("A", [1, None] + [100, 200] * 7 + [100])
    (actual,) = rows(run(api.capture_ratios, prices, raw_index_prices=index_prices))
    assert (actual["up_months"], actual["down_months"]) == (7, 7)
    assert (actual["up_capture"], actual["down_capture"]) == pytest.approx(
        (1 / 0.25, 0.5 / 0.2)
    )


def test_detects_thinly_traded_duplicate_funds_and_ignores_coincidental_matches(run):
    prices = (
        make_monthly_quotes("B", range(1, 13))
        + make_monthly_quotes("C", range(1, 13))
        + make_monthly_quotes("A", [7, 12])
    )
    assert collect_as_strings(run(api.twin_funds, prices)) == [
        ("C", "B", "12", "2023-06-01", "2024-05-01")
    ]


def test_staleness_check_ignores_future_trade_dates(run):
    index_prices = [
        make_quote("IDX", "2024-06-17", 1),
        make_quote("IDX", "2042-06-17", None),
    ]
    prices = [
        make_quote("A", "2024-06-17", 1),
        make_quote("B", "2024-06-01", 1),
        make_quote("B", "2042-06-01", 1),
    ]
    tables = {
        "raw_index_prices": index_prices,
        "raw_fund_info": [make_fund("A"), make_fund("B")],
    }
    assert collect_as_strings(run(api.stale_funds, prices, **tables)) == [
        ("B", None, "2024-06-01", "16")
    ]


def test_first_day_outlier_is_flagged_and_larger_outliers_score_higher(run):
    prices = make_daily_quotes("FIRST", [1000] + [100] * 200)
    for ticker, outlier in {"TEN": 1000, "THOUSAND": 100_000}.items():
        prices += make_daily_quotes(ticker, [100] * 100 + [outlier] + [100] * 100)
    flagged_df = run(api.quote_anomaly_scores, prices).filter("needs_review")
    by_ticker = {row["fund_ticker"]: row for row in rows(flagged_df)}
    assert flagged_df.count() == 3 and by_ticker["FIRST"]["trade_date"] == date(
        2024, 1, 1
    )
    assert (
        by_ticker["THOUSAND"]["anomaly_score"] > 2 * by_ticker["TEN"]["anomaly_score"]
    )


def test_returns_are_adjusted_for_any_split_ratio_but_not_for_crashes(run):
    ratios = [(5, 4), (11, 10), (9, 1), (12, 1), (60, 1), (250, 1), (2000, 1), (2, 7)]
    events = {f"{new}:{old}": (old / new, new / old) for new, old in ratios}
    events |= {"CRASH": (0.8, 1), "PANIC": (0.1, 1)}
    prices = [
        make_quote(
            ticker,
            date(2024, 1, 20) + timedelta(offset),
            f"{close:.4f}",
            volume=round(700 * volume_factor),
        )
        for ticker, event in events.items()
        for offset, (price_factor, volume_factor) in enumerate(
            [(1, 1)] * 20 + [event] * 20
        )
        for close in [19_800 * price_factor]
    ]
    adjusted_df = run(api.split_adjusted_returns, prices).filter(
        "adjusted_return IS NOT NULL"
    )
    expected = dict.fromkeys(events, "0.0000") | {
        "CRASH": "-0.2000",
        "PANIC": "-0.9000",
    }
    assert (
        dict(collect_as_strings(adjusted_df, "fund_ticker", "adjusted_return"))
        == expected
    )


def test_search_treats_wildcard_characters_as_literals(run):
    requests = [
        {
            "request_id": request_id,
            "requested_at": utc("2024-06-01"),
            "search_text": text,
        }
        for request_id, text in enumerate(["%", "a.c", " c 5", "_"])
    ]
    funds = [make_fund("ABC", "abc 5%"), make_fund("XYZ", "a.c"), make_fund("NONAME")]
    result_df = run(api.search_funds, [], raw_fund_info=funds, search_requests=requests)
    assert dict(collect_as_strings(result_df, "request_id", "fund_ticker")) == {
        "0": "ABC",
        "1": "XYZ",
        "2": "ABC",
    }
    assert result_df.count() == 3


def test_sync_without_registered_funds_leaves_tables_unchanged(spark, tmp_path):
    warehouse_dir = write_tables(tmp_path, raw_fund_prices=make_daily_quotes("A", [1]))
    assert api.sync_prices(spark, warehouse_dir, warehouse_dir).isEmpty()
    warehouse = Warehouse.at(spark, warehouse_dir)
    table_names = ("raw_fund_prices", "sync_outcomes", "last_days")
    assert not any(warehouse.table(name).tags() for name in table_names)
