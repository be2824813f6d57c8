"""Report tests on a small synthetic market, with expected values hand-calculated from the specs.

Prices run from December 2022 to May 2024, so a fund has at most seventeen monthly returns. There is
no inflation, and the key rate is 12%, one percent a month.

- IDX rises 25% in odd months and falls 20% in even months. Its last close is null.
- ZIG and its unregistered copy TWIN double in odd months and halve in even months.
- FLAT has a constant price.
- GAP stays at 100, has no price in March 2024, and then closes at 110 and 121.
- NEW starts at 50 in April 2024 and falls to 40.
"""

import math
from datetime import date

import pytest

from fundgauge import api
from tests.support import (
    day,
    make_fund,
    make_quote,
    rows,
    collect_as_strings,
    utc,
    write_tables,
)

MONTHS = [date(2022 + (11 + n) // 12, (11 + n) % 12 + 1, 1) for n in range(18)]
CLOSES = {
    "ZIG": [100, 200] * 9,
    "TWIN": [100, 200] * 9,
    "FLAT": [100] * 18,
    "GAP": [100] * 15 + [None, 110, 121],
    "NEW": [None] * 16 + [50, 40],
}
TURNOVER = {"ZIG": 10, "TWIN": None, "FLAT": 30, "GAP": 0, "NEW": 10}


def build_request_records(*request_params, requested_at="2024-06-18"):
    return [
        {"request_id": request_id, "requested_at": utc(requested_at), **params}
        for request_id, params in enumerate(request_params, 1)
    ]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    index_closes = [100, 125] * 8 + [100, None]
    rates = {"inflation_yoy": "0", "key_rate": "12", "ingested_at": utc("2024-06-01")}
    date_range = {"from_date": day("2024-02-01"), "to_date": day("2024-05-31")}
    return write_tables(
        tmp_path_factory.mktemp("market"),
        raw_fund_info=[
            make_fund("ZIG", "Zig", listlevel="1"),
            make_fund("FLAT"),
            make_fund("GAP", listlevel="1"),
        ],
        raw_fund_prices=[
            make_quote(ticker, month, close, TURNOVER[ticker])
            for ticker, closes in CLOSES.items()
            for month, close in zip(MONTHS, closes)
            if close
        ],
        raw_index_prices=[
            make_quote("IDX", month, close)
            for month, close in zip(MONTHS, index_closes)
        ],
        raw_macro=[{"period": str(month), **rates} for month in MONTHS],
        ranking_requests=build_request_records(
            {"lookback_months": 2}, {"top_n": 1}, {"lookback_months": 0}
        ),
        chart_requests=build_request_records(
            {"tickers": "zig,GAP,ZIG", **date_range}, {"tickers": "ZIG,TWIN,FLAT"}
        ),
        calculator_requests=build_request_records(
            {"ticker": "GAP", "amount": 100.0, **date_range},
            {"ticker": "X", "amount": 1.0, **date_range},
        ),
    )


@pytest.fixture(scope="module")
def days(tmp_path_factory):
    """Daily quotes where fund A has two boards, a reverted revision, a gap and a zero close."""
    prices = [
        make_quote("A", "2024-01-29", 10, 500, high=11, low=9, volume=50),
        make_quote("A", "2024-01-30", 12, 240, open=10, high=13, low=10, volume=20),
        make_quote(" a", "2024-01-30", 12, 240, open=11, high=11, low=12, volume=-1),
        make_quote("A", "2024-01-29", 8, 500, "2024-05-02"),
        make_quote("A", "2024-01-29", 8, 500, "2024-05-03"),
        make_quote(
            "A", "2024-01-29", 10, 500, "2024-05-04", open=" ", low=9.5, volume=50
        ),
        make_quote("A", "2024-02-01", 0),
        make_quote("A", "2024-02-03", 6, 60),
        make_quote("A", "2024-02-30", None),
        *(
            make_quote("B", f"2024-03-{n:02d}", n, n if n % 2 else None)
            for n in range(1, 22)
        ),
    ]
    index_prices = [
        make_quote("IDX", f"2024-{month_day}", 1)
        for month_day in ("01-29", "01-30", "01-31", "02-02")
    ]
    return write_tables(
        tmp_path_factory.mktemp("days"),
        raw_fund_prices=prices,
        raw_index_prices=index_prices,
    )


def format_matching_rows(df, condition="true"):
    """Return the matching rows as sorted, space-separated strings, with nulls shown as "-"."""
    matching_rows = collect_as_strings(df.filter(condition))
    return sorted(
        " ".join("-" if value is None else value for value in row)
        for row in matching_rows
    )


def figures(df, key_columns=1):
    records = (tuple(row.values()) for row in rows(df))
    return {
        " ".join(map(str, record[:key_columns])): record[key_columns:]
        for record in records
    }


def test_top_funds_by_request(spark, market):
    assert format_matching_rows(api.top_funds_by_request(spark, market)) == [
        "1 1 GAP - 0.2100 0.2100 2",
        "1 2 FLAT - 0.0000 0.0000 2",
        "1 3 TWIN - 0.0000 0.0000 2",
        "1 4 ZIG Zig 0.0000 0.0000 2",
        "2 1 GAP - 0.2100 0.2100 11",
    ]


def test_ranking_tables(spark, market):
    assert format_matching_rows(
        api.ranking_tables(spark, market), "preset_months IN (3, 36) OR place = 1"
    ) == [
        "0 1 GAP  +21.0% +21.0% True",
        "12 1 GAP  +21.0% +21.0% True",
        "3 1 TWIN  +100.0% +100.0% True",
        "3 2 ZIG Zig +100.0% +100.0% True",
        "3 3 FLAT  +0.0% +0.0% True",
        "6 1 GAP  +21.0% +21.0% True",
    ]


def test_compound_by_fund(spark, market):
    assert format_matching_rows(
        api.compound_by_fund(spark, market), "lookback_months = 3"
    ) == [
        "3 FLAT 3 0.0000 0.0000 True 3",
        "3 GAP 2 0.2100 0.2100 False -",
        "3 NEW 1 -0.2000 -0.2000 False -",
        "3 TWIN 3 1.0000 1.0000 True 1",
        "3 ZIG 3 1.0000 1.0000 True 1",
    ]


def test_ranking_history(spark, market):
    assert format_matching_rows(
        api.ranking_history(spark, market), "ranking_month < '2023-12-01'"
    ) == [
        "2023-10-01 1 FLAT 0.0000 10 -",
        "2023-10-01 2 GAP 0.0000 10 -",
        "2023-10-01 3 TWIN 0.0000 10 -",
        "2023-10-01 4 ZIG 0.0000 10 -",
        "2023-11-01 1 TWIN 1.0000 11 3",
        "2023-11-01 2 ZIG 1.0000 11 4",
        "2023-11-01 3 FLAT 0.0000 11 1",
        "2023-11-01 4 GAP 0.0000 11 2",
    ]


def test_leader_follow_through(spark, market):
    assert format_matching_rows(
        api.leader_follow_through(spark, market), "ranking_month >= '2024-02-01'"
    ) == [
        "2024-02-01 3 0.6667 3 0.6667 0.2500",
        "2024-03-01 4 -0.2250 4 -0.2250 -0.2000",
        "2024-04-01 4 0.5250 5 0.3800 -",
    ]


def test_leader_curves(spark, market):
    assert format_matching_rows(
        api.leader_curves(spark, market), "preset_months = 3 AND series != 'TWIN'"
    ) == [
        "3 fund FLAT 2024-04-01 2024-04 0.00",
        "3 fund FLAT 2024-05-01 2024-05 0.00",
        "3 fund ZIG 2024-04-01 2024-04 -50.00",
        "3 fund ZIG 2024-05-01 2024-05 0.00",
        "3 index IDX 2024-04-01 2024-04 -20.00",
        "3 index IDX 2024-05-01 2024-05 -20.00",
        "3 inflation inflation 2024-04-01 2024-04 0.00",
        "3 inflation inflation 2024-05-01 2024-05 0.00",
    ]


def test_rank_transitions(spark, tmp_path):
    months = [date(year, month, 1) for year in (2021, 2022) for month in range(1, 13)]
    year_end_closes = {"A": (3, 3), "B": (2, 4), "C": (2, 2), "D": (1, None)}
    prices = [
        make_quote(ticker, month, close)
        for ticker, (close_2021, close_2022) in year_end_closes.items()
        for month, close in zip(months, [1] * 11 + [close_2021] + [close_2022] * 12)
    ]
    macro = [
        {"period": str(m), "inflation_yoy": "0", "ingested_at": utc(str(m))}
        for m in months
    ]
    input_dir = write_tables(tmp_path, raw_fund_prices=prices, raw_macro=macro)
    assert format_matching_rows(api.rank_transitions(spark, input_dir)) == [
        "2021 1 2 1 1.0",
        "2021 2 1 1 0.5",
        "2021 2 2 1 0.5",
        "2021 4 0 1 1.0",
    ]


def test_rolling_year_returns(spark, market):
    condition = (
        "fund_ticker IN ('GAP', 'NEW') AND month(report_month) IN (3, 4, 5, 9, 10)"
    )
    assert format_matching_rows(api.rolling_year_returns(spark, market), condition) == [
        "GAP 2023-10-01 10 0.0000 0.0000 0.0000",
        "GAP 2024-04-01 11 0.1000 0.1000 -0.2000",
        "GAP 2024-05-01 11 0.2100 0.2100 -0.3600",
    ]


def test_calendar_year_returns(spark, market):
    assert format_matching_rows(
        api.calendar_year_returns(spark, market), "fund_ticker IN ('GAP', 'NEW')"
    ) == [
        "GAP 2023 12 0.0000 0.0000 0.0000 0.0000",
        "GAP 2024 4 0.2100 0.2100 -0.2000 0.4100",
        "NEW 2024 1 -0.2000 -0.2000 0.0000 -0.2000",
    ]


def test_holding_period_outcomes(spark, market):
    assert format_matching_rows(
        api.holding_period_outcomes(spark, market), "fund_ticker IN ('GAP', 'ZIG')"
    ) == [
        "GAP 12 5 2 0.0000 0.2100 2023-06-01",
        "GAP 3 12 0 0.0000 0.0000 2023-01-01",
        "GAP 6 11 2 0.0000 0.2100 2023-12-01",
        "ZIG 12 6 0 0.0000 0.0000 2023-01-01",
        "ZIG 3 15 8 -0.5000 1.0000 2023-01-01",
        "ZIG 6 12 0 0.0000 0.0000 2023-01-01",
    ]


def test_basket_curves(spark, market):
    assert format_matching_rows(api.basket_curves(spark, market), "request_id = 1") == [
        "1 2024-02-01 2 -0.2500 -25.00",
        "1 2024-03-01 1 1.0000 50.00",
        "1 2024-04-01 2 -0.2000 20.00",
        "1 2024-05-01 2 0.5500 86.00",
    ]


def test_calculator_vs_benchmark(spark, market):
    assert figures(api.calculator_vs_benchmark(spark, market)) == {
        "1": pytest.approx((3, 121, 64, 103.0301, 2, 3))
    }


def test_market_breadth(spark, market):
    assert format_matching_rows(
        api.market_breadth(spark, market), "report_month >= '2024-04-01'"
    ) == [
        "2024-04-01 4 1 2 -0.2500 -0.1250",
        "2024-05-01 5 3 - 0.1000 0.1600",
    ]


def test_turnover_rollup(spark, market):
    assert format_matching_rows(
        api.turnover_rollup(spark, market), "period_label IN ('all', '2024-03')"
    ) == [
        "1 2024-03 10.00 1 1",
        "1 all 180.00 35 2",
        "all 2024-03 40.00 3 3",
        "all all 740.00 73 5",
        "unknown 2024-03 30.00 1 1",
        "unknown all 540.00 18 1",
        "unregistered 2024-03 - 1 1",
        "unregistered all 20.00 20 2",
    ]


def test_fund_risk(spark, market):
    # ZIG has nine returns of 1 and eight of -0.5. Its excess returns over the index are
    # 0.75 in eight months and -0.3 in the other eight.
    volatility = 1.5 * math.sqrt(9 * 8 / (17 * 16))
    tracking_error = 1.05 * math.sqrt(8 * 8 / (16 * 15))
    annualized = [
        value * math.sqrt(12)
        for value in (volatility, tracking_error, (5 / 17 - 0.01) / volatility)
    ]
    actual = figures(api.fund_risk(spark, market))
    assert actual["ZIG"] == pytest.approx((17, *annualized))
    assert actual["FLAT"][1::2] == (0, None) and "NEW" not in actual


def test_fund_beta(spark, market):
    actual = figures(api.fund_beta(spark, market))
    assert actual["ZIG"] == pytest.approx((16, 1.5 / 0.45, 1 - 0.25 * 1.5 / 0.45, 1))
    assert actual["FLAT"] == (16, 0, 0, None) and actual["GAP"][0] == 15


def test_pair_correlations(spark, market):
    # ZIG rises in eight of the months it shares with GAP and falls in the other eight.
    # GAP gains 10% in one month of each group, so their correlation is zero.
    assert figures(api.pair_correlations(spark, market), key_columns=2) == {
        "FLAT TWIN": (1, 17, None),
        "FLAT ZIG": (1, 17, None),
        "GAP ZIG": pytest.approx((1, 16, 0)),
        "TWIN ZIG": pytest.approx((1, 17, 1)),
    }


def test_month_ends(spark, market):
    condition = "fund_ticker IN ('GAP', 'NEW') AND report_month = '2024-04-01'"
    assert format_matching_rows(api.fund_month_end(spark, market), condition) == [
        "GAP 2024-04-01 2024-04-01 110.0000 1 100.0000 2",
        "NEW 2024-04-01 2024-04-01 50.0000 1 - -",
    ]
    assert format_matching_rows(
        api.index_month_end(spark, market), "report_month = '2024-05-01'"
    ) == ["IDX 2024-05-01 2024-05-01 - 1 100.0000 1"]


def test_daily_returns(spark, days):
    actual = figures(api.daily_returns(spark, days).drop("close_price"), key_columns=2)
    returns = [
        actual[f"A 2024-{month_day}"][0]
        for month_day in ("01-29", "01-30", "02-01", "02-03")
    ]
    assert returns == [None, 0.2, -1, None]
    assert actual["B 2024-03-19"][1:] == (None, None)
    assert actual["B 2024-03-21"] == (0.05, 11.5, 12)


def test_daily_price_grid(spark, days):
    assert format_matching_rows(api.daily_price_grid(spark, days)) == [
        "A 2024-01-29 2024-01-29 10.0000 0",
        "A 2024-01-30 2024-01-30 12.0000 0",
        "A 2024-01-31 2024-01-30 12.0000 1",
        "A 2024-02-02 2024-02-01 0.0000 1",
    ]


def test_fund_liquidity(spark, days):
    assert figures(api.fund_liquidity(spark, days)) == {
        "A": pytest.approx((2024, 4, 2, 120, 1e6 * 0.2 / 240))
    }


def test_monthly_price_bars(spark, days):
    assert format_matching_rows(
        api.monthly_price_bars(spark, days), "fund_ticker = 'A'"
    ) == [
        "A 2024-01-01 11.0000 11.0000 9.5000 12.0000 49 740.00 2",
        "A 2024-02-01 - - - 6.0000 - 60.00 2",
    ]


def test_price_revision_history(spark, days):
    history = rows(api.price_revision_history(spark, days).orderBy("version_no"))
    assert [
        (row["close_price"], row["valid_from"], row["valid_to"]) for row in history
    ] == [
        (10, utc("2024-05-01"), utc("2024-05-02")),
        (8, utc("2024-05-02"), utc("2024-05-04")),
        (10, utc("2024-05-04"), None),
    ]


def test_raw_data_quality_checks(spark, days):
    assert format_matching_rows(api.quote_consistency(spark, days)) == [
        "A 9 1 1 1 1 1",
        "B 21 0 0 0 0 0",
    ]
    assert format_matching_rows(api.check_unique(spark, days)) == [
        "raw_fund_prices A|2024-01-29 4 4",
        "raw_fund_prices A|2024-01-30 2 1",
    ]
    assert format_matching_rows(
        api.check_not_null(spark, days), "column_name IN ('open', 'period')"
    ) == [
        "raw_fund_prices open 30 27 1 False",
        "raw_index_prices open 4 4 0 False",
        "raw_macro period 0 0 0 True",
    ]


def test_lineage_returns_are_chained_across_ticker_changes(spark, tmp_path):
    quotes = {
        "OLD": {"01-31": 100, "02-10": 110},
        "NEW": {"02-05": 9, "02-12": 10, "02-28": 12, "03-29": 15},
        "THIRD": {"03-29": 300, "05-02": 330, "05-31": 360},
        "ALONE": {"01-31": 200, "02-29": 199.99, "03-29": 0, "04-30": 5},
    }
    input_dir = write_tables(
        tmp_path,
        raw_fund_info=[
            make_fund(ticker, isin="X1") for ticker in ("OLD", "NEW", "THIRD")
        ],
        raw_fund_prices=[
            make_quote(ticker, f"2024-{month_day}", close, 1)
            for ticker in quotes
            for month_day, close in quotes[ticker].items()
        ],
    )
    assert format_matching_rows(api.lineage_returns(spark, input_dir)) == [
        "ALONE 2024-01-01 ALONE - - - - - 1.00",
        "ALONE 2024-02-01 ALONE -0.0001 - - - - 1.00",
        "ALONE 2024-03-01 ALONE -1.0000 - - - - 1.00",
        "ALONE 2024-04-01 ALONE - - - - - 1.00",
        "NEW 2024-01-01 OLD - - - - - 1.00",
        "NEW 2024-02-01 NEW 0.3200 - - - - 4.00",
        "NEW 2024-03-01 NEW 0.2500 - - - - 2.00",
        "NEW 2024-05-01 THIRD 0.2000 - - - - 2.00",
    ]
