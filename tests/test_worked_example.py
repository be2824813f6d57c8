"""End-to-end tests on three funds over four months, with hand-calculated expected values."""

from pathlib import Path

import pytest

from fundgauge import api, cli
from tests.support import (
    day,
    make_fund,
    make_quote,
    collect_as_strings,
    utc,
    write_tables,
)

TODAY = day("2024-04-30")
LATER_DATE = "2024-05-02"


@pytest.fixture(scope="module", params=["derived", "published"])
def folder(request, spark, tmp_path_factory):
    prices = [
        make_quote("AAA", "2024-01-30", 99, 10),
        make_quote("AAA", "2024-01-31", 100, 20),
        make_quote("AAA", "2024-02-29", 105, 30),
        make_quote("aaa", "2024-02-29", 110, 40, LATER_DATE),
        make_quote("AAA", "2024-03-28", 99, 50),
        make_quote("AAA", "2024-03-28", None, 60, LATER_DATE),
        make_quote("AAA", "2024-03-29", None, 70),
        make_quote("AAA", "2024-04-30", 108.9, 80),
        make_quote("BBB", "2024-01-31", 200, 1),
        make_quote("BBB", "2024-03-29", 200.01),
        make_quote("CCC", "2024-02-29", 200, 2),
        make_quote("CCC", "2024-03-29", 199.99, 3),
    ]
    index_closes = {
        "01-31": 3000,
        "02-29": 3060,
        "03-29": 3029.4,
        "04-29": 3100,
        "04-30": None,
    }
    inflation = [
        ("01", "7.44", LATER_DATE),
        ("02", "7", "2024-05-01"),
        ("02", "7.69", LATER_DATE),
        ("03", "7.72", LATER_DATE),
    ]
    funds = [
        make_fund("AAA", "First ETF"),
        make_fund("BBB", "Second ETF"),
        make_fund("DDD", "Unpriced"),
    ]
    path = write_tables(
        tmp_path_factory.mktemp("example"),
        raw_fund_info=funds,
        raw_fund_prices=prices,
        raw_index_prices=[
            make_quote("IDX", f"2024-{month_day}", close)
            for month_day, close in index_closes.items()
        ],
        raw_macro=[
            {
                "period": f"2024-{month}-01",
                "key_rate": "16",
                "inflation_yoy": rate,
                "ingested_at": utc(ingested_at),
            }
            for month, rate, ingested_at in inflation
        ],
    )
    if request.param == "published":
        api.monthly_performance(spark, path, path)
    return path


def test_monthly_table(spark, folder):
    assert sorted(
        collect_as_strings(api.monthly_performance(spark, folder, strict=True))
    ) == [
        ("AAA", "2024-01-01", None, None, None, None, "16.00", "30.00"),
        ("AAA", "2024-02-01", "0.1000", "0.0200", "0.0932", "0.0800", "16.00", "40.00"),
        (
            "AAA",
            "2024-03-01",
            "-0.1000",
            "-0.0100",
            "-0.1055",
            "-0.0900",
            "16.00",
            "50.00",
        ),
        ("AAA", "2024-04-01", "0.1000", None, None, None, None, "80.00"),
        ("BBB", "2024-01-01", None, None, None, None, "16.00", "1.00"),
        ("BBB", "2024-03-01", "0.0001", "-0.0100", "-0.0061", "0.0101", "16.00", None),
        ("CCC", "2024-02-01", None, "0.0200", None, None, "16.00", "2.00"),
        (
            "CCC",
            "2024-03-01",
            "-0.0001",
            "-0.0100",
            "-0.0063",
            "0.0099",
            "16.00",
            "3.00",
        ),
    ]
    assert collect_as_strings(spark.sql("SELECT count(*) FROM stg_fund_prices")) == [
        ("9",)
    ]


def test_rankings(spark, folder):
    assert collect_as_strings(api.top_funds(spark, folder, TODAY, lookback=2)) == [
        ("1", "AAA", "First ETF", "-0.0100", "-0.0221", "2")
    ]
    last_month_df = api.top_funds(spark, folder, TODAY, lookback=1)
    assert collect_as_strings(
        last_month_df, "fund_ticker", "fund_name", "cumulative_real"
    ) == [
        ("BBB", "Second ETF", "-0.0061"),
        ("CCC", None, "-0.0063"),
        ("AAA", "First ETF", "-0.1055"),
    ]


def test_calculator(spark, folder):
    def run_calculator(ticker, from_date):
        return collect_as_strings(
            api.calculate(spark, folder, ticker, 100_000, day(from_date), TODAY)
        )[0][4:]

    assert run_calculator(" aaa", "2024-01-01") == (
        "ok",
        "3",
        "0.0890",
        "-0.0221",
        "108900.0",
        "97786.74",
    )
    assert run_calculator("AAA", "2024-03-15") == (
        "ok",
        "1",
        "0.1000",
        "0.0000",
        "110000.0",
        "100000.0",
    )
    assert run_calculator("DDD", "2024-01-01") == (
        "no_data",
        "0",
        None,
        None,
        None,
        None,
    )


def test_series_and_curves(spark, folder):
    series_df = api.series(spark, folder, "bbb,AAA", to_date=day("2024-03-01"))
    assert collect_as_strings(series_df, "nominal_return") == [
        ("0.1000",),
        ("-0.1000",),
        ("0.0001",),
    ]
    assert collect_as_strings(api.benchmark(spark, folder)) == [
        ("2024-02-01", "0.0200", "16.00", "0.0062"),
        ("2024-03-01", "-0.0100", "16.00", "0.0062"),
    ]
    points_by_series = {}
    curves_df = api.curves(spark, folder, "AAA, BBB, ZZZ")
    for name, point in collect_as_strings(curves_df, "series", "cumulative_pct"):
        points_by_series.setdefault(name, []).append(point)
    assert points_by_series == {
        "AAA": ["10.00", "-1.00", "8.90"],
        "BBB": ["0.00", "0.01", "0.01"],
        "ZZZ": ["0.00", "0.00", "0.00"],
        "IDX": ["2.00", "0.98", "0.98"],
        "inflation": ["0.62", "1.24", "1.24"],
    }


def test_search(spark, folder):
    assert collect_as_strings(api.search(spark, folder, " d e")) == [
        ("1", "BBB", "Second ETF")
    ]


def test_stale_funds(spark, folder):
    assert sorted(collect_as_strings(api.stale_funds(spark, folder))) == [
        ("BBB", "Second ETF", "2024-03-29", "32"),
        ("DDD", "Unpriced", None, None),
    ]


def test_survivorship_bias(spark, folder):
    assert collect_as_strings(api.survivorship_bias(spark, folder)) == [
        ("2024", "4", "3", "-0.0062", "-0.0061", "0.0001")
    ]


def test_revised_inflation(spark, folder):
    history_df = api.macro_revision_history(spark, folder).orderBy("version_no")
    assert collect_as_strings(history_df, "report_month", "inflation_rate") == [
        ("2024-02-01", "7.00"),
        ("2024-02-01", "7.69"),
    ]


def test_sync_plan(spark, folder):
    plan_df = api.sync_plan(spark, folder, TODAY)
    assert sorted(
        collect_as_strings(plan_df, "fund_ticker", "sync_mode", "from_date")
    ) == [
        ("AAA", "up_to_date", "2024-05-01"),
        ("BBB", "incremental", "2024-03-30"),
        ("DDD", "backfill", "2018-01-01"),
    ]


@pytest.mark.parametrize(
    ("function", "arguments"),
    [
        (api.top_funds, {"lookback": 0}),
        (api.top_funds, {"lookback": 61}),
        (api.top_funds, {"limit": 0}),
        (api.top_funds, {"limit": 51}),
        (api.series, {"tickers": " , "}),
        (api.curves, {"tickers": "A," * 21}),
        (
            api.calculate,
            {"ticker": "AAA", "amount": 0, "from_date": TODAY, "to_date": TODAY},
        ),
    ],
)
def test_rejects_out_of_range_parameters(spark, folder, function, arguments):
    with pytest.raises(ValueError):
        function(spark, folder, **arguments)


def test_every_command_has_help_and_is_in_the_readme(capsys):
    parser = cli.build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name in api.__all__:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out
        assert f"`{name}`" in readme


def test_command_line(spark, folder, tmp_path, capsys):
    command = [
        "top_funds",
        folder,
        "--today",
        "2024-04-30",
        "--lookback",
        "1",
        "--limit",
        "1",
    ]
    cli.main(command)
    assert "Second ETF" in capsys.readouterr().out
    cli.main([*command, "--save", f"{tmp_path}/best"])
    assert collect_as_strings(
        spark.read.parquet(f"{tmp_path}/best"), "fund_ticker"
    ) == [("BBB",)]
