"""Test compounding precision against exact fractions, tie-breaking and sort order guarantees."""

import math
from decimal import Decimal
from fractions import Fraction

import pytest

from fundgauge import api
from fundgauge.plans.rankings import select_top_funds_by_preset
from tests.brute_force import group_records
from tests.support import (
    day,
    query_definition_rows,
    read_input_table,
    rows,
    collect_as_strings,
)


def round_exact(value, scale):
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def exact_growth_factor(monthly_rows, column):
    return math.prod(1 + Fraction(row[column] or 0) for row in monthly_rows)


@pytest.mark.parametrize("source", ["large_dir", "awkward_dir"])
def test_calculator_matches_exact_rational_arithmetic(spark, request, source):
    input_dir = request.getfixturevalue(source)
    months_by_request = group_records(
        query_definition_rows("invested_months", input_dir), "request_id"
    )
    results = rows(api.investment_calculator(spark, input_dir).filter("status = 'ok'"))
    assert len(results) == len(months_by_request)
    for result in results:
        for kind in ("nominal", "real"):
            exact_growth = exact_growth_factor(
                months_by_request[result["request_id"],], f"{kind}_return"
            )
            assert result[f"cumulative_{kind}"] == round_exact(exact_growth - 1, 4)
            amount = Fraction(str(result["amount"]))
            assert result[f"{kind}_final_value"] == float(
                round_exact(amount * exact_growth, 2)
            )


def test_savings_plan_yield_reproduces_plan_value(spark, data_dir):
    months_by_request = group_records(
        query_definition_rows("invested_months", data_dir), "request_id"
    )
    plans = {
        plan["request_id"]: plan
        for plan in query_definition_rows("savings_plan", data_dir)
    }
    yields = rows(api.savings_plan_yield(spark, data_dir))
    assert sorted(row["request_id"] for row in yields) == sorted(plans)
    for row in yields:
        plan, growth = plans[row["request_id"]], row["monthly_growth"]
        assert row["plan_value"] == pytest.approx(plan["plan_value"])
        if row["plan_value"] <= 0:
            assert growth is None and row["annual_growth"] is None
            continue
        months = [
            m["report_month"].year * 12 + m["report_month"].month
            for m in months_by_request[row["request_id"],]
        ]
        future_value = sum(
            plan["instalment"] * growth ** (max(months) - month + 1) for month in months
        )
        assert future_value == pytest.approx(row["plan_value"], rel=1e-11)
        assert row["annual_growth"] == pytest.approx(growth**12, rel=1e-11)


def test_equal_cumulative_returns_are_ranked_by_ticker(spark):
    returns = {
        "A": ["0.21", "0", "0"],
        "B": ["0.1", "0.1", "0"],
        "C": ["0", "0", "0.21"],
    }
    returns |= {
        "D": ["0.0123", "0.0457", "-0.0311"],
        "E": ["-0.0311", "0.0123", "0.0457"],
    }
    returns |= {"F": ["0.0457", "-0.0311", "0.0123"]}
    returns |= {"G": ["0.5", "-1", "0"], "H": ["-1", "9", "0"]}
    monthly_df = spark.createDataFrame(
        [
            (ticker, day(f"2024-0{month}-01"), Decimal(value), Decimal(value))
            for ticker, values in returns.items()
            for month, value in enumerate(values, 3)
        ],
        "fund_ticker string, report_month date, nominal_return decimal(18,4), "
        "real_return decimal(18,4)",
    )
    ranked_df = select_top_funds_by_preset(
        monthly_df, day("2024-06-18"), [3], 10
    ).orderBy("place")
    assert [
        ticker for (ticker,) in collect_as_strings(ranked_df, "fund_ticker")
    ] == sorted(returns)


def test_near_total_loss_ranks_above_total_loss(spark):
    returns = {"A": "-1", "B": "-0.9999"}
    monthly_df = spark.createDataFrame(
        [
            (ticker, day(f"2024-0{month}-01"), Decimal(value), Decimal(value))
            for ticker, value in returns.items()
            for month in range(3, 7)
        ],
        "fund_ticker string, report_month date, nominal_return decimal(18,4), "
        "real_return decimal(18,4)",
    )
    assert collect_as_strings(
        select_top_funds_by_preset(monthly_df, day("2024-06-18"), [3], 1), "fund_ticker"
    ) == [("B",)]


@pytest.mark.parametrize(
    ("report", "keys"),
    [
        (api.list_funds, ["fund_ticker"]),
        (api.fund_performance, ["request_id", "fund_ticker", "report_month"]),
        (api.benchmark_series, ["request_id", "report_month"]),
    ],
)
def test_sorted_reports_stay_sorted_across_partitions(
    spark, awkward_dir, as_on_a_cluster, report, keys
):
    actual = [[row[key] for key in keys] for row in rows(report(spark, awkward_dir))]
    assert actual and actual == sorted(actual)


def test_refused_requests_match_validation_failures(spark, awkward_dir):
    def is_invalid(request):
        lookback = request["lookback_months"]
        limit = request["top_n"]
        return lookback not in (None, *range(1, 61)) or limit not in (
            None,
            *range(1, 51),
        )

    expected = {
        "ranking_requests": filter(
            is_invalid, read_input_table(awkward_dir, "ranking_requests")
        ),
        "chart_requests": (
            r
            for r in query_definition_rows("parse_ticker_list", awkward_dir)
            if r["status"] != "ok"
        ),
        "calculator_requests": (
            r
            for r in query_definition_rows("checked_investments", awkward_dir)
            if not r["is_valid"]
        ),
    }
    actual = collect_as_strings(
        api.refused_requests(spark, awkward_dir), "table_name", "request_id"
    )
    assert sorted(actual) == sorted(
        (table_name, str(r["request_id"]))
        for table_name in expected
        for r in expected[table_name]
    )
