"""Test edge cases of column expressions. The malformed input strings are synthetic."""

import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, exp

from fundgauge.functions import dates, labels, returns, savings, text
from tests.support import rows, utc


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression and maps each input to its result."""

    def evaluate_expression(expr_fn, inputs, *types):
        types = types or ["string"]
        schema = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(types)
        )
        input_df = spark.createDataFrame(
            [x if len(types) > 1 else (x,) for x in inputs], schema
        )
        result_df = input_df.select(expr_fn(*input_df.columns).alias("result"))
        return dict(zip(inputs, (row["result"] for row in rows(result_df))))

    return evaluate_expression


def test_read_date_accepts_only_valid_iso_dates(evaluate):
    valid = ["2024-02-29", " 2024-02-29 ", "2024-02-29 23:59:59"]
    invalid = [
        "2023-02-29",
        "2024",
        "2024-2-9",
        "2024-02-29T00:00:00",
        "2024-02-29\n",
        "\t2024-02-29",
    ]
    invalid += ["0000-01-01", "29.02.2024", "", None]
    expected = {**dict.fromkeys(valid, date(2024, 2, 29)), **dict.fromkeys(invalid)}
    assert evaluate(text.read_date, expected) == expected


def test_read_price_rounds_half_away_from_zero_and_rejects_overflow(evaluate):
    valid = {
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "99999999.99994": "99999999.9999",
    }
    valid |= {
        " +.5 ": "0.5",
        "7.": "7",
        "7.758E1": "77.58",
        "0e50": "0",
        "1e-999999999": "0",
    }
    invalid = ["99999999.99995", "1e999999999", "NaN", "Infinity"]
    invalid += ["", " ", "12,5", "\t1", "1d", "١٢", "."]
    expected = {
        **{key: Decimal(value) for key, value in valid.items()},
        **dict.fromkeys(invalid),
    }
    assert evaluate(text.read_price, expected) == expected


def test_read_int_accepts_only_in_range_integers(evaluate):
    expected = {" 3 ": 3, "+2": 2, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["2147483648", "1.0", ""])
    assert evaluate(text.read_int, expected) == expected


def test_read_double_accepts_only_finite_numbers(evaluate):
    expected = {
        "1.5E2": 150.0,
        " 2 ": 2.0,
        "1e999": None,
        "NaN": None,
        "1f": None,
        "true": None,
    }
    assert evaluate(text.read_double, expected) == expected


def test_tabs_are_preserved_in_feed_tickers_and_trimmed_from_user_input(evaluate):
    assert evaluate(text.normalize_ticker, [" ab\t "]) == {" ab\t ": "AB\t"}
    expected = {
        "a, b,,A,": ["A", "B", "A"],
        "\u00a0я\t,\u3000": ["Я"],
        " , ": [],
        None: [],
    }
    assert evaluate(text.ticker_entries, expected) == expected


def test_period_parsing_requires_exactly_one_dot(evaluate):
    expected = {
        "1.2024": "2024-01-01",
        "13.2024": "2024-13-01",
        "1.1.2024": None,
        "2024": None,
    }
    assert evaluate(dates.period_start_text, expected) == expected


def test_utc_date_ignores_session_time_zone(evaluate):
    expected = {
        utc("2024-05-31 23:59:59"): date(2024, 5, 31),
        utc("1969-12-31 12:00"): date(1969, 12, 31),
    }
    assert evaluate(dates.utc_date, expected, "timestamp") == expected


def test_simple_returns_round_half_away_from_zero(evaluate):
    cases = {
        ("200.01", "200"): "0.0001",
        ("199.99", "200"): "-0.0001",
        ("0", "5"): "-1",
        ("5", "0"): None,
    }
    expected = {
        (Decimal(a), Decimal(b)): r and Decimal(r) for (a, b), r in cases.items()
    }
    assert (
        evaluate(returns.simple_return, expected, text.PRICE_TYPE, text.PRICE_TYPE)
        == expected
    )


def test_monthly_inflation_is_exact_for_every_possible_rate(spark):
    rates_df = spark.range(-10_001, 100_000).select(
        (col("id") / 100).cast(text.RATE_TYPE).alias("rate")
    )
    tolerance = Decimal("0.00005")
    for row in rows(rates_df.withColumn("monthly", returns.monthly_inflation("rate"))):
        if row["rate"] <= -100:
            assert row["monthly"] == (-1 if row["rate"] == -100 else None)
        else:
            growth = 1 + row["monthly"]
            assert (
                (growth - tolerance) ** 12
                < 1 + row["rate"] / 100
                < (growth + tolerance) ** 12
            )


def test_mean_return_avoids_double_rounding(evaluate):
    cases = {
        ("0.49996", "10000"): "0",
        ("0.5", "10000"): "0.0001",
        ("-0.5", "10000"): "-0.0001",
    }
    expected = {(Decimal(a), Decimal(b)): Decimal(r) for (a, b), r in cases.items()}
    expected[Decimal(1), Decimal(0)] = None
    assert (
        evaluate(returns.mean_return, expected, "decimal(38,6)", "decimal(36,2)")
        == expected
    )


def test_cumulative_returns_round_half_away_from_zero(spark):
    rng = random.Random(1)
    expected = {}
    for _ in range(5_000):
        a = Decimal(rng.randrange(1, 600, 2)) / 200
        b = Decimal(rng.randrange(1, 300, 2)) / 100
        factors = (float(a), float(b), *(0.8, 1.25) * rng.randrange(4))
        expected[factors] = (a * b - 1).quantize(Decimal("0.0001"), ROUND_HALF_UP)

    factors_df = spark.createDataFrame(
        [(factors,) for factors in expected], "factors array<double>"
    )
    totals_df = factors_df.withColumn("total", returns.cumulative_return("factors"))
    assert {tuple(row["factors"]): row["total"] for row in rows(totals_df)} == expected


def final_value(amount, growth):
    return returns.final_value(amount, f"array({growth})")


def test_final_values_round_half_away_from_zero(evaluate):
    expected = {
        (2.5, 1.07): 2.68,
        (1.0, 1.005): 1.01,
        (1.0, -1.005): -1.01,
        (1.0, 1.00499): 1.0,
    }
    assert evaluate(final_value, expected, "double", "double") == expected


def test_very_large_values_do_not_lose_precision(evaluate):
    expected = {(1e15, 1.5): 1.5e15, (1e300, 2.0): 2e300, (1e-300, 2.0): 0.0}
    assert evaluate(final_value, expected, "double", "double") == expected
    expected = {(1e11 + 1.25,): Decimal("100000000000.25"), (1e20,): None}
    assert evaluate(returns.cumulative_return, expected, "array<double>") == expected


def test_product_near_rounding_midpoint_is_not_treated_as_tie(evaluate):
    # The last four factors multiply to 1 - 1e-16.
    almost_one = (0.9999, 1.0001, 0.0017, 588.2353)
    expected = {
        (1.005, 1.01, *almost_one): Decimal("0.0150"),
        (0.995, 0.99, *almost_one): Decimal("-0.0150"),
        (0.995, 0.99): Decimal("-0.0150"),
        (): 0,
    }
    assert evaluate(returns.cumulative_return, expected, "array<double>") == expected


def test_final_values_are_exact_across_orders_of_magnitude(evaluate):
    rng, expected = random.Random(2), {}
    for _ in range(6_000):
        amount = Fraction(rng.randrange(100, 10 ** rng.randint(3, 14)), 100)
        factors_bps = [
            rng.randrange(9_000, 11_500) for _ in range(rng.choice([1, 2, 12, 70]))
        ]
        exact_value = amount * math.prod(
            Fraction(factor, 10_000) for factor in factors_bps
        )
        factors = tuple(factor / 10_000 for factor in factors_bps)
        expected[float(amount), factors] = (
            math.floor(exact_value * 100 + Fraction(1, 2)) / 100
        )
    assert (
        evaluate(returns.final_value, expected, "double", "array<double>") == expected
    )


def test_percent_label_formatting(evaluate):
    cases = {
        "0.0125": "+1.3%",
        "0": "+0.0%",
        "-0.0004": "-0.0%",
        "-0.0125": "-1.3%",
        "12.3456": "+1234.6%",
    }
    expected = {**{Decimal(key): label for key, label in cases.items()}, None: "—"}
    assert evaluate(labels.percent_label, expected, returns.RETURN_TYPE) == expected


def test_growth_rate_solver_converges_for_extreme_balances(evaluate):
    schedules = [(1,), (2, 1), (70, 2, 1), tuple(range(78, 0, -1))]
    cases = {
        (holding_periods, sum(growth**months for months in holding_periods)): growth
        for holding_periods in schedules
        for growth in (1e-40, 1e-4, 0.9, 1.0, 1.0001, 1.3, 5000.0)
    }
    cases[tuple(range(20_000, 0, -1)), 1.0] = 0.5

    def solve(holding_periods, balance):
        return exp(savings.solve_log_growth_rate(holding_periods, balance))

    assert evaluate(solve, cases, "array<int>", "double") == pytest.approx(
        cases, rel=1e-12, abs=0
    )
    non_positive_cases = [((2, 1), 0.0), ((2, 1), -1.0)]
    assert evaluate(solve, non_positive_cases, "array<int>", "double") == dict.fromkeys(
        non_positive_cases
    )
