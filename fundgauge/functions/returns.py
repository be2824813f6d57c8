"""Return calculations. All rounding is half away from zero.

Single-period returns are exact decimals. Growth is compounded in doubles, which round correctly
unless the result is within floating-point error of a rounding boundary. Those few results fall back
to long multiplication, so every rounded value matches exact arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from fundgauge.functions.exact import exact_product

RETURN_TYPE = "decimal(18,4)"
PERCENT_TYPE = "decimal(18,2)"

# Maximum relative error each factor adds to a product, from its own rounding and the multiplication.
_ERROR_PER_FACTOR = 2.0**-52


def simple_return(end: str, start: str) -> Column:
    """Compute the return between two decimal prices to four places; null if ``start`` is zero."""
    return _cast_to_return(f"try_divide(({end}) - ({start}), {start})")


def chained_return(first_leg: tuple[str, str], second_leg: tuple[str, str]) -> Column:
    """Compound two (start, end) decimal price pairs into a return, rounded exactly to four places.

    The result is null if a start price is zero or the value is too large for a return.
    """
    start, end = (f"({left}) * ({right})" for left, right in zip(first_leg, second_leg))
    gain = f"({end} - {start}) * tinyint(sign({start}))"
    is_in_range = F.expr(f"abs(double({gain})) < 1E13 * abs(double({start}))")
    return when(is_in_range, mean_return(gain, f"abs({start})"))


def monthly_inflation(annual_percent: str) -> Column:
    """Convert an annual percentage to the equivalent compound monthly rate; null below -100."""
    annual_growth = f"1 + double({annual_percent}) / 100"
    return _cast_to_return(
        f"CASE WHEN {annual_growth} >= 0 THEN pow({annual_growth}, 1 / 12) - 1 END"
    )


def real_return(nominal: str, inflation: str) -> Column:
    """Adjust a return for inflation: (1 + nominal) / (1 + inflation) - 1, to four places."""
    return _cast_to_return(
        f"try_divide(({nominal}) - ({inflation}), 1 + ({inflation}))"
    )


def excess_return(asset_return: str, benchmark_return: str) -> Column:
    """Compute the arithmetic difference between a return and its benchmark return."""
    return _cast_to_return(f"({asset_return}) - ({benchmark_return})")


def mean_return(total: str, weight: str) -> Column:
    """Divide a decimal total by a weight, rounded exactly to four places; null unless weight > 0.

    Dividing two high-precision sums keeps only six decimal places, and double rounding can be off
    by one, so the quotient is computed in whole basis points.
    """
    basis_points = f"(abs({total}) * 20000 + ({weight})) DIV (({weight}) * 2)"
    signed_unit = f"if({total} < 0, -0.0001, 0.0001)"
    return _cast_to_return(
        f"CASE WHEN {weight} > 0 THEN ({basis_points}) * {signed_unit} END"
    )


def growth_factor(period_return: str) -> Column:
    """Compute ``1 + period_return`` as a double. A null return gives a factor of 1."""
    return F.expr(f"coalesce(double(1 + ({period_return})), 1D)")


def compound(factors: str) -> Column:
    """Multiply an array of growth factors, with a bit-identical result for any input order."""
    return F.expr(
        f"aggregate(sort_array({factors}), 1D, (growth, step) -> growth * step)"
    )


def round_for_ranking(growth: str) -> Column:
    """Round growth to 14 significant digits, so that 1.1 * 1.1 ties with 1.21 in a ranking."""
    return F.expr(f"double(format_string('%.13e', {growth}))")


def cumulative_return(factors: str) -> Column:
    """Compute the compounded return of an array of growth factors, to four decimal places."""
    return F.expr(f"try_cast({_basis_points(factors)} * 0.0001 AS {RETURN_TYPE})")


def cumulative_percent(factors: str) -> Column:
    """Compute the compounded percent return of an array of growth factors, to two places."""
    return F.expr(f"try_cast({_basis_points(factors)} * 0.01 AS {PERCENT_TYPE})")


def final_value(amount: str, factors: str) -> Column:
    """Compound an amount by an array of growth factors, rounded to two decimal places."""
    terms = f"array_append({factors}, {amount})"
    exact = f"coalesce(double(round({exact_product(terms)}, 2)), growth)"
    near_boundary = _is_near_rounding_boundary(
        "growth * 100", "abs(growth) * 100", terms
    )
    return F.expr(
        _bind_growth(
            terms, f"if({near_boundary}, {exact}, rint(growth * 100) / 100 + 0D)"
        )
    )


def _cast_to_return(expr: str) -> Column:
    return F.expr(f"CAST({expr} AS {RETURN_TYPE})")


def _basis_points(factors: str) -> str:
    basis_points = "(growth - 1) * 10000"
    exact = f"bigint(try_cast({exact_product(factors)} - 1 AS {RETURN_TYPE}) * 10000)"
    near_boundary = _is_near_rounding_boundary(
        basis_points, "greatest(abs(growth), 1D) * 10000", factors
    )
    return _bind_growth(
        factors,
        f"if({near_boundary}, {exact}, try_cast(rint({basis_points}) AS BIGINT))",
    )


def _bind_growth(factors: str, expr: str) -> str:
    """Build SQL evaluating ``expr`` with ``growth`` bound to the factors' product as a double."""
    return (
        f"aggregate({factors}, 1D, (growth, step) -> growth * step, growth -> {expr})"
    )


def _is_near_rounding_boundary(value: str, magnitude: str, factors: str) -> str:
    error_bound = f"{magnitude} * (array_size({factors}) + 2) * {_ERROR_PER_FACTOR}D"
    return f"0.5D - abs({value} - rint({value})) < {error_bound}"
