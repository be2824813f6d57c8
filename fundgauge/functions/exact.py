"""SQL expressions for products that exceed the precision of Spark's numeric types.

Long multiplication is slow, so use it only for the few values that doubles cannot round reliably.
"""

from __future__ import annotations

# Digits multiplied per step. A limb times an 18-digit factor still fits in a decimal.
_LIMB_DIGITS = 16

# Number of decimal places of a product that are kept exactly.
_DECIMAL_PLACES = 5


def exact_product(factors: str) -> str:
    """Build SQL for the exact product of an array of doubles, using their decimal string forms.

    The result is a decimal, or null at a magnitude of 1e31 or more. It is truncated to five places,
    with a sticky sixth digit set if any non-zero digit was dropped. Rounding it to fewer places is
    therefore the same as rounding the full product.
    """
    mantissa = "substring_index(text, 'E', 1)"
    exponent = "int(coalesce(get(split(text, 'E'), 1), '0'))"
    scale = f"length(substring_index({mantissa}, '.', -1)) - {exponent}"
    scaled_integers = f"""transform(
        transform({factors}, factor -> string(abs(factor))),
        text -> named_struct('value', bigint(replace({mantissa}, '.')), 'places', {scale}))"""
    magnitude = f"""aggregate(
        {scaled_integers},
        named_struct('digits', '1', 'places', 0),
        (product, number) -> named_struct(
            'digits', {_multiply_digits("product.digits", "number.value")},
            'places', product.places + number.places),
        product -> {_truncate_to_decimal("product.digits", "product.places")})"""
    return f"aggregate({factors}, {magnitude}, (total, factor) -> if(factor < 0, -total, total))"


def _multiply_digits(digits: str, multiplier: str) -> str:
    """Build SQL that multiplies a digit string by an integer, right to left with a carry."""
    limb = f"CAST(substring({digits}, -{_LIMB_DIGITS} * place, {_LIMB_DIGITS}) AS decimal({_LIMB_DIGITS},0))"
    partial_product = f"({limb} * {multiplier} + done.carry)"
    return f"""aggregate(
        sequence(1, int(ceil(length({digits}) / {_LIMB_DIGITS}))),
        named_struct('tail', '', 'carry', 0L),
        (done, place) -> named_struct(
            'tail', lpad(string({partial_product} % {10**_LIMB_DIGITS}), {_LIMB_DIGITS}, '0') || done.tail,
            'carry', {partial_product} DIV {10**_LIMB_DIGITS}),
        done -> '0' || trim(LEADING '0' FROM done.carry || done.tail))"""


def _truncate_to_decimal(digits: str, scale: str) -> str:
    excess_scale = f"({scale} - {_DECIMAL_PLACES})"
    truncated = f"rpad({digits}, length({digits}) - {excess_scale}, '0')"
    sticky_digit = f"if(right({digits}, {excess_scale}) RLIKE '[1-9]', '1', '0')"
    return f"try_cast({truncated} || {sticky_digit} || 'E-{_DECIMAL_PLACES + 1}' AS decimal(37,{_DECIMAL_PLACES + 1}))"
