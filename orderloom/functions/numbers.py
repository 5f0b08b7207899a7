"""Canonical number formatting, so that equal values have equal hashes. Invalid input returns null."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.sharing import bind
from orderloom.functions.text import matches

CANONICAL_INT = r"[1-9]\d*|0"

_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,8})?"

# Fast path: up to 15 digits round-trip through a double, so most floats need no arithmetic.
_SHORT_INTEGRAL_FLOAT = r"-?[1-9]\d{0,14}\.0"
_SHORT_FRACTION = r"-?(?=.{3,16}\z)(?:[1-9]\d*|0(?!\.0000))\.\d*[1-9]"


def int_text(text: Column) -> Column:
    """Normalize an integer of any length by removing the plus sign and leading zeros."""
    normalized = F.regexp_replace(text, r"\A(?:\+|-(?=0+\z)|(-))?0*(?=\d)", "$1")
    return F.when(matches(text, CANONICAL_INT), text).when(
        matches(text, r"[+-]?\d+"), normalized
    )


def decimal_text(text: Column) -> Column:
    """Normalize a decimal by removing trailing zeros: ``1.50`` to ``1.5``, ``1200`` to ``1.2E+3``, ``0.00`` to ``0``."""

    def render(parts: Column) -> Column:
        digits, exponent = parts["digits"], parts["power"]
        return (
            F.when(digits == "", "0")
            .when(
                exponent >= F.length(digits),
                F.concat(_insert_decimal_point(digits, 1), F.lit("E+"), exponent),
            )
            .when(
                exponent < -6,
                F.concat(_insert_decimal_point(digits, 1), F.lit("E"), exponent),
            )
            .otherwise(_format_positional(digits, exponent))
        )

    return F.when(
        matches(text, _NUMBER), _apply_sign(text, bind(_decompose(text), render))
    )


def float_text(text: Column) -> Column:
    """Normalize a double to its exact digits if integral, otherwise to its shortest round-trip representation."""

    def render(value: Column) -> Column:
        magnitude = F.abs(value)
        return (
            F.when(value != F.rint(value), _apply_sign(text, _fraction_text(magnitude)))
            .when(magnitude < 2.0**63, value.cast("bigint").cast("string"))
            .when(magnitude < float("inf"), _apply_sign(text, _exact_digits(magnitude)))
        )

    return (
        F.when(matches(text, _SHORT_INTEGRAL_FLOAT), F.substring_index(text, ".", 1))
        .when(matches(text, _SHORT_FRACTION), text)
        .when(matches(text, _NUMBER), bind(text.try_cast("double"), render))
    )


def _apply_sign(text: Column, magnitude: Column) -> Column:
    return F.concat_ws("", F.when(F.startswith(text, F.lit("-")), "-"), magnitude)


def _decompose(text: Column) -> Column:
    """Split a number into its significant ``digits`` and the ``power`` of ten of the leading digit."""
    mantissa = F.regexp_extract(text, r"[\d.]+", 0)
    scale = F.length(F.regexp_extract(text, r"\.(\d*)", 1))
    exponent = F.coalesce(
        F.regexp_substr(text, F.lit(r"(?<=[eE]).+")).cast("int"), F.lit(0)
    )
    return bind(
        F.ltrim(F.replace(mantissa, F.lit(".")), F.lit("0")),
        lambda digits: F.struct(
            F.rtrim(digits, F.lit("0")).alias("digits"),
            (F.length(digits) - 1 - scale + exponent).alias("power"),
        ),
    )


def _insert_decimal_point(digits: Column, position: Column | int) -> Column:
    """Insert a decimal point after the first ``position`` digits, unless no digits follow."""
    return F.rtrim(F.overlay(digits, F.lit("."), position + 1, 0), F.lit("."))


def _format_positional(digits: Column, exponent: Column) -> Column:
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -1 - exponent), digits)
    return F.when(exponent < 0, below_one).otherwise(
        _insert_decimal_point(digits, exponent + 1)
    )


def _fraction_text(magnitude: Column) -> Column:
    """Format ``magnitude`` with the fewest digits that round-trip, using scientific notation only below 0.0001."""

    def try_precision(acc: Column, precision: Column) -> Column:
        def pick_round_trip(nearest: Column) -> Column:
            # Double spacing is twice as wide above a power of two, so the next decimal may round-trip if this fails.
            digits = (
                F.replace(F.substring_index(nearest, "e", 1), F.lit(".")).cast("bigint")
                + 1
            )
            upper = F.concat_ws(
                "e", digits, F.substring_index(nearest, "e", -1).cast("int") - precision
            )
            return F.when(nearest.cast("double") == magnitude, nearest).when(
                upper.cast("double") == magnitude, upper
            )

        return F.coalesce(
            acc,
            bind(
                F.printf(F.concat(F.lit("%."), precision, F.lit("e")), magnitude),
                pick_round_trip,
            ),
        )

    def render(parts: Column) -> Column:
        digits, exponent = parts["digits"], parts["power"]
        scientific = F.concat(
            _insert_decimal_point(digits, 1), F.format_string("e%03d", exponent)
        )
        return F.when(exponent < -4, scientific).otherwise(
            _format_positional(digits, exponent)
        )

    # Normal doubles can start at 15 digits, where any shorter representation appears as trailing zeros.
    precisions = F.sequence(
        F.when(magnitude < sys.float_info.min, 0).otherwise(14), F.lit(17)
    )
    shortest = F.aggregate(precisions, F.lit(None).cast("string"), try_precision)
    return bind(bind(shortest, _decompose), render)


def _exact_digits(magnitude: Column) -> Column:
    """Return the exact digits of a double that overflows bigint by repeatedly doubling its mantissa digit by digit."""
    binary_exponent = F.floor(F.log2(magnitude)) - 54
    mantissa = (magnitude / F.pow(2.0, binary_exponent)).cast("bigint").cast("string")
    digits = F.aggregate(
        F.sequence(F.lit(1), binary_exponent),
        F.split(mantissa, "").cast("array<int>"),
        lambda acc, _: F.zip_with(
            F.array_prepend(acc, 0),
            F.array_append(acc, 0),
            lambda digit, next_digit: digit * 2 % 10 + (next_digit >= 5).cast("int"),
        ),
    )
    return F.ltrim(F.array_join(digits.cast("array<string>"), ""), F.lit("0"))
