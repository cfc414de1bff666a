"""Exact integer division, finiteness checks and decimal formatting."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

_LARGEST_DOUBLE = sys.float_info.max
_DOUBLE_DIGITS = 17


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values, null for null, and true otherwise."""
    return as_column(value).between(-_LARGEST_DOUBLE, _LARGEST_DOUBLE)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def floor_to(value: Column | str, step: int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return as_column(value) - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def ceil_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    return floor_div(as_column(value) + (divisor - 1), divisor)


def plain_decimal(value: Column | str) -> Column:
    """Format `value` as the shortest round-trip string with a decimal point and no exponent.

    A plain cast would format 0.0004 as `4.0E-4`. Non-finite values return null.
    """
    value = finite_or_null(value)
    text = value.cast("string")
    candidates = F.array(
        *(
            F.format_string(f"%.{precision}e", value)
            for precision in range(_DOUBLE_DIGITS)
        )
    )
    lossless = F.filter(
        candidates, lambda candidate: candidate.try_cast("double") == value
    )
    shortest = F.get(
        F.transform(F.slice(lossless, 1, 1), _expand_scientific_notation), 0
    )
    return F.when(text.contains("E"), shortest).otherwise(text)


def _expand_scientific_notation(scientific: Column) -> Column:
    sign = F.regexp_extract(scientific, "^-?", 0)
    digits = F.regexp_replace(scientific, "^-|[.]|e.*", "")
    point_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits)
    padded = F.concat(digits, F.repeat(F.lit("0"), point_pos + 1 - F.length(digits)))
    at_least_one = F.concat_ws(
        ".", F.left(padded, point_pos), F.substr(padded, point_pos + 1)
    )
    return F.concat(sign, F.when(point_pos <= 0, below_one).otherwise(at_least_one))
