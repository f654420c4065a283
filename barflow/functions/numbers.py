"""Numeric parsing, validation and integer division."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal floats.
DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def parse_number(text: Column) -> Column:
    """Parse a decimal number, allowing an exponent and surrounding whitespace; null if invalid."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(col_name: str) -> Column:
    """Check that the column is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(col_name) < math.inf


def all_positive(*col_names: str) -> Column:
    """Check that all columns are finite and positive; never true if any is null."""
    return reduce(
        and_, [(F.col(name) > 0) & (F.col(name) < math.inf) for name in col_names]
    )


def all_non_negative(*col_names: str) -> Column:
    """Check that all columns are finite and non-negative; never true if any is null."""
    return reduce(
        and_, [(F.col(name) >= 0) & (F.col(name) < math.inf) for name in col_names]
    )


def amount_or_zero(col_name: str) -> Column:
    """Replace null, negative and non-finite values with 0 so a volume or count is safe to sum."""
    return F.when(all_non_negative(col_name), F.col(col_name)).otherwise(0)


def truncating_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return truncating_div(value - F.pmod(value, F.lit(divisor)), divisor)
