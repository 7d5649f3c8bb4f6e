"""Arithmetic helpers with no equivalent Column operator."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the floored integer quotient, exact over the full 64-bit range."""
    return div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def is_finite(col: Column) -> Column:
    """Return false for NaN and infinities. Relies on Spark ordering NaN above infinity."""
    return F.abs(col) < float("inf")


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))


def has_multiple_values(col: Column | str) -> Column:
    """Return whether a group has more than one distinct value.

    Checking for nonzero variance is unreliable because of floating-point error.
    """
    return F.min(col) < F.max(col)
