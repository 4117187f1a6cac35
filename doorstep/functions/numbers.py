"""Missing-value checks and rounding for numeric columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Treat a mean this close to a rounding tie as a tie, to absorb floating-point summation error.
_SUMMATION_TOLERANCE = 1e-9


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(number, F.lit(None).cast("double"))


def is_number(number: Column | str) -> Column:
    """Return true unless the value is null or NaN. The result is never null."""
    return F.isnotnull(number) & ~F.isnan(number)


def is_finite(number: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(number) < float("inf")


def round_to_tenth(number: Column) -> Column:
    """Round to one decimal place, ties away from zero, regardless of summation order."""
    return F.round(number + F.signum(number) * _SUMMATION_TOLERANCE, 1)


def percent_to_tenth(part: Column, whole: Column) -> Column:
    """Compute a percentage from counts, rounding half up to one decimal in integer arithmetic."""
    return F.call_function("div", part * 2000 + whole, whole * 2) / 10.0


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))
