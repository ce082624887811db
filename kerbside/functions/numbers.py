"""Numeric expressions for null and NaN handling, ratios, rounding and formatting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def total(value: ColumnOrName) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return [total(name).alias(name) for name in names]


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two counts, treating a zero or null denominator as 1."""
    return as_column(numerator) / F.greatest(denominator, F.lit(1))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0 or null."""
    return F.try_divide(numerator, denominator) * 100


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round half to even at ``decimals`` places using double-precision arithmetic.

    ``round`` and ``bround`` operate on a number's decimal representation and break some ties differently,
    which would move KPIs across alert thresholds. Adding 0.0 normalizes negative zero.
    """
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale + 0.0


def format_one_decimal(value: ColumnOrName) -> Column:
    """Format with one decimal place and no thousands separators, rounding on the exact binary value."""
    return F.call_function("format_number", as_column(value), F.lit("0.0"))
