"""Arithmetic on measures that may contain null, NaN or infinity."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    signum,
    when,
)


def is_finite(name: str) -> Column:
    """Return true for a finite number, false for NaN and infinity, and null for null."""
    return F.abs(name) < float("inf")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinity with null so that aggregates skip them."""
    return when(is_finite(name), col(name))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def share_of_total(name: str, *partition_cols: str) -> Column:
    """Return each row's share of its group total. This uses a window function, so apply it to aggregated data."""
    return col(name) / F.sum(name).over(Window.partitionBy(*partition_cols))


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative integers and round down, without floating-point error."""
    return call_function("div", dividend.cast("bigint"), divisor.cast("bigint"))


def ceil_div(dividend: Column, divisor: Column) -> Column:
    """Divide non-negative integers and round up."""
    return floor_div(dividend + divisor - 1, divisor)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to the inclusive bounds."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def round_to_cents(amount: Column) -> Column:
    """Round a monetary amount to the nearest cent."""
    return F.round(amount, 2)


def log_scale_bucket(name: str, buckets_per_doubling: int) -> Column:
    """Assign values to log-scale buckets that widen away from zero. The bucket index is monotonic in the value.

    These buckets distribute prices, distances and durations well without sampling the data first.
    """
    return floor(signum(name) * log2(1 + F.abs(name)) * buckets_per_doubling)
