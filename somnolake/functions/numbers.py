"""Arithmetic on measurements that may be null, NaN or infinite."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def clamp_to_finite(value: Column) -> Column:
    """Clamp positive infinity from arithmetic overflow to the largest finite double."""
    return F.when(value == float("inf"), sys.float_info.max).otherwise(value)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of a group's non-null values, or null if there are none."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group's non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def lower_median(column: str) -> Column:
    """Return a group's median, using the lower of the two middle values for an even count.

    The aggregate keeps one counter per distinct value in each group. For unbounded cardinality, use
    ``operators.medians.aggregate_with_median``.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)")


def array_lower_median(values: Column) -> Column:
    """Return the lower median of an array without nulls, or null if the array is empty."""
    return F.get(F.sort_array(values), F.shiftright(F.array_size(values) - 1, 1))


def to_fixed_decimal(value: Column) -> Column:
    """Cast to an exact decimal so sums do not depend on row order. Return null unless the magnitude is below 1e22."""
    return value.try_cast("decimal(28, 6)")


def exact_mean(total: Column, count: Column, decimals: int) -> Column:
    """Divide a sum of ``to_fixed_decimal`` values by their count, rounding half up. Return null for a zero count.

    The quotient is truncated to six decimal places first. Plain decimal division would round at that scale,
    so a value just below the midpoint could be rounded up twice.
    """
    divisible_total = total - F.try_mod(total, count * F.expr("0.000001"))
    return F.round(F.try_divide(divisible_total, count), decimals).cast("double")
