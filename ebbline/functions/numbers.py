"""Null-safe numeric expressions that are independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Adding and then subtracting this constant rounds a double to the nearest multiple of 2**-20.
_GRID_SHIFT = 1.5 * 2.0**32


def normalize_double(value: Column) -> Column:
    """Cast to double, converting NaN to null and negative zero to zero."""
    return F.nanvl(value.cast("double"), F.lit(None).cast("double")) + 0.0


def stable_sum(value: Column) -> Column:
    """Sum doubles deterministically regardless of partitioning; return 0 if there are none.

    A plain sum's rounding error depends on row order, which is enough to flip a tie after a task
    retry. This splits each value into a multiple of 2**-20 and a small remainder. Both parts sum
    exactly for monetary amounts with totals of up to several billion. Beyond that, the result is
    as accurate as a plain sum.
    """
    rounded = (value + _GRID_SHIFT) - _GRID_SHIFT
    remainder = F.nanvl(value - rounded, F.lit(0.0))
    return F.coalesce(F.sum(rounded) + F.sum(remainder), F.lit(0.0))


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def stable_mean(value: Column) -> Column:
    """Compute the mean using `stable_sum`. The result is exact when all values are equal."""
    return clip(
        F.try_divide(stable_sum(value), F.count(value)), F.min(value), F.max(value)
    )


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return F.coalesce(condition, F.lit(False))


def uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform value strictly between 0 and 1, stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / float(2**52)
