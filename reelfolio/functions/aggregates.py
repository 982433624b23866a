"""Aggregate expressions for the mean and standard deviation of a group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance within which differences are treated as floating-point error.
_EPSILON = 1e-13


def std_dev_from_variance(
    variance: Column, min_value: Column, max_value: Column
) -> Column:
    """Return the square root of `variance`, or exactly 0 if all values are equal.

    Merging partial aggregates leaves a variance near 1e-32 for equal values. Scores are divided
    by the standard deviation, so that error would allocate the entire investment to one tag.
    """
    all_equal = max_value - min_value <= F.abs(max_value) * _EPSILON
    return F.when(all_equal, 0.0).otherwise(F.sqrt(variance))


def std_dev(value: Column) -> Column:
    """Return the population standard deviation: exactly 0 for equal values, null for no values."""
    return std_dev_from_variance(F.var_pop(value), F.min(value), F.max(value))
