"""Aggregates that give exact results for a constant series.

Floating-point moments of equal values can be slightly above zero, depending on how the rows were
partitioned. These aggregates check for equality first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    least,
    lit,
    regr_slope,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)


def has_variance(values: Column | str) -> Column:
    """Check whether there are at least two distinct non-null values."""
    return F.min(values) < F.max(values)


def sample_stddev(values: Column | str) -> Column:
    """Compute the sample standard deviation; exactly 0 for a constant series."""
    return when(has_variance(values), stddev_samp(values)).otherwise(0.0)


def slope(y: Column | str, x: Column | str) -> Column:
    """Compute the least-squares slope of ``y`` on ``x``; null for constant x, 0 for constant y."""
    return when(has_variance(x), when(has_variance(y), regr_slope(y, x)).otherwise(0.0))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation of two non-null columns; null if either is constant."""
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_variance(x) & has_variance(y), greatest(lit(-1.0), least(lit(1.0), corr))
    )
