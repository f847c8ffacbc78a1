"""Column expressions for IQR outlier fences, quantile binning and correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    transform,
    try_divide,
    when,
)

QUARTILES = (0.25, 0.75)
PERCENTILES = tuple(k / 100 for k in range(101))

# IQR multipliers for the Tukey fences that flag outliers and extreme rainfall.
OUTLIER_IQR_MULTIPLIER = 1.5
EXTREME_IQR_MULTIPLIER = 3.0

# Thresholds are rounded so that floating-point error does not affect boundary comparisons.
LIMIT_DECIMALS = 9
EPSILON = 1e-9


def rounded(limit: Column) -> Column:
    """Round a threshold to the precision used for comparisons."""
    return F.round(limit, LIMIT_DECIMALS)


def lower_fence(
    quartiles: Column, multiplier: float = OUTLIER_IQR_MULTIPLIER
) -> Column:
    """Compute ``Q1 - multiplier * IQR`` from a ``[Q1, Q3]`` array."""
    return rounded(quartiles[0] - multiplier * (quartiles[1] - quartiles[0]))


def upper_fence(
    quartiles: Column, multiplier: float = OUTLIER_IQR_MULTIPLIER
) -> Column:
    """Compute ``Q3 + multiplier * IQR`` from a ``[Q1, Q3]`` array."""
    return rounded(quartiles[1] + multiplier * (quartiles[1] - quartiles[0]))


def is_above(value: Column, limit: Column) -> Column:
    """Check whether ``value`` is strictly above ``limit``; false if either is null."""
    return coalesce(value > limit, lit(False))


def is_outside(value: Column, lower: Column, upper: Column) -> Column:
    """Check whether ``value`` is strictly outside the bounds; false if it or both bounds are null."""
    return coalesce((value < lower) | (value > upper), lit(False))


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip ``value`` to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def bin_edges(percentiles: Column) -> Column:
    """Round and deduplicate an array of ascending quantiles to get bin edges."""
    return array_distinct(transform(percentiles, rounded))


def bin_number(value: Column, edges: Column) -> Column:
    """Return the zero-based index of a value's right-closed bin.

    Out-of-range values go to the outer bins. Returns null for a null value or fewer than two edges.
    """
    n_bins = array_size(edges) - 1
    n_edges_below = array_size(F.filter(edges, lambda edge: edge < value))
    bin_index = least(greatest(n_edges_below, lit(1)), n_bins) - 1
    return when(value.isNotNull() & (n_bins > 0), bin_index)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate non-null pairs into a Pearson correlation; null if either column is constant.

    Spark's ``corr`` fails on a constant column in ANSI mode, and rounding error can give such a
    column a tiny nonzero variance. Comparing min and max detects constant columns exactly.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
