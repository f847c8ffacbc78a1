"""Column expressions for missing values. They assume NaN was converted to null at ingestion."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, isnotnull, isnull, lit, when


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return sum((when(condition, 1).otherwise(0) for condition in conditions), lit(0))


def count_missing(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return count_true(isnull(name) for name in columns)


def is_complete(columns: Sequence[str]) -> Column:
    """Check whether all ``columns`` are non-null in a row."""
    return reduce(and_, (isnotnull(name) for name in columns), lit(True))


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def is_sparse(n_missing: Column, n_rows: Column, threshold_percent: float) -> Column:
    """Check whether the null rate exceeds ``threshold_percent``, avoiding division to stay exact."""
    return n_missing * 100 > n_rows * threshold_percent
