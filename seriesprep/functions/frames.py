"""Lag and rolling expressions over an ordered window. Frames are row-based, not time-based."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    get,
    isnotnull,
    lag,
    shiftright,
    sort_array,
    when,
)

from seriesprep.functions.missing import count_true

# Rows on each side of the current row in the rolling median used to replace outliers.
MEDIAN_HALF_WIDTH = 2


def trailing_window(window: WindowSpec, size: int) -> WindowSpec:
    """Return a window frame over the last ``size`` rows, including the current row."""
    return window.rowsBetween(1 - size, 0)


def lag_diff(value: Column, window: WindowSpec) -> Column:
    """Subtract the previous row's value from the current value."""
    return value - lag(value).over(window)


def trailing_sum(value: Column, window: WindowSpec, size: int) -> Column:
    """Sum the last ``size`` rows, returning null unless there are ``size`` non-null values."""
    frame = trailing_window(window, size)
    return when(count(value).over(frame) == size, F.sum(value).over(frame))


def trailing_count(condition: Column, window: WindowSpec, size: int) -> Column:
    """Count matches of ``condition`` in the last ``size`` rows; null until the frame is full."""
    return trailing_sum(count_true([condition]), window, size).cast("int")


def centred_median(value: Column, window: WindowSpec) -> Column:
    """Compute the centred rolling median for a row whose own value is non-null.

    Nulls occupy frame positions but are excluded from the median, and the frame shrinks at partition
    boundaries. The window only fetches neighbours, so inside a ``when`` the sort runs only for
    matching rows.
    """
    offsets = range(-MEDIAN_HALF_WIDTH, MEDIAN_HALF_WIDTH + 1)
    frame_values = [
        lag(value, offset).over(window) if offset else value for offset in offsets
    ]
    nulls_last = sort_array(array(*frame_values), asc=False)
    n_values = sum(isnotnull(neighbour).cast("int") for neighbour in frame_values)
    upper, lower = (get(nulls_last, shiftright(n, 1)) for n in (n_values - 1, n_values))
    return (lower + upper) / 2
