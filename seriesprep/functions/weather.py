"""Row-level weather features: calendar encodings, rain intensity, comfort and change patterns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, cos, dayofyear, lit, sin, when

# Seasons follow calendar quarters. The bounds are the last months of winter, spring and summer;
# the labels are winter, spring, summer and autumn.
SEASON_UPPER_BOUNDS = (3, 6, 9)
SEASON_LABELS = ("冬季", "春季", "夏季", "秋季")

# Rain intensity: upper bounds in millimetres, and labels for none, light, moderate, heavy, storm.
INTENSITY_UPPER_BOUNDS = (0, 10, 25, 50)
INTENSITY_LABELS = ("无降水", "小雨", "中雨", "大雨", "暴雨")


def classify(
    value: Column, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the bin label for ``value``. Upper bounds are inclusive; the last bin is unbounded."""
    *bounded_labels, last_label = labels
    label_expr = when(value > upper_bounds[-1], last_label)
    for upper_bound, label in zip(upper_bounds, bounded_labels, strict=True):
        label_expr = label_expr.when(value <= upper_bound, label)
    return label_expr


def season(time: Column, labels: Sequence[str] = SEASON_LABELS) -> Column:
    """Return the season label for a timestamp."""
    return classify(F.month(time), SEASON_UPPER_BOUNDS, labels)


def rain_intensity(rain: Column, labels: Sequence[str] = INTENSITY_LABELS) -> Column:
    """Return the intensity label for a rainfall amount, preserving nulls."""
    return classify(rain, INTENSITY_UPPER_BOUNDS, labels)


def calendar_columns(
    time: Column, labels: Sequence[str] = SEASON_LABELS
) -> dict[str, Column]:
    """Build columns for month, day of year, their cyclical encodings, and season.

    The day-of-year encoding uses a period of 365, even in leap years.
    """
    month, day = F.month(time), dayofyear(time)
    month_angle = math.tau * month / 12
    day_angle = math.tau * day / 365
    return {
        "month": month,
        "day_of_year": day,
        "month_sin": sin(month_angle),
        "month_cos": cos(month_angle),
        "day_sin": sin(day_angle),
        "day_cos": cos(day_angle),
        "season": season(time, labels),
    }


def is_negative(rain: Column) -> Column:
    """Check whether rainfall is negative; false if it is null."""
    return coalesce(rain < 0, lit(False))


def clamp_negative(rain: Column) -> Column:
    """Replace negative rainfall with 0, preserving nulls."""
    return when(rain < 0, 0.0).otherwise(rain)


def temp_humidity_index(temperature: Column, humidity: Column) -> Column:
    """Compute the temperature-humidity index from degrees Celsius and percent relative humidity."""
    return 0.8 * temperature + (humidity / 100) * (temperature - 14.4) + 46.4


def change_pattern(*deltas: Column) -> Column:
    """Sum +1 for each positive delta and -1 for each negative, zero or null delta."""
    return sum((when(delta > 0, 1).otherwise(-1) for delta in deltas), lit(0))
