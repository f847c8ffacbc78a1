"""The cleaning step: flag extreme rain, replace other outliers, add rain statistics and streaks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, explode, lit, month, when

from seriesprep.functions.frames import MEDIAN_HALF_WIDTH
from seriesprep.functions.statistics import bin_number, is_above
from seriesprep.operators import climate, outliers
from seriesprep.operators.blocks import Blocks
from seriesprep.operators.columns import (
    aggregate_per_column,
    numeric_columns,
    unpivot_columns,
    require_columns,
)
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.quantiles import aggregate_with_quantiles
from seriesprep.operators.streaks import DRY_STREAK, WET_STREAK, streak_totals
from seriesprep.series import Series
from seriesprep.session import materialize
from seriesprep.weather import RAIN

ADDED_COLUMNS = (
    "is_extreme_rainfall",
    "rainfall_percentile",
    *climate.MONTHLY_STATISTICS,
    WET_STREAK,
    DRY_STREAK,
)


@dataclass(frozen=True)
class Limits:
    """Per-series thresholds: the outlier ``fences`` of ``columns`` and the rainfall ``climate``.

    Limits fitted on one period can be applied to another to avoid data leakage from later rows.
    """

    columns: tuple[str, ...]
    fences: Lookup
    climate: Lookup

    @classmethod
    def fit(cls, df: DataFrame, series: Series, fences_only: bool = False) -> Limits:
        """Fit limits for all numeric non-ID columns. ``fences_only`` suffices for counts and alerts.

        Fences and climate share one aggregation: rainfall is grouped by calendar month, and the
        other columns under a sentinel month 0 that represents the whole series.
        """
        require_columns(df, series.time, RAIN)
        sizes = series.measured(df).sizes
        keys = (*series.keys, "_month")
        columns = tuple(numeric_columns(df, exclude=(*series.identity, RAIN)))
        climate_columns = ["fence"] if fences_only else climate.CLIMATE_COLUMNS

        is_series_level = col("_month").eqNullSafe(0)

        def expand_grouping_sets(input_df: DataFrame) -> DataFrame:
            months = explode(array(lit(0), "_own_month"))
            return input_df.withColumn("_month", months).select(
                *keys,
                when(~is_series_level, col(RAIN)).alias(RAIN),
                *(when(is_series_level, col(name)).alias(name) for name in columns),
            )

        with_month_df = df.withColumn("_own_month", month(series.time))
        quantiles, aggregates = climate.climate_inputs(climate_columns)
        quantiles |= outliers.fence_quantiles(columns)
        stats_df = materialize(
            aggregate_with_quantiles(
                with_month_df, keys, quantiles, aggregates, sizes, expand_grouping_sets
            )
        )
        fences = outliers.quartiles_to_fences(
            stats_df.where(is_series_level), sizes, columns
        )
        monthly_df = (
            stats_df.where(~is_series_level)
            .drop(*columns)
            .withColumnRenamed("_month", "month")
        )
        return cls(
            columns, fences, climate.build_climate(monthly_df, sizes, climate_columns)
        )

    def attach(self, df: DataFrame, series: Series) -> DataFrame:
        """Join the outlier fences and monthly climate statistics to each row."""
        return climate.attach_climate(self.fences.attach(df), series, self.climate)


def clean(
    df: DataFrame,
    series: Series,
    limits: Limits | None = None,
    keep_flags: bool = False,
) -> DataFrame:
    """Replace outliers in every measurement except rainfall, and add the ``ADDED_COLUMNS``.

    Negative rainfall is treated as 0 when detecting extremes and is otherwise left unchanged. With
    ``keep_flags``, a ``<column>_is_outlier`` flag shows which values were replaced.
    """
    require_columns(df, series.time, RAIN)
    series = series.measured(df)
    limits = limits or Limits.fit(df, series)
    with_month_df = df.withColumn("_month", month(series.time))
    lookups = [limits.fences, limits.climate.renamed(month="_month")]
    blocks = Blocks(
        with_month_df, series, MEDIAN_HALF_WIDTH, MEDIAN_HALF_WIDTH, lookups
    )
    result_df = outliers.with_outlier_flags(blocks.rows, limits.columns).withColumns(
        {
            "is_extreme_rainfall": climate.is_extreme_rainfall(),
            "rainfall_percentile": bin_number(col(RAIN), col("edges")),
        }
    )
    result_df = outliers.replace_outliers_with_median(
        result_df, blocks.window, limits.columns
    )
    result_df = blocks.with_totals(result_df, streak_totals())
    flag_columns = outliers.get_outlier_flag_names(limits.columns) if keep_flags else []
    return blocks.gather(result_df).select(*df.columns, *ADDED_COLUMNS, *flag_columns)


def count_violations(df: DataFrame, series: Series, limits: Limits) -> DataFrame:
    """Count non-null values and those below and above the limits, per series and column.

    Rainfall is too low if it is negative, and too high if it is extreme for its month.
    """

    def build_counts(name: str) -> dict[str, Column]:
        lower, upper = _bounds(name)
        return {
            "n_values": count(name),
            "n_low": count_if(is_above(lower, col(name))),
            "n_high": count_if(is_above(col(name), upper)),
        }

    with_limits_df = limits.attach(df, series)
    return aggregate_per_column(
        with_limits_df, series.keys, (*limits.columns, RAIN), build_counts
    )


def list_violations(df: DataFrame, series: Series, limits: Limits) -> DataFrame:
    """Return one row per out-of-range value, with its ``alert`` type, ``reading`` and ``fence``."""

    def build_violation_fields(name: str) -> dict[str, Column]:
        value, (lower, upper) = col(name), _bounds(name)
        low_label, high_label = (
            ("negative_rain", "extreme_rain") if name == RAIN else ("low", "high")
        )
        return {
            "alert": when(value < lower, low_label).when(value > upper, high_label),
            "reading": value,
            "fence": when(value < lower, lower).otherwise(upper),
        }

    checked_columns = (*limits.columns, RAIN)
    with_limits_df = limits.attach(df, series)
    unpivoted_df = with_limits_df.select(
        *df.drop(*checked_columns).columns,
        unpivot_columns(checked_columns, build_violation_fields),
    )
    return unpivoted_df.dropna(subset="alert")


def _bounds(name: str) -> tuple[Column, Column]:
    return (lit(0.0), col("fence")) if name == RAIN else outliers.fences_of(name)
