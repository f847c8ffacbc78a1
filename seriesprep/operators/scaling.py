"""Mean imputation and min-max scaling, fitted per series and applied in or out of sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnull, when

from seriesprep.functions.missing import count_true, is_complete
from seriesprep.functions.statistics import EPSILON, clip
from seriesprep.operators.lookup import Lookup
from seriesprep.series import Series


def scaler_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build the ``<column>_mean``, ``_min``, ``_max`` and ``_range`` aggregates.

    A zero range is replaced with 1.
    """
    aggregates = []
    for name in columns:
        value = col(name).cast("double")
        min_value, max_value = F.min(value), F.max(value)
        aggregates += [
            clip(avg(value), min_value, max_value).alias(f"{name}_mean"),
            min_value.alias(f"{name}_min"),
            max_value.alias(f"{name}_max"),
            when(max_value == min_value, 1.0)
            .otherwise(max_value - min_value)
            .alias(f"{name}_range"),
        ]
    return aggregates


def fit_scalers(df: DataFrame, series: Series, columns: Sequence[str]) -> Lookup:
    """Compute ``scaler_aggregates`` per series. Join the result to use the expressions below."""
    stats_df = df.groupBy(*series.keys).agg(*scaler_aggregates(columns))
    return Lookup.per_group(stats_df, series.measured(df).sizes)


def is_fitted(columns: Sequence[str]) -> Column:
    """Check whether the series had a non-null value in each of ``columns`` when fitted."""
    return is_complete([f"{name}_min" for name in columns])


def fitted_mean(name: str) -> Column:
    """Return a column's fitted mean."""
    return col(f"{name}_mean")


def fitted_means(columns: Sequence[str]) -> dict[str, Column]:
    """Map each column name to its fitted mean."""
    return {name: fitted_mean(name) for name in columns}


def coalesce_with_mean(name: str) -> Column:
    """Replace a column's nulls with its fitted mean."""
    return coalesce(name, fitted_mean(name))


def scale_value(name: str, value: Column | None = None) -> Column:
    """Min-max scale a column, or a ``value`` in the same units, without clipping to [0, 1]."""
    value = col(name) if value is None else value
    return (value - col(f"{name}_min")) / col(f"{name}_range")


def scale_in_sample(name: str, value: Column | None = None) -> Column:
    """Apply ``scale_value`` to in-sample rows, returning 0 if the range is only rounding error."""
    return scale_value(name, value) * (col(f"{name}_range") >= EPSILON).cast("int")


def inverse_scale(name: str, value: Column) -> Column:
    """Convert a scaled value back to the column's original units."""
    return value * col(f"{name}_range") + col(f"{name}_min")


def clip_to_fitted_range(name: str, value: Column) -> Column:
    """Clip an unscaled value to the column's fitted min and max."""
    return clip(value, col(f"{name}_min"), col(f"{name}_max"))


def fill_missing_values(df: DataFrame, fill_values: dict[str, Column]) -> DataFrame:
    """Fill each column's nulls from ``fill_values`` and count the filled values in ``n_filled``."""
    n_filled = count_true(
        isnull(name) & value.isNotNull() for name, value in fill_values.items()
    )
    fill_exprs = {name: coalesce(name, value) for name, value in fill_values.items()}
    return df.withColumns(fill_exprs | {"n_filled": n_filled})


def fill_with_means(
    df: DataFrame, scalers: Lookup, columns: Sequence[str]
) -> DataFrame:
    """Impute nulls with the fitted mean of their series and column, and add ``n_filled``."""
    return fill_missing_values(scalers.attach(df), fitted_means(columns)).drop(
        *scalers.value_columns
    )


def fill_and_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean-impute and scale using the joined scalers, dropping series with an all-null column."""
    scale_exprs = {
        name: scale_in_sample(name, coalesce_with_mean(name)) for name in columns
    }
    return df.where(is_fitted(columns)).withColumns(scale_exprs)
