"""Rainfall climate statistics per series and calendar month, pooled across all years."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    month,
    stddev_samp,
    when,
    year,
)

from seriesprep.functions.statistics import (
    EXTREME_IQR_MULTIPLIER,
    EPSILON,
    PERCENTILES,
    QUARTILES,
    bin_edges,
    bin_number,
    is_above,
    is_outside,
    upper_fence,
)
from seriesprep.functions.weather import clamp_negative
from seriesprep.operators.columns import aliased
from seriesprep.operators.joins import join_on
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.quantiles import QuantileSpec, aggregate_with_quantiles
from seriesprep.operators.skew import GroupSizes, get_top_n_rows
from seriesprep.series import Series
from seriesprep.weather import RAIN

MONTHLY_STATISTICS = ("monthly_rain_mean", "monthly_rain_std", "monthly_rain_days")
CLIMATE_COLUMNS = ("fence", "edges", *MONTHLY_STATISTICS)


def _monthly_aggregates() -> list[Column]:
    aggregates = (avg(RAIN), stddev_samp(RAIN), count_if(col(RAIN) > 0))
    return aliased(dict(zip(MONTHLY_STATISTICS, aggregates, strict=True)))


def monthly_statistics(df: DataFrame, series: Series) -> DataFrame:
    """Compute row count, non-null rainfall count and ``MONTHLY_STATISTICS`` per series and month."""
    grouped = df.groupBy(*series.keys, month(series.time).alias("month"))
    return grouped.agg(
        count("*").alias("n_rows"),
        count(RAIN).alias("n_values"),
        *_monthly_aggregates(),
    )


def fit_climate(df: DataFrame, series: Series, *columns: str) -> Lookup:
    """Compute the requested climate ``columns`` (all by default) per series and ``month``:

    * ``fence``: Q3 + 3 IQR of the rainfall, with negative values clamped to 0;
    * ``edges``: the distinct percentiles of the raw rainfall;
    * the ``MONTHLY_STATISTICS``.
    """
    sizes = series.measured(df).sizes
    columns = columns or CLIMATE_COLUMNS
    rain_df = df.select(*series.keys, month(series.time).alias("month"), RAIN)
    quantiles, aggregates = climate_inputs(columns)
    stats_df = aggregate_with_quantiles(
        rain_df, (*series.keys, "month"), quantiles, aggregates, sizes
    )
    return build_climate(stats_df, sizes, columns)


def climate_inputs(
    columns: Sequence[str],
) -> tuple[dict[str, QuantileSpec], list[Column]]:
    """Return the quantile specs and aggregates that ``build_climate`` needs per series and month."""
    quantiles = {
        "fence": QuantileSpec(clamp_negative(col(RAIN)), QUARTILES),
        "edges": QuantileSpec(col(RAIN), PERCENTILES),
    }
    return {
        name: spec for name, spec in quantiles.items() if name in columns
    }, _monthly_aggregates()


def build_climate(
    stats_df: DataFrame, sizes: GroupSizes, columns: Sequence[str]
) -> Lookup:
    """Build the climate lookup from the aggregated ``climate_inputs``."""
    derived_columns = {
        "fence": upper_fence(col("fence"), EXTREME_IQR_MULTIPLIER),
        "edges": bin_edges(col("edges")),
    }
    keys = (*sizes.keys, "month")
    climate_df = stats_df.select(
        *keys, *(derived_columns.get(name, col(name)).alias(name) for name in columns)
    )
    n_edges = len(PERCENTILES) if "edges" in columns else 0
    # Twelve months, plus one group for rows with a null timestamp.
    return replace(
        Lookup.bounded(climate_df, keys, 13 * sizes.n_groups, n_edges), fitted_on=sizes
    )


def attach_climate(df: DataFrame, series: Series, climate: Lookup) -> DataFrame:
    """Join the climate statistics to each row by series and month."""
    return climate.attach(df, month=month(series.time))


def is_extreme_rainfall() -> Column:
    """Return whether rainfall exceeds the monthly ``fence``; false for null rainfall."""
    return is_above(clamp_negative(col(RAIN)), col("fence"))


def flag_extremes(df: DataFrame, series: Series) -> DataFrame:
    """Add each row's monthly ``fence`` and ``is_extreme_rainfall``. Extreme values are kept."""
    with_fence_df = attach_climate(df, series, fit_climate(df, series, "fence"))
    return with_fence_df.withColumn("is_extreme_rainfall", is_extreme_rainfall())


def wettest_extremes(df: DataFrame, series: Series, n: int = 5) -> DataFrame:
    """Return each series' top ``n`` rainfall extremes with ``event_rank``, earliest first on ties."""
    extremes_df = flag_extremes(df, series).where("is_extreme_rainfall")
    return get_top_n_rows(
        extremes_df, series.keys, [desc(RAIN), *series.order], n, "event_rank"
    )


def assign_rainfall_bins(df: DataFrame, series: Series, climate: Lookup) -> DataFrame:
    """Add ``n_edges``, ``rainfall_percentile`` and ``out_of_range`` from fitted ``edges``."""
    rain, edges = col(RAIN), col("edges")
    binned_df = attach_climate(df, series, climate).withColumns(
        {
            "n_edges": coalesce(array_size(edges), lit(0)),
            "rainfall_percentile": bin_number(rain, edges),
            "out_of_range": is_outside(rain, array_min(edges), array_max(edges)),
        }
    )
    return binned_df.drop(*climate.value_columns)


def monthly_anomalies(df: DataFrame, series: Series) -> DataFrame:
    """Compare each month's mean rainfall with its all-years normal, clamping negatives to 0."""
    keys = [*series.keys, "month"]
    rain_df = df.dropna(subset=RAIN).select(
        *series.keys,
        year(series.time).alias("year"),
        month(series.time).alias("month"),
        clamp_negative(col(RAIN)).alias(RAIN),
    )
    normals_df = rain_df.groupBy(*keys).agg(
        avg(RAIN).alias("normal_mean"), stddev_samp(RAIN).alias("normal_std")
    )
    monthly_df = rain_df.groupBy(*series.keys, "year", "month").agg(
        count("*").alias("n_values"), avg(RAIN).alias("prcp_mean")
    )
    anomaly = col("prcp_mean") - col("normal_mean")
    stddev = col("normal_std")
    return join_on(monthly_df, normals_df, keys).withColumns(
        {"anomaly": anomaly, "anomaly_score": when(stddev >= EPSILON, anomaly / stddev)}
    )
