"""Feature engineering for the rainfall model: individual feature groups and the full table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnotnull,
    lead,
    posexplode,
    regr_count,
    zeroifnull,
)

from seriesprep.functions import weather
from seriesprep.functions.frames import lag_diff, trailing_window, trailing_count
from seriesprep.functions.missing import is_complete
from seriesprep.functions.statistics import correlation, is_above, rounded
from seriesprep.operators import rolling
from seriesprep.operators.blocks import Blocks, with_window_columns
from seriesprep.operators.columns import (
    aggregate_per_column,
    has_columns,
    present_columns,
    require_columns,
)
from seriesprep.operators.joins import join_on
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.quantiles import QuantileSpec, aggregate_with_quantiles
from seriesprep.operators.scaling import scale_in_sample, scaler_aggregates
from seriesprep.series import Series
from seriesprep.weather import ROLLING_WINDOW_SIZES, KEY_FEATURES, RAIN, RECENT_ROWS

# Rainfall above this quantile of its series counts as extreme.
EXTREME_QUANTILE = 0.95

EXTREME_COLUMNS = (
    "is_extreme_rain",
    "rain_intensity",
    "rain_days",
    "extreme_rain_days",
)
PATTERN_INPUTS = ("t", "u", "p")
PATTERN_COLUMNS = (
    "temp_humidity_index",
    "pressure_trend",
    "temp_pressure_index",
    "humidity_change",
    "weather_change_pattern",
)
# Maps each interaction feature to the two columns it multiplies.
INTERACTION_FEATURES = {
    "temp_humidity_comb": ("t", "u"),
    "pressure_wind_comb": ("p", "ff10"),
}


@dataclass(frozen=True)
class FeatureSettings:
    """Configuration for the feature table.

    Features are derived from the scaled key features. With ``physical_units``, those whose formulas
    assume millimetres and degrees (rain intensity, wet-row count, temperature-humidity index) use
    unscaled values. With ``drop_gaps``, a row is dropped if any column is null, not only a key
    feature.
    """

    key_features: tuple[str, ...] = KEY_FEATURES
    frame_sizes: tuple[int, ...] = ROLLING_WINDOW_SIZES
    physical_units: bool = False
    drop_gaps: bool = False
    season_labels: tuple[str, ...] = weather.SEASON_LABELS
    intensity_labels: tuple[str, ...] = weather.INTENSITY_LABELS


def fit_features(df: DataFrame, series: Series, columns: Sequence[str]) -> Lookup:
    """Fit the per-series statistics that features need. Only rainfall is shuffled at row level.

    These are the scalers of ``columns``, the ``rain_threshold`` for extremes, and each predictor's
    ``<column>_weight``: its absolute correlation with rainfall, or 0 where that is undefined.
    """
    sizes = series.measured(df).sizes
    quantiles = {"rain_threshold": QuantileSpec(col(RAIN), [EXTREME_QUANTILE])}
    aggregates = [
        *scaler_aggregates(columns),
        *_correlation_weights(_get_predictor_columns(columns)),
    ]
    stats_df = aggregate_with_quantiles(df, series.keys, quantiles, sizes=sizes)
    if aggregates:
        stats_df = join_on(
            df.groupBy(*series.keys).agg(*aggregates), stats_df, series.keys, "left"
        )
    stats_df = stats_df.withColumn("rain_threshold", rounded(col("rain_threshold")[0]))
    return Lookup.per_group(stats_df, sizes)


def is_extreme_rain() -> Column:
    """Return 1 if the unscaled rainfall is above the fitted ``rain_threshold``, otherwise 0."""
    return is_above(col(RAIN), col("rain_threshold")).cast("int")


def add_extreme_features(df: DataFrame, series: Series) -> DataFrame:
    """Add the ``EXTREME_COLUMNS``: a flag, rain intensity, and counts over the last seven rows."""
    series = series.measured(df)
    blocks = Blocks(
        df, series, back=RECENT_ROWS - 1, lookups=[fit_features(df, series, [])]
    )
    features_df = blocks.rows.withColumns(
        {"is_extreme_rain": is_extreme_rain()} | _rain_class_features()
    )
    features_df = features_df.withColumns(_recent_rain_features(blocks.window))
    return blocks.gather(features_df).select(*df.columns, *EXTREME_COLUMNS)


def pattern_columns(window: WindowSpec) -> dict[str, Column]:
    """Return the pressure and humidity deltas from the previous row, and their change pattern."""
    pressure_diff = lag_diff(col("p"), window)
    humidity_diff = lag_diff(col("u"), window)
    return {
        "pressure_trend": pressure_diff,
        "humidity_change": humidity_diff,
        "weather_change_pattern": weather.change_pattern(pressure_diff, humidity_diff),
    }


def add_pattern_features(df: DataFrame, series: Series) -> DataFrame:
    """Add the ``PATTERN_COLUMNS`` from temperature, humidity and pressure."""
    features_df = with_window_columns(df, series, pattern_columns, back=1)
    return features_df.withColumns(
        _temp_humidity_features() | _temp_pressure_features()
    ).select(*df.columns, *PATTERN_COLUMNS)


def add_weighted_features(
    df: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` weighted by absolute correlation with rain, and ``INTERACTION_FEATURES``."""
    weights_df = df.groupBy(*series.keys).agg(*_correlation_weights(columns))
    weights = Lookup.per_group(weights_df, series.measured(df).sizes)
    features_df = weights.attach(df).withColumns(
        _weighted(columns) | _interaction_features(df)
    )
    return features_df.drop(*weights.value_columns)


def compute_lagged_correlations(
    df: DataFrame, series: Series, columns: Sequence[str], max_lag: int
) -> DataFrame:
    """Correlate each column with the rainfall 0 to ``max_lag`` rows later, per series and lag."""

    def build_rain_leads(window: WindowSpec) -> dict[str, Column]:
        return {
            "_later": array(
                *(lead(RAIN, lag).over(window) for lag in range(max_lag + 1))
            )
        }

    def build_correlation_stats(name: str) -> dict[str, Column]:
        corr = correlation(col(name), col("_rain"))
        n_pairs = regr_count(name, "_rain")
        return {"n_pairs": n_pairs, "correlation": corr, "weight": F.abs(corr)}

    pairs_df = with_window_columns(df, series, build_rain_leads, ahead=max_lag).select(
        *series.keys, *columns, posexplode("_later").alias("lag_rows", "_rain")
    )
    return aggregate_per_column(
        pairs_df,
        [*series.keys, "lag_rows"],
        columns,
        build_correlation_stats,
        "feature",
    )


def build_features(
    df: DataFrame,
    series: Series,
    settings: FeatureSettings = FeatureSettings(),
    fit: Lookup | None = None,
) -> DataFrame:
    """Scale the key features in place and add every feature group whose input columns exist.

    Rows with incomplete rolling statistics are dropped: the first 27 of a series, and those near a
    null in a key feature. Pass the ``fit`` of a training period to avoid leakage from later rows.
    """
    features_df, blocks = build_blocked_features(df, series, settings, fit)
    return blocks.gather(features_df)


def build_blocked_features(
    df: DataFrame,
    series: Series,
    settings: FeatureSettings = FeatureSettings(),
    fit: Lookup | None = None,
    extra_lookback: int = 0,
) -> tuple[DataFrame, Blocks]:
    """Return the ``build_features`` output before ``gather`` is applied, along with its ``Blocks``.

    Downstream windows can look back ``extra_lookback`` rows of ``df`` without reshuffling the wide
    rows.
    """
    require_columns(df, series.time, RAIN)
    series = series.measured(df)
    window_sizes = settings.frame_sizes
    key_features = present_columns(df, settings.key_features)
    fit = fit or fit_features(df, series, key_features)

    lookback = max(rolling.warm_up_rows(window_sizes), RECENT_ROWS - 1)
    features_df, blocks = rolling.history_in_blocks(
        df, series, RAIN, window_sizes, lookback + extra_lookback, [fit]
    )
    pattern_features = (
        pattern_columns(blocks.window) | _temp_pressure_features()
        if _has_pattern_inputs(df)
        else {}
    )
    features_df = _scale_and_add_features(features_df, key_features, settings)
    n_complete = count_if(is_complete(key_features)).over(
        trailing_window(blocks.window, lookback + 1)
    )
    features_df = features_df.withColumns(
        _recent_rain_features(blocks.window)
        | pattern_features
        | {"_n_complete": n_complete}
    )
    features_df = rolling.with_rolling(
        features_df, blocks.window, key_features, window_sizes
    )

    # Filtering on the rolling statistics directly would make Spark infer thousands of constraints.
    complete_df = features_df.where(
        (col("_n_complete") > lookback) & isnotnull(series.time)
    )
    calendar_features = weather.calendar_columns(
        col(series.time), settings.season_labels
    )
    output_columns = [
        *df.columns,
        *calendar_features,
        *get_derived_feature_names(df, key_features, window_sizes),
    ]
    if settings.drop_gaps:
        complete_df = complete_df.dropna(subset=df.columns)
    result_df = complete_df.withColumns(calendar_features | _interaction_features(df))
    return (
        result_df.select(*dict.fromkeys(output_columns), *blocks.placing_columns),
        blocks,
    )


def get_derived_feature_names(
    df: DataFrame,
    key_features: Sequence[str],
    window_sizes: Sequence[int] = ROLLING_WINDOW_SIZES,
) -> list[str]:
    """Return the names of the features derived from measurements, in output column order."""
    names = []
    for name, size in product(key_features, window_sizes):
        names += rolling.rolling_names(name, size)
        names += rolling.history_names(RAIN, size) if name.lower() == RAIN else ()
    names += EXTREME_COLUMNS + (PATTERN_COLUMNS if _has_pattern_inputs(df) else ())
    return [
        *names,
        *_weighted(_get_predictor_columns(key_features)),
        *_interaction_features(df),
    ]


def _scale_and_add_features(
    df: DataFrame, key_features: Sequence[str], settings: FeatureSettings
) -> DataFrame:
    """Scale in place, and add features that need fitted statistics or may need unscaled values."""
    scaled_columns = {name: scale_in_sample(name) for name in key_features}
    for size in settings.frame_sizes:
        mean_col, diff_col = rolling.history_names(RAIN, size)
        scaled_columns[mean_col] = scale_in_sample(RAIN, col(mean_col))
        scaled_columns[diff_col] = scale_in_sample(RAIN) - scaled_columns[mean_col]
    unit_dependent = _rain_class_features(settings.intensity_labels)
    unit_dependent |= _temp_humidity_features() if _has_pattern_inputs(df) else {}
    pre_scaling, post_scaling = (
        (unit_dependent, {}) if settings.physical_units else ({}, unit_dependent)
    )
    return (
        df.withColumns({"is_extreme_rain": is_extreme_rain()} | pre_scaling)
        .withColumns(scaled_columns)
        .withColumns(post_scaling | _weighted(_get_predictor_columns(key_features)))
    )


def _has_pattern_inputs(df: DataFrame) -> bool:
    return has_columns(df, *PATTERN_INPUTS)


def _rain_class_features(
    labels: Sequence[str] = weather.INTENSITY_LABELS,
) -> dict[str, Column]:
    return {
        "rain_intensity": weather.rain_intensity(col(RAIN), labels),
        "_wet": col(RAIN) > 0,
    }


def _recent_rain_features(window: WindowSpec) -> dict[str, Column]:
    return {
        "rain_days": trailing_count(col("_wet"), window, RECENT_ROWS),
        "extreme_rain_days": trailing_count(
            col("is_extreme_rain") == 1, window, RECENT_ROWS
        ),
    }


def _temp_humidity_features() -> dict[str, Column]:
    return {"temp_humidity_index": weather.temp_humidity_index(col("t"), col("u"))}


def _temp_pressure_features() -> dict[str, Column]:
    return {"temp_pressure_index": col("t") * col("p")}


def _get_predictor_columns(columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name.lower() != RAIN]


def _correlation_weights(columns: Sequence[str]) -> list[Column]:
    weights = {name: F.abs(correlation(col(name), col(RAIN))) for name in columns}
    return [
        zeroifnull(weight).alias(f"{name}_weight") for name, weight in weights.items()
    ]


def _weighted(columns: Sequence[str]) -> dict[str, Column]:
    return {f"{name}_weighted": col(name) * col(f"{name}_weight") for name in columns}


def _interaction_features(df: DataFrame) -> dict[str, Column]:
    available_pairs = {
        name: pair
        for name, pair in INTERACTION_FEATURES.items()
        if has_columns(df, *pair)
    }
    return {
        name: col(left) * col(right) for name, (left, right) in available_pairs.items()
    }
