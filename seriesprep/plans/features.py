"""Jobs that compute individual archive feature families in physical units, or scale new rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesprep.functions.times import time_literal
from seriesprep.functions.weather import calendar_columns
from seriesprep.operators import features, rolling, scaling
from seriesprep.sources.folders import Folder
from seriesprep.sources.snapshots import save_lookup
from seriesprep.sources.tables import read_archive, read_messages
from seriesprep.weather import (
    ARCHIVE_SERIES,
    KEY_FEATURES,
    LIVE_SERIES,
    PREDICTORS,
    RAIN,
    SEQUENCE_LENGTH,
    STATION,
)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date parts, their cyclical encodings and the season for each observation."""
    return read_archive(spark, data_dir, []).withColumns(
        calendar_columns(col("obs_time"))
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing means, deviations and trends of the key features, without imputation."""
    archive = read_archive(spark, data_dir, KEY_FEATURES)
    return rolling.add_rolling(archive, ARCHIVE_SERIES, KEY_FEATURES).drop(
        *KEY_FEATURES
    )


def same_day_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each row's rainfall with the same calendar day in recent years."""
    archive = read_archive(spark, data_dir, [RAIN])
    return rolling.add_same_day_history(archive, ARCHIVE_SERIES, RAIN).drop(RAIN)


def extreme_rain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rain class, extreme flag, and wet and extreme counts over the last seven rows."""
    archive = read_archive(spark, data_dir, [RAIN])
    return features.add_extreme_features(archive, ARCHIVE_SERIES).drop(RAIN)


def weather_pattern_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the comfort index, pressure and humidity changes, and their weather pattern."""
    archive = read_archive(spark, data_dir, features.PATTERN_INPUTS)
    return features.add_pattern_features(archive, ARCHIVE_SERIES).drop(
        *features.PATTERN_INPUTS
    )


def target_correlations(
    spark: SparkSession, data_dir: str, max_lag: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Correlate each predictor with rainfall 0 to ``max_lag`` rows later, per station."""
    archive = read_archive(spark, data_dir, KEY_FEATURES)
    correlations = features.compute_lagged_correlations(
        archive, ARCHIVE_SERIES, PREDICTORS, max_lag
    )
    return correlations.select(
        STATION, "feature", "lag_rows", "n_pairs", "correlation", "weight"
    )


def correlation_weighted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each predictor by its correlation with rainfall and add interaction terms."""
    archive = read_archive(spark, data_dir, KEY_FEATURES)
    return features.add_weighted_features(archive, ARCHIVE_SERIES, PREDICTORS).drop(
        *KEY_FEATURES
    )


def past_fitted_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_before: date = date(2023, 10, 1),
) -> DataFrame:
    """Impute and scale all rows, and flag extreme rain.

    To prevent data leakage, statistics are fitted only on rows before ``fit_before``. They are
    written to ``fitted_statistics``.
    """
    output = Folder.for_output(spark, output_dir, "past_fitted_features")
    archive = read_archive(spark, data_dir, KEY_FEATURES)
    in_fit_period = col("obs_time") < time_literal(str(fit_before))
    fitted_stats = features.fit_features(
        archive.where(in_fit_period), ARCHIVE_SERIES, KEY_FEATURES
    )
    with_stats_df = save_lookup(fitted_stats, output, "fitted_statistics").attach(
        archive
    )
    return with_stats_df.select(
        *ARCHIVE_SERIES.identity,
        in_fit_period.alias("in_fit_period"),
        *(
            scaling.scale_value(c, scaling.coalesce_with_mean(c)).alias(f"{c}_scaled")
            for c in KEY_FEATURES
        ),
        features.is_extreme_rain().alias("is_extreme_rain"),
    )


def saved_scaler_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale live readings with ``scalers`` fitted on the archive, and inverse-transform the rain."""
    output = Folder.for_output(spark, output_dir, "saved_scaler_apply")
    scalers = scaling.fit_scalers(
        read_archive(spark, data_dir), ARCHIVE_SERIES, KEY_FEATURES
    )
    with_scalers_df = save_lookup(scalers, output, "scalers").attach(
        read_messages(spark, data_dir)
    )
    return with_scalers_df.select(
        *LIVE_SERIES.identity,
        *(scaling.scale_value(name).alias(f"{name}_scaled") for name in KEY_FEATURES),
        scaling.inverse_scale(RAIN, scaling.scale_value(RAIN)).alias("prcp_restored"),
    )
