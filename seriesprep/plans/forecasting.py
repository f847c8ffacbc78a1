"""Baseline one-step-ahead rainfall models that show the predictive value of the prepared data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, lead

from seriesprep.models.forecast import RainModel, Ranges, fit_ranges, with_signals
from seriesprep.models.least_squares import fit_per_group
from seriesprep.operators.blocks import with_window_columns
from seriesprep.sources.folders import Folder
from seriesprep.sources.tables import read_archive, read_messages
from seriesprep.weather import ARCHIVE_SERIES, KEY_FEATURES, LIVE_SERIES, RAIN, STATION


def next_rain_regression(
    spark: SparkSession, data_dir: str, min_pairs: int = 30
) -> DataFrame:
    """Regress the next complete row's rain on the key features, using least squares per station."""

    def build_label(window: WindowSpec) -> dict[str, Column]:
        return {"next_prcp": lead(RAIN).over(window)}

    complete_df = _read_complete_rows(spark, data_dir)
    labeled_df = with_window_columns(complete_df, ARCHIVE_SERIES, build_label, ahead=1)
    training_df = labeled_df.dropna(subset="next_prcp")
    models = fit_per_group(training_df, [STATION], KEY_FEATURES, "next_prcp", min_pairs)
    n_pairs = col("n_rows").alias("n_pairs")
    return models.select(
        STATION, n_pairs, "intercept", "coefficients", "rmse", "baseline_rmse"
    )


def next_wet_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Predict the probability that rain follows each live reading.

    The model is trained on the archive and saved. ``ranges`` sets the minimum and maximum plausible
    values of the predictors; by default these are fitted on the archive.
    """
    output = Folder.for_output(spark, output_dir, "next_wet_classifier")
    RainModel.fit_chance(*_build_training_examples(spark, data_dir, ranges)).save(
        output
    )
    model = RainModel.load(output)
    return _build_live_signals(spark, data_dir, model).select(
        *LIVE_SERIES.identity,
        model.prediction().alias("wet_probability"),
        (col("next_prcp") > 0).alias("next_is_wet"),
    )


def sequence_rain_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Forecast the rainfall that follows each sequence of 14 live readings.

    The model is trained on the archive and saved. See ``next_wet_classifier`` for ``ranges``.
    """
    output = Folder.for_output(spark, output_dir, "sequence_rain_forecast")
    training_df, ranges = _build_training_examples(spark, data_dir, ranges)
    RainModel.fit_amount(training_df.where("has_history"), ranges).save(output)
    model = RainModel.load(output)
    readings = _build_live_signals(spark, data_dir, model).where("has_history")
    forecast = model.prediction().alias("forecast_prcp")
    return readings.select(*LIVE_SERIES.identity, forecast, "next_prcp")


def _read_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive(spark, data_dir, KEY_FEATURES).dropna()


def _build_training_examples(
    spark: SparkSession, data_dir: str, given: Ranges | None
) -> tuple[DataFrame, Ranges]:
    archive = _read_complete_rows(spark, data_dir)
    ranges = fit_ranges(archive) if given is None else given
    return with_signals(archive, ARCHIVE_SERIES, ranges), ranges


def _build_live_signals(
    spark: SparkSession, data_dir: str, model: RainModel
) -> DataFrame:
    return with_signals(
        read_messages(spark, data_dir).dropna(), LIVE_SERIES, model.ranges
    )
