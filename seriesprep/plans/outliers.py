"""Jobs that detect extreme rainfall and detect and repair outliers in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesprep.functions.weather import clamp_negative, is_negative
from seriesprep.operators import climate, outliers
from seriesprep.operators.cleaning import Limits, count_violations
from seriesprep.sources.tables import read_archive
from seriesprep.weather import (
    ARCHIVE_SERIES,
    CORE_MEASUREMENTS,
    PREDICTORS,
    RAIN,
    REPAIRED_MEASUREMENTS,
    STATION,
)


def clamped_rain_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp negative rainfall to 0 and flag the rows that are extreme for their month."""
    flagged = climate.flag_extremes(
        read_archive(spark, data_dir, [RAIN]), ARCHIVE_SERIES
    )
    return flagged.select(
        *ARCHIVE_SERIES.identity,
        clamp_negative(col(RAIN)).alias("prcp_clamped"),
        is_negative(col(RAIN)).alias("was_negative"),
        "fence",
        "is_extreme_rainfall",
    )


def top_extreme_events(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each station's top ``n`` rows by rainfall among those extreme for their month."""
    events = climate.wettest_extremes(
        read_archive(spark, data_dir, [RAIN]), ARCHIVE_SERIES, n
    )
    return events.select(STATION, "event_rank", "obs_id", "obs_time", RAIN, "fence")


def outlier_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outlier with its fences and replacement value."""
    archive = read_archive(spark, data_dir, REPAIRED_MEASUREMENTS)
    return outliers.audit_repairs(archive, ARCHIVE_SERIES, REPAIRED_MEASUREMENTS)


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative rainfall, rainfall extremes and outliers per station and measurement.

    The counts help identify faulty sensors.
    """
    archive = read_archive(spark, data_dir, CORE_MEASUREMENTS)
    limits = Limits.fit(archive, ARCHIVE_SERIES, fences_only=True)
    return count_violations(archive, ARCHIVE_SERIES, limits)


def repair_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlier's value after iterative repair; one pass can leave consecutive spikes."""
    archive = read_archive(spark, data_dir, PREDICTORS)
    return outliers.repair_outliers_iteratively(archive, ARCHIVE_SERIES, PREDICTORS)
