"""Jobs that approximate statistics for large groups, where exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, to_date

from seriesprep.functions.statistics import EXTREME_IQR_MULTIPLIER
from seriesprep.functions.weather import clamp_negative
from seriesprep.operators import sketches
from seriesprep.operators.features import EXTREME_QUANTILE
from seriesprep.sources.folders import Folder
from seriesprep.sources.snapshots import save
from seriesprep.sources.tables import read_archive, read_regions
from seriesprep.weather import MEASUREMENTS, RAIN, REPAIRED_MEASUREMENTS, STATION


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact moments and approximate quartiles per measurement over the whole archive."""
    return sketches.describe_approximately(read_archive(spark, data_dir), MEASUREMENTS)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate IQR fences and exact outlier counts per station and measurement."""
    archive = read_archive(spark, data_dir)
    fences = sketches.estimate_fences(
        archive, [STATION], REPAIRED_MEASUREMENTS, size=sketches.MEDIUM
    )
    return fences.withColumn("n_outliers", col("n_low") + col("n_high")).drop(
        "n_low", "n_high"
    )


def approx_regional_rain_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate extreme-rain fences per region and month, for stations with too little history."""
    observations = read_archive(spark, data_dir).dropna(subset=RAIN)
    with_region_df = read_regions(spark, data_dir).attach(observations)
    rain_df = with_region_df.select(
        "region_code",
        month("obs_time").alias("month"),
        clamp_negative(col(RAIN)).alias(RAIN),
    )
    keys = ["region_code", "month"]
    return sketches.estimate_fences(
        rain_df, keys, [RAIN], EXTREME_IQR_MULTIPLIER
    ).select(
        *keys,
        "n_values",
        "q1",
        "q3",
        col("upper_fence").alias("fence"),
        col("n_high").alias("n_extreme"),
    )


def approx_rain_thresholds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each station's 0.95 rain quantile and write the sketches to ``yearly_summaries``."""
    output = Folder.for_output(spark, output_dir, "approx_rain_thresholds")
    yearly_sketches = build_yearly_rain_sketches(read_archive(spark, data_dir))
    return estimate_rain_thresholds(save(yearly_sketches, output, "yearly_summaries"))


def build_yearly_rain_sketches(observations: DataFrame) -> DataFrame:
    """Build a rainfall quantile sketch of a few kilobytes per station and year.

    A new year only adds rows; existing sketches are unchanged.
    """
    year = F.year("obs_time").alias("year")
    return sketches.build_quantile_sketches(observations, [STATION, year], RAIN)


def estimate_rain_thresholds(summaries: DataFrame) -> DataFrame:
    """Estimate each station's extreme-rain threshold using only its yearly sketches."""
    return summaries.groupBy(STATION).agg(
        count("*").cast("int").alias("n_years"),
        F.sum("n_values").alias("n_values"),
        sketches.estimate_merged_quantile(EXTREME_QUANTILE).alias("threshold"),
    )


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct stations and station-days per region and year."""
    with_region_df = read_regions(spark, data_dir).attach(read_archive(spark, data_dir))
    return with_region_df.groupBy("region_code", F.year("obs_time").alias("year")).agg(
        count("*").alias("n_rows"),
        sketches.estimate_distinct(STATION).alias("n_stations"),
        sketches.estimate_distinct(STATION, to_date("obs_time")).alias(
            "n_station_days"
        ),
    )
