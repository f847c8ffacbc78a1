"""Jobs that compute rainfall climatology, spells and indices by station and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lead,
    to_date,
    when,
    year,
    zeroifnull,
)

from seriesprep.functions.frames import trailing_sum
from seriesprep.functions.weather import clamp_negative, rain_intensity, season
from seriesprep.models.clusters import cluster
from seriesprep.operators import climate, features, streaks
from seriesprep.operators.blocks import Blocks, with_window_columns
from seriesprep.sources.folders import Folder
from seriesprep.sources.snapshots import save_lookup
from seriesprep.sources.tables import read_archive, read_messages, read_regions
from seriesprep.weather import ARCHIVE_SERIES, LIVE_SERIES, RAIN, RECENT_ROWS, STATION

# Round profiles so that floating-point summation order cannot make identical climates differ.
_PROFILE_DECIMALS = 12


def monthly_rain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rainfall statistics per station and calendar month."""
    return climate.monthly_statistics(read_archive(spark, data_dir), ARCHIVE_SERIES)


def monthly_rain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rainfall in each year and month to the station's baseline for that month."""
    return climate.monthly_anomalies(read_archive(spark, data_dir), ARCHIVE_SERIES)


def saved_percentile_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each live reading a monthly percentile bin using ``edges`` fitted on the archive."""
    output = Folder.for_output(spark, output_dir, "saved_percentile_bins")
    edges = climate.fit_climate(read_archive(spark, data_dir), ARCHIVE_SERIES, "edges")
    messages = read_messages(spark, data_dir).select(*LIVE_SERIES.identity, RAIN)
    return climate.assign_rainfall_bins(
        messages, LIVE_SERIES, save_lookup(edges, output, "edges")
    )


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's wet and dry spells with their length and rainfall."""
    spells = streaks.find_spells(read_archive(spark, data_dir), ARCHIVE_SERIES)
    return spells.select("first_obs_id", *spells.drop("first_obs_id").columns)


def yearly_rain_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rainfall indices per station and year.

    The indices are total rainfall, wet and extreme row counts, the maximum seven-row rolling sum
    and the longest streaks. Window frames and streaks carry over from earlier years.
    """
    archive = read_archive(spark, data_dir, [RAIN])
    rain = col(RAIN)
    series = ARCHIVE_SERIES.measured(archive)
    threshold = features.fit_features(archive, series, [])
    blocks = Blocks(archive, series, back=RECENT_ROWS - 1, lookups=[threshold])
    df = blocks.rows.withColumn(
        "_recent", trailing_sum(rain, blocks.window, RECENT_ROWS)
    )
    df = blocks.gather(blocks.with_totals(df, streaks.streak_totals()))
    return df.groupBy(STATION, year("obs_time").alias("year")).agg(
        count_if(rain > 0).alias("n_wet"),
        zeroifnull(F.sum(clamp_negative(rain))).alias("prcp_total"),
        F.sum(features.is_extreme_rain()).alias("n_extreme"),
        F.max("_recent").alias(f"max_sum_{RECENT_ROWS}"),
        F.max(streaks.WET_STREAK).alias("max_wet_streak"),
        F.max(streaks.DRY_STREAK).alias("max_dry_streak"),
    )


def regional_season_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of rainfall intensity classes per region and season."""
    observations = read_archive(spark, data_dir).dropna(subset=RAIN)
    per_station = observations.groupBy(
        STATION,
        season(col("obs_time")).alias("season"),
        rain_intensity(col(RAIN)).alias("rain_intensity"),
    ).count()
    with_region = read_regions(spark, data_dir).attach(per_station)
    class_counts = with_region.groupBy("region_code", "season", "rain_intensity").agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_stations")
    )
    season_total = F.sum("n_rows").over(Window.partitionBy("region_code", "season"))
    return class_counts.withColumn("row_share", col("n_rows") / season_total)


def regional_extreme_days(
    spark: SparkSession, data_dir: str, min_stations: int = 2
) -> DataFrame:
    """Find the days when at least ``min_stations`` stations in a region had extreme rainfall."""
    observations = read_archive(spark, data_dir).dropna(subset=RAIN)
    by_station_day = observations.groupBy(STATION, to_date("obs_time").alias("obs_day"))
    daily_max = by_station_day.agg(F.max(RAIN).alias(RAIN))
    regions = read_regions(spark, data_dir).where(isnotnull("region_code"))
    fences = climate.fit_climate(observations, ARCHIVE_SERIES, "fence")
    with_fences = fences.attach(
        regions.attach(daily_max, "inner"), month=F.month("obs_day")
    )
    daily_stats = with_fences.groupBy("region_code", "obs_day").agg(
        count("*").alias("n_reporting"),
        count_if(climate.is_extreme_rainfall()).alias("n_extreme"),
        F.max(RAIN).alias("prcp_max"),
    )
    return daily_stats.where(col("n_extreme") >= min_stations)


def pattern_rain_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often rain follows each pressure and humidity pattern, by region and season."""

    def build_window_columns(window: WindowSpec) -> dict:
        return features.pattern_columns(window) | {"_next": lead(RAIN).over(window)}

    archive = read_archive(spark, data_dir)
    next_rain = col("_next")
    df = with_window_columns(
        archive, ARCHIVE_SERIES, build_window_columns, back=1, ahead=1
    )
    per_station = (
        df.where(next_rain.isNotNull())
        .groupBy(
            STATION, season(col("obs_time")).alias("season"), "weather_change_pattern"
        )
        .agg(
            count("*").alias("_rows"),
            count_if(next_rain > 0).alias("_wet"),
            F.sum(clamp_negative(next_rain)).alias("_rain"),
        )
    )
    with_region = read_regions(spark, data_dir).attach(per_station)
    return with_region.groupBy("region_code", "season", "weather_change_pattern").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_wet").alias("n_next_wet"),
        (F.sum("_wet") / F.sum("_rows")).alias("wet_share"),
        (F.sum("_rain") / F.sum("_rows")).alias("next_prcp_mean"),
    )


def rain_regime_clusters(
    spark: SparkSession, data_dir: str, k: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster stations by their twelve monthly rainfall means so that they can share a model.

    Months without data fall back to the station's overall mean. Negative rainfall is clamped to 0.
    """
    rain = clamp_negative(col(RAIN))
    month = F.month("obs_time")
    means = (coalesce(avg(when(month == m, rain)), avg(rain)) for m in range(1, 13))
    profile = array(*(F.round(mean, _PROFILE_DECIMALS) for mean in means)).alias(
        "profile"
    )
    profiles = (
        read_archive(spark, data_dir).dropna(subset=RAIN).groupBy(STATION).agg(profile)
    )
    return cluster(profiles, STATION, "profile", k, seed)
