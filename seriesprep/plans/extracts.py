"""Jobs that extract historical data by location and date range."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, year

from seriesprep.functions.times import time_literal
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.merge import STATION_DAY_KEYS, with_parsed_day
from seriesprep.operators.nearest import find_nearest_stations
from seriesprep.operators.profile import describe
from seriesprep.session import materialize
from seriesprep.sources.folders import Folder
from seriesprep.sources.snapshots import Snapshot, save, save_snapshots
from seriesprep.sources.tables import read_archive, read_table
from seriesprep.weather import MEASUREMENTS, RAIN, STATION, SUMMARY_MEASUREMENTS


def fetch_site_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each requested site's date range from the nearest station that has daily summaries.

    Returns one row per request. Writes the daily rows to ``extract`` and summary statistics per
    request and measurement to ``description``, both as CSV.
    """
    output = Folder.for_output(spark, output_dir, "fetch_site_history")
    summaries = with_parsed_day(
        read_table(spark, data_dir, "daily_summaries"), "time_text"
    )
    valid_df = summaries.dropna(subset=STATION_DAY_KEYS).select(
        *STATION_DAY_KEYS, *SUMMARY_MEASUREMENTS
    )
    reporting_stations = valid_df.select(STATION).distinct()
    stations = read_table(spark, data_dir, "stations").join(
        reporting_stations, STATION, "semi"
    )
    requests = materialize(
        find_nearest_stations(read_table(spark, data_dir, "site_requests"), stations)
    )

    extract = _get_requested_summaries(valid_df, requests)
    stats_df = describe(extract, SUMMARY_MEASUREMENTS, ["request_id"])
    save_snapshots(output, {"extract": extract, "description": stats_df}, "csv")

    totals = extract.groupBy("request_id").agg(
        count("*").alias("n_rows"),
        F.min("obs_day").alias("first_day"),
        F.max("obs_day").alias("last_day"),
        avg(RAIN).alias("prcp_mean"),
        F.max(RAIN).alias("prcp_max"),
    )
    matches = requests.select("request_id", STATION, "distance_km")
    return matches.join(totals, "request_id", "left").fillna(0, subset="n_rows")


def _get_requested_summaries(summaries: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the summaries in each request's date range, treating a null bound as unbounded."""
    matched_requests = requests.dropna(subset=STATION).select(
        "request_id", STATION, "start_day", "end_day"
    )
    day = col("obs_day")
    in_period = day.between(coalesce("start_day", day), coalesce("end_day", day))
    request_lookup = Lookup.of(matched_requests, [STATION])
    # The join fans out rows for frequently requested stations, so rebalance first to avoid skew.
    rebalanced_df = materialize(
        request_lookup.attach(summaries, "semi").hint("rebalance")
    )
    joined_df = request_lookup.attach(rebalanced_df, "inner")
    return joined_df.where(in_period).select("request_id", *summaries.columns)


def archive_range_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2022, 7, 1),
    last_day: date = date(2023, 9, 30),
    below_alt: float = 500.0,
) -> DataFrame:
    """Return observations from lowland stations within an inclusive date range.

    Writes ``archive`` partitioned by year, reads only the needed partitions, and writes ``extract``.
    """
    output = Folder.for_output(spark, output_dir, "archive_range_scan")
    with_year_df = read_archive(spark, data_dir).withColumn("year", year("obs_time"))
    partitioned_archive = save(with_year_df, output, "archive", partition_by=["year"])
    period_df = read_period(partitioned_archive, first_day, last_day)
    lowland_stations = read_table(spark, data_dir, "stations").where(
        col("alt") < below_alt
    )
    joined_df = Lookup.of(
        lowland_stations.select(STATION, "station_name"), [STATION]
    ).attach(period_df, "inner")
    extract = joined_df.select(
        "obs_id", STATION, "station_name", "obs_time", *MEASUREMENTS
    )
    Snapshot(output, "extract").write(extract, "csv", free_text=True)
    return extract


def read_period(
    partitioned_archive: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the rows within an inclusive date range.

    Both filters are pushed down: ``year`` prunes partitions and ``obs_time`` skips row groups.
    """
    start, end = (
        time_literal(str(day)) for day in (first_day, last_day + timedelta(days=1))
    )
    pruned_df = partitioned_archive.where(
        col("year").between(first_day.year, last_day.year)
    )
    return pruned_df.where((col("obs_time") >= start) & (col("obs_time") < end)).drop(
        "year"
    )
