"""Schemas and readers for the weather station network's input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriesprep import weather
from seriesprep.operators.columns import nan_to_null
from seriesprep.operators.lookup import Lookup
from seriesprep.sources.folders import Folder


def _double_columns_ddl(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in columns)


_SCHEMAS = {
    "observations": (
        "obs_id bigint, station_id bigint, obs_time timestamp_ntz, "
        f"{_double_columns_ddl(weather.MEASUREMENTS)}"
    ),
    "obs_revisions": (
        "revision_id bigint, station_id bigint, obs_time timestamp_ntz, revised_at timestamp_ntz, "
        f"withdrawn boolean, {_double_columns_ddl(weather.MEASUREMENTS)}"
    ),
    "station_reports": (
        f"station_id bigint, date_text string, {_double_columns_ddl(weather.REPORT_MEASUREMENTS)}, "
        "remark string, received_at timestamp_ntz"
    ),
    "daily_summaries": (
        "summary_id bigint, station_id bigint, time_text string, "
        f"{_double_columns_ddl(weather.SUMMARY_MEASUREMENTS)}, received_at timestamp_ntz"
    ),
    "live_readings": (
        "message_id bigint, station_id bigint, obs_time timestamp_ntz, "
        f"{_double_columns_ddl(weather.KEY_FEATURES)}, received_at timestamp_ntz"
    ),
    "csv_uploads": (
        "file_id bigint, station_id bigint, file_name string, csv_text string, "
        "received_at timestamp_ntz"
    ),
    "stations": (
        "station_id bigint, station_name string, region_code string, "
        "lat double, lon double, alt double"
    ),
    "site_requests": (
        "request_id bigint, lat double, lon double, alt double, start_day date, end_day date"
    ),
    "events": "event_id bigint, ts timestamp_ntz, value double",
}


def schema_of(table: str) -> StructType:
    """Return the declared schema of a table."""
    return StructType.fromDDL(_SCHEMAS[table])


def get_table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder under ``data_dir``."""
    return (Folder(spark, str(data_dir)) / f"{table}.parquet").path


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as stored, without any cleaning."""
    return spark.read.schema(_SCHEMAS[table]).parquet(
        get_table_path(spark, data_dir, table)
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and convert NaN to null, as all operators expect."""
    return nan_to_null(read_raw_table(spark, data_dir, table))


def stream_table(landing: Folder, table: str) -> DataFrame:
    """Stream Parquet files from the table's landing subfolder using its declared schema."""
    reader = landing.spark.readStream.schema(_SCHEMAS[table])
    return nan_to_null(reader.parquet((landing / table).path))


def read_archive(
    spark: SparkSession,
    data_dir: str,
    measurements: Sequence[str] = weather.MEASUREMENTS,
) -> DataFrame:
    """Read the archived observations with their IDs, timestamps and the given measurements."""
    archive = read_table(spark, data_dir, "observations")
    return archive.select("obs_id", weather.STATION, "obs_time", *measurements)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated live messages, dropping those with a null station or timestamp."""
    readings = read_table(spark, data_dir, "live_readings").drop("received_at")
    return readings.dropna(subset=[weather.STATION, "obs_time"]).dropDuplicates(
        ["message_id"]
    )


def read_regions(spark: SparkSession, data_dir: str) -> Lookup:
    """Return a lookup from station ID to ``region_code``."""
    stations = read_table(spark, data_dir, "stations")
    return Lookup.of(stations.select(weather.STATION, "region_code"), [weather.STATION])
