"""Jobs that profile the archive: shape, missing values, summary statistics and date coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    lit,
    size,
    try_divide,
    zeroifnull,
)

from seriesprep import weather
from seriesprep.functions.missing import count_missing, is_sparse
from seriesprep.operators import profile
from seriesprep.operators.columns import numeric_columns
from seriesprep.operators.features import PATTERN_INPUTS
from seriesprep.sources.folders import Folder
from seriesprep.sources.snapshots import Snapshot, save, save_snapshots
from seriesprep.sources.tables import read_archive
from seriesprep.weather import ARCHIVE_SERIES, CORE_MEASUREMENTS, MEASUREMENTS, STATION


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive column's position, type and missing count, plus the table dimensions."""
    return profile.profile_columns(read_archive(spark, data_dir))


def prune_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percent: float = weather.PRUNE_SPARSE_PERCENT,
) -> DataFrame:
    """Drop sparse columns from the archive; see ``prune``."""
    output = Folder.for_output(spark, output_dir, "prune_sparse_columns")
    return prune(read_archive(spark, data_dir), output, percent)


def prune(rows: DataFrame, output: Folder, percent: float) -> DataFrame:
    """Write the non-sparse columns to ``pruned`` and return each column's missing percentage."""
    n_missing = col("n_missing")
    n_rows = col("n_rows")
    sparsity_cols = {
        "missing_percent": try_divide(100 * n_missing, n_rows),
        "dropped": is_sparse(n_missing, n_rows, percent),
    }
    counts = profile.count_missing_values(rows, rows.columns)
    report = save(counts.withColumns(sparsity_cols), output, "missing_report", "csv")
    Snapshot(output, "pruned").write(
        rows.drop(*profile.find_sparse_columns(report, percent))
    )
    return report


def describe_table(rows: DataFrame, output: Folder) -> DataFrame:
    """Profile each column's type, missing count and numeric statistics; write ``description``."""
    description = profile.profile_columns(rows)
    if numeric_cols := numeric_columns(rows):
        description = description.join(
            profile.describe(rows, numeric_cols), "column_name", "left"
        )
    return save(description, output, "description", "csv").orderBy("column_no")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per station and measurement, and check both sparsity thresholds."""
    counts = profile.count_missing_values(
        read_archive(spark, data_dir), MEASUREMENTS, [STATION]
    )
    n_missing = col("n_missing")
    n_rows = col("n_rows")
    thresholds = (weather.PRUNE_SPARSE_PERCENT, weather.LOAD_SPARSE_PERCENT)
    flags = {
        f"over_{percent}": is_sparse(n_missing, n_rows, percent)
        for percent in thresholds
    }
    return counts.withColumns({"missing_ratio": n_missing / n_rows} | flags)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per station and measurement."""
    return profile.describe(read_archive(spark, data_dir), MEASUREMENTS, [STATION])


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's date range and its completeness."""
    return profile.compute_coverage(read_archive(spark, data_dir), ARCHIVE_SERIES)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the calendar gaps that row-based window frames and sequences would silently span."""
    return profile.find_calendar_gaps(read_archive(spark, data_dir), ARCHIVE_SERIES)


def key_feature_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key features and sequence step width each station would have if loaded alone."""
    stations = profile.profile_column_availability(
        read_archive(spark, data_dir),
        [STATION],
        weather.KEY_FEATURES,
        weather.LOAD_SPARSE_PERCENT,
    )
    available = col("available")
    has_patterns = size(array_except(lit(list(PATTERN_INPUTS)), available)) == 0
    values_per_feature = 1 + 3 * len(weather.ROLLING_WINDOW_SIZES)
    return stations.select(
        STATION,
        available.alias("key_features"),
        array_contains(available, weather.RAIN).alias("has_target"),
        has_patterns.alias("has_patterns"),
        (values_per_feature * size(available) + has_patterns.cast("int")).alias(
            "step_width"
        ),
        "n_complete_rows",
    )


def missing_mask_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each row's null mask; write ``complete``, ``incomplete`` and ``missing_total``."""
    output = Folder.for_output(spark, output_dir, "missing_mask_split")
    archive = read_archive(spark, data_dir)
    complete, incomplete = profile.split_by_completeness(archive, CORE_MEASUREMENTS)
    _, incomplete = save_snapshots(
        output, {"complete": complete, "incomplete": incomplete}
    )
    total = zeroifnull(F.sum(count_missing(CORE_MEASUREMENTS))).alias("n_missing_cells")
    Snapshot(output, "missing_total").write(incomplete.agg(total), "csv")
    return profile.with_missing_mask(archive, CORE_MEASUREMENTS).drop(*MEASUREMENTS)
