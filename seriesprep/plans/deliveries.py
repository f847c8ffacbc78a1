"""Jobs that ingest, validate and profile the CSV files uploaded by stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from seriesprep.operators import profile
from seriesprep.session import materialize
from seriesprep.sources import uploads
from seriesprep.sources.folders import Folder
from seriesprep.sources.snapshots import save_snapshots
from seriesprep.sources.tables import read_table
from seriesprep.weather import MEASUREMENTS, STATION


def load_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files in the ``csv_uploads`` table; see ``load_uploads``."""
    output = Folder.for_output(spark, output_dir, "load_stage")
    return load_uploads(read_table(spark, data_dir, "csv_uploads"), output)


def load_uploads(files: DataFrame, output: Folder) -> DataFrame:
    """Return typed rows from all valid files, with each file's sparse columns set to null.

    Writes the rows to the ``loaded`` CSV snapshot, along with reports on rejected files, missing
    values and dropped columns per file, and a column profile and summary statistics of the rows.
    """
    loaded = uploads.load_files(materialize(uploads.parse_lines(files)))
    tables = {
        "loaded": loaded.rows,
        "reports/rejected_files": loaded.rejected_files,
        "reports/column_gaps": loaded.column_gaps,
        "reports/loaded_shape": profile.profile_columns(loaded.rows),
        "reports/loaded_values": profile.describe(loaded.rows, MEASUREMENTS),
    }
    return save_snapshots(output, tables, "csv")[0]


def csv_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return invalid CSV lines with their rejection reasons.

    Writes valid lines to ``good_lines`` and invalid lines to ``quarantine``.
    """
    output = Folder.for_output(spark, output_dir, "csv_line_quarantine")
    lines = materialize(uploads.parse_lines(read_table(spark, data_dir, "csv_uploads")))
    valid_df = lines.where(isnull("reason"))
    invalid_df = lines.where(isnotnull("reason"))
    tables = {
        "quarantine": invalid_df.select("file_id", "row_no", "reason", "raw_line"),
        "good_lines": valid_df.select(
            "file_id", "row_no", STATION, "obs_time", *MEASUREMENTS
        ),
    }
    return save_snapshots(output, tables)[0]


def csv_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns and inferred types of each uploaded file, to help detect schema drift."""
    return uploads.profile_layouts(read_table(spark, data_dir, "csv_uploads"))
