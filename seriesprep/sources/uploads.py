"""Parsing of uploaded CSV files, each according to its own header.

An *uploads* DataFrame has one row per file: ``file_id``, ``station_id``, ``csv_text`` and
``received_at``. It is read from the uploads table or from a folder of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract,
    struct,
    substring_index,
    to_timestamp_ntz,
    transform,
    when,
    xxhash64,
)

from seriesprep.functions import csv_text
from seriesprep.functions.missing import count_true, is_sparse
from seriesprep.functions.times import is_blank, parse_time
from seriesprep.operators.columns import unpivot_columns
from seriesprep.operators.lookup import Lookup
from seriesprep.session import materialize
from seriesprep.weather import LOAD_SPARSE_PERCENT, MEASUREMENTS

# Files in a delivery folder are named <received>_<file id>_<station id, may be empty>.csv.
RECEIVED_PATTERN = "yyyyMMdd'T'HHmmss.SSSSSS"
_FILE_NAME = r"([\dT.]+)_(-?\d+)_(-?\d*)\.csv\z"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

_DATE = "date"
_READ_COLUMNS = (_DATE, *MEASUREMENTS)
_FILE_COLUMNS = ("file_id", "station_id", "received_at")


def read_delivery_folder(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read a folder of CSV files as uploads. In streaming mode, each new file is read once."""
    reader = (spark.readStream if streaming else spark.read).format("binaryFile")
    files = reader.load(str(path), schema=_FILE_SCHEMA, pathGlobFilter="*.csv")
    received_at, file_id, station_id = (
        regexp_extract("path", _FILE_NAME, i) for i in (1, 2, 3)
    )
    invalid_name_error = raise_error(
        concat(lit("not the name of a delivery: "), "path")
    )
    received_at = when(received_at != "", received_at).otherwise(invalid_name_error)
    return files.select(
        file_id.try_cast("long").alias("file_id"),
        station_id.try_cast("long").alias("station_id"),
        col("content").cast("string").alias("csv_text"),
        to_timestamp_ntz(received_at, lit(RECEIVED_PATTERN)).alias("received_at"),
    )


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of arbitrarily named CSV files. ``file_id`` is a hash of ``file_name``."""
    files = spark.read.format("binaryFile").load(str(path), pathGlobFilter="*.csv")
    name = substring_index("path", "/", -1)
    text = col("content").cast("string").alias("csv_text")
    return files.select(xxhash64(name).alias("file_id"), name.alias("file_name"), text)


def split_cells(uploads: DataFrame) -> DataFrame:
    """Return one row per data line and column, with its ``cell`` and lowercase ``column_name``.

    Duplicate column names resolve to the first occurrence. ``date`` and ``has_surplus`` are
    line-level values.
    """
    names = transform("_header", lambda name: lower(name)).alias("_names")
    lines = _explode_data_lines(
        _with_header(uploads).select("file_id", "_lines", names)
    )

    def get_cell(name: Column | str) -> Column:
        return get("_fields", array_position("_names", name).cast("int") - 1)

    has_surplus = array_size("_fields") > array_size("_names")
    lines = lines.withColumns(
        {_DATE: parse_time(get_cell(_DATE)), "has_surplus": has_surplus}
    )
    cells = lines.withColumn("column_name", explode(array_distinct("_names")))
    cells = cells.withColumn("cell", get_cell(col("column_name")))
    return cells.drop("_names", "_fields", "raw_line")


def parse_lines(uploads: DataFrame) -> DataFrame:
    """Parse each data line into a typed row with ``row_no``, ``raw_line`` and validation results.

    ``surplus_fields`` is the line's field count minus the header's. ``reason`` is the first error
    among ``field_count``, ``missing_date``, ``bad_date`` and ``bad_number``, or null if valid.
    """
    lowercase_header = transform("_header", lambda name: lower(name))
    files = _with_header(uploads).withColumn("_header", lowercase_header)
    indexes = {
        name: array_position("_header", name).cast("int") - 1 for name in _READ_COLUMNS
    }
    files = files.select(
        *_FILE_COLUMNS,
        "_lines",
        array_size("_header").alias("_n_fields"),
        struct(*(index.alias(name) for name, index in indexes.items())).alias("_place"),
    )
    lines = _explode_data_lines(files).select(
        *_FILE_COLUMNS,
        "row_no",
        "raw_line",
        (array_size("_fields") - col("_n_fields")).alias("surplus_fields"),
        *(get("_fields", col("_place")[name]).alias(name) for name in _READ_COLUMNS),
    )
    lines = lines.withColumn("obs_time", parse_time(col(_DATE)))
    has_bad_date = ~is_blank(col(_DATE)) & isnull("obs_time")
    cells = [col(name) for name in MEASUREMENTS]
    n_bad_numbers = count_true(
        ~csv_text.is_missing(c) & ~csv_text.is_decimal(c) for c in cells
    )
    reason = (
        when(col("surplus_fields") != 0, "field_count")
        .when(is_blank(col(_DATE)), "missing_date")
        .when(has_bad_date, "bad_date")
        .when(n_bad_numbers > 0, "bad_number")
    )
    numbers = {name: csv_text.to_number(col(name)) for name in MEASUREMENTS}
    return lines.withColumns(
        numbers | {"has_bad_date": has_bad_date, "reason": reason}
    ).drop(_DATE)


@dataclass(frozen=True)
class LoadedUploads:
    """Accepted rows, rejected files, and per-column null counts for each accepted file."""

    rows: DataFrame
    rejected_files: DataFrame
    column_gaps: DataFrame


def load_files(
    lines: DataFrame, sparse_percent: float = LOAD_SPARSE_PERCENT
) -> LoadedUploads:
    """Validate whole files from their parsed lines, and null out each file's sparse columns.

    A file is rejected if any line has more fields than the header or a malformed date.
    """
    rejection_reason = when(F.max("surplus_fields") > 0, "too_many_fields")
    file_stats = materialize(
        lines.groupBy("file_id").agg(
            rejection_reason.when(F.max("has_bad_date"), "bad_date").alias(
                "_rejection"
            ),
            count("*").alias("n_rows"),
            *(count_if(isnull(name)).alias(f"_gaps_{name}") for name in MEASUREMENTS),
        )
    )
    accepted = file_stats.where(isnull("_rejection"))

    def is_dropped(name: str) -> Column:
        return is_sparse(col(f"_gaps_{name}"), col("n_rows"), sparse_percent)

    def get_null_stats(name: str) -> dict[str, Column]:
        return {"n_missing": col(f"_gaps_{name}"), "dropped": is_dropped(name)}

    measurements = (
        when(~is_dropped(name), col(name)).alias(name) for name in MEASUREMENTS
    )
    rows = Lookup.of(accepted, ["file_id"]).attach(lines, "inner")
    null_stats = accepted.select(
        "file_id", "n_rows", unpivot_columns(MEASUREMENTS, get_null_stats)
    )
    return LoadedUploads(
        rows=rows.select("file_id", "row_no", "station_id", "obs_time", *measurements),
        rejected_files=file_stats.select(
            "file_id", col("_rejection").alias("reason")
        ).dropna(),
        column_gaps=null_stats.where(col("n_missing") > 0),
    )


def profile_layouts(uploads: DataFrame) -> DataFrame:
    """Return one row per file and header field, with its inferred type and missing-value count."""
    files = _with_header(uploads)
    lines = _explode_data_lines(files.select("file_id", "_lines"))
    cell = col("_cell")
    cells = lines.select("file_id", posexplode("_fields").alias("_index", "_cell"))
    counts = (
        cells.where(~csv_text.is_missing(cell))
        .groupBy("file_id", "_index")
        .agg(
            count("*").alias("_present"),
            count_if(csv_text.is_integer(cell)).alias("_integers"),
            count_if(~csv_text.is_decimal(cell)).alias("_words"),
        )
    )
    columns = files.withColumn("n_rows", array_size("_lines").cast("long") - 1).select(
        "file_id", "n_rows", posexplode("_header").alias("_index", "column_name")
    )
    inferred = when(col("_integers") == col("n_rows"), "integer")
    return columns.join(counts, ["file_id", "_index"], "left").select(
        "file_id",
        (col("_index") + 1).alias("column_no"),
        "column_name",
        inferred.when(col("_words") > 0, "string")
        .otherwise("double")
        .alias("inferred_type"),
        "n_rows",
        (col("n_rows") - coalesce("_present", lit(0))).alias("n_missing"),
    )


def _with_header(uploads: DataFrame) -> DataFrame:
    files = uploads.withColumn("_lines", csv_text.non_empty_lines(col("csv_text")))
    return files.withColumn("_header", csv_text.split_fields(get("_lines", 0)))


def _explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode files into data lines, repartitioning before splitting each line into ``_fields``."""
    lines = files.select("*", posexplode_outer("_lines").alias("row_no", "raw_line"))
    data_lines = (
        lines.drop("_lines").where(col("row_no") > 0).repartition("file_id", "row_no")
    )
    fields = csv_text.split_fields(col("raw_line"))
    return data_lines.withColumns(
        {"row_no": col("row_no").cast("long"), "_fields": fields}
    )
