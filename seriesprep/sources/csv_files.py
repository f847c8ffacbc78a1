"""Reader and options for lossless round trips of CSV files with a header."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    lit,
    regexp_count,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from seriesprep.functions.csv_text import DECIMAL_PATTERN
from seriesprep.operators.columns import nan_to_null

# Escape quotes by doubling them, and preserve whitespace and microsecond precision.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

# Gzip is not splittable, so cap the rows per file. Higher levels gain little on numeric data.
COMPRESSED_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "100000",
}

# Allow multiline values. An unused null marker stops quoted empty strings from being read as null.
FREE_TEXT_OPTIONS = {"multiLine": "true", "nullValue": "\0"}

# Missing-value markers used by spreadsheets, databases and statistics packages.
DEFAULT_NULL_MARKERS = (
    *("", "NA", "N/A", "n/a", "#NA", "#N/A", "<NA>"),
    *("NaN", "nan", "-NaN", "-nan", "NULL", "null", "None"),
)
_TYPE_PATTERNS = {
    "int": r"\A[+-]?\d{1,9}\z",
    "bigint": r"\A[+-]?\d{1,18}\z",
    "double": rf"{DECIMAL_PATTERN}|(?i)\A[+-]?inf(inity)?\z",
    "boolean": r"(?i)\A(true|false)\z",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    text_columns: tuple[str, ...] = (),
    free_text: bool | None = False,
) -> DataFrame:
    """Read CSV files with an explicit or inferred schema. Empty fields and NaN become null.

    With ``schema``, a header or type mismatch fails the job. Without it, ``DEFAULT_NULL_MARKERS``
    are read as null and ignored during type inference, and dots in column names are replaced with
    underscores so that Spark does not treat them as nested fields.

    ``text_columns`` stay strings, to allow stricter parsing than Spark's. Set ``free_text`` if
    values may contain line breaks; files are then not splittable, so large inputs should consist of
    many files. Pass None to detect multiline values by scanning the raw lines.
    """
    free_text = _has_multiline_values(spark, path) if free_text is None else free_text
    reader = spark.read.options(**READ_OPTIONS, multiLine=free_text)
    string_columns = {name.lower() for name in text_columns}
    if schema is None:
        return _with_inferred_types(
            reader.csv(path, enforceSchema=True), string_columns
        )
    fields = [
        StructField(f.name, StringType()) if f.name.lower() in string_columns else f
        for f in schema
    ]
    return nan_to_null(reader.csv(path, schema=StructType(fields)))


def _has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends with an unclosed quote."""
    n_quotes = regexp_count("value", lit('"'))
    return not spark.read.text(path).where(n_quotes % 2 == 1).isEmpty()


def _with_inferred_types(df: DataFrame, string_columns: set[str]) -> DataFrame:
    """Cast each column to the first type matching all its values, or to double if all are null."""
    df = df.toDF(*(re.sub("[.`]", "_", name) for name in df.columns))

    def null_if_missing(name: str) -> Column:
        return when(~trim(name).isin(*DEFAULT_NULL_MARKERS), col(name))

    def infer_type(name: str) -> Column:
        candidates = (
            when(bool_and(trim(null_if_missing(name)).rlike(pattern)), dtype)
            for dtype, pattern in _TYPE_PATTERNS.items()
        )
        fallback = when(count(null_if_missing(name)) == 0, "double").otherwise("string")
        return (
            lit("string")
            if name.lower() in string_columns
            else coalesce(*candidates, fallback)
        )

    types = df.agg(*map(infer_type, df.columns)).first()
    return df.withColumns(
        {c: null_if_missing(c).try_cast(dtype) for c, dtype in zip(df.columns, types)}
    )
