"""Column expressions for parsing raw CSV text.

Spark's CSV reader applies one schema to all files and does not expose per-line field counts.
Incoming files each have their own header and need line-level validation, so they are parsed here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

# Strings that represent a missing value.
NULL_MARKERS = ("", "NA", "NaN")

DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',( *"{_QUOTED_TEXT}"?[^,]*+|[^,]*+)'


def non_empty_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, stripping the byte-order mark and line endings."""
    lines = split(regexp_replace(text, r"\A\x{FEFF}", ""), r"\r?\n")
    return array_remove(lines, "")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, removing quotes and surrounding spaces."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        transform(split(line, ","), lambda field: trim(field))
    )


def _unquote(field: Column) -> Column:
    trimmed = trim(field)
    unquoted = regexp_replace(trimmed, rf'\A"({_QUOTED_TEXT})"?', "$1")
    unescaped = trim(replace(unquoted, lit('""'), lit('"')))
    return when(trimmed.startswith('"'), unescaped).otherwise(trimmed)


def is_missing(field: Column) -> Column:
    """Check whether a field is null or one of ``NULL_MARKERS``."""
    return field.isNull() | field.isin(*NULL_MARKERS)


def is_integer(field: Column) -> Column:
    """Check whether a field is an integer with an optional sign."""
    return field.rlike(_INTEGER_PATTERN)


def is_decimal(field: Column) -> Column:
    """Check whether a field is a decimal number with an optional sign and exponent."""
    return field.rlike(DECIMAL_PATTERN)


def to_number(field: Column) -> Column:
    """Cast a field to double, returning null if it is not a decimal number."""
    return when(is_decimal(field), field.try_cast("double"))
