"""Timestamp parsing and comparison. All timestamps are timezone-naive, in station local time."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_replace,
    struct,
    to_date,
    to_timestamp_ntz,
    trim,
    trunc,
    when,
)

# Raw source data uses yyyy-MM-dd or yyyy-MM-dd HH:mm:ss. Table exports use the same formats,
# optionally with a "T" separator and fractional seconds.
RAW_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"
EXPORTED_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"
)

STANDARD_TIME_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

# Supported format letters, and the digit regex for each field width.
_FIELDS = "yMdHms"
_DIGITS = {1: r"\d{1,2}", 2: r"\d{2}", 4: r"(?!0000)\d{4}"}


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def parse_time(text: Column, layout: str = RAW_TIME_PATTERN) -> Column:
    """Parse trimmed ``text`` as a timestamp; null if invalid or not matching the ``layout`` regex."""
    trimmed = trim(text)
    return when(trimmed.rlike(layout), trimmed.try_cast("timestamp_ntz"))


def parse_time_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse trimmed ``text`` with the first format that yields a valid timestamp.

    Returns a struct of the format (``layout``) and the parsed ``time``, or null if all formats fail.
    A format requires ``yyyy``, ``MM`` and ``dd``, and may include ``HH``, ``mm`` and ``ss``; a single
    letter matches one or two digits. All other characters are matched literally.
    """

    def try_parse(layout: str) -> Column:
        pattern = _format_to_regex(layout)
        trimmed = trim(text)
        parts = (f"${{{letter}}}" if letter in layout else "0" for letter in _FIELDS)
        normalized = regexp_replace(
            trimmed, pattern, "{}-{}-{} {}:{}:{}".format(*parts)
        )
        parsed = when(trimmed.rlike(pattern), normalized.try_cast("timestamp_ntz"))
        return when(
            parsed.isNotNull(),
            struct(lit(layout).alias("layout"), parsed.alias("time")),
        )

    return coalesce(*map(try_parse, formats))


def _format_to_regex(layout: str) -> str:
    """Convert a timestamp format to a regex with a named group for each field."""
    runs = [(letter, len(list(run))) for letter, run in groupby(layout)]
    fields = [(letter, n) for letter, n in runs if letter in _FIELDS]
    has_valid_widths = all(
        n in ((4,) if letter == "y" else (1, 2)) for letter, n in fields
    )
    if (
        not has_valid_widths
        or len(dict(fields)) < len(fields)
        or not set("yMd") <= set(layout)
    ):
        raise ValueError(f"not a layout of a time: {layout}")
    parts = (
        f"(?<{c}>{_DIGITS[n]})" if c in _FIELDS else re.escape(c * n) for c, n in runs
    )
    return rf"\A{''.join(parts)}\z"


def parse_time_strictly(text: Column, pattern: str | None = None) -> Column:
    """Parse ``text`` as a timestamp. Blank input returns null; malformed input fails the job.

    ``pattern`` is a Spark datetime pattern, for formats such as ``dd.MM.yyyy HH:mm``.
    """
    if pattern:
        parsed = to_timestamp_ntz(trim(text), lit(pattern))
    else:
        parsed = parse_time(text, EXPORTED_TIME_PATTERN)
    parse_error = raise_error(concat(lit("malformed date: "), text))
    return when(~is_blank(text), coalesce(parsed, parse_error))


def time_literal(text: str | None) -> Column:
    """Build a timestamp literal from a string; a Python datetime would use the system time zone."""
    return lit(text).cast("timestamp_ntz")


def is_late(event_time: Column, received_at: Column, max_delay: timedelta) -> Column:
    """Check whether a row arrived more than ``max_delay`` after its event time."""
    return received_at - event_time > lit(max_delay)


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate to the first day of the ``year``, ``month`` or ``week``; weeks start on Monday."""
    return trunc(to_date(timestamp), period)
