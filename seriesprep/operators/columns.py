"""Helpers for selecting, validating and reshaping columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import DoubleType, FloatType, NumericType


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, as Spark sorts NaN above every number."""
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in float_columns}
    )


def present_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` found in ``df`` (case-insensitive), in order, with ``df``'s casing."""
    actual_names = {name.lower(): name for name in df.columns}
    return [
        actual_names[name.lower()] for name in columns if name.lower() in actual_names
    ]


def has_columns(df: DataFrame, *columns: str) -> bool:
    """Return whether ``df`` contains all the given columns, ignoring case."""
    return len(present_columns(df, columns)) == len(columns)


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise ``ValueError`` if any of the given columns is missing from ``df``."""
    if missing_columns := [name for name in columns if not has_columns(df, name)]:
        raise ValueError(f"the input has no column {', '.join(missing_columns)}")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return numeric column names in schema order, omitting booleans, timestamps and strings."""
    excluded = set(present_columns(df, exclude))
    numeric = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric if name not in excluded]


def aliased(columns: dict[str, Column]) -> list[Column]:
    """Convert named expressions to a list of aliased columns for ``select`` and ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]


def unpivot_columns(
    columns: Sequence[str],
    build_fields: Callable[[str], dict[str, Column]],
    label_column: str = "column_name",
) -> Column:
    """Return a generator expression emitting a row per column: its name and ``build_fields(name)``."""
    structs = (
        struct(lit(name).alias(label_column), *aliased(build_fields(name)))
        for name in columns
    )
    return inline(array(*structs))


def aggregate_per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    build_aggregates: Callable[[str], dict[str, Column]],
    label_column: str = "column_name",
) -> DataFrame:
    """Compute ``build_aggregates(name)`` in a single pass, returning a row per group and column."""
    structs = (
        struct(lit(name).alias(label_column), *aliased(build_aggregates(name)))
        for name in columns
    )
    return (
        df.groupBy(*keys)
        .agg(array(*structs).alias("_rows"))
        .select(*keys, inline("_rows"))
    )
