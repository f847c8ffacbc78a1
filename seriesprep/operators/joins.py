"""Null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Without keys, ``right`` holds table-level
    values and must have at most one row, which is sent to every task via a scalar subquery.
    """
    if not keys:
        return _join_single_row(left, right, how)
    right_keys = {key: f"_right_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def _join_single_row(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    right_row = right.select(struct("*")).scalar()
    if how != "left":
        left = left.where(
            right_row.isNull() if how == "anti" else right_row.isNotNull()
        )
    if how in ("semi", "anti"):
        return left
    return left.withColumn("_found", right_row).select("*", "_found.*").drop("_found")
