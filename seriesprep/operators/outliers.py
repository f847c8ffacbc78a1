"""Detect outliers with IQR (Tukey) fences and replace them with a centred rolling median."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from seriesprep.functions.frames import MEDIAN_HALF_WIDTH, centred_median
from seriesprep.functions.missing import count_true
from seriesprep.functions.statistics import (
    QUARTILES,
    is_outside,
    lower_fence,
    rounded,
    upper_fence,
)
from seriesprep.operators.blocks import Blocks
from seriesprep.operators.columns import unpivot_columns
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.quantiles import QuantileSpec, aggregate_with_quantiles
from seriesprep.operators.skew import GroupSizes
from seriesprep.series import Series

MAX_REPAIR_PASSES = 10


def fit_fences(df: DataFrame, series: Series, columns: Sequence[str]) -> Lookup:
    """Fit ``<column>_lower`` and ``<column>_upper`` per series, 1.5 IQR beyond exact quartiles."""
    sizes = series.measured(df).sizes
    quartiles_df = aggregate_with_quantiles(
        df, series.keys, fence_quantiles(columns), sizes=sizes
    )
    return quartiles_to_fences(quartiles_df, sizes, columns)


def fence_quantiles(columns: Sequence[str]) -> dict[str, QuantileSpec]:
    """Return the quantile specs to aggregate per series for ``quartiles_to_fences``."""
    return {name: QuantileSpec(col(name), QUARTILES) for name in columns}


def quartiles_to_fences(
    quartiles_df: DataFrame, sizes: GroupSizes, columns: Sequence[str]
) -> Lookup:
    """Build a lookup of IQR fences from the aggregated ``fence_quantiles``."""
    fences_df = quartiles_df.select(
        *sizes.keys,
        *(lower_fence(col(name)).alias(f"{name}_lower") for name in columns),
        *(upper_fence(col(name)).alias(f"{name}_upper") for name in columns),
    )
    return Lookup.per_group(fences_df, sizes)


def fences_of(name: str) -> tuple[Column, Column]:
    """Return a column's lower and upper fences, which must already be joined to the data."""
    return col(f"{name}_lower"), col(f"{name}_upper")


def is_outlier(name: str) -> Column:
    """Check whether a value is strictly outside its fences. Requires the joined fence columns."""
    return is_outside(col(name), *fences_of(name))


def get_outlier_flag_names(columns: Sequence[str]) -> list[str]:
    """Return the name of each column's outlier flag."""
    return [f"{name}_is_outlier" for name in columns]


def with_outlier_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the joined fence columns with outlier flags and a per-row ``n_outliers`` count."""
    flags = dict(
        zip(get_outlier_flag_names(columns), map(is_outlier, columns), strict=True)
    )
    flagged_df = df.withColumns(flags).withColumn(
        "n_outliers", count_true(map(col, flags))
    )
    return flagged_df.drop(*chain.from_iterable(map(fences_of, columns)))


def replace_outliers_with_median(
    flagged_df: DataFrame, window: WindowSpec, columns: Sequence[str]
) -> DataFrame:
    """Replace flagged values with the centred rolling median of the original values."""
    repair_exprs = {
        name: when(col(flag), centred_median(col(name), window)).otherwise(col(name))
        for name, flag in zip(columns, get_outlier_flag_names(columns), strict=True)
    }
    return flagged_df.withColumns(repair_exprs)


def repair_outliers(
    df: DataFrame, series: Series, columns: Sequence[str], fences: Lookup | None = None
) -> DataFrame:
    """Repair every outlier in one pass and add ``n_outliers``. Fences are fitted unless given."""
    series = series.measured(df)
    fences = fences or fit_fences(df, series, columns)
    blocks = Blocks(df, series, MEDIAN_HALF_WIDTH, MEDIAN_HALF_WIDTH, [fences])
    repaired_df = replace_outliers_with_median(
        with_outlier_flags(blocks.rows, columns), blocks.window, columns
    )
    return blocks.gather(repaired_df).drop(*get_outlier_flag_names(columns))


def audit_repairs(df: DataFrame, series: Series, columns: Sequence[str]) -> DataFrame:
    """Return one row per outlier value, with its fences and replacement value."""
    series = series.measured(df)
    blocks = Blocks(
        df,
        series,
        MEDIAN_HALF_WIDTH,
        MEDIAN_HALF_WIDTH,
        [fit_fences(df, series, columns)],
    )
    repair_exprs = {
        f"_repair_{name}": when(
            is_outlier(name), centred_median(col(name), blocks.window)
        )
        for name in columns
    }

    def build_audit_fields(name: str) -> dict[str, Column]:
        lower, upper = fences_of(name)
        return {
            "original_value": col(name),
            "lower_fence": lower,
            "upper_fence": upper,
            "repaired_value": col(f"_repair_{name}"),
        }

    repaired_df = blocks.gather(blocks.rows.withColumns(repair_exprs)).where(
        _has_outlier(columns)
    )
    unpivoted_df = repaired_df.select(
        *series.identity, unpivot_columns(columns, build_audit_fields)
    )
    return unpivoted_df.where(isnotnull("repaired_value"))


def repair_outliers_iteratively(
    df: DataFrame,
    series: Series,
    columns: Sequence[str],
    passes: int = MAX_REPAIR_PASSES,
) -> DataFrame:
    """Repair outliers repeatedly against fixed fences and report each original outlier's outcome.

    Each pass reads two rows on either side, so blocks with enough overlap for all passes need one
    shuffle and no job per pass; once a series converges, further passes are no-ops. Only outliers
    ever change, so rows outside their median windows are filtered out first.
    """
    series = series.measured(df)
    overlap = MEDIAN_HALF_WIDTH * passes
    blocks = Blocks(df, series, overlap, overlap, [fit_fences(df, series, columns)])
    median_window = blocks.window.rowsBetween(-MEDIAN_HALF_WIDTH, MEDIAN_HALF_WIDTH)
    repaired_df = (
        blocks.rows.withColumn(
            "_in_reach", F.max(_has_outlier(columns)).over(median_window)
        )
        .where("_in_reach")
        .withColumns({f"_original_{c}": when(is_outlier(c), col(c)) for c in columns})
        .withColumns({f"_changes_{name}": lit(0) for name in columns})
    )
    next_values, updates = {}, {}
    for name in columns:
        value = col(name)
        next_value = col(f"_next_{name}")
        median = rounded(centred_median(value, blocks.window))
        next_values[f"_next_{name}"] = when(is_outlier(name), median).otherwise(value)
        updates[f"_changes_{name}"] = col(f"_changes_{name}") + count_true(
            [next_value != value]
        )
        updates[name] = next_value
    for _ in range(passes):
        repaired_df = repaired_df.withColumns(next_values).withColumns(updates)

    def build_audit_fields(name: str) -> dict[str, Column]:
        return {
            "original_value": col(f"_original_{name}"),
            "final_value": col(name),
            "n_changes": col(f"_changes_{name}"),
            "still_outlier": is_outlier(name),
        }

    unpivoted_df = blocks.gather(repaired_df).select(
        *series.identity, unpivot_columns(columns, build_audit_fields)
    )
    return unpivoted_df.where(isnotnull("original_value"))


def _has_outlier(columns: Sequence[str]) -> Column:
    return count_true(map(is_outlier, columns)) > 0
