"""Approximate statistics computed in bounded memory, regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from seriesprep.functions.statistics import (
    OUTLIER_IQR_MULTIPLIER,
    QUARTILES,
    is_above,
    lower_fence,
    upper_fence,
)
from seriesprep.operators.columns import aggregate_per_column, aliased, unpivot_columns
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.profile import (
    QUARTILE_LEVELS,
    flatten_summary_stats,
    summary_stats,
)
from seriesprep.session import materialize

# KLL quantile sketch sizes that keep the rank error well below 0.1%, 0.5% and 2%, respectively.
FINE, MEDIUM, COARSE = 8192, 2048, 512

# Log2 of the theta sketch size for distinct counts, giving a relative error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14


def estimate_quantiles(name: str, probabilities: Sequence[float], size: int) -> Column:
    """Aggregate a column into an array of approximate quantiles, or null if it has no values."""
    sketch = kll_sketch_agg_double(col(name).cast("double"), size)
    return when(
        count(name) > 0,
        kll_sketch_get_quantile_double(sketch, lit(list(probabilities))),
    )


def describe_approximately(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), size: int = FINE
) -> DataFrame:
    """Compute the same summary statistics as ``describe``, but with approximate quartiles."""

    def build_aggregates(name: str) -> dict[str, Column]:
        quartiles = estimate_quantiles(name, QUARTILE_LEVELS, size)
        return {"_moments": summary_stats(name), "_quartiles": quartiles}

    return flatten_summary_stats(
        aggregate_per_column(df, keys, columns, build_aggregates)
    )


def estimate_fences(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    iqr_multiplier: float = OUTLIER_IQR_MULTIPLIER,
    size: int = FINE,
) -> DataFrame:
    """Return approximate quartiles, IQR fences and exact outlier counts per group and column.

    Columns that are entirely null within a group are omitted. Estimates are non-deterministic, so
    the fences are materialized before outliers are counted.
    """

    def build_fences(name: str) -> Column:
        quartiles = estimate_quantiles(name, QUARTILES, size)
        fields = {
            "q1": quartiles[0],
            "q3": quartiles[1],
            "lower_fence": lower_fence(quartiles, iqr_multiplier),
            "upper_fence": upper_fence(quartiles, iqr_multiplier),
        }
        return struct(*aliased(fields)).alias(f"_limits_{name}")

    def count_outliers(name: str) -> Column:
        value = col(name)
        bounds = col(f"_limits_{name}")
        fields = {
            "n_values": count(value),
            "n_low": count_if(is_above(bounds["lower_fence"], value)),
            "n_high": count_if(is_above(value, bounds["upper_fence"])),
        }
        return struct(*aliased(fields)).alias(f"_counts_{name}")

    def get_result_structs(name: str) -> dict[str, Column]:
        return {"_limits": col(f"_limits_{name}"), "_counts": col(f"_counts_{name}")}

    fences = Lookup.of(
        materialize(df.groupBy(*keys).agg(*map(build_fences, columns))), keys
    )
    wide_df = fences.attach(
        fences.attach(df).groupBy(*keys).agg(*map(count_outliers, columns))
    )
    long_df = wide_df.select(*keys, unpivot_columns(columns, get_result_structs)).where(
        col("_counts.n_values") > 0
    )
    return long_df.select(
        *keys,
        "column_name",
        "_counts.n_values",
        "_limits.*",
        "_counts.n_low",
        "_counts.n_high",
    )


def build_quantile_sketches(
    df: DataFrame, keys: Sequence[str | Column], column: str
) -> DataFrame:
    """Drop null values, then return the exact count and a mergeable KLL ``sketch`` per group."""
    sketch = kll_sketch_agg_double(column, COARSE)
    grouped = df.dropna(subset=column).groupBy(*keys)
    return grouped.agg(count("*").alias("n_values"), sketch.alias("sketch"))


def estimate_merged_quantile(probability: float) -> Column:
    """Aggregate sketches from ``build_quantile_sketches`` into one overall quantile estimate."""
    merged = kll_merge_agg_double("sketch", COARSE)
    return kll_sketch_get_quantile_double(merged, lit(probability))


def estimate_distinct(*columns: Column | str) -> Column:
    """Return an aggregate that estimates the number of distinct combinations with a theta sketch.

    The sketch retains the smallest hashes, so duplicates and row order do not affect the result.
    """
    return theta_sketch_estimate(
        theta_sketch_agg(xxhash64(*columns), _DISTINCT_SKETCH_BITS)
    )
