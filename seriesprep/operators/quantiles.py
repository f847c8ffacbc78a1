"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds a group's distinct values in one task, which is fine for regular
groups. A hot group is first pre-aggregated to value counts. If those are still too large for one
task, the values are ranked in parallel and only those adjacent to a target rank are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    expr,
    isnotnull,
    lag,
    lit,
    percentile,
    posexplode,
    when,
)

from seriesprep.operators.blocks import RunningTotal, with_running_totals
from seriesprep.operators.joins import join_on
from seriesprep.operators.lookup import Lookup
from seriesprep.operators.skew import GroupSizes
from seriesprep.series import Series
from seriesprep.session import materialize

# More aggregates than this would make the table of value counts too wide.
_MAX_SHARED_SCAN_AGGREGATES = 4


@dataclass(frozen=True)
class QuantileSpec:
    """The quantile ``levels`` to compute for ``value``; nulls are ignored."""

    value: Column
    levels: Sequence[float]

    @property
    def level_array(self) -> Column:
        """The quantile levels as an array literal."""
        return expr(
            f"array({', '.join(f'{float(level)!r}D' for level in self.levels)})"
        )


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, QuantileSpec],
    extra_aggs: Sequence[Column] = (),
    sizes: GroupSizes | None = None,
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per group with ``extra_aggs`` and an array per entry of ``quantiles``.

    An array is null if the group has no non-null values. ``sizes`` may be measured on a subset of
    the keys. ``expand`` explodes the rows before aggregation and may add the keys missing from
    ``sizes``. It is applied after the shuffle.
    """
    expand_fn = expand or (lambda input_df: input_df)
    if not quantiles:
        return _aggregate(expand_fn(df), keys, extra_aggs)
    sizes = sizes or GroupSizes.measure(df, keys)
    percentile_aggs = [
        percentile(q.value, q.level_array).alias(name) for name, q in quantiles.items()
    ]

    def aggregate_regular_groups(input_df: DataFrame) -> DataFrame:
        # Shuffling narrow rows is cheaper than shuffling a value map per group and input partition.
        shuffle_keys = sizes.keys if expand else keys
        partitioned_df = (
            sizes.distribute(input_df, shuffle_keys) if shuffle_keys else input_df
        )
        return (
            expand_fn(partitioned_df).groupBy(*keys).agg(*extra_aggs, *percentile_aggs)
        )

    if not sizes.has_hot_group:
        return aggregate_regular_groups(df)
    if not sizes.keys:
        return _aggregate_hot_groups(expand_fn(df), keys, quantiles, extra_aggs)
    hot_groups_df = _aggregate_hot_groups(
        expand_fn(sizes.join_hot(df, "semi")), keys, quantiles, extra_aggs
    )
    return aggregate_regular_groups(sizes.join_hot(df, "anti")).unionByName(
        hot_groups_df
    )


def compute_quantiles_from_counts(
    counts_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, QuantileSpec]
) -> DataFrame:
    """Compute each group's ``quantiles`` from materialized counts (``_n``) per ``_value``.

    ``_which`` is the index of the ``quantiles`` entry that a value belongs to.
    """
    counts_df = counts_df.where(isnotnull("_value")).select(
        *keys, "_which", "_value", "_n"
    )
    value_series = Series((*keys, "_which"), "_value").measured(counts_df)
    if value_series.sizes.has_hot_group:
        levels = array(*(q.level_array for q in quantiles.values()))[col("_which")]
        counts_df = _compact_value_counts(counts_df, value_series, levels)
    percentile_aggs = [
        percentile(when(col("_which") == i, col("_value")), q.level_array, col("_n"))
        for i, q in enumerate(quantiles.values())
    ]
    return counts_df.groupBy(*keys).agg(*percentile_aggs).toDF(*keys, *quantiles)


def _aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate to one row per group, even if ``aggregates`` is empty."""
    return df.groupBy(*keys).agg(count("*").alias("_n"), *aggregates).drop("_n")


def _aggregate_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, QuantileSpec],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate hot groups, computing their quantiles from value counts.

    If there are few enough ``extra_aggs``, they share the same scan through an additional null
    sentinel value exploded from each row.
    """
    shares_scan = len(extra_aggs) <= _MAX_SHARED_SCAN_AGGREGATES
    has_value = isnotnull("_value")
    values = array(*(q.value.cast("double") for q in quantiles.values()), lit(None))
    exploded_df = df.select("*", posexplode(values).alias("_which", "_value"))
    exploded_df = exploded_df.where(has_value | (col("_which") == len(quantiles)))
    aggregates = (count("*").alias("_n"), *(extra_aggs if shares_scan else ()))
    counts_df = materialize(
        exploded_df.groupBy(*keys, "_which", "_value").agg(*aggregates)
    )
    totals_df = counts_df.where(~has_value).drop("_which", "_value", "_n")
    totals_df = totals_df if shares_scan else _aggregate(df, keys, extra_aggs)
    return join_on(
        totals_df,
        compute_quantiles_from_counts(counts_df, keys, quantiles),
        keys,
        "left",
    )


def _compact_value_counts(
    counts_df: DataFrame, value_series: Series, levels: Column
) -> DataFrame:
    """Compact value counts while preserving their quantiles at ``levels``.

    Only the maximum and the values adjacent to a target rank are kept. Each absorbs the counts of
    the dropped values directly below it, so it still covers its original ranks.
    """
    totals_df = counts_df.groupBy(*value_series.keys).agg(F.sum("_n").alias("_total"))
    ranked_df = with_running_totals(
        counts_df, value_series, {"_through": RunningTotal(col("_n"))}
    )
    ranked_df = Lookup.per_group(totals_df, value_series.sizes).attach(ranked_df)
    cum_count = col("_through")
    total = col("_total")

    def is_near_target_rank(level: Column) -> Column:
        return (level * (total - 1)).between(cum_count - col("_n") - 1, cum_count)

    compacted_df = ranked_df.where(
        exists(levels, is_near_target_rank) | (cum_count == total)
    )
    prev_cum_count = lag(cum_count, 1, 0).over(
        Window.partitionBy(*value_series.keys).orderBy("_value")
    )
    return compacted_df.withColumn("_n", cum_count - prev_cum_count)
