"""Skew-tolerant window functions over series of any length.

A window partitioned by series puts each series into one task, which fails once a single series
holds a large part of the table. Long series are therefore split into blocks of consecutive rows,
each padded with the overlap rows its window frames need from neighbouring blocks. The window runs
per block and the overlap rows are dropped, giving the same result as a per-series window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from seriesprep.operators.cuts import UNSPLIT, BlockBoundaries
from seriesprep.operators.joins import join_on
from seriesprep.operators.lookup import Lookup
from seriesprep.series import Series

_BLOCK_HELPER_COLUMNS = ("_series", "_block", "_own", "_hash")


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of ``step``, a non-negative count, since the last ``reset``."""

    step: Column
    reset: Column | None = None


class Blocks:
    """``df`` partitioned into blocks, for frames of ``back`` preceding and ``ahead`` following rows.

    Add columns over ``window`` to ``rows``, then call ``gather``. The per-series ``lookups`` are
    joined to ``rows`` using the same shuffle, regardless of their size. If no series is long,
    nothing is split and ``window`` is a per-series window. ``before_cutting`` adds columns that
    cannot be computed within a block to the series being split; they are null for other series.
    """

    def __init__(
        self,
        df: DataFrame,
        series: Series,
        back: int = 0,
        ahead: int = 0,
        lookups: Sequence[Lookup] = (),
        before_cutting: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._series = series = series.measured(df)
        self._keys = series.keys or ("_series",)
        self._cuts, self._placed, self._block_keys = (
            None,
            self._keyed(df, series.time),
            self._keys,
        )
        if series.sizes.has_hot_group:
            self._cuts = BlockBoundaries(
                self._placed, replace(series, keys=self._keys), back, ahead
            )
            if before_cutting:
                split_df, unsplit_df = self._cuts.split(self._placed)
                enriched_df = self._keyed(before_cutting(split_df), series.time)
                self._placed = enriched_df.unionByName(
                    unsplit_df, allowMissingColumns=True
                )
            self._placed, self._block_keys = self._cuts.place(self._placed), (
                *self._keys,
                "_block",
            )

        # Null-safe join keys cannot reuse the partitioning, so join large lookups on a hash.
        hash_columns = (
            {}
            if all(lookup.is_small for lookup in lookups)
            else {"_hash": self._block_hash()}
        )
        blocked_df = self._placed.withColumns(hash_columns)
        blocked_df = series.sizes.distribute(
            blocked_df, list(hash_columns or self._block_keys)
        )
        for lookup in lookups:
            blocked_df = (
                lookup.attach(blocked_df)
                if lookup.is_small
                else self._join_in_place(blocked_df, lookup)
            )
        self.rows: DataFrame = blocked_df
        self._window_keys = (*hash_columns, *self._block_keys)
        self.window = self.window_by()

    def window_by(self, *extra_keys: Column) -> WindowSpec:
        """Return ``window`` further partitioned by ``extra_keys``, with no additional shuffle."""
        return Window.partitionBy(*self._window_keys, *extra_keys).orderBy(
            *self._series.order
        )

    def unless_cut(self, name: str, unsplit_expr: Column) -> Column:
        """Return column ``name`` from ``before_cutting`` for split series, else ``unsplit_expr``."""
        if not self._cuts:
            return unsplit_expr
        return when(col("_block") == UNSPLIT, unsplit_expr).otherwise(col(name))

    @property
    def placing_columns(self) -> list[str]:
        """The helper columns in ``rows`` that ``window`` and ``gather`` require."""
        return [name for name in _BLOCK_HELPER_COLUMNS if name in self.rows.columns]

    def gather(self, df: DataFrame) -> DataFrame:
        """Drop the overlap rows and the block helper columns."""
        owned_df = df.where("_own") if self._cuts else df
        return owned_df.drop(*_BLOCK_HELPER_COLUMNS)

    def with_totals(
        self, df: DataFrame, totals: Mapping[str, RunningTotal]
    ) -> DataFrame:
        """Add running totals, which may only reference columns of the original input DataFrame.

        Totals accumulate from the start of the series: each block carries over the total of the
        preceding blocks until its own first reset.
        """
        if self._cuts:
            df = join_on(df, broadcast(self._carried(totals)), self._block_keys, "left")
        df = self._with_block_sums(df, self.window, totals)
        total_columns = {}
        for name in totals:
            offset = zeroifnull(f"_carried_{name}") if self._cuts else lit(0)
            total_columns[name] = col(f"_sum_{name}") - coalesce(
                f"_reset_{name}", -offset
            )
        helper_columns = [
            f"_{prefix}_{name}"
            for name in totals
            for prefix in ("sum", "reset", "carried")
        ]
        return df.withColumns(total_columns).drop(*helper_columns)

    def _with_block_sums(
        self, df: DataFrame, window: WindowSpec, totals: Mapping[str, RunningTotal]
    ) -> DataFrame:
        """Add each total's cumulative sum over the block's own rows, and its last reset value."""
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        is_owned = col("_own") if self._cuts else lit(True)
        sums, resets = {}, {}
        for name, total in totals.items():
            step = zeroifnull(when(is_owned, total.step.cast("long")))
            sums[f"_sum_{name}"] = F.sum(step).over(cumulative_window)
            resets[f"_reset_{name}"] = (
                lit(None).cast("long")
                if total.reset is None
                else F.max(when(is_owned & total.reset, col(f"_sum_{name}"))).over(
                    cumulative_window
                )
            )
        return df.withColumns(sums).withColumns(resets)

    def _carried(self, totals: Mapping[str, RunningTotal]) -> DataFrame:
        """Return one row per block of a split series, with the starting offset of each total."""
        split_df = self._placed.where((col("_block") != UNSPLIT) & col("_own"))
        block_window = Window.partitionBy(*self._block_keys).orderBy(
            *self._series.order
        )
        helper_columns = [
            f"_{prefix}_{name}" for name in totals for prefix in ("sum", "reset")
        ]
        grouped = self._with_block_sums(split_df, block_window, totals).groupBy(
            *self._block_keys
        )
        block_totals_df = grouped.agg(
            *(F.max(name).alias(name) for name in helper_columns)
        )
        series_window = Window.partitionBy(*self._keys).orderBy("_block")
        preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets = []
        for name in totals:
            preceding_sum = zeroifnull(F.sum(f"_sum_{name}").over(preceding_window))
            sum_at_reset = zeroifnull(
                F.max(preceding_sum + col(f"_reset_{name}")).over(preceding_window)
            )
            offsets.append((preceding_sum - sum_at_reset).alias(f"_carried_{name}"))
        return block_totals_df.select(*self._block_keys, *offsets)

    def _keyed(self, df: DataFrame, any_column: str) -> DataFrame:
        """Add a dummy key of 0 to an unkeyed series, as a non-literal so joins stay equi-joins."""
        return (
            df
            if self._series.keys
            else df.withColumn("_series", pmod(F.hash(any_column), 1))
        )

    def _block_hash(self) -> Column:
        """Hash the block keys as strings, so that int and bigint keys hash identically."""
        return xxhash64(*(col(key).cast("string") for key in self._block_keys))

    def _join_in_place(self, df: DataFrame, lookup: Lookup) -> DataFrame:
        """Replicate lookup rows to each block of their series; join without reshuffling ``df``."""
        lookup_df = self._keyed(lookup.table, lookup.keys[0])
        lookup_df = self._cuts.copy_to_blocks(lookup_df) if self._cuts else lookup_df
        composite_key = struct(*dict.fromkeys((*self._block_keys, *lookup.keys)))
        replicated_df = lookup_df.select(
            self._block_hash().alias("_to_hash"),
            composite_key.alias("_to"),
            *lookup.value_columns,
        )
        # Use between: an equality would make the composite key a join key and force another shuffle.
        join_condition = (col("_hash") == col("_to_hash")) & composite_key.between(
            col("_to"), col("_to")
        )
        return df.join(replicated_df.hint("merge"), join_condition, "left").drop(
            "_to_hash", "_to"
        )


def with_window_columns(
    df: DataFrame,
    series: Series,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add ``build_columns(window)``, using at most ``back`` preceding and ``ahead`` following rows."""
    blocks = Blocks(df, series, back, ahead)
    return blocks.gather(blocks.rows.withColumns(build_columns(blocks.window)))


def with_running_totals(
    df: DataFrame, series: Series, totals: Mapping[str, RunningTotal]
) -> DataFrame:
    """Add one column per running total."""
    blocks = Blocks(df, series)
    return blocks.gather(blocks.with_totals(blocks.rows, totals))
