"""Compute block boundaries for long series and assign rows to blocks.

Boundaries are chosen from a hash sample of the sort keys. Samples are real rows, so going ``back``
samples before a boundary covers at least ``back`` rows, without numbering every row. Boundaries
use the full sort key, so they can also split rows that share a timestamp.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from seriesprep.operators.joins import join_on
from seriesprep.series import Series
from seriesprep.session import materialize

# Block ID for a series that is too short to be split.
UNSPLIT = -1

# Blocks are sized to use at most half of this limit. It bounds the number of samples and the size
# of every table with one row per block, which makes those tables safe to broadcast.
MAX_BLOCKS = 65_536

_BLOCKS_PER_TASK = 4
_SAMPLES_PER_OVERLAP_ROW = 8
_MIN_SAMPLES_PER_BLOCK = 32
_FAN_OUT = 16


class BlockBoundaries:
    """Block ranges for a measured, keyed series, overlapping by ``back`` and ``ahead`` rows."""

    def __init__(self, df: DataFrame, series: Series, back: int, ahead: int):
        self._series = series
        self._keys = list(series.keys)
        min_block_rows = 2 * series.sizes.n_rows // MAX_BLOCKS + 1
        self._block_rows = max(
            series.sizes.task_rows // _BLOCKS_PER_TASK, min_block_rows
        )
        self._spans = materialize(
            self._spans_between(self._choose(df, back, ahead))
        ).coalesce(1)

    def place(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every ``_block`` that needs it; ``_own`` flags the owning block.

        The range join is hierarchical, descending through groups of ..., 256, 16 blocks, so a row
        is compared with about sixteen ranges per level rather than with every block of its series.
        """
        top_level = int(
            log(max(self._series.sizes.largest / self._block_rows, 1), _FAN_OUT)
        )
        assigned_df = df.withColumn("_order", struct(*self._series.order))
        join_keys = self._keys
        for level in range(top_level, -1, -1):
            ranges_df = self._runs(_FAN_OUT**level) if level else self._spans
            if level < top_level:
                ranges_df = ranges_df.withColumn(
                    "_run", floor(col("_block") / _FAN_OUT)
                )
                assigned_df = assigned_df.withColumnRenamed("_block", "_run")
                join_keys = [*self._keys, "_run"]
            assigned_df = join_on(
                assigned_df,
                broadcast(ranges_df),
                join_keys,
                "left",
                _in_order_range("_from", "_until"),
            )
            assigned_df = assigned_df.drop("_run", "_from", "_until")
        flagged_df = assigned_df.withColumn(
            "_own", _in_order_range("_own_from", "_own_until")
        )
        return flagged_df.fillna(UNSPLIT, "_block").drop(
            "_order", "_own_from", "_own_until"
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows of split series and of unsplit series as two DataFrames."""
        split_keys_df = broadcast(
            self._spans.where(col("_block") == 0).select(*self._keys)
        )
        return join_on(df, split_keys_df, self._keys, "semi"), join_on(
            df, split_keys_df, self._keys, "anti"
        )

    def copy_to_blocks(self, per_series_df: DataFrame) -> DataFrame:
        """Replicate each row to every ``_block`` of its series."""
        blocks_df = broadcast(self._spans.select(*self._keys, "_block"))
        return join_on(per_series_df, blocks_df, self._keys, "left").fillna(
            UNSPLIT, "_block"
        )

    def _choose(self, df: DataFrame, back: int, ahead: int) -> DataFrame:
        """Select evenly spaced boundaries, with the samples ``back`` before and ``ahead`` after."""
        samples_per_block = max(
            _SAMPLES_PER_OVERLAP_ROW * (back + ahead), _MIN_SAMPLES_PER_BLOCK
        )
        rows_per_sample = max(self._block_rows // samples_per_block, 1)
        sample_df = df.where(
            pmod(xxhash64(*self._series.identity), rows_per_sample) == 0
        )
        sort_keys_df = sample_df.select(
            *self._keys, struct(*self._series.order).alias("_order")
        ).distinct()
        series_window = Window.partitionBy(*self._keys).orderBy("_order")
        boundaries_df = sort_keys_df.select(
            "*",
            row_number().over(series_window).alias("_mark"),
            lag("_order", back).over(series_window).alias("_earlier"),
            lead("_order", ahead).over(series_window).alias("_later"),
        ).where(col("_mark") % (self._block_rows // rows_per_sample) == 0)
        # Dropping a boundary only merges two blocks, so this limit cannot change the result.
        return boundaries_df.orderBy(F.hash(*self._keys, "_mark")).limit(MAX_BLOCKS)

    def _spans_between(self, boundaries_df: DataFrame) -> DataFrame:
        """Return each block's sort key range, with and without overlap; null means unbounded."""
        series_window = Window.partitionBy(*self._keys).orderBy("_mark")
        block_id = row_number().over(series_window) - 1
        return boundaries_df.select(
            *self._keys,
            block_id.alias("_block"),
            when(block_id > 0, col("_order")).alias("_own_from"),
            lead("_order").over(series_window).alias("_own_until"),
            when(block_id > 0, col("_earlier")).alias("_from"),
            lead("_later").over(series_window).alias("_until"),
        )

    def _runs(self, group_size: int) -> DataFrame:
        """Return the sort key range per group of ``group_size`` blocks, numbered in ``_block``."""
        group_id = floor(col("_block") / group_size).alias("_block")
        return self._spans.groupBy(*self._keys, group_id).agg(
            min_by("_from", "_block").alias("_from"),
            max_by("_until", "_block").alias("_until"),
        )


def _in_order_range(start: str, end: str) -> Column:
    return expr(
        f"({start} IS NULL OR {start} <= _order) AND ({end} IS NULL OR _order < {end})"
    )
