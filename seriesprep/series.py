"""Partitioning and ordering specification for the time series in a table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from seriesprep.operators.skew import GroupSizes


@dataclass(frozen=True)
class Series:
    """Defines time series partitioned by ``keys`` and ordered by ``time``, then ``tiebreak``.

    Without keys, the whole table is one series. Null is a valid key value, and nulls sort first.
    ``sizes`` only affects how operators partition their work; it never changes a result.
    """

    keys: tuple[str, ...]
    time: str
    tiebreak: tuple[str, ...] = ()
    sizes: GroupSizes | None = None

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns within a series."""
        return (self.time, *self.tiebreak)

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that identify a row."""
        return (*self.tiebreak, *self.keys, self.time)

    def measured(self, df: DataFrame) -> Series:
        """Return this series with group sizes computed from ``df``, unless they are already set.

        Operators otherwise compute the sizes themselves. Precomputing them avoids that scan when
        several operators process the same rows, or subsets of those rows.
        """
        return (
            self
            if self.sizes
            else replace(self, sizes=GroupSizes.measure(df, self.keys))
        )
