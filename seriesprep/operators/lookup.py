"""Skew-aware joins between a lookup table of statistics or attributes and a large table."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from seriesprep.operators.joins import join_on
from seriesprep.operators.skew import GroupSizes
from seriesprep.session import materialize

_CELL_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join ``keys`` and an upper bound on its size in bytes.

    Fitted statistics are passed around as lookups. ``table`` is a regular DataFrame that can be
    saved and wrapped again with ``Lookup.of``. ``fitted_on`` holds the group sizes of the data the
    statistics were fitted on, if known; the joined DataFrame is assumed to have the same hot keys.
    """

    table: DataFrame
    keys: tuple[str, ...]
    max_bytes: int
    fitted_on: GroupSizes | None = None

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup, running a Spark job to measure its size."""
        row_size_sql = " + ".join(
            [f"{_CELL_BYTES}L", *map(_cell_size_sql, table.schema)]
        )
        return cls(
            table, tuple(keys), table.selectExpr(f"sum({row_size_sql})").first()[0] or 0
        )

    @classmethod
    def bounded(
        cls, table: DataFrame, keys: Sequence[str], max_rows: int, array_cells: int = 0
    ) -> Lookup:
        """Create a numeric lookup, deriving its size from ``max_rows`` to avoid a scan.

        ``array_cells`` is the maximum number of array elements per row. String keys have no fixed
        size, so they still have to be measured.
        """
        n_bytes = max_rows * (1 + len(table.columns) + array_cells) * _CELL_BYTES
        keys_df = table.select(*keys)
        if any(isinstance(field.dataType, StringType) for field in keys_df.schema):
            n_bytes += cls.of(keys_df, keys).max_bytes
        return cls(table, tuple(keys), n_bytes)

    @classmethod
    def per_group(cls, table: DataFrame, sizes: GroupSizes) -> Lookup:
        """Create a numeric lookup with one row per group in ``sizes``."""
        return replace(cls.bounded(table, sizes.keys, sizes.n_groups), fitted_on=sizes)

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns that ``attach`` adds."""
        return self.table.drop(*self.keys).columns

    @property
    def is_small(self) -> bool:
        """Whether it is a single row, or within ``spark.sql.autoBroadcastJoinThreshold``."""
        return not self.keys or self.max_bytes <= _get_broadcast_threshold(
            self.table.sparkSession
        )

    def renamed(self, **new_keys: str) -> Lookup:
        """Return a copy with the given join keys renamed."""
        keys = tuple(new_keys.get(key, key) for key in self.keys)
        return replace(self, table=self.table.withColumnsRenamed(new_keys), keys=keys)

    def materialized(self) -> Lookup:
        """Return a materialized copy for reuse across queries."""
        return replace(self, table=materialize(self.table))

    def where(self, condition: Column) -> Lookup:
        """Return a copy filtered by ``condition``."""
        return replace(self, table=self.table.where(condition))

    def attach(
        self, df: DataFrame, how: str = "left", **computed_keys: Column
    ) -> DataFrame:
        """Join the lookup to ``df`` with a ``left``, ``inner``, ``semi`` or ``anti`` join.

        Pass join keys that are not columns of ``df`` as expressions in ``computed_keys``. A
        small lookup is broadcast. Otherwise both sides are shuffled, with hot keys salted.
        """
        if not self.keys:
            return join_on(df, self.table, self.keys, how)
        aliases = {key: f"_key_{key}" for key in computed_keys}
        keyed_df = df.select(
            "*", *(expr.alias(aliases[key]) for key, expr in computed_keys.items())
        )
        lookup = self.renamed(**aliases)
        if self.is_small:
            joined_df = join_on(keyed_df, broadcast(lookup.table), lookup.keys, how)
        else:
            sizes = self.fitted_on or GroupSizes.estimate(keyed_df, lookup.keys)
            joined_df = salted_join(keyed_df, lookup.table, lookup.keys, how, sizes)
        return joined_df.drop(*aliases.values())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    sizes: GroupSizes,
) -> DataFrame:
    """Run a shuffle join, salting hot keys and replicating their lookup rows for each salt value.

    The salt comes from the input partition ID, so it splits even identical rows and does not depend
    on row order when a task is retried.
    """
    if not sizes.has_hot_group:
        return join_on(df, lookup_df.hint("merge"), keys, how)
    n_buckets = coalesce("_pieces", lit(1))
    salted_df = sizes.join_hot(df, "left").withColumn(
        "_salt", spark_partition_id() % n_buckets
    )
    replicated_df = sizes.join_hot(lookup_df, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), n_buckets - 1)).alias("_salt")
    )
    return join_on(salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_pieces", "_salt"
    )


def _cell_size_sql(field: StructField) -> str:
    """Return a SQL expression estimating the size in bytes of a value of ``field``."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"{_CELL_BYTES} + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # Each element takes at least two characters of JSON, so this is an overestimate.
        return f"{_CELL_BYTES} * (1 + coalesce(octet_length(to_json(`{field.name}`)), 0) div 2)"
    return str(_CELL_BYTES)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
