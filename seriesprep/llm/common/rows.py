"""Helpers for passing input rows through an operator, regardless of schema or data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from seriesprep.operators.columns import aliased
from seriesprep.operators.lookup import Lookup, salted_join
from seriesprep.operators.skew import GroupSizes
from seriesprep.session import materialize

ROW_KEY = ["id_hash", "text_hash"]


def row_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build a 128-bit key for joining results back to documents, even with null or duplicate ids.

    Duplicate texts with different ids get different keys, so they do not skew the join.
    """
    return dict(zip(ROW_KEY, (xxhash64(id_column), xxhash64(text_column))))


def pack_rows(df: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add helper columns without name collisions."""
    return df.select(F.struct("*").alias("row"), *aliased(helper_columns))


def unpack_rows(
    packed_df: DataFrame, *result_names: str, **computed_columns: Column
) -> DataFrame:
    """Flatten the ``row`` struct and add result columns, replacing any with the same name."""
    results = {name: col(name) for name in result_names} | computed_columns
    remaining = {name.lower(): col(name) for name in results}
    columns = [
        remaining.pop(name.lower(), col("row").getField(name).alias(name))
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select("row", *aliased(results)).select(
        *columns, *remaining.values()
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add an expensive struct's fields as columns, without later filters re-evaluating it."""
    return df.select("*", inline(array(struct)))


def join_spread(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    sizes: str | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` with one row per key, salting any hot keys.

    The join keys in ``lookup_df`` must not be null. ``sizes`` names the ``lookup_df`` column that
    holds the number of ``df`` rows per key; if omitted, the counts are estimated by sampling.
    Adaptive query execution measures compressed bytes, so it misses skew caused by duplicates.
    """
    if sizes is None:
        group_sizes = GroupSizes.estimate(df, keys)
    else:
        group_sizes = GroupSizes.of(
            lookup_df.select(*keys, col(sizes).alias("_n")), keys
        )
    if not group_sizes.has_hot_group:
        return df.join(lookup_df, keys, how)
    return salted_join(df, lookup_df, keys, how, group_sizes)


def block_counts(df: DataFrame, keys: Sequence[str], rows_per_block: int) -> Lookup:
    """Return a lookup of ``n_blocks`` for each group with more than ``rows_per_block`` rows."""
    counts = df.groupBy(*keys).agg(ceil(count("*") / rows_per_block).alias("n_blocks"))
    return Lookup.of(materialize(counts.where("n_blocks > 1")), keys)


def assign_to_block(df: DataFrame, counts: Lookup, *id_columns: str) -> DataFrame:
    """Assign each row to one ``block`` of its group by hashing ``id_columns``."""
    block = pmod(xxhash64(*id_columns), coalesce("n_blocks", lit(1)))
    return counts.attach(df).withColumn("block", block).drop("n_blocks")


def replicate_to_blocks(df: DataFrame, counts: Lookup) -> DataFrame:
    """Replicate each row to every ``block`` of its group."""
    blocks = sequence(lit(0), coalesce("n_blocks", lit(1)) - 1)
    return counts.attach(df).withColumn("block", explode(blocks)).drop("n_blocks")
