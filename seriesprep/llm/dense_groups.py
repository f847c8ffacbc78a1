"""Exact link counts for near-duplicate groups that are too large for neighbour lists.

A group's *core* is the set of vectors within half the threshold angle of its centroid direction. By
the triangle inequality all core vectors are linked to each other, so these links are counted
without comparisons. Only pairs with an endpoint outside the core are compared, in tiles of bounded
size. A tightly clustered group therefore takes a few passes over its rows, regardless of its size.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
)

from seriesprep.llm.common.rows import (
    block_counts,
    replicate_to_blocks,
    assign_to_block,
)
from seriesprep.llm.common.tasks import map_batches, map_groups
from seriesprep.llm.cosines import count_tile_links, is_in_core, sum_directions
from seriesprep.operators.lookup import Lookup
from seriesprep.session import materialize

_TILE_SIDE = 1024
_DEGREES_SCHEMA = "node long, n_nodes long, n_rows long"


def count_dense_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count saturated nodes' links at both endpoints, as partial sums ``n_nodes`` and ``n_rows``.

    ``members`` has one row per ``node``, with its group's ``root``, its ``vector``, the number of
    input rows with that vector (``copies``), and an ``is_saturated`` flag.
    """
    members = materialize(flag_core_members(materialize(members), threshold))
    return _count_core_links(members.where("is_core")).union(
        _count_pairwise_links(members, threshold)
    )


def flag_core_members(members: DataFrame, threshold: float) -> DataFrame:
    """Add an ``is_core`` column. Centroids are materialized so task retries use the same values."""
    sums = map_batches(
        members.select("root", "vector"),
        sum_directions,
        "root long, axis long, total double",
    )
    sums = sums.groupBy("root", "axis").agg(F.sum("total").alias("total"))
    centroid = sort_array(collect_list(struct("axis", "total")))["total"]
    centroids = Lookup.of(
        materialize(sums.groupBy("root").agg(centroid.alias("centre"))), ["root"]
    )

    def is_core(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        return is_in_core(vectors, centroids, threshold)

    core_flag = arrow_udf(is_core, "boolean")("vector", "centre")
    return centroids.attach(members).withColumn("is_core", core_flag).drop("centre")


def _count_core_links(core: DataFrame) -> DataFrame:
    """Count links within each core. Unsaturated nodes count only their links to saturated nodes."""
    totals = core.groupBy("root").agg(
        count("*").alias("all_nodes"),
        F.sum("copies").alias("all_rows"),
        count_if("is_saturated").alias("saturated_nodes"),
        expr("sum(if(is_saturated, copies, 0)) AS saturated_rows"),
    )
    with_totals = Lookup.of(materialize(totals), ["root"]).attach(core.drop("vector"))
    return with_totals.selectExpr(
        "node",
        "if(is_saturated, all_nodes - 1, saturated_nodes) AS n_nodes",
        "if(is_saturated, all_rows - copies, saturated_rows) AS n_rows",
    )


def _count_pairwise_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count links by tiled pairwise comparison, using the saturated nodes as queries.

    Queries in the core (``from_core``) are compared only with members outside the core.
    """
    keys = ["root", "from_core"]
    queries = members.where("is_saturated").withColumn(
        "from_core", col("is_core").cast("int")
    )
    members = members.selectExpr(
        "*", "explode(if(is_core, array(0), array(0, 1))) AS from_core"
    )
    query_blocks = block_counts(queries, keys, _TILE_SIDE)
    member_blocks = block_counts(members, keys, _TILE_SIDE)
    rename_map = {"block": "query_block"}
    queries = assign_to_block(queries, query_blocks, "node").withColumnsRenamed(
        rename_map
    )
    members = replicate_to_blocks(members, query_blocks).withColumnsRenamed(rename_map)
    tiles = (
        replicate_to_blocks(queries, member_blocks)
        .withColumn("is_query", lit(True))
        .union(
            assign_to_block(members, member_blocks, "node").withColumn(
                "is_query", lit(False)
            )
        )
    )
    tile_keys = [*keys, "query_block", "block"]
    count_links = partial(count_tile_links, tile=tile_keys, threshold=threshold)
    return map_groups(tiles, tile_keys, count_links, _DEGREES_SCHEMA)
