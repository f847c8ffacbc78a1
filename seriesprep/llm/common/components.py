"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from seriesprep.llm.common.rows import join_spread
from seriesprep.llm.common.tasks import map_groups, numpy_columns
from seriesprep.session import materialize

_FOREST_SCHEMA = "node long, parent long, is_home boolean, is_unsettled boolean"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has the columns ``node`` and ``other``. The result has no rows for the roots
    themselves. Each iteration contracts edges into stars within each task, then applies pointer
    jumping to link every node to its grandparent. To avoid skew at the centre of a large star,
    edges are partitioned by their larger endpoint and the join on the parent is salted.
    """
    parent_edges = edges.select(
        greatest("node", "other").alias("node"),
        least("node", "other").alias("parent"),
        lit(True).alias("is_unsettled"),
    )
    while True:
        forest = materialize(
            map_groups(parent_edges, ["node"], _contract_edges, _FOREST_SCHEMA)
        )
        if not forest.where("is_unsettled").count():
            return forest.select("node", col("parent").alias("root"))
        grandparents = forest.where("is_home").selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        parent_edges = join_spread(forest, grandparents, ["parent"], "left").selectExpr(
            "node",
            "coalesce(grandparent, parent) AS parent",
            "grandparent IS NOT NULL OR NOT is_home AS is_unsettled",
        )


def star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list that links each node to the smallest node in its component."""
    encoded = pa.array(np.concatenate([left, right])).dictionary_encode()
    nodes, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    endpoints = ranks[encoded.indices.to_numpy()].reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_edges(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Contract the edges of a batch into stars.

    ``is_home`` marks an edge produced by the batch that its node was partitioned into, so each
    node has at most one such edge.
    """
    input_nodes, parents, is_unsettled = numpy_columns(
        batch, "node", "parent", "is_unsettled"
    )
    nodes, roots = star_edges(input_nodes, parents)
    yield nodes, roots, np.isin(nodes, input_nodes), np.full(
        len(nodes), is_unsettled.any()
    )
