"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Each distinct vector has a short list of its nearest known neighbours, initialized from the leaves
of random projection trees. Each iteration runs a local join: the neighbours of a pivot are compared
with each other, and closer candidates are merged into the lists. A list that is full of links
(neighbours that meet the similarity threshold) is saturated, and its capacity is doubled.

Vectors that saturate a maximum-size list belong to a large near-duplicate group. ``dense_groups``
counts their links exactly without storing them. Finally, recall is measured by comparing a sample
against all vectors. If it is too low, the search continues with new trees and more iterations.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    expr,
    forall,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from seriesprep.llm.common.components import connected_components
from seriesprep.llm.common.rows import block_counts, assign_to_block, join_spread
from seriesprep.llm.common.scratch import ScratchStorage
from seriesprep.llm.common.tasks import map_batches, map_groups, broadcast_object
from seriesprep.llm.cosines import (
    UnitVectors,
    count_audit_links,
    leaf_codes,
    offer_neighbours,
)
from seriesprep.llm.dense_groups import count_dense_links
from seriesprep.operators.skew import get_top_n_rows
from seriesprep.session import materialize

_DIGEST_COLUMNS = ["digest", "second_digest"]
_TAKES_ANY, _TAKES_NONE = -2.0, 2.0
# Local joins only discover new neighbours if the leaves of several trees overlap.
_MIN_TREES = 3
_CANDIDATES_SCHEMA = "node long, other long, cosine double"


@dataclass(frozen=True)
class NNDescentSettings:
    """Settings for the NN-descent neighbour search.

    Neighbour lists grow from ``list_size`` to ``max_list_size``. Iteration stops when the relative
    increase in links is at most ``tolerance``. The recall audit broadcasts up to ``audit_vectors``
    vectors, and the search continues until it reaches ``target_recall`` or ``max_attempts``.
    """

    list_size: int = 8
    max_list_size: int = 32
    leaf_size: int = 256
    tolerance: float = 0.001
    audit_vectors: int = 2048
    target_recall: float = 0.98
    max_attempts: int = 4
    seed: int = 0


def link_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    descent: NNDescentSettings = NNDescentSettings(),
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` into connected components.

    Returns one row per input row, containing only its id and these columns:

    - ``n_links``: the number of other rows linked directly. Duplicate rows link to each other.
    - ``component_id``: the smallest id in the component, and ``kept``: whether the row has that id.
      Null ids are ignored unless all ids in the component are null.
    - ``audited_recall``: the mean fraction of true links found for the sampled vectors, or null if
      they have no links. The value is the same in every row.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Empty input produces an empty result.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    digests = xxhash64("vector"), xxhash64(F.size("vector"), "vector")
    rows = df.select(col(id_column).alias("id"), col(vector).alias("vector"))
    valid_rows = rows.where(_is_valid_vector()).withColumns(
        dict(zip(_DIGEST_COLUMNS, digests))
    )
    with ScratchStorage(df.sparkSession, "neighbours") as scratch:
        nodes = valid_rows.groupBy(*_DIGEST_COLUMNS, "vector").agg(
            count("*").alias("copies"), F.min("id").alias("component_id")
        )
        nodes = scratch.store(nodes.withColumn("node", monotonically_increasing_id()))
        results, recall = _NeighbourSearch(nodes, threshold, descent, scratch).run()
        components = results.groupBy("root").agg(
            F.min("component_id").alias("component_id"), count("*").alias("size")
        )
        members = results.drop("component_id")
        results = join_spread(
            members, scratch.store(components), ["root"], sizes="size"
        )
        n_links = (col("n_rows") + col("copies") - 1).alias("n_links")
        results = materialize(
            results.select(*_DIGEST_COLUMNS, "copies", n_links, "component_id")
        )
    linked_rows = join_spread(valid_rows, results, _DIGEST_COLUMNS, sizes="copies")
    linked_rows = linked_rows.select("id", "n_links", "component_id")
    invalid_rows = rows.where(~_is_valid_vector()).selectExpr("id", "0L", "id")
    return linked_rows.union(invalid_rows).select(
        col("id").alias(id_column),
        "n_links",
        "component_id",
        expr("id <=> component_id").alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


class _NeighbourSearch:
    """An NN-descent search that tracks the neighbour graph and each iteration's candidates."""

    def __init__(
        self,
        nodes: DataFrame,
        threshold: float,
        descent: NNDescentSettings,
        scratch: ScratchStorage,
    ) -> None:
        self._nodes, self._n_nodes = nodes, nodes.count()
        self._threshold = threshold
        self._descent = descent
        self._scratch = scratch
        self._graph: DataFrame | None = None
        self._offers: list[DataFrame] = []

    def run(self) -> tuple[DataFrame, float | None]:
        """Return nodes with ``root`` and link counts (``n_nodes``, ``n_rows``), plus the recall."""
        descent = self._descent
        audit = _RecallAudit(
            self._nodes, self._n_nodes, descent.audit_vectors, self._threshold
        )
        for attempt in range(descent.max_attempts):
            prev_links = self._improve(self._leaves(audit.centres, attempt))
            while (n_links := self._improve(self._around())) > prev_links * (
                1 + descent.tolerance
            ):
                prev_links = n_links
            results = self._links_and_components()
            recall = audit.recall(results)
            if recall is None or recall >= descent.target_recall:
                break
        return results, recall

    def _leaves(self, centroids: dict[int, np.ndarray], attempt: int) -> DataFrame:
        """Assign nodes to leaves, using enough trees that a pair at the threshold should collide."""
        descent = self._descent
        depth = (self._n_nodes // descent.leaf_size).bit_length()
        collision_prob = (1 - math.acos(self._threshold) / math.pi) ** depth
        n_trees = math.ceil(
            -math.log1p(-min(descent.target_recall, 0.999)) / collision_prob
        )
        n_trees = max(n_trees, _MIN_TREES) * 2**attempt
        seed = descent.seed * descent.max_attempts + attempt

        def find_leaves(vectors: pa.Array) -> pa.Array:
            return leaf_codes(vectors, centroids, n_trees, depth, seed)

        codes = arrow_udf(find_leaves, "array<long>")("vector").alias("codes")
        with_codes = self._scratch.store(
            self._nodes.select("node", "digest", "vector", codes)
        )
        members = with_codes.select("*", posexplode("codes").alias("tree", "leaf"))
        leaf_blocks = block_counts(members, ["tree", "leaf"], 2 * descent.leaf_size)
        return assign_to_block(members, leaf_blocks, "digest", "tree").selectExpr(
            "xxhash64(tree, leaf, block) AS group",
            "node",
            "vector",
            "true AS is_new",
            f"{_TAKES_ANY}D AS floor",
        )

    def _around(self) -> DataFrame:
        """Build each pivot's local join group from its neighbours and nearest reverse neighbours."""
        edges = self._edges()
        reverse = get_top_n_rows(
            edges, ["other"], [desc("cosine")], self._descent.list_size
        )
        members = edges.selectExpr("node AS group", "other AS node", "is_new").union(
            reverse.selectExpr("other AS group", "node", "is_new")
        )
        members = members.groupBy("group", "node").agg(
            bool_or("is_new").alias("is_new")
        )
        return members.join(self._graph.select("node", "vector", "floor"), "node")

    def _improve(self, members: DataFrame) -> int:
        """Compare nodes within groups, update the neighbour lists and return their link count."""
        compare = partial(
            offer_neighbours,
            threshold=self._threshold,
            list_size=self._descent.list_size,
            max_list_size=self._descent.max_list_size,
        )
        members = members.withColumn("dim", F.size("vector"))
        candidates = self._scratch.store(
            map_groups(members, ["group", "dim"], compare, _CANDIDATES_SCHEMA)
        )
        self._offers.append(candidates)
        edges = candidates.dropna().withColumn("is_new", lit(True))
        if self._graph is not None:
            edges = edges.union(self._edges().withColumn("is_new", lit(False)))
        graph = self._nodes.join(self._best_lists(edges), "node", "left")
        self._graph = self._scratch.store(graph.fillna({"floor": _TAKES_ANY}))
        return self._graph.agg(F.sum("n_listed_links")).first()[0] or 0

    def _best_lists(self, edges: DataFrame) -> DataFrame:
        """Return each node's top ``neighbours`` and the cosine ``floor`` a candidate must exceed."""
        max_size = self._descent.max_list_size
        edges = (
            edges.repartition("node")
            .groupBy("node", "other")
            .agg(F.max("cosine").alias("cosine"), bool_and("is_new").alias("is_new"))
        )
        node_window = Window.partitionBy("node")
        n_links = count_if(col("cosine") >= self._threshold).over(node_window)
        rank = row_number().over(node_window.orderBy(desc("cosine"), "is_new", "other"))
        edges = edges.withColumns(
            {"n_links": least(n_links, lit(max_size)), "rank": rank}
        )

        size = self._descent.list_size
        capacity = lit(size)
        while size < max_size:
            capacity = when(col("n_links") >= size, min(2 * size, max_size)).otherwise(
                capacity
            )
            size *= 2
        floor = when(col("n_links") == max_size, _TAKES_NONE)
        floor = floor.when(col("rank") == capacity, col("cosine"))
        return (
            edges.where(col("rank") <= capacity)
            .groupBy("node")
            .agg(
                collect_list(struct("other", "cosine", "is_new")).alias("neighbours"),
                F.max(floor).alias("floor"),
                F.max("n_links").alias("n_listed_links"),
            )
        )

    def _edges(self) -> DataFrame:
        return self._graph.select("node", inline("neighbours"))

    def _links_and_components(self) -> DataFrame:
        component_edges = reduce(DataFrame.union, self._offers).where("cosine IS NULL")
        graph = self._graph.join(
            connected_components(component_edges), "node", "left"
        ).withColumns(
            {
                "root": coalesce("root", "node"),
                "is_saturated": col("floor") == _TAKES_NONE,
            }
        )
        graph = self._scratch.store(graph)
        degrees = (
            self._listed_links(graph)
            .union(self._saturated_links(graph))
            .groupBy("node")
        )
        degrees = degrees.agg(
            F.sum("n_nodes").alias("n_nodes"), F.sum("n_rows").alias("n_rows")
        )
        nodes = graph.select("node", "root", "copies", "component_id", *_DIGEST_COLUMNS)
        return self._scratch.store(
            nodes.join(degrees, "node", "left").fillna(0, degrees.columns)
        )

    def _listed_links(self, graph: DataFrame) -> DataFrame:
        """Return one row per endpoint of each link between two unsaturated nodes."""
        unsaturated = graph.where("NOT is_saturated")
        links = unsaturated.select("node", "copies", inline("neighbours"))
        links = links.where(col("cosine") >= self._threshold)
        links = links.join(
            unsaturated.selectExpr("node AS other", "copies AS n_rows"), "other"
        )
        forward = links.select("node", "other", "n_rows")
        reverse = links.select("other", "node", "copies")
        return (
            forward.union(reverse)
            .distinct()
            .selectExpr("node", "1L AS n_nodes", "n_rows")
        )

    def _saturated_links(self, graph: DataFrame) -> DataFrame:
        """Count saturated nodes' links at both endpoints, as partial sums."""
        dense_roots = materialize(graph.where("is_saturated").select("root").distinct())
        members = graph.select("root", "node", "copies", "is_saturated", "vector")
        return count_dense_links(
            members.join(dense_roots, "root", "semi"), self._threshold
        )


class _RecallAudit:
    """Estimates recall from a node sample, with ground-truth link counts from one full scan."""

    def __init__(
        self, nodes: DataFrame, n_nodes: int, size: int, threshold: float
    ) -> None:
        is_sampled = pmod("digest", lit(n_nodes // size + 1)) == 0
        sample = (
            nodes.where(is_sampled)
            .orderBy("digest")
            .limit(size)
            .select("node", "vector")
        )
        sample = sample.toArrow()
        vectors_by_dim = UnitVectors(sample["vector"].combine_chunks()).by_dimension()
        self.centres = {
            dim: matrix.mean(axis=0) for dim, (_, matrix) in vectors_by_dim.items()
        }

        broadcast = broadcast_object(nodes.sparkSession, vectors_by_dim)
        count_links = partial(count_audit_links, audited=broadcast, threshold=threshold)
        counts = map_batches(nodes.select("vector"), count_links, "place long, n long")
        counts, node_ids = (
            counts.groupBy("place").sum("n").collect(),
            sample["node"].to_pylist(),
        )
        self._true_links = {node_ids[index]: n - 1 for index, n in counts if n > 1}

    def recall(self, results: DataFrame) -> float | None:
        """Return the mean recall over sampled nodes with true links, or None if there are none."""
        if not self._true_links:
            return None
        sampled = results.where(col("node").isin(*self._true_links)).select(
            "node", "n_nodes"
        )
        return float(
            np.mean(
                [n / self._true_links[node] for node, n in sorted(sampled.collect())]
            )
        )


def _is_valid_vector() -> Column:
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    return coalesce(is_finite & exists("vector", lambda value: value != 0), lit(False))
