"""Per-batch cosine similarity kernels for the nearest-neighbour search."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from seriesprep.llm.common.arrays import lengths_to_offsets, portions, find_runs
from seriesprep.llm.common.components import star_edges
from seriesprep.llm.common.tasks import numpy_columns

_CELLS_PER_BATCH = 1 << 20
# Well above cosine rounding error, so that every pair in a cluster core meets the threshold.
_CORE_MARGIN = 1e-9


class UnitVectors:
    """L2-normalized float64 vectors of mixed dimensions. Inputs must be finite and non-zero."""

    def __init__(self, vectors: pa.Array) -> None:
        self.dims = vectors.value_lengths().to_numpy()
        self._starts = lengths_to_offsets(self.dims)[:-1]
        values = vectors.flatten().to_numpy().astype(np.float64)
        values /= np.repeat(
            np.maximum.reduceat(np.abs(values), self._starts), self.dims
        )
        values /= np.repeat(
            np.sqrt(np.add.reduceat(values**2, self._starts)), self.dims
        )
        self._values = values

    def take(self, rows: np.ndarray, dim: int) -> np.ndarray:
        """Return the vectors at ``rows`` along a new last axis. All must have dimension ``dim``."""
        return np.lib.stride_tricks.sliding_window_view(self._values, dim)[
            self._starts[rows]
        ]

    def by_dimension(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Group the vectors by dimension, returning each group's row indices and matrix."""
        rows_by_dim = {
            int(dim): np.flatnonzero(self.dims == dim) for dim in np.unique(self.dims)
        }
        return {dim: (rows, self.take(rows, dim)) for dim, rows in rows_by_dim.items()}


def leaf_codes(
    vectors: pa.Array,
    centroids: dict[int, np.ndarray],
    n_trees: int,
    depth: int,
    seed: int,
) -> pa.Array:
    """Compute each vector's leaf code in every random projection tree.

    A code has one sign bit for each of ``depth`` random hyperplanes through the centroid.
    """
    codes = np.zeros((len(vectors), n_trees), np.int64)
    for dim, (rows, matrix) in UnitVectors(vectors).by_dimension().items():
        rng = np.random.default_rng([seed, dim])
        centred = matrix - centroids.get(dim, 0.0)
        for tree in range(n_trees):
            sign_bits = centred @ rng.standard_normal((dim, depth)) > 0
            codes[rows, tree] = sign_bits @ (1 << np.arange(depth))
    return pa.FixedSizeListArray.from_arrays(codes.ravel(), n_trees).cast(
        pa.list_(pa.int64())
    )


def offer_neighbours(
    batch: pa.RecordBatch, threshold: float, list_size: int, max_list_size: int
) -> Iterator[tuple]:
    """Yield each node's top neighbour candidates within its group, skipping pairs of old nodes.

    A candidate row has ``node``, ``other`` and a ``cosine`` above the node's ``floor``. Rows with a
    null cosine are star edges that keep all compared pairs meeting ``threshold`` connected, even
    if those pairs do not fit in any neighbour list.
    """
    names = ("group", "dim", "node", "is_new", "floor")
    groups, dims, nodes, is_new, floors = numpy_columns(batch, *names)
    vectors = UnitVectors(batch["vector"])
    for rows, dim in _stack_groups(groups, dims):
        size = rows.shape[1]
        matrices = vectors.take(rows, dim)
        members = nodes[rows]
        cosines = matrices @ matrices.transpose(0, 2, 1)
        is_old = ~is_new[rows]
        cosines[is_old[:, :, None] & is_old[:, None, :] | np.eye(size, dtype=bool)] = (
            -np.inf
        )

        group, left, right = np.nonzero(np.triu(cosines >= threshold))
        leaves, roots = star_edges(members[group, left], members[group, right])
        yield leaves, roots, pa.nulls(len(leaves), pa.float64())

        k = min(max_list_size, size)
        top_indices = np.argpartition(cosines, -k)[..., -k:]
        top_cosines = np.take_along_axis(cosines, top_indices, -1)
        cutoff = np.minimum(np.sort(top_cosines)[..., -min(list_size, k)], threshold)
        group, member, slot = np.nonzero(
            (top_cosines >= cutoff[..., None]) & (top_cosines > floors[rows, None])
        )
        neighbours = members[group, top_indices[group, member, slot]]
        yield members[group, member], neighbours, top_cosines[group, member, slot]


def sum_directions(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Sum the batch's unit vectors by ``root``, yielding one row per root and axis."""
    (roots,) = numpy_columns(batch, "root")
    for dim, (rows, matrix) in UnitVectors(batch["vector"]).by_dimension().items():
        unique_roots, root_indices = np.unique(roots[rows], return_inverse=True)
        sums = np.zeros((len(unique_roots), dim))
        np.add.at(sums, root_indices, matrix)
        yield unique_roots.repeat(dim), np.tile(
            np.arange(dim), len(unique_roots)
        ), sums.ravel()


def is_in_core(vectors: pa.Array, centroids: pa.Array, threshold: float) -> pa.Array:
    """Return whether each vector is within half the threshold angle of its centroid.

    The result is always false when the centroid is the zero vector.
    """
    is_core = np.zeros(len(vectors), bool)
    cutoff = math.sqrt((1 + threshold) / 2) + _CORE_MARGIN
    for dim, (rows, matrix) in UnitVectors(vectors).by_dimension().items():
        row_centroids = centroids.take(rows).flatten().to_numpy().reshape(-1, dim)
        is_core[rows] = (matrix * row_centroids).sum(axis=1) > cutoff * np.linalg.norm(
            row_centroids, axis=1
        )
    return pa.array(is_core)


def count_tile_links(
    batch: pa.RecordBatch, tile: Sequence[str], threshold: float
) -> Iterator[tuple]:
    """Count matches between each tile's query and candidate rows, without emitting the pairs.

    A row flagged ``is_saturated`` is a query in its own tiles, so its counts are emitted only as a
    query to avoid double counting.
    """
    names = (*tile, "node", "copies", "is_query", "is_saturated")
    *tile_keys, nodes, copies, is_query, is_saturated = numpy_columns(batch, *names)
    vectors = UnitVectors(batch["vector"])
    for start, size in zip(*find_runs(*tile_keys)):
        rows = np.arange(start, start + size)
        dim = vectors.dims[start]
        queries = rows[is_query[rows]]
        candidates = rows[~is_query[rows]]
        is_match = (
            vectors.take(queries, dim) @ vectors.take(candidates, dim).T >= threshold
        )
        is_match &= nodes[queries, None] != nodes[candidates]
        yield nodes[queries], is_match.sum(axis=1), is_match @ copies[candidates]
        is_match = is_match[:, ~is_saturated[candidates]]
        candidates = candidates[~is_saturated[candidates]]
        yield nodes[candidates], is_match.sum(axis=0), copies[queries] @ is_match


def count_audit_links(
    batch: pa.RecordBatch, audited: Broadcast, threshold: float
) -> Iterator[tuple]:
    """Yield each audited vector's index and its number of batch matches at ``threshold``."""
    for dim, (_, matrix) in UnitVectors(batch["vector"]).by_dimension().items():
        if dim in audited.value:
            indices, queries = audited.value[dim]
            chunks = portions(np.full(len(matrix), len(queries)), _CELLS_PER_BATCH)
            yield indices, sum(
                (matrix[chunk] @ queries.T >= threshold).sum(axis=0) for chunk in chunks
            )


def _stack_groups(
    groups: np.ndarray, dims: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Stack groups of equal size and dimension into row-index matrices, with one row per group."""
    starts, sizes = find_runs(groups, dims)
    for size, dim in np.unique([sizes, dims[starts]], axis=1).T.tolist():
        group_starts = starts[(sizes == size) & (dims[starts] == dim)]
        for chunk in portions(
            np.full(len(group_starts), size * max(size, dim)), _CELLS_PER_BATCH
        ):
            yield group_starts[chunk, None] + np.arange(size), dim
