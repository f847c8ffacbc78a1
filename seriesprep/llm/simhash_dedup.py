"""SimHash near-duplicate detection, using a grid join on the bit counts of fingerprint segments.

Each fingerprint maps to a point whose 32 coordinates are the popcounts of its two-bit segments.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints.

A grid over all 32 coordinates would have too many neighbours per cell. The coordinates and the
distance budget are therefore split across a few grids, so that every matching pair is within the
radius of at least one. Each grid is range-joined on neighbouring cells, and the candidate pairs are
filtered by full Manhattan distance, then verified by Hamming distance. No matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    shiftright,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from seriesprep.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    portions,
    ranges,
)
from seriesprep.llm.common.components import connected_components, star_edges
from seriesprep.llm.common.rows import (
    ROW_KEY,
    block_counts,
    replicate_to_blocks,
    assign_to_block,
    join_spread,
    pack_rows,
    row_key,
    unpack_rows,
)
from seriesprep.llm.common.tasks import map_batches
from seriesprep.llm.common.texts import SPACE, TextBuffer, measure
from seriesprep.operators.columns import aliased
from seriesprep.operators.skew import get_top_n_rows
from seriesprep.session import materialize

_N_SEGMENTS = 32
_HASH_SEED = 42
_LOW_BITS = np.uint64(0x5555555555555555)
_PAIRS_PER_BATCH = 1 << 20
_WIDE_RADIUS_THRESHOLD = 20_000_000


@dataclass(frozen=True)
class SimHash:
    """Transitively clusters texts whose fingerprints are within Hamming distance ``max_distance``.

    A fingerprint is the bitwise majority of the XXH64 hashes of a text's ``shingle_words``-word
    shingles, after ASCII lowercasing. A shorter text is a single shingle. Null, empty and blank
    texts have fingerprint zero and are matched like any other.

    The other settings affect only the execution plan. Cells are compared in blocks of about
    ``block_size`` fingerprints. A larger ``grid_radius`` gives fewer, finer grids: more probes, but
    far fewer candidate pairs. It defaults to 1, or 2 for 20 million or more distinct fingerprints.
    """

    shingle_words: int = 4
    max_distance: int = 4
    block_size: int = 512
    grid_radius: int | None = None

    def label(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the id, ``fingerprint`` (a long) and ``component_id`` of each input row.

        ``component_id`` is the smallest id in the cluster, or null if all its ids are null. Other
        columns are dropped. Duplicate rows are preserved, and empty input gives empty output.
        """
        clusters = self._groups(docs, id_column, text)
        component_id = col("keeper.id").alias("component_id")
        return clusters.select(col("id").alias(id_column), "fingerprint", component_id)

    def deduplicate(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep exactly one full row per cluster: the one with the smallest id, nulls last.

        Ties on id are broken deterministically by row content.
        """
        clusters = self._groups(docs, id_column, text)
        representatives = clusters.where(
            "id_hash = keeper.id_hash AND text_hash = keeper.text_hash"
        )
        rows = pack_rows(docs, **row_key(id_column, text)).join(
            representatives, ROW_KEY, "semi"
        )
        tiebreaker = to_json(col("row").dropFields(text))
        return unpack_rows(get_top_n_rows(rows, ROW_KEY, [tiebreaker], 1))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return (``node``, ``other``) edges connecting near-duplicate ``fingerprint`` values.

        The values must be distinct. Each task emits a spanning forest instead of all its pairs. A
        retry could produce a different forest, so the edges are materialized before any shuffle.
        """
        radius = self.grid_radius
        if radius is None:
            radius = 1 if fingerprints.count() < _WIDE_RADIUS_THRESHOLD else 2
        grids = _Grid.sharing(self.max_distance, radius)
        cells = array(*(grid.cell(col("fingerprint")) for grid in grids))
        points = fingerprints.select(
            "fingerprint", posexplode(cells).alias("grid", "cell")
        )
        skewed_cells = block_counts(points, ["grid", "cell"], self.block_size)
        blocks = assign_to_block(points, skewed_cells, "fingerprint").groupBy(
            "grid", "cell", "block"
        )
        blocks = materialize(blocks.agg(collect_list("fingerprint").alias("residents")))

        cell_offsets = array(*(lit(np.array(grid.steps())) for grid in grids))[
            col("grid")
        ]
        probes = blocks.withColumn("step", explode(cell_offsets)).selectExpr(
            "grid",
            "cell + step AS cell",
            "step",
            "block AS from_block",
            "residents AS visitors",
        )
        probes = replicate_to_blocks(probes, skewed_cells).where(
            "step > 0 OR from_block <= block"
        )
        block_pairs = probes.join(blocks, ["grid", "cell", "block"]).select(
            "visitors", "residents"
        )
        verify = partial(_verify_candidates, max_distance=self.max_distance)
        return materialize(map_batches(block_pairs, verify, "node long, other long"))

    def _groups(self, docs: DataFrame, id_column: str, text: str) -> DataFrame:
        """Return each row's id, key, fingerprint and cluster representative (``keeper``)."""
        kernel = partial(_compute_fingerprints, shingle_words=self.shingle_words)
        fingerprint = measure(col(text), kernel, "value long")["value"]
        columns = {"id": col(id_column), "fingerprint": fingerprint} | row_key(
            id_column, text
        )
        rows = materialize(docs.select(*aliased(columns)))
        sort_key = struct(col("id").isNull().alias("lacks_id"), "id", *ROW_KEY)
        distinct = _select_representatives(rows, "fingerprint", sort_key)
        roots = connected_components(self.links(distinct)).withColumnRenamed(
            "node", "fingerprint"
        )
        clustered = distinct.join(roots, "fingerprint", "left")
        clustered = materialize(
            clustered.withColumn("root", coalesce("root", "fingerprint"))
        )
        representatives = _select_representatives(
            clustered, "root", col("keeper")
        ).withColumnRenamed("size", "n_members")
        assignments = join_spread(
            clustered.drop("keeper"), representatives, ["root"], sizes="n_members"
        )
        assignments = materialize(assignments.select("fingerprint", "size", "keeper"))
        clusters = join_spread(rows, assignments, ["fingerprint"], sizes="size")
        return clusters.drop("size")


@dataclass(frozen=True)
class _Grid:
    """A grid of unit cells over a subset of coordinates, searched within a Manhattan ``radius``."""

    segments: range
    radius: int

    @classmethod
    def sharing(cls, distance: int, max_radius: int) -> list[_Grid]:
        """Build grids so that any pair within ``distance`` is within the radius of at least one."""
        n_grids = max(-(-(distance + 1) // (max_radius + 1)), 2)
        budgets = (len(range(index, distance + 1, n_grids)) for index in range(n_grids))
        return [
            cls(range(index, _N_SEGMENTS, n_grids), budget - 1)
            for index, budget in enumerate(budgets)
            if budget
        ]

    def cell(self, fingerprint: Column) -> Column:
        """Return the fingerprint's cell id, encoded with one digit per coordinate."""
        digits = (
            bit_count(shiftright(fingerprint, 2 * segment).bitwiseAND(3)).cast("long")
            * stride
            for segment, stride in zip(self.segments, self._strides)
        )
        return sum(digits, lit(0).cast("long"))

    def steps(self) -> list[int]:
        """Return the non-negative cell id offsets within the radius, including zero."""
        offsets = {0}
        for _ in range(self.radius):
            offsets |= {
                offset + sign * s
                for offset in offsets
                for s in self._strides
                for sign in (-1, 1)
            }
        return sorted(offset for offset in offsets if offset >= 0)

    @property
    def _strides(self) -> list[int]:
        """Per-coordinate strides, padded so that out-of-range offsets map to empty cells."""
        return [(3 + self.radius) ** axis for axis in range(len(self.segments))]


def manhattan_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Manhattan distance between the segment popcounts of ``uint64`` fingerprints."""
    return np.bitwise_count(_unary_counts(left) ^ _unary_counts(right))


def _select_representatives(rows: DataFrame, key: str, candidate: Column) -> DataFrame:
    """Return the minimum candidate (``keeper``) and row count (``size``) for each ``key``."""
    groups = rows.groupBy(key)
    return materialize(
        groups.agg(F.min(candidate).alias("keeper"), count("*").alias("size"))
    )


def _unary_counts(fingerprints: np.ndarray) -> np.ndarray:
    """Encode segment popcounts as 00, 01 or 11, so Hamming distance equals the count difference."""
    low = fingerprints & _LOW_BITS
    high = (fingerprints >> np.uint64(1)) & _LOW_BITS
    return low | high | ((low & high) << np.uint64(1))


def _compute_fingerprints(texts: TextBuffer, shingle_words: int) -> list[np.ndarray]:
    normalized = texts.normalized()
    words, n_words = normalized.split_after(normalized.data == SPACE)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + np.repeat(widths, n_shingles)] - 1
    data = normalized.data.tobytes()
    bounds = zip(starts.tolist(), ends.tolist())
    hashes = np.array(
        [xxh64_intdigest(data[a:b], _HASH_SEED) for a, b in bounds], "<u8"
    )

    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bins = 256 * lengths_to_parent_indices(n_shingles)
    bit_counts = [
        np.bincount(bins + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return [np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()]


def _verify_candidates(batch: pa.RecordBatch, max_distance: int) -> Iterator[tuple]:
    """Compare each row's two blocks and yield edges connecting pairs within ``max_distance``."""
    left_values, right_values = (
        side.flatten().to_numpy().view(np.uint64) for side in batch.columns
    )
    n_left, n_right = (side.value_lengths().to_numpy() for side in batch.columns)
    candidate_starts = np.repeat(lengths_to_offsets(n_right)[:-1], n_left)
    n_candidates = np.repeat(n_right, n_left)
    for chunk in portions(n_candidates, _PAIRS_PER_BATCH):
        left = np.repeat(left_values[chunk], n_candidates[chunk])
        right = right_values[ranges(candidate_starts[chunk], n_candidates[chunk])]
        passes_prefilter = manhattan_distance(left, right) <= max_distance
        left = left[passes_prefilter]
        right = right[passes_prefilter]
        is_match = np.bitwise_count(left ^ right) <= max_distance
        yield star_edges(left[is_match].view(np.int64), right[is_match].view(np.int64))
