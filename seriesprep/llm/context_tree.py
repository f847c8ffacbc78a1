"""Byte-level context-tree weighting, computed from n-gram counts.

Each byte is decomposed into eight binary decisions, and each of the 255 possible decisions has a
context tree over the preceding bytes. A node has the Krichevsky-Trofimov probability ``Pe`` of the
zeros and ones observed in its context, and the weighted probability
``Pw = (Pe + product of the children's Pw) / 2``. A decision is predicted by mixing the estimates
from all depths, each weighted by the contribution of its ``Pe`` to ``Pw`` (Willems, Shtarkov and
Tjalkens, 1995).

``Pe`` depends only on counts, so training is an aggregation. Subtrees below the last two context
bytes are independent and are processed in parallel. Only the top two levels, 65,536 nodes, need to
fit on a single machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from seriesprep.llm.common.arrays import lengths_to_parent_indices, find_runs
from seriesprep.llm.common.tasks import map_groups, numpy_columns, broadcast_object

SUBTREE_DEPTH = 2
MAX_DEPTH = 4

_SUMS = ("zeros", "ones", "log_children")
_LOG_GAMMA_TABLE_LIMIT = 64
_LOG_GAMMA_OF_HALVES = np.array(
    [0, *(math.lgamma(n / 2) for n in range(1, 2 * _LOG_GAMMA_TABLE_LIMIT + 1))]
)


def weigh_contexts(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``value``, the log10 probability of an n-gram's last byte given the preceding bytes.

    ``ngrams`` has one row per ``unit`` of ``ByteGrams(depth)`` with its training ``count``, which
    is 0 for n-grams that are only scored. ``MAX_DEPTH`` limits a subtree to 256**3 n-grams.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    last_two_bytes = shiftright("unit", 8 * (depth - SUBTREE_DEPTH)).bitwiseAND(0xFFFF)
    keyed_df = ngrams.select("unit", "count", last_two_bytes.alias("subtree"))
    schema = "node long, zeros long, ones long, log_children double"
    partial_sums = map_groups(
        keyed_df, ["subtree"], partial(_sum_subtrees, depth=depth), schema
    )
    top = partial_sums.groupBy("node").agg(*(F.sum(name).alias(name) for name in _SUMS))
    top = _TreeLevel(*numpy_columns(top.toArrow().sort_by("node"), "node", *_SUMS))
    predict = partial(
        _predict, depth=depth, top=broadcast_object(ngrams.sparkSession, top)
    )
    return map_groups(
        keyed_df, ["subtree"], predict, "unit long, count long, value double"
    )


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one depth of the context trees, sorted by key.

    A node's key is its decision id followed by its context, most recent byte first.
    ``log_children`` is the log of the product of the children's weighted probabilities.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray

    def estimate(self, indices: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return the Krichevsky-Trofimov probability of each bit at its node in ``indices``."""
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        return (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)

    def mix(
        self, indices: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return the weighted average of the nodes' estimates and their children's predictions."""
        log_kt = _log_kt_estimate(self.zeros, self.ones)
        weights = np.exp(-np.logaddexp(0, self.log_children - log_kt))[indices]
        return weights * self.estimate(indices, bits) + (1 - weights) * child_probs

    def parents(self) -> tuple[_TreeLevel, np.ndarray]:
        """Return the parent level and the index of each node's parent within it."""
        log_kt = _log_kt_estimate(self.zeros, self.ones)
        log_weighted = np.logaddexp(log_kt, self.log_children) - math.log(2)
        starts, sizes = find_runs(self.nodes >> 8)
        sums = (
            np.add.reduceat(column, starts)
            for column in (self.zeros, self.ones, log_weighted)
        )
        return _TreeLevel(self.nodes[starts] >> 8, *sums), lengths_to_parent_indices(
            sizes
        )


def _traverse_subtrees(batch: pa.RecordBatch, depth: int) -> Iterator[tuple]:
    """Traverse the subtrees of a batch bottom-up, once for each bit of a byte.

    Yields the batch's partial sums at depth 1 and, for each n-gram, its node index at that depth,
    its bit, and the probability that the subtree assigns to that bit.
    """
    ngrams, counts = numpy_columns(batch, "unit", "count")
    symbols, contexts = np.divmod(ngrams, 256**depth)
    for shift in range(8):
        bits = symbols >> shift & 1
        decisions = (256 + symbols) >> (shift + 1)
        nodes, indices = np.unique(
            decisions * 256**depth + contexts, return_inverse=True
        )
        bit_counts = np.zeros((2, len(nodes)), np.int64)
        np.add.at(bit_counts, (bits, indices), counts)
        level = _TreeLevel(
            nodes, *bit_counts, log_children=_log_kt_estimate(*bit_counts)
        )
        probs = level.estimate(indices, bits)
        for current_depth in range(depth - 1, 0, -1):
            level, parent_indices = level.parents()
            indices = parent_indices[indices]
            if current_depth >= SUBTREE_DEPTH:
                probs = level.mix(indices, bits, probs)
        yield level, indices, bits, probs


def _sum_subtrees(batch: pa.RecordBatch, depth: int) -> Iterator[tuple]:
    for level, *_ in _traverse_subtrees(batch, depth):
        yield level.nodes, level.zeros, level.ones, level.log_children


def _predict(batch: pa.RecordBatch, depth: int, top: Broadcast) -> Iterator[tuple]:
    first_level = top.value
    roots, root_indices = first_level.parents()
    per_bit = [
        (level.nodes[indices], *rest)
        for level, indices, *rest in _traverse_subtrees(batch, depth)
    ]
    nodes, bits, probs = map(np.array, zip(*per_bit))
    indices = np.searchsorted(first_level.nodes, nodes)
    probs = roots.mix(
        root_indices[indices], bits, first_level.mix(indices, bits, probs)
    )
    yield batch["unit"], batch["count"], np.log10(probs).sum(axis=0)


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5.

    Uses a lookup table for small values and Stirling's series otherwise.
    """
    stirling = (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2
    stirling += (1 / 12 - 1 / (360 * x * x)) / x
    exact = _LOG_GAMMA_OF_HALVES[
        (2 * np.minimum(x, _LOG_GAMMA_TABLE_LIMIT)).astype(np.int64)
    ]
    return np.where(x < _LOG_GAMMA_TABLE_LIMIT, exact, stirling)
