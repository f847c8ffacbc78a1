"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, plus the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all columns are constant."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def portions(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``max_cost``; an oversized element gets its own."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + max_cost, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Group values into one Arrow list per parent. Values must be sorted by parent index."""
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=n_lists))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset through ``len(data) + 8``, zero-padded."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))


def window_hashes(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` elements; the high bits mix best.

    Each input value may already represent the ``covered`` elements starting at its index.
    """
    hashes = values * np.uint64(_GOLDEN_RATIO_64)
    while covered < width:
        step = min(covered, width - covered)
        left = hashes[:-step]
        hashes = ((left ^ (left >> np.uint64(29))) + hashes[step:]) * np.uint64(
            _GOLDEN_RATIO_64
        )
        covered += step
    return hashes


class KeyTable:
    """An open-addressing hash table with linear probing and vectorized lookups.

    Keys are passed as one ``uint64`` array per eight bytes. They are stored and compared in full.
    """

    def __init__(self, keys: Sequence[np.ndarray]) -> None:
        n_keys = len(keys[0])
        self._keys = [np.append(part, np.uint64(0)) for part in keys]
        self._bits = (2 * n_keys + 1).bit_length()
        self._rows = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(n_keys)
        slots = self._home(keys)
        while len(pending):
            is_free = self._rows[slots] < 0
            self._rows[slots[is_free]] = pending[is_free]
            is_collision = self._rows[slots] != pending
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self._rows)

    def find(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        """Return each key's index in the keys used to build the table, or -1 if not found."""
        slots = self._home(keys)
        indices = self._rows[slots].astype(np.int64)
        pending = np.flatnonzero(self._holds_other(indices, keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) % len(self._rows)
            indices[pending] = probed = self._rows[slots]
            is_collision = self._holds_other(probed, [part[pending] for part in keys])
            pending, slots = pending[is_collision], slots[is_collision]
        return indices

    def _home(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        hashes = keys[0] * np.uint64(_GOLDEN_RATIO_64)
        for part in keys[1:]:
            hashes = (hashes ^ (hashes >> np.uint64(29)) ^ part) * np.uint64(
                _GOLDEN_RATIO_64
            )
        return (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _holds_other(
        self, indices: np.ndarray, keys: Sequence[np.ndarray]
    ) -> np.ndarray:
        mismatches = [stored[indices] != part for stored, part in zip(self._keys, keys)]
        return np.logical_or.reduce(mismatches) & (indices >= 0)
