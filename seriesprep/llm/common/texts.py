"""Vectorized text processing on a contiguous byte array, avoiding per-word Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count
from pyspark.sql.types import StructType

from seriesprep.llm.common.arrays import sliding_uint64, portions
from seriesprep.llm.common.tasks import set_default_batch_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")
MAX_KEY_BYTES = 15

_CHUNK_BYTES = 1 << 19
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)
_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from an Arrow string or binary array. Nulls become empty texts."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def portions(
        self, chunk_bytes: int = _CHUNK_BYTES
    ) -> Iterator[tuple[slice, TextBuffer]]:
        """Yield ``(row slice, chunk)`` pairs of about ``chunk_bytes``, never splitting a text."""
        for rows in portions(self.lengths, chunk_bytes):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield rows, TextBuffer(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def followed_by(self, value: int, repeats: int = 1) -> TextBuffer:
        """Return a buffer with ``repeats`` copies of ``value`` appended to each text."""
        data = np.insert(self.data, np.repeat(self.offsets[1:], repeats), value)
        return TextBuffer(data, self.offsets + repeats * np.arange(len(self.offsets)))

    def single_spaced(self) -> TextBuffer:
        """Return a buffer with exactly one space after every word and no other spaces."""
        padded = self.followed_by(SPACE)
        is_extra_space = padded.data == SPACE
        is_extra_space[1:] &= is_extra_space[:-1].copy()
        shifts = np.searchsorted(np.flatnonzero(is_extra_space), padded.offsets)
        return TextBuffer(padded.data[~is_extra_space], padded.offsets - shifts)

    def normalized(self) -> TextBuffer:
        """Lowercase ASCII letters and normalize whitespace to one space after every word."""
        lowercased = np.frombuffer(
            self.data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        return TextBuffer(lowercased, self.offsets).single_spaced()

    def split_after(self, is_segment_end: np.ndarray) -> tuple[TextBuffer, np.ndarray]:
        """Split after each marked byte and return the segments and the segment count per text.

        The last byte of every text must be marked.
        """
        offsets = np.concatenate([[0], np.flatnonzero(is_segment_end) + 1])
        return TextBuffer(self.data, offsets), np.diff(
            np.searchsorted(offsets, self.offsets)
        )

    def keys(self) -> list[np.ndarray]:
        """Encode the texts as lookup keys with ``encode_short_keys``."""
        return encode_short_keys(self.data, self.offsets[:-1], self.lengths)


def encode_short_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Encode slices of ``data`` as ``KeyTable`` keys: the bytes followed by the length.

    Only slices of up to ``MAX_KEY_BYTES`` may be stored. Longer slices never match a stored key.
    """
    windows = sliding_uint64(data)
    lengths = np.minimum(lengths, MAX_KEY_BYTES + 1)
    head = windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    tail = windows[starts + 8] & _BYTE_MASKS[np.clip(lengths - 8, 0, 7)]
    return [head, tail | (lengths.astype(np.uint64) << np.uint64(56))]


def measure(
    text: Column,
    kernel: Callable[[TextBuffer], Sequence],
    fields: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF and return a struct of ``fields``.

    The kernel returns one array per field, with one value per text. Each call receives up to
    ``chunk_bytes`` of complete texts, or a single longer text, so its memory use scales with the
    longest text rather than the partition size.
    """
    set_default_batch_size(SparkSession.active())
    schema = StructType.fromDDL(fields)
    names = schema.names

    def measure_texts(array: pa.Array) -> pa.Array:
        results = [
            kernel(texts) for _, texts in TextBuffer.of(array).portions(chunk_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(columns, names) for columns in results]
        )

    return arrow_udf(measure_texts, schema)(text.cast("binary"))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")
