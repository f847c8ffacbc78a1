"""Word and byte n-gram units for language models, with distributed counting and scoring.

Texts are normalized to words with A-Z lowercased, each followed by a space, then an end marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, log2

from seriesprep.llm.common.arrays import (
    KeyTable,
    to_list_array,
    sliding_uint64,
    lengths_to_offsets,
    ranges,
)
from seriesprep.llm.common.rows import ROW_KEY, join_spread, with_struct_fields
from seriesprep.llm.common.scratch import ScratchStorage
from seriesprep.llm.common.tasks import map_partitions, broadcast_object
from seriesprep.llm.common.texts import MAX_KEY_BYTES, SPACE, TextBuffer, measure

END_MARKER = ord("\n")

_BYTES_PER_COUNT_BATCH = 1 << 20
_MAX_PARTIAL_COUNT_ROWS = 1 << 19


@dataclass(frozen=True)
class Words:
    """Word-level units: each word with its trailing space, plus the end marker."""

    sql_type = "binary"
    fits_key = f"length(unit) <= {MAX_KEY_BYTES}"

    def of(self, texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
        """Return the units of all texts in order, and the number of units per text."""
        normalized = texts.normalized().followed_by(END_MARKER)
        words, n_words = normalized.split_after(
            (normalized.data == SPACE) | (normalized.data == END_MARKER)
        )
        return words.to_arrow(), n_words

    def keys(self, units: pa.Array) -> list[np.ndarray]:
        """Encode units as ``KeyTable`` keys."""
        return TextBuffer.of(units).keys()

    def tally(self, texts: TextBuffer) -> pa.Table:
        """Return a table of distinct units (``values``) and their ``counts``."""
        return pa.Table.from_struct_array(self.of(texts)[0].value_counts())


@dataclass(frozen=True)
class ByteGrams:
    """Byte n-grams: each byte and the ``depth`` preceding bytes, as a little-endian integer.

    Each text is left-padded with end markers.
    """

    depth: int
    sql_type = "long"
    fits_key = "true"

    def of(self, texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
        """Return the units of all texts in order, and the number of units per text."""
        normalized = texts.normalized()
        padded = normalized.followed_by(END_MARKER, self.depth)
        n_grams = normalized.lengths + 1
        data = np.concatenate([np.full(self.depth, END_MARKER, np.uint8), padded.data])
        grams = sliding_uint64(data)[ranges(padded.offsets[:-1], n_grams)]
        return pa.array(grams.view(np.int64) & (256 ** (self.depth + 1) - 1)), n_grams

    def keys(self, units: pa.Array) -> list[np.ndarray]:
        """Encode units as ``KeyTable`` keys."""
        return [units.to_numpy().view(np.uint64)]

    def tally(self, texts: TextBuffer) -> pa.Table:
        """Return a table of distinct units (``values``) and their ``counts``."""
        values, counts = np.unique(self.of(texts)[0].to_numpy(), return_counts=True)
        return pa.table({"values": values, "counts": counts})


Units = Words | ByteGrams


def count_units(texts: DataFrame, units: Units) -> DataFrame:
    """Return the ``count`` of each ``unit`` in the ``text`` column, using map-side aggregation."""
    schema = f"unit {units.sql_type}, count long"
    partial_counts = map_partitions(
        texts.select("text"), partial(_count_partition_units, units=units), schema
    )
    return partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))


def sum_unit_values(
    texts: DataFrame,
    units: Units,
    unit_values: DataFrame,
    scratch: ScratchStorage,
    max_broadcast_units: int,
) -> DataFrame:
    """Sum the ``value`` of each ``unit`` per text, returning ``n_units``, ``n_found`` and ``total``.

    ``texts`` must have a row key and ``text``; the result has one row per key. Up to
    ``max_broadcast_units`` units with the highest ``count`` are broadcast for a map-side lookup.
    Only occurrences of the remaining units go through a shuffle join. The join is salted because
    a word that is too long for the broadcast table can still be a hot key.
    """
    frequent = _most_common(unit_values.where(units.fits_key), max_broadcast_units)
    table = KeyTable(units.keys(frequent["unit"].combine_chunks()))
    lookup_broadcast = broadcast_object(
        texts.sparkSession, (table, np.append(frequent["value"].to_numpy(), 0.0))
    )
    schema = f"n_units long, n_found long, total double, others array<{units.sql_type}>"
    lookup_result = measure(
        col("text"),
        partial(_look_up_values, units=units, shared=lookup_broadcast),
        schema,
    )
    partial_sums = scratch.store(with_struct_fields(texts, lookup_result).drop("text"))
    lookup_broadcast.destroy()

    joined_misses = join_spread(
        partial_sums.select(*ROW_KEY, explode("others").alias("unit")),
        unit_values,
        ["unit"],
    )
    terms = partial_sums.selectExpr(
        *ROW_KEY, "1 AS copies", "n_units", "n_found", "total"
    ).union(joined_misses.selectExpr(*ROW_KEY, "0", "0", "1", "value"))
    return terms.groupBy(*ROW_KEY).agg(
        expr("sum(n_units) div sum(copies) AS n_units"),
        expr("sum(n_found) div sum(copies) AS n_found"),
        expr("sum(total) / sum(copies) AS total"),
    )


def _most_common(unit_values: DataFrame, max_rows: int) -> pa.Table:
    """Collect the highest frequency buckets that fit in ``max_rows``, avoiding a global sort."""
    bucket_sizes = (
        unit_values.groupBy(_frequency_bucket().alias("class"))
        .agg(count("*"))
        .collect()
    )
    min_bucket = float("inf")
    remaining_rows = max_rows
    for bucket, n_rows in sorted(bucket_sizes, reverse=True):
        if (remaining_rows := remaining_rows - n_rows) < 0:
            break
        min_bucket = bucket
    return (
        unit_values.where(_frequency_bucket() >= min_bucket)
        .select("unit", "value")
        .toArrow()
    )


def _frequency_bucket() -> Column:
    """Map ``count`` to one of at most 253 log-scale buckets, four per power of two."""
    return floor(4 * log2(col("count") + 1))


def _count_partition_units(
    batches: Iterator[pa.RecordBatch], units: Units
) -> Iterator[list]:
    """Buffer partial counts, merging on overflow and flushing if still over half the row limit."""
    partial_counts = []
    for batch in batches:
        for _, texts in TextBuffer.of(batch["text"]).portions(_BYTES_PER_COUNT_BATCH):
            partial_counts.append(units.tally(texts))
            if sum(map(len, partial_counts)) > _MAX_PARTIAL_COUNT_ROWS:
                partial_counts = [
                    pa.table(
                        merged := _merge_counts(partial_counts), ["values", "counts"]
                    )
                ]
                if 2 * len(partial_counts[0]) > _MAX_PARTIAL_COUNT_ROWS:
                    yield merged
                    partial_counts = []
    if partial_counts:
        yield _merge_counts(partial_counts)


def _merge_counts(partial_counts: list[pa.Table]) -> list:
    merged = pa.concat_tables(partial_counts)
    encoded = merged["values"].combine_chunks().dictionary_encode()
    counts = np.bincount(encoded.indices.to_numpy(), merged["counts"].to_numpy())
    return [encoded.dictionary, counts.astype(np.int64)]


def _look_up_values(texts: TextBuffer, units: Units, shared: Broadcast) -> list:
    table, values = shared.value
    all_units, n_units = units.of(texts)
    table_indices = table.find(units.keys(all_units))
    offsets = lengths_to_offsets(n_units)
    misses = np.flatnonzero(table_indices < 0)
    text_indices = np.searchsorted(offsets, misses, "right") - 1
    return [
        n_units,
        n_units - np.bincount(text_indices, minlength=len(texts)),
        np.add.reduceat(values[table_indices], offsets[:-1]),
        to_list_array(all_units.take(misses), text_indices, len(texts)),
    ]
