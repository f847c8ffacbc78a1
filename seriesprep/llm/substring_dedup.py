"""Exact substring deduplication using suffix sorting with bucket-pointer refinement.

A *window* is the first ``min_bytes`` of a suffix. Suffixes are initially bucketed by their first
eight bytes. Each bucket is then sorted by the bucket pointers of later suffixes, and the updated
pointers drive the next pass, until suffixes that still share a bucket have equal windows.

A corpus is too large to sort in one task, so the suffixes are partitioned first. A window's
*anchor* is its minimizer (the q-gram with the smallest hash), so equal windows have equal anchors.
Consecutive windows with the same anchor form a *segment*. Most segments have a unique anchor and
are pruned before any text is shuffled. Identical segments are counted by digest and sorted once.
Anchors with too many distinct segments for one task are repartitioned by longer q-grams, and
finally by the whole window, so a substring may occur in any number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from seriesprep.llm.common.arrays import (
    to_list_array,
    sliding_uint64,
    lengths_to_parent_indices,
    ranges,
    find_runs,
    window_hashes,
)
from seriesprep.llm.common.rows import (
    ROW_KEY,
    join_spread,
    pack_rows,
    row_key,
    unpack_rows,
    with_struct_fields,
)
from seriesprep.llm.common.scratch import ScratchStorage
from seriesprep.llm.common.tasks import map_batches, map_groups, numpy_columns
from seriesprep.llm.common.texts import TextBuffer
from seriesprep.operators.columns import aliased
from seriesprep.session import materialize

_INITIAL_DEPTH = 8
_BYTES_PER_BATCH = 1 << 17

# A chunk holds a document's bytes (``data``) from offset ``base`` and occurs ``copies`` times.
_CHUNK_KEY = [*ROW_KEY, "base"]
_CHUNKS_SCHEMA = (
    "id_hash long, text_hash long, base long, copies long, anchor long, data binary"
)
_SEGMENTS_SCHEMA = (
    "id_hash long, text_hash long, base long, copies long, "
    "start long, end long, anchor long, digest long, may_overlap boolean"
)
_SPANS_SCHEMA = "id_hash long, text_hash long, start long, end long"
_SPAN_LIST_TYPE = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    segments_per_task: int = 1024,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one text. Matches never
    cross text boundaries, and duplicate rows match each other. All rows are preserved, and these
    columns are added, overwriting any of the same name:

    - ``removed_spans``: the maximal removed spans, as ``start`` and ``end`` UTF-8 byte offsets.
    - ``kept_bytes``: exactly the remaining bytes; empty for a null text.
    - ``kept_text``: the remaining text, dropping partially removed characters; null stays null.

    Ids may be null or non-unique. ``segments_per_task`` affects only the execution plan.
    """
    spans = find_duplicate_spans(docs, min_bytes, id_column, text, segments_per_task)
    rows = pack_rows(docs, text=col(text), **row_key(id_column, text)).join(
        spans, ROW_KEY, "left"
    )
    data = col("text").cast("binary")
    has_spans = col("spans").isNotNull()
    remove_spans_udf = arrow_udf(_remove_spans, "cut_bytes binary, cut_text string")
    return unpack_rows(
        with_struct_fields(rows, remove_spans_udf(when(has_spans, data), "spans")),
        removed_spans=coalesce("spans", array().cast(_SPAN_LIST_TYPE)),
        kept_bytes=when(has_spans, col("cut_bytes")).otherwise(
            coalesce(data, lit(b""))
        ),
        kept_text=when(has_spans, col("cut_text")).otherwise(col("text")),
    )


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int, id_column: str, text: str, segments_per_task: int
) -> DataFrame:
    """Return the row key and sorted ``spans`` of each document with a duplicate substring."""
    if min_bytes < _INITIAL_DEPTH:
        raise ValueError(f"min_bytes must be at least {_INITIAL_DEPTH}")
    chunk_columns = {"base": lit(0), "copies": lit(1), "data": col(text).cast("binary")}
    chunks = docs.select(*aliased(row_key(id_column, text) | chunk_columns))
    span_dfs = []
    with ScratchStorage(docs.sparkSession, "repeats") as scratch:
        for gram_bytes in _anchor_lengths(min_bytes):
            split = partial(
                _split_into_segments, min_bytes=min_bytes, gram_bytes=gram_bytes
            )
            segments = scratch.store(map_batches(chunks, split, _SEGMENTS_SCHEMA))
            distinct_segments = scratch.store(_distinct_segments(segments))
            duplicates = distinct_segments.where("copies > 1")
            occurrences = join_spread(
                segments, duplicates, ["anchor", "digest"], "semi", sizes="copies"
            )
            span_dfs.append(occurrences.select(*ROW_KEY, "start", "end"))

            anchors = materialize(_find_candidate_anchors(distinct_segments))
            max_group_size = anchors.agg(F.max("n_variants")).first()[0]
            if max_group_size is None:
                break
            limit = segments_per_task if gram_bytes < min_bytes else max_group_size
            candidates = distinct_segments.join(anchors, "anchor")
            candidate_chunks = scratch.store(_fetch_segments(chunks, candidates))
            sortable = candidate_chunks.where(col("n_variants") <= limit)
            find_duplicates = partial(_find_duplicates_in_batch, min_bytes=min_bytes)
            span_dfs.append(
                map_groups(sortable, ["anchor"], find_duplicates, _SPANS_SCHEMA)
            )
            if max_group_size <= limit:
                break
            chunks = candidate_chunks.where(col("n_variants") > limit).drop(
                "anchor", "n_variants"
            )
        return materialize(
            scratch.store(_merge_document_spans(reduce(DataFrame.union, span_dfs)))
        )


def find_duplicate_windows(texts: TextBuffer, min_bytes: int) -> np.ndarray:
    """Return the sorted start positions of ``min_bytes`` windows that occur more than once.

    Uses bucket-pointer refinement, dropping singleton buckets after each pass. The pointers
    distinguish prefixes of ``depth`` bytes, so each pass can double the depth, up to ``min_bytes``.
    """
    positions = np.arange(len(texts.data))
    suffix_lengths = np.repeat(texts.offsets[1:], texts.lengths) - positions
    pointers = -1 - positions
    suffixes = positions[suffix_lengths >= _INITIAL_DEPTH]
    keys = sliding_uint64(texts.data)[suffixes].byteswap()
    depth = _INITIAL_DEPTH
    while True:
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, stable=depth > _INITIAL_DEPTH)
        suffixes = suffixes[order]
        starts, sizes = find_runs(keys[order])
        buckets = np.repeat(starts, sizes)
        is_duplicate = np.repeat(sizes > 1, sizes)
        if depth == min_bytes:
            return np.sort(suffixes[is_duplicate])
        pointers[suffixes] = np.where(is_duplicate, buckets, -1 - suffixes)
        offset = min(depth, min_bytes - depth)
        depth += offset
        is_active = is_duplicate & (suffix_lengths[suffixes] >= depth)
        suffixes = suffixes[is_active]
        keys = buckets[is_active] * (2 * len(pointers)) + pointers[suffixes + offset]


def _anchor_lengths(min_bytes: int) -> list[int]:
    """Return increasing q-gram lengths, giving about n, sqrt(n) and 1 q-grams per window."""
    shortest = max(min_bytes // 4, _INITIAL_DEPTH)
    return sorted({shortest, min_bytes - isqrt(min_bytes - shortest), min_bytes})


def _distinct_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments, keeping the occurrence count and one arbitrary location for each."""
    location = (
        first(name).alias(name) for name in (*_CHUNK_KEY, "start", "end", "may_overlap")
    )
    return segments.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), *location
    )


def _find_candidate_anchors(distinct_segments: DataFrame) -> DataFrame:
    """Return the anchors where a segment that occurs once may still contain a duplicate window."""
    is_candidate = expr("min(copies) = 1 AND (count(*) > 1 OR any(may_overlap))")
    n_variants = when(is_candidate, count("*")).alias("n_variants")
    return distinct_segments.groupBy("anchor").agg(n_variants).dropna()


def _fetch_segments(chunks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the candidate segments as new chunks, with their ``anchor`` and ``n_variants``."""
    request = struct("start", "end", "copies", "anchor", "n_variants")
    requests = candidates.groupBy(*_CHUNK_KEY).agg(
        collect_list(request).alias("orders")
    )
    sources = chunks.select(*_CHUNK_KEY, "data").join(requests, _CHUNK_KEY)
    return map_batches(
        sources.dropDuplicates(_CHUNK_KEY),
        _extract_segments,
        f"{_CHUNKS_SCHEMA}, n_variants long",
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    schema = f"id_hash long, text_hash long, spans {_SPAN_LIST_TYPE}"
    return map_groups(spans.distinct(), ROW_KEY, _merge_spans, schema)


def _split_into_segments(
    batch: pa.RecordBatch, min_bytes: int, gram_bytes: int
) -> Iterator[tuple]:
    """Yield segments, setting ``may_overlap`` if the anchor recurs in one, as in periodic text."""
    n_grams = min_bytes - gram_bytes + 1
    metadata = numpy_columns(batch, *_CHUNK_KEY, "copies")
    for rows, texts in TextBuffer.of(batch["data"]).portions(_BYTES_PER_BATCH):
        if texts.lengths.max() < min_bytes:
            continue
        gram_hashes = window_hashes(sliding_uint64(texts.data), gram_bytes, covered=8)
        anchors = _sliding_minimum(gram_hashes, n_grams)[
            : len(texts.data) - min_bytes + 1
        ]
        changes = anchors[1:] != anchors[:-1]
        anchor_repeats = np.flatnonzero(
            (gram_hashes[: len(changes)] == anchors[:-1]) & ~changes
        )
        starts, stops = _window_start_ranges(
            texts, np.flatnonzero(changes) + 1, min_bytes, n_grams
        )

        ends, text_indices = stops + min_bytes - 1, texts.owners(starts)
        data, bounds = texts.data.tobytes(), zip(starts.tolist(), ends.tolist())
        digests = np.array([xxh3_64_intdigest(data[a:b]) for a, b in bounds], np.uint64)
        id_hash, text_hash, base, copies = (
            column[rows][text_indices] for column in metadata
        )
        shift = base - texts.offsets[text_indices]
        yield (
            *(id_hash, text_hash, base, copies, starts + shift, ends + shift),
            anchors[starts].view(np.int64),
            digests.view(np.int64),
            np.searchsorted(anchor_repeats, starts)
            < np.searchsorted(anchor_repeats, stops),
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _window_start_ranges(
    texts: TextBuffer, boundaries: np.ndarray, min_bytes: int, max_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text's window starts at ``boundaries`` into ranges of at most ``max_windows``."""
    limits = np.maximum(texts.offsets[1:] - min_bytes + 1, texts.offsets[:-1])
    boundaries = np.unique(np.concatenate([boundaries, texts.offsets, limits]))
    in_bounds = boundaries[:-1] < limits[texts.owners(boundaries[:-1])]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    n_parts = -((starts - stops) // max_windows)
    starts = np.repeat(starts, n_parts) + max_windows * ranges(
        np.zeros_like(starts), n_parts
    )
    return starts, np.minimum(starts + max_windows, np.repeat(stops, n_parts))


def _extract_segments(batch: pa.RecordBatch) -> Iterator[tuple]:
    metadata = numpy_columns(batch, *_CHUNK_KEY)
    for rows, texts in TextBuffer.of(batch["data"]).portions():
        requests = batch["orders"][rows]
        text_indices = lengths_to_parent_indices(requests.value_lengths().to_numpy())
        start, end, copies, anchor, n_variants = (
            f.to_numpy() for f in requests.flatten().flatten()
        )
        id_hash, text_hash, base = (column[rows][text_indices] for column in metadata)
        shift, data = texts.offsets[text_indices] - base, texts.data.tobytes()
        segments = [
            data[a:b] for a, b in zip((start + shift).tolist(), (end + shift).tolist())
        ]
        yield id_hash, text_hash, start, copies, anchor, segments, n_variants


def _find_duplicates_in_batch(batch: pa.RecordBatch, min_bytes: int) -> Iterator[tuple]:
    """Yield duplicate spans by suffix-sorting a few complete anchor groups at a time."""
    id_hash, text_hash, base, anchors = numpy_columns(batch, *_CHUNK_KEY, "anchor")
    segments = TextBuffer.of(batch["data"])
    first_rows = np.append(find_runs(anchors)[0], len(anchors))
    for groups, _ in TextBuffer(segments.data, segments.offsets[first_rows]).portions(
        _BYTES_PER_BATCH
    ):
        start_row = first_rows[groups.start]
        stop_row = first_rows[groups.stop]
        texts = TextBuffer.of(batch["data"][start_row:stop_row])
        positions = find_duplicate_windows(texts, min_bytes)
        run_starts, run_lengths = find_runs(positions - np.arange(len(positions)))
        text_indices = texts.owners(positions[run_starts])
        rows = start_row + text_indices
        starts = base[rows] + positions[run_starts] - texts.offsets[text_indices]
        yield id_hash[rows], text_hash[
            rows
        ], starts, starts + run_lengths + min_bytes - 1


def _merge_spans(batch: pa.RecordBatch) -> Iterator[tuple]:
    id_hash, text_hash, starts, ends = numpy_columns(batch, *ROW_KEY, "start", "end")
    first_rows, n_spans = find_runs(id_hash, text_hash)
    # Shift each document into a disjoint offset range so that one pass merges all their spans.
    stride = ends.max() + 1
    starts, ends = (
        np.sort(offsets + stride * lengths_to_parent_indices(n_spans))
        for offsets in (starts, ends)
    )
    has_gap = starts[1:] > ends[:-1]
    starts, ends = starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]
    spans = pa.StructArray.from_arrays(
        [starts % stride, ends % stride], ["start", "end"]
    )
    spans_by_doc = to_list_array(spans, starts // stride, len(first_rows))
    yield id_hash[first_rows], text_hash[first_rows], spans_by_doc


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept_bytes, kept_texts = [], []
    for data, doc_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(offset for span in doc_spans or () for offset in span.values()),
            None,
        ]
        parts = [
            (data or b"")[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ]
        kept_bytes.append(b"".join(parts))
        kept_texts.append("".join(part.decode(errors="ignore") for part in parts))
    columns = [pa.array(kept_bytes, pa.binary()), pa.array(kept_texts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["cut_bytes", "cut_text"])
