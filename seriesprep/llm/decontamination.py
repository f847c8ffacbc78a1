"""Benchmark decontamination by approximate string matching with a q-gram filter.

By the q-gram lemma, if a passage of ``m`` characters occurs with at most ``k`` edits, then at least
``m + 1 - q(k + 1)`` of its q-grams match exactly, all on ``k + 1`` adjacent diagonals. Each task
looks up every q-gram of its texts in a benchmark index and counts the hits in overlapping diagonal
bands. Passages with enough hits in a band are then verified by an alignment limited to that band.
The filter has no false negatives, and the alignment removes all false positives.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    xxhash64,
)

from seriesprep.llm.common.arrays import (
    KeyTable,
    to_list_array,
    lengths_to_parent_indices,
    portions,
    ranges,
    find_runs,
    window_hashes,
)
from seriesprep.llm.common.rows import (
    ROW_KEY,
    pack_rows,
    row_key,
    unpack_rows,
    with_struct_fields,
)
from seriesprep.llm.common.tasks import broadcast_object
from seriesprep.llm.common.texts import SPACE, TextBuffer, measure
from seriesprep.session import materialize

_SENTINEL_CHAR = 0
_HITS_AT_ONCE = 1 << 19
_ALIGNMENTS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class MatchSettings:
    """Matching criteria for benchmark leaks.

    Texts are normalized to lowercase letters and digits, with one space between words. Each item is
    split into passages of ``passage_chars`` (about a dozen words) that start every ``stride``
    characters. An item has leaked if a text contains one of its passages within an edit distance of
    ``edit_rate`` times the passage length. A shorter item is a single passage, whose edits are also
    capped so that at least one q-gram of ``gram_chars`` matches exactly. Items shorter than
    ``min_chars`` are ignored because they would match by chance.
    """

    passage_chars: int = 72
    stride: int = 8
    edit_rate: float = 0.1
    gram_chars: int = 8
    min_chars: int = 24

    def __post_init__(self) -> None:
        if not 4 <= self.gram_chars <= self.min_chars <= self.passage_chars:
            raise ValueError("expected 4 <= gram_chars <= min_chars <= passage_chars")

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        max_edits = np.floor(self.edit_rate * lengths + 1e-9).astype(np.int64)
        return np.minimum(max_edits, lengths // self.gram_chars - 1)


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    block_chars: int = 4_000_000,
) -> DataFrame:
    """Add ``is_contaminated`` and ``leaks`` columns, replacing any existing ones.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``leaks`` is a sorted array of matched
    items, each with its ``item_id``, number of matching passages (``n_passages``) and their minimum
    edit distance (``fewest_edits``). Null and empty texts on either side never match, benchmark
    items are deduplicated, and ids may be null or non-unique.

    A benchmark of up to ``block_chars`` is broadcast, so the corpus is not shuffled. A larger one
    is split into blocks of about that size, with one corpus scan per block, and the matches are
    joined back to the corpus.
    """
    items = benchmark.select(
        "item_id", make_valid_utf8("text").alias("text")
    ).distinct()
    n_blocks = ceil((items.agg(F.sum(length("text"))).first()[0] or 1) / block_chars)
    rows = pack_rows(docs, **row_key(id_column, text), text=col(text))
    if n_blocks == 1:
        rows = with_struct_fields(rows, _leak_search_column(items, matching))
    else:
        block = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        matches = (
            _find_leaks(rows, items.where(block == i), matching)
            for i in range(n_blocks)
        )
        leaks = reduce(DataFrame.union, matches).groupBy(*ROW_KEY)
        rows = rows.join(leaks.agg(collect_set("leak").alias("leaks")), ROW_KEY, "left")
    leaks = sort_array(array_distinct(coalesce("leaks", array())))
    return unpack_rows(rows, is_contaminated=F.size(leaks) > 0, leaks=leaks)


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchSettings = MatchSettings(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_leaks`` marks as contaminated and return the rest unchanged."""
    rows = pack_rows(docs, doc_id=col(id_column), text=col(text))
    return unpack_rows(
        flag_leaks(rows, benchmark, matching).where("NOT is_contaminated")
    )


class BenchmarkIndex:
    """An inverted q-gram index over the passages of benchmark items."""

    def __init__(self, items: TextBuffer, matching: MatchSettings) -> None:
        self._matching = matching
        self._folding = _build_normalization_table()
        items = self._folded(items)
        self._characters = np.pad(items.data, (0, matching.passage_chars))
        self._band_step = int(matching.budget(np.array(matching.passage_chars))) + 1
        n_chars = np.where(items.lengths > matching.min_chars, items.lengths - 1, 0)
        self._cut_passages(items.offsets[:-1], n_chars)
        self._index_grams(items.offsets[:-1], n_chars)

    def search(self, texts: TextBuffer) -> np.ndarray:
        """Return a 4 x N array of matches: text index, item index, passage count, minimum edits."""
        # The padding is longer than any passage's edit budget, so a match cannot span two texts.
        texts = self._folded(texts).followed_by(_SENTINEL_CHAR, self._band_step)
        positions, gram_ids = self._known_grams(texts.data)
        overlap = self._matching.passage_chars + self._band_step
        matches = [np.empty((3, 0), np.int64)]
        for chunk in portions(self._n_places[gram_ids], _HITS_AT_ONCE):
            chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + overlap),
            )
            bands, passages = self._filter(positions[chunk], gram_ids[chunk])
            for start in range(0, len(bands), _ALIGNMENTS_PER_BATCH):
                batch = slice(start, start + _ALIGNMENTS_PER_BATCH)
                matches.append(self._align(texts, bands[batch], passages[batch]))
        text_indices, passages, edits = _best_match_per_passage(*np.hstack(matches))
        starts, n_passages = find_runs(text_indices, self._items[passages])
        min_edits = np.minimum.reduceat(edits, starts)
        return np.array(
            [text_indices[starts], self._items[passages[starts]], n_passages, min_edits]
        )

    def _cut_passages(self, item_starts: np.ndarray, n_chars: np.ndarray) -> None:
        matching = self._matching
        lengths = np.minimum(n_chars, matching.passage_chars)
        n_passages = np.where(
            n_chars > 0, 1 - (lengths - n_chars) // matching.stride, 0
        )
        self._items = lengths_to_parent_indices(n_passages)
        offsets = matching.stride * ranges(np.zeros_like(n_passages), n_passages)
        offsets = np.minimum(offsets, (n_chars - lengths)[self._items])
        self._starts, self._lengths = (
            item_starts[self._items] + offsets,
            lengths[self._items],
        )
        self._last_grams = self._starts + self._lengths - matching.gram_chars
        self._budgets = matching.budget(self._lengths)
        self._min_hits = self._lengths + 1 - matching.gram_chars * (self._budgets + 1)

    def _index_grams(self, item_starts: np.ndarray, n_chars: np.ndarray) -> None:
        width = self._matching.gram_chars
        offsets = ranges(item_starts, np.maximum(n_chars - width + 1, 0))
        self._min_hits_at = np.zeros(len(self._characters), np.int32)
        self._min_hits_at[offsets] = self._min_hits[
            np.searchsorted(self._last_grams, offsets)
        ]
        hashes = window_hashes(self._characters, width)[offsets]
        order = np.argsort(hashes)
        starts, counts = find_runs(hashes[order])
        self._grams = KeyTable([hashes[order[starts]]])
        self._places = offsets[order].astype(np.int32)
        self._first_places, self._n_places = starts.astype(np.int32), counts.astype(
            np.int32
        )
        # A single-hash Bloom filter rejects most corpus q-grams without probing the table.
        self._shift = np.uint64(64 - min(len(starts).bit_length() + 5, 25))
        self._may_be_known = np.zeros(1 << (64 - int(self._shift)), bool)
        self._may_be_known[hashes >> self._shift] = True

    def _folded(self, texts: TextBuffer) -> TextBuffer:
        """Decode UTF-8 texts into normalized code points for matching."""
        code_points = np.frombuffer(
            texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        continuation_positions = np.flatnonzero((texts.data & 0xC0) == 0x80)
        offsets = texts.offsets - np.searchsorted(continuation_positions, texts.offsets)
        return TextBuffer(self._folding.take(code_points), offsets).single_spaced()

    def _known_grams(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text positions and ids of the q-grams that also occur in the benchmark."""
        hashes = window_hashes(characters, self._matching.gram_chars)
        positions = np.flatnonzero(
            self._may_be_known.take((hashes >> self._shift).view(np.int64))
        )
        gram_ids = self._grams.find([hashes[positions]])
        return positions[gram_ids >= 0], gram_ids[gram_ids >= 0]

    def _filter(
        self, positions: np.ndarray, gram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate bands and passages that meet the q-gram lemma's hit threshold."""
        size = len(self._characters)
        n_occurrences = self._n_places[gram_ids]
        offsets = self._places[ranges(self._first_places[gram_ids], n_occurrences)]
        # Each hit falls in two bands. Encode hits as integers that sort by band, then by offset.
        hits = (
            np.repeat(positions, n_occurrences) - offsets
        ) // self._band_step * size + offsets
        hits = np.sort(np.concatenate([hits, hits - size]))

        last = np.arange(len(hits)) + self._min_hits_at[hits % size] - 1
        spans = hits.take(last, mode="clip") - hits
        first_hits = np.unique(
            hits[(last < len(hits)) & (spans < self._matching.passage_chars)]
        )
        bands, offsets = np.divmod(first_hits, size)
        first = np.searchsorted(self._last_grams, offsets)
        n_passages = np.searchsorted(self._starts, offsets, "right") - first
        candidates = np.unique(
            np.repeat(bands, n_passages) * size + ranges(first, n_passages)
        )

        bands, passages = np.divmod(candidates, size)
        n_hits = np.searchsorted(
            hits, bands * size + self._last_grams[passages], "right"
        )
        n_hits -= np.searchsorted(hits, bands * size + self._starts[passages])
        has_min_hits = n_hits >= self._min_hits[passages]
        return bands[has_min_hits], passages[has_min_hits]

    def _align(
        self, texts: TextBuffer, bands: np.ndarray, passages: np.ndarray
    ) -> np.ndarray:
        """Verify candidates by banded edit distance; return each match's text, passage and edits."""
        starts = self._starts[passages]
        lengths = self._lengths[passages]
        width = 2 * self._band_step
        text_starts = starts + bands * self._band_step
        patterns = self._characters[np.arange(lengths.max())[:, None] + starts]
        positions = np.arange(lengths.max() + width)[:, None] + text_starts
        windows = np.where(
            positions < 0, _SENTINEL_CHAR, texts.data.take(positions, mode="clip")
        )
        diagonals = np.arange(width, dtype=np.int32)[:, None]
        costs = np.zeros((width, len(passages)), np.int32)
        for row, pattern_chars in enumerate(patterns):
            next_costs = costs + (windows[row : row + width] != pattern_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - diagonals) + diagonals
            costs = np.where(row < lengths, next_costs, costs)
        edits = costs.min(axis=0)
        text_indices = texts.owners(text_starts + costs.argmin(axis=0) + lengths // 2)
        is_match = edits <= self._budgets[passages]
        return _best_match_per_passage(
            text_indices[is_match], passages[is_match], edits[is_match]
        )


def _best_match_per_passage(
    text_indices: np.ndarray, passages: np.ndarray, edits: np.ndarray
) -> np.ndarray:
    matches = np.array([text_indices, passages, edits])[
        :, np.lexsort([edits, passages, text_indices])
    ]
    return matches[:, find_runs(*matches[:2])[0]]


def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases Unicode alphanumerics and maps the rest to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    table = np.full(len(characters), SPACE, np.uint32)
    is_alnum = np.strings.isalnum(characters)
    table[is_alnum] = [
        ord(character.lower()[0]) for character in characters[is_alnum].tolist()
    ]
    return table


def _leak_search_column(items: DataFrame, matching: MatchSettings) -> Column:
    """Broadcast an index of ``items`` and return a struct column of their ``leaks`` in ``text``."""
    table = items.toArrow()
    index = BenchmarkIndex(TextBuffer.of(table["text"]), matching)
    broadcast = broadcast_object(
        items.sparkSession, (index, table["item_id"].combine_chunks())
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = (
        f"leaks array<struct<item_id: {id_type}, n_passages: long, fewest_edits: long>>"
    )
    return measure(
        make_valid_utf8("text"), partial(_search_batch, shared=broadcast), schema
    )


def _find_leaks(
    rows: DataFrame, items: DataFrame, matching: MatchSettings
) -> DataFrame:
    with_leaks = with_struct_fields(rows, _leak_search_column(items, matching))
    return materialize(with_leaks.select(*ROW_KEY, explode("leaks").alias("leak")))


def _search_batch(texts: TextBuffer, shared: Broadcast) -> list[pa.Array]:
    index, item_ids = shared.value
    text_indices, item_indices, n_passages, edits = index.search(texts)
    names = ["item_id", "n_passages", "fewest_edits"]
    leaks = pa.StructArray.from_arrays(
        [item_ids.take(item_indices), n_passages, edits], names
    )
    return [to_list_array(leaks, text_indices, len(texts))]
