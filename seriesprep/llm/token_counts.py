"""Exact token counts using a two-tier map-side lookup.

Tokens never span the space after a word, so a text's token count is the sum over its
*pre-tokens*. Frequent pre-tokens are looked up in a small broadcast hash table. The rest go through
a cache that each Python worker reuses across tasks, and only cache misses are tokenized. Pre-tokens
are never shuffled, and neither tier affects the resulting counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seriesprep.llm.common.arrays import KeyTable, lengths_to_offsets, ranges
from seriesprep.llm.common.rows import pack_rows, unpack_rows, with_struct_fields
from seriesprep.llm.common.tasks import map_partitions, broadcast_object
from seriesprep.llm.common.texts import (
    MAX_KEY_BYTES,
    SPACE,
    TextBuffer,
    measure,
    encode_short_keys,
)

_SAMPLE_TASKS = 4
_MAX_CACHED_BYTES = 128
# Test strings used to verify that a tokenizer's counts are additive over pre-tokens.
_PROBE_TEXTS = (
    "of the  end ",
    " it's a\n b \n\nc\t d",
    "1 2 , . - é ß 中 文",
    "a▁ b  c ▁",
)


class Encoder:
    """Base class for tokenizers that are loaded lazily from serialized file content.

    ``separator_bytes`` is 1 if the tokenizer prepends a space to its input, in which case
    pre-tokens exclude their leading space, and 0 otherwise.
    """

    separator_bytes: int

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __getstate__(self) -> dict:
        return {"content": self.content}

    def count(self, texts: list[str]) -> list[int]:
        """Return each text's token count, without special tokens, truncation or padding."""
        raise NotImplementedError

    def splits_at_spaces(self) -> bool:
        """Check that token counts summed over pre-tokens match the count for the full text."""
        for probe in _PROBE_TEXTS:
            data = probe.encode()
            spans = zip(*self.pre_tokens(TextBuffer.of(pa.array([probe]))))
            parts = [data[start : start + length].decode() for start, length in spans]
            if [sum(self.count(parts))] != self.count([probe]):
                return False
        return True

    def pre_tokens(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and lengths of the pre-tokens, which are never empty.

        Skipping a split is always safe, so a space is not a boundary if it ends the text or follows
        a character from a Unicode range that contains whitespace or the word marker U+2581.
        """
        data, is_non_empty = texts.data, texts.lengths > 0
        is_boundary = data == SPACE
        is_boundary[1:] &= data[:-1] > SPACE
        is_boundary[2:] &= data[:-2] != 0xC2
        is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        text_starts = texts.offsets[:-1][is_non_empty]
        is_boundary[texts.offsets[1:][is_non_empty] - 1] = False
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries + self.separator_bytes
        starts[np.searchsorted(boundaries, text_starts)] = text_starts
        return starts, np.append(boundaries, len(data))[1:] - starts


class _SentencePiece(Encoder):
    separator_bytes = 1

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def count(self, texts: list[str]) -> list[int]:
        return list(map(len, self._model.encode(texts, num_threads=1)))

    def splits_at_spaces(self) -> bool:
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        has_multiword_tokens = any(re.search("[^▁]▁", piece) for piece in pieces)
        return not has_multiword_tokens and super().splits_at_spaces()


class _JsonTokenizer(Encoder):
    separator_bytes = 0

    @cached_property
    def _model(self) -> Tokenizer:
        model = Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        return model

    def count(self, texts: list[str]) -> list[int]:
        return [
            len(self._model.encode(text, add_special_tokens=False)) for text in texts
        ]


def load_encoder(path: str) -> Encoder:
    """Load a SentencePiece ``.model`` or a ``.json`` tokenizer. Tokens must not span words."""
    encoder_classes = {".model": _SentencePiece, ".json": _JsonTokenizer}
    if Path(path).suffix not in encoder_classes:
        raise ValueError(f"{path} is neither a .model nor a .json file")
    encoder = encoder_classes[Path(path).suffix](Path(path).read_bytes())
    if not encoder.splits_at_spaces():
        raise ValueError(f"the tokens of {path} depend on more than one word")
    return encoder


class TwoTierCounter:
    """Token counter with a hash table for frequent pre-tokens and a per-worker cache for others."""

    def __init__(
        self, encoder: Encoder, frequent_pre_tokens: pa.Array, cache_entries: int
    ) -> None:
        self._encoder = encoder
        self._cache_entries = cache_entries
        self._table = KeyTable(TextBuffer.of(frequent_pre_tokens).keys())
        self._table_counts = np.array(
            [*self._encode(frequent_pre_tokens.to_pylist()), 0], np.uint16
        )
        self._recent: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}

    def count(self, texts: TextBuffer) -> np.ndarray:
        """Return the number of tokens in each text."""
        starts, lengths = self._encoder.pre_tokens(texts)
        table_indices = self._table.find(encode_short_keys(texts.data, starts, lengths))
        counts = self._table_counts[table_indices].astype(np.int64)
        misses = np.flatnonzero(table_indices < 0)
        data = texts.data.tobytes()
        spans = zip(starts[misses].tolist(), lengths[misses].tolist())
        counts[misses] = self._through_cache(
            [data[start : start + n] for start, n in spans]
        )
        return np.diff(
            lengths_to_offsets(counts)[np.searchsorted(starts, texts.offsets)]
        )

    def _through_cache(self, pre_tokens: list[bytes]) -> list[int]:
        """Count tokens via a two-generation cache that evicts entries unused for a generation."""
        if 2 * len(self._recent) > self._cache_entries:
            self._older, self._recent = self._recent, {}
        recent, older = self._recent, self._older
        counts = {key: recent.get(key) or older.get(key) for key in set(pre_tokens)}
        misses = [key for key, count in counts.items() if count is None]
        counts.update(zip(misses, self._encode(misses)))
        recent.update(
            entry for entry in counts.items() if len(entry[0]) <= _MAX_CACHED_BYTES
        )
        return [counts[key] for key in pre_tokens]

    def _encode(self, pre_tokens: list[bytes]) -> list[int]:
        return self._encoder.count(
            [pre_token.decode(errors="replace") for pre_token in pre_tokens]
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text: str = "text",
    table_entries: int = 250_000,
    cache_entries: int = 500_000,
    sample_texts: int = 10_000,
) -> DataFrame:
    """Add or replace the ``n_tokens`` column with the token count of the full text.

    No special tokens are added; any that appear literally in a text get the tokenizer's default
    handling. Null and empty texts have 0 tokens, and no rows are dropped.

    The broadcast table holds the ``table_entries`` most frequent pre-tokens from a sample of about
    ``sample_texts`` texts, at roughly 26 bytes per entry. These sizes only affect performance.
    """
    encoder = load_encoder(tokenizer_path)
    sample = docs.select(text).sample(
        min(sample_texts / max(docs.count(), 1), 1.0), seed=0
    )
    frequent_pre_tokens = _frequent_pre_tokens(sample, encoder, table_entries)
    counter = broadcast_object(
        docs.sparkSession, TwoTierCounter(encoder, frequent_pre_tokens, cache_entries)
    )
    token_counts = measure(
        col("text"), partial(_count, counter=counter), "n_tokens long"
    )
    return unpack_rows(
        with_struct_fields(pack_rows(docs, text=col(text)), token_counts), "n_tokens"
    )


def _count(texts: TextBuffer, counter: Broadcast) -> list[np.ndarray]:
    return [counter.value.count(texts)]


def _frequent_pre_tokens(
    sample: DataFrame, encoder: Encoder, n_entries: int
) -> pa.Array:
    """Find the top pre-tokens in a fixed number of partitions, then merge them on the driver."""
    count_partition = partial(_count_pre_tokens, encoder=encoder, n_entries=n_entries)
    partial_counts = map_partitions(
        sample.repartition(_SAMPLE_TASKS), count_partition, "values binary, counts long"
    )
    return _most_frequent([partial_counts.toArrow()], n_entries)[
        "values"
    ].combine_chunks()


def _count_pre_tokens(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, n_entries: int
) -> Iterator[list]:
    partial_counts = []
    for batch in batches:
        for _, texts in TextBuffer.of(batch[0]).portions():
            starts, lengths = encoder.pre_tokens(texts)
            starts = starts[lengths <= MAX_KEY_BYTES]
            lengths = lengths[lengths <= MAX_KEY_BYTES]
            pre_tokens = TextBuffer(
                texts.data[ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
            partial_counts.append(
                pa.Table.from_struct_array(pre_tokens.to_arrow().value_counts())
            )
        partial_counts = [_most_frequent(partial_counts, n_entries)]
    yield from (
        batch.columns for table in partial_counts for batch in table.to_batches()
    )


def _most_frequent(partial_counts: list[pa.Table], n_entries: int) -> pa.Table:
    groups = pa.concat_tables(partial_counts).group_by("values", use_threads=False)
    totals = groups.aggregate([("counts", "sum")]).rename_columns(
        {"counts_sum": "counts"}
    )
    return totals.take(pc.sort_indices(totals, [("counts", "descending")])[:n_entries])
