"""Language identification with unigram models, marginalizing over segmentations.

All languages share the subword vocabulary of one public tokenizer, each with its own piece
probabilities. A text's likelihood is the sum over all its segmentations, computed with the forward
algorithm. Pieces never cross word boundaries, so it runs once per distinct word in a batch.
Prediction is map-only and requires no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    when,
    xxhash64,
)

from seriesprep.llm.common.arrays import KeyTable, lengths_to_parent_indices, find_runs
from seriesprep.llm.common.rows import pack_rows, unpack_rows, with_struct_fields
from seriesprep.llm.common.tasks import map_partitions, numpy_columns, broadcast_object
from seriesprep.llm.common.texts import SPACE, WORD_PATTERN, TextBuffer, measure
from seriesprep.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Fractions of the uniform probability: the first smooths pieces unseen in a language, the second is
# what the unknown language assigns to every piece. Unknown wins only if most pieces are unseen.
_UNIFORM_SHARE = 0.01
_UNKNOWN_SHARE = 0.3
_BYTES_PER_WORD_LIST = 8 << 20
_BYTES_PER_LATTICE = 1 << 17


class Vocabulary:
    """A trie of subword pieces, with single-byte fallback so that any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        valid_pieces = {piece for piece in pieces if piece and b" " not in piece[1:]}
        self.pieces = sorted(valid_pieces | {bytes([byte]) for byte in range(256)})
        prefixes = sorted(
            {piece[: end + 1] for piece in self.pieces for end in range(len(piece))}
        )
        states = {prefix: state for state, prefix in enumerate([b"", *prefixes])}
        transitions = [256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        self._moves = KeyTable([np.array(transitions, np.uint64)])
        self._piece_of_state = np.full(len(states), -1)
        self._piece_of_state[[states[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )

    @classmethod
    def from_ranks(cls, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file, in which each line starts with a base64-encoded piece."""
        lines = Path(path).read_bytes().splitlines()
        return cls([base64.b64decode(line.partition(b" ")[0]) for line in lines])

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of every piece found in ``data``, shortest first."""
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        matches = []
        data = np.append(data, np.uint8(SPACE))
        while len(starts):
            transitions = 256 * states + data[starts + len(matches)]
            states = self._moves.find([transitions.view(np.uint64)]) + 1
            starts = starts[states > 0]
            states = states[states > 0]
            piece_ids = self._piece_of_state[states]
            matches.append((starts[piece_ids >= 0], piece_ids[piece_ids >= 0]))
        lengths = 1 + lengths_to_parent_indices(
            [len(piece_ids) for _, piece_ids in matches]
        )
        starts, piece_ids = map(np.concatenate, zip(*matches))
        return starts, lengths, piece_ids


class Lattice:
    """Segmentation lattice for a batch of words: nodes are byte boundaries, edges are pieces."""

    def __init__(self, vocabulary: Vocabulary, words: TextBuffer) -> None:
        """Each word must end in a space, which is moved to the front to match the vocabulary."""
        starts, self._lengths, self.pieces = vocabulary.occurrences(
            np.roll(words.data, 1)
        )
        self.words = lengths_to_parent_indices(words.lengths)[starts]
        self._before = starts - words.offsets[self.words]
        self._word_lengths = words.lengths
        self._tails = starts + self.words
        self._heads = self._tails + self._lengths
        self._last_nodes = words.offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute (word, language) log-likelihoods from (piece, language) log probabilities."""
        return self._forward(log_probabilities.take(self.pieces, axis=0))[
            self._last_nodes
        ]

    def edge_posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior by forward-backward, given the edges' log probabilities."""
        forward = self._forward(weights)
        remaining = self._word_lengths[self.words] - self._before
        backward = self._sweep(self._heads, self._tails, remaining, weights)
        totals = forward[self._last_nodes][self.words]
        return np.exp(forward[self._tails] + weights + backward[self._heads] - totals)

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._tails, self._heads, self._before + self._lengths, weights
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of all paths into each node, depth by depth across all words."""
        n_nodes = self._last_nodes[-1] + 1
        order = np.argsort(depths * n_nodes + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = weights.take(order, axis=0)
        first_edges = find_runs(targets)[0]
        layers = np.append(find_runs(depths[order[first_edges]])[0], len(first_edges))
        nodes = targets[first_edges]
        first_edges = np.append(first_edges, len(order))
        log_sums = np.zeros((n_nodes, *weights.shape[1:]))
        for low, high in pairwise(layers.tolist()):
            edges = slice(first_edges[low], first_edges[high])
            path_scores = log_sums.take(sources[edges], axis=0) + weights[edges]
            path_offsets = first_edges[low:high] - edges.start
            log_sums[nodes[low:high]] = np.logaddexp.reduceat(path_scores, path_offsets)
        return log_sums


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, their log priors, and a (piece, language) log probability matrix."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_languages(
    labelled_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 4000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit each language's piece probabilities by expectation-maximization.

    Languages with more than ``texts_per_language`` distinct texts are downsampled to about that
    many by text hash. Duplicates count once, and rows without a label or a letter are ignored; if
    no rows remain, the model has no languages. More than ``MAX_LANGUAGES`` labels raise
    ``ValueError``, which bounds the size of the broadcast model.
    """
    rows = labelled_df.select(
        col(label).cast("string").alias("label"), col(text).alias("text")
    )
    rows = rows.where(col("label").isNotNull() & has_letter(col("text")))
    text_counts = (
        rows.groupBy("label").agg(approx_count_distinct("text")).orderBy("label")
    )
    text_counts = dict(text_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")

    n_texts = np.array(list(text_counts.values()), float)
    log_probabilities = _smoothed_log_probabilities(
        np.ones((len(vocabulary.pieces), len(text_counts)))
    )
    if text_counts:
        word_counts = materialize(
            _count_sampled_words(rows, text_counts, texts_per_language)
        )
        for _ in range(iterations):
            log_probabilities = _smoothed_log_probabilities(
                _expected_counts(word_counts, vocabulary, log_probabilities)
            )
    log_priors = np.log(n_texts / n_texts.sum())
    return LanguageModel(vocabulary, tuple(text_counts), log_priors, log_probabilities)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its posterior ``score``.

    The posterior includes an unknown-language class, so out-of-distribution texts score near 0.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the first language in code-point order. All rows are preserved, and
    existing columns with those two names are overwritten.
    """
    rows = pack_rows(docs, text=col(text))
    if not model.languages:
        return unpack_rows(rows, lang_pred=lit(UNDETERMINED), score=lit(0.0))
    kernel = partial(_predict, shared=broadcast_object(docs.sparkSession, model))
    schema = "language string, posterior double"
    is_classifiable = has_letter(col("text"))
    return unpack_rows(
        with_struct_fields(
            rows, measure(col("text"), kernel, schema, _BYTES_PER_WORD_LIST)
        ),
        lang_pred=when(is_classifiable, col("language")).otherwise(UNDETERMINED),
        score=when(is_classifiable, col("posterior")).otherwise(0.0),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, text: str = "text"
) -> DataFrame:
    """Return, unchanged, the rows whose text contains a letter and scores at least ``min_score``.

    If the model has no languages, scoring is skipped and only texts without letters are dropped.
    """
    rows = pack_rows(docs, text=col(text)).where(has_letter(col("text")))
    if model.languages:
        rows = identify_languages(rows, model).where(col("score") >= min_score)
    return unpack_rows(rows)


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script; false for null."""
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def _count_sampled_words(
    rows: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample texts per language and count occurrences by ``language`` index and ``word``."""
    language = array_position(lit(list(text_counts)), col("label")) - 1
    fraction = sample_size / lit(list(text_counts.values()))[language]
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    sample = (
        rows.where(uniform_hash < fraction)
        .select(language.alias("language"), "text")
        .distinct()
    )
    word = explode(regexp_extract_all("text", lit(WORD_PATTERN), 0)).alias("word")
    return sample.select("language", word).groupBy("language", "word").count()


def _expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute the expected count of each piece in each language (the E-step)."""
    shared = broadcast_object(word_counts.sparkSession, (vocabulary, log_probabilities))
    schema = "piece long, language long, uses double"
    partial_counts = map_partitions(
        word_counts, partial(_count_pieces, shared=shared), schema
    )
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    shared.unpersist()
    pieces, languages, expected = numpy_columns(totals, "piece", "language", "uses")
    counts = np.zeros(log_probabilities.shape)
    counts[pieces, languages] = expected
    return counts


def _count_pieces(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[tuple]:
    vocabulary, log_probabilities = shared.value
    counts = np.zeros(log_probabilities.shape)
    for batch in batches:
        languages, word_counts = numpy_columns(batch, "language", "count")
        for rows, words in (
            TextBuffer.of(batch["word"]).normalized().portions(_BYTES_PER_LATTICE)
        ):
            lattice = Lattice(vocabulary, words)
            indices = lattice.pieces, languages[rows][lattice.words]
            posteriors = lattice.edge_posteriors(log_probabilities[indices])
            np.add.at(counts, indices, posteriors * word_counts[rows][lattice.words])
    nonzero_indices = np.nonzero(counts)
    yield *nonzero_indices, counts[nonzero_indices]


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert each column of counts to log probabilities, smoothed with a uniform distribution."""
    frequencies = counts / np.maximum(counts.sum(axis=0), 1.0)
    return np.log(
        (1 - _UNIFORM_SHARE) * frequencies + _UNIFORM_SHARE / len(counts)
    ).astype(np.float32)


def _predict(texts: TextBuffer, shared: Broadcast) -> list:
    model = shared.value
    normalized = texts.normalized()
    words, n_words = normalized.split_after(normalized.data == SPACE)
    encoded = words.to_arrow().dictionary_encode()
    unknown_log_prob = np.log(_UNKNOWN_SHARE / len(model.log_probabilities))
    log_probs = np.pad(
        model.log_probabilities, [(0, 0), (0, 1)], constant_values=unknown_log_prob
    )
    log_likelihoods = np.empty((len(model.languages) + 1, len(encoded.dictionary)))
    lattice_bytes = 4 * _BYTES_PER_LATTICE // max(len(model.languages), 4)
    for rows, distinct_words in TextBuffer.of(encoded.dictionary).portions(
        lattice_bytes
    ):
        lattice = Lattice(model.vocabulary, distinct_words)
        log_likelihoods[:, rows] = lattice.log_likelihoods(log_probs).T
    text_indices = lengths_to_parent_indices(n_words)
    word_ids = encoded.indices.to_numpy()
    log_joint = np.array(
        [
            np.bincount(text_indices, scores[word_ids], len(texts))
            for scores in log_likelihoods
        ]
    )
    log_joint = log_joint + np.append(model.log_priors, model.log_priors.min())[:, None]
    posteriors = np.exp(log_joint[:-1].max(axis=0) - np.logaddexp.reduce(log_joint))
    return [pa.array(model.languages).take(log_joint[:-1].argmax(axis=0)), posteriors]
