"""Tests for text scores against reference context tree weighting (per bit) and unigram (per word) models."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from seriesprep.llm.jobs import text_scores
from seriesprep.llm.lm_scoring import score_texts
from tests.llm.corpus import (
    MANY_PARTITIONS_CONFIG,
    make_documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import as_pandas, configured, read_pandas_table


def tokens(text):
    return [word + b" " for word in (text or "").encode().lower().split()] + [b"\n"]


def reference_unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_tokens in map(tokens, texts):
        score = sum(math.log10((counts[token] + 0.5) / total) for token in doc_tokens)
        yield len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), counts.total(), score


class ReferenceContextTree:
    """Context tree keyed by the current byte's bit prefix, then the preceding bytes, most recent first."""

    def __init__(self, train_texts, depth):
        self.depth = depth
        self.children = defaultdict(set)
        self.counts = defaultdict(lambda: [0, 0])
        self.log_own = defaultdict(float)
        for leaf, bit in (
            decision for text in train_texts for decision in self.decisions(text)
        ):
            for node in (leaf[:length] for length in range(1, depth + 2)):
                self.log_own[node] += self.log_next(node, bit)
                self.counts[node][bit] += 1
                self.children[node[:-1]].add(node)
        self.log_trained = cache(self.log_weighted)

    def decisions(self, text):
        data = b"\n" * self.depth + b"".join(tokens(text))
        for pos in range(self.depth, len(data)):
            bits = f"{data[pos]:08b}"
            for n in range(8):
                yield (bits[:n], *reversed(data[pos - self.depth : pos])), int(bits[n])

    def log_next(self, node, bit):
        return math.log((self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1))

    def log_weighted(self, node, leaf=None, bit=None):
        """Return the node's weighted log probability, including one more ``bit`` at ``leaf`` if given."""
        node_log_prob = self.log_own[node] + (self.log_next(node, bit) if leaf else 0)
        if len(node) > self.depth:
            return node_log_prob
        path_child = leaf and leaf[: len(node) + 1]
        children_log_prob = sum(
            map(self.log_trained, self.children[node] - {path_child})
        )
        children_log_prob += self.log_weighted(path_child, leaf, bit) if leaf else 0
        return np.logaddexp(node_log_prob, children_log_prob) - math.log(2)

    def log10_probability(self, text):
        return sum(
            n * (self.log_weighted(leaf[:1], leaf, bit) - self.log_trained(leaf[:1]))
            for (leaf, bit), n in Counter(self.decisions(text)).items()
        ) / math.log(10)


@pytest.mark.parametrize(("depth", "broadcast_units"), [(4, 40), (2, 10**6)])
def test_scores_match_reference(spark, depth, broadcast_units):
    rng = Random(15)
    train_texts = [
        *(generate_text(rng, 60) for _ in range(8)),
        "Twice  É\tsaid",
        "Twice  É\tsaid",
        None,
    ]
    held_out_texts = [
        generate_text(rng, 30),
        generate_text(rng, 10, "cc"),
        "",
        " \n",
        "kari" * 9,
        "kari" * 9,
    ]
    rows = [(1, text) for text in train_texts] + [
        (None, text) for text in held_out_texts
    ]
    docs = with_clashing_columns(
        make_documents(spark, rows), "score", "is_training", "unit"
    )
    with configured(spark, MANY_PARTITIONS_CONFIG):
        result = score_texts(
            docs, col("doc_id") == 1, depth=depth, broadcast_units=broadcast_units
        ).collect()
    assert Counter(row[:2] for row in result) == Counter(
        rows
    ) and preserves_clashing_columns(result)
    tree = ReferenceContextTree(train_texts, depth)
    for row, expected in zip(
        result, reference_unigram_scores(train_texts, [row.text for row in result])
    ):
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == pytest.approx(expected)
        assert row.score == pytest.approx(tree.log10_probability(row.text))


def test_sample_documents_match_reference(spark, medium_dir):
    docs = as_pandas(text_scores(spark, medium_dir)).merge(
        read_pandas_table(medium_dir, "documents")
    )
    assert docs.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 5 == 1 for i in docs.doc_id
    ]
    expected = list(reference_unigram_scores(docs.text[~docs.held_out], docs.text))
    actual = docs[["n_tokens", "n_known", "train_tokens", "base_score"]].to_numpy()
    np.testing.assert_allclose(actual, expected, rtol=1e-11)
    assert docs.bits_per_byte[docs.held_out].median() < 3


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs = make_documents(spark, [(1, generate_text(Random(16), 200_000))])
    (row,) = score_texts(docs, lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        200_001,
        0,
        0,
        0,
    )
    assert row.bits_per_byte == pytest.approx(8)


def test_handles_empty_input(spark):
    assert score_texts(make_documents(spark, []), lit(True)).collect() == []
