"""Tests for the nearest-neighbour search against a brute-force pairwise comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from seriesprep.llm import dense_groups, embedding_dedup
from seriesprep.llm.embedding_dedup import NNDescentSettings, link_embeddings
from tests.llm.corpus import (
    reference_connected_components,
    table,
    with_clashing_columns,
)
from tests.support import as_pandas

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_adjacency_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def search(spark, vectors, settings):
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    return as_pandas(link_embeddings(df, descent=settings)).sort_values("vec_id")


def test_matches_brute_force_for_pairs_growing_neighbour_lists_and_saturated_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(dense_groups, "_TILE_SIDE", 50)
    rng = np.random.default_rng(10)
    centres = rng.standard_normal((1200, 32))
    centres[1] = centres[0] + 0.4 * rng.standard_normal(32)
    cluster_sizes = [130, 60, 25, 12, *[2] * 150, *[1] * 1046]
    vectors = np.repeat(centres, cluster_sizes, axis=0)
    vectors += 0.12 * rng.standard_normal(vectors.shape)
    vectors = rng.permutation(np.vstack([vectors, vectors[[0, 0, 200, 1400]]]))
    adjacency = reference_adjacency_matrix(vectors)
    result = search(spark, vectors, NNDescentSettings())
    assert result.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert result.component_id.tolist() == reference_connected_components(
        len(adjacency), zip(*np.nonzero(adjacency))
    )
    assert result.kept.equals(result.vec_id == result.component_id)
    assert set(result.audited_recall) == {1.0}


def test_nn_descent_recovers_links_missed_by_poor_initialization(spark):
    vectors = np.random.default_rng(11).standard_normal((1500, 6))
    small_leaf_settings = NNDescentSettings(leaf_size=4, target_recall=0.01)
    true_degrees = reference_adjacency_matrix(vectors).sum(axis=1)
    result = search(spark, vectors, small_leaf_settings)
    assert (result.n_links <= true_degrees).all()
    recall = (result.n_links[true_degrees > 0] / true_degrees[true_degrees > 0]).mean()
    assert recall > 0.95 and result.audited_recall.iloc[0] == pytest.approx(recall)


def test_retries_when_audited_recall_is_low(spark, monkeypatch):
    original_leaves = embedding_dedup._NeighbourSearch._leaves
    attempts = []

    def subsample_leaves_on_first_attempt(self, centres, attempt):
        attempts.append(attempt)
        return original_leaves(self, centres, attempt).where(
            "true" if attempt else "group % 20 = 0"
        )

    monkeypatch.setattr(
        embedding_dedup._NeighbourSearch, "_leaves", subsample_leaves_on_first_attempt
    )
    rng = np.random.default_rng(12)
    vectors = rng.standard_normal((300, 48)).repeat(2, axis=0) + rng.normal(
        0, 0.1, (600, 48)
    )
    result = search(spark, vectors, NNDescentSettings(leaf_size=16))
    assert attempts == [0, 1] and set(result.n_links) == {1} == set(
        result.audited_recall
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [0.0, 0.0]), (5, [1.0, None])]
    rows += [(6, [1.0, math.nan]), (7, [math.inf, 1.0]), (8, [1.0, 1.0, 1.0])]
    singletons = [(i, 0, i, True) for i, _ in rows]
    rows += [
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (9, [1e200, 1e200]),
        (None, [1.0, 1.1]),
    ]
    linked = [
        (10, 3, 9, False),
        (10, 3, 9, False),
        (9, 3, 9, True),
        (None, 3, 9, False),
    ]
    result = link_embeddings(
        with_clashing_columns(table(spark, rows, VECTORS_SCHEMA), "vector", "node")
    )
    assert Counter(row[:4] for row in result.collect()) == Counter(singletons + linked)


def test_handles_empty_input(spark):
    assert link_embeddings(table(spark, [], VECTORS_SCHEMA)).collect() == []
