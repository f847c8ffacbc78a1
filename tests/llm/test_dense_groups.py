"""Tests for link counts in large near-duplicate groups against a brute-force pairwise comparison."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import array, cos, count, lit, sin

from seriesprep.llm import dense_groups
from seriesprep.llm.dense_groups import count_dense_links, flag_core_members
from tests.llm.corpus import MANY_PARTITIONS_CONFIG, table
from tests.support import as_pandas, configured

MEMBERS_SCHEMA = (
    "root long, node long, copies long, is_saturated boolean, vector array<double>"
)


def compute_degrees(members):
    degrees = count_dense_links(members, 0.9).groupBy("node").sum("n_nodes", "n_rows")
    return as_pandas(degrees.toDF("node", "n_nodes", "n_rows").orderBy("node"))


def test_core_and_tile_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(dense_groups, "_TILE_SIDE", 40)
    rng = np.random.default_rng(20)
    roots = np.repeat([0, 1, 2], [300, 80, 20])
    noise = rng.uniform(0.02, 0.45, (400, 1)) * rng.standard_normal((400, 8))
    vectors = rng.standard_normal((3, 8))[roots] + noise
    copies = rng.integers(1, 5, 400)
    is_saturated = rng.random(400) < 0.7
    columns = (roots, np.arange(400), copies, is_saturated, vectors)
    members = table(
        spark, zip(*(column.tolist() for column in columns)), MEMBERS_SCHEMA
    )
    assert 100 < flag_core_members(members, 0.9).where("is_core").count() < 300

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.9)
        & (roots[:, None] == roots)
        & ~np.eye(400, dtype=bool)
    )
    adjacency &= is_saturated[:, None] | is_saturated
    with configured(spark, MANY_PARTITIONS_CONFIG):
        result = compute_degrees(members)
    assert result.n_nodes.tolist() == adjacency.sum(axis=1).tolist()
    assert result.n_rows.tolist() == (adjacency @ copies).tolist()


def test_tight_cluster_spanning_many_tiles_emits_bounded_rows_per_node(spark):
    vector = array(lit(1.0), sin("id") / 10, cos("id") / 10).alias("vector")
    members = spark.range(50_000).select("*", vector)
    members = members.selectExpr(
        "0L root", "id node", "2L copies", "true is_saturated", "vector"
    )
    degrees = count_dense_links(members, 0.9).groupBy("node")
    degrees = degrees.agg(F.sum("n_nodes"), F.sum("n_rows"), count("*") <= 3)
    assert degrees.drop("node").distinct().collect() == [(49_999, 99_998, True)]


def test_opposite_vectors_have_no_core(spark):
    members = table(
        spark,
        [(0, 0, 1, True, [1.0, 0.0]), (0, 1, 1, True, [-1e200, 0.0])],
        MEMBERS_SCHEMA,
    )
    assert compute_degrees(members).n_nodes.tolist() == [0, 0]
