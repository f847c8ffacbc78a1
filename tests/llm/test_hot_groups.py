"""Data skew tests: results stay complete and tasks small when a third of rows share a synthetic value."""

from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from seriesprep.llm.common.components import connected_components
from seriesprep.llm.common.rows import join_spread
from seriesprep.llm.embedding_dedup import link_embeddings
from seriesprep.llm.lm_scoring import score_texts
from seriesprep.llm.simhash_dedup import SimHash
from seriesprep.llm.substring_dedup import remove_duplicate_substrings
from seriesprep.llm.warc import read_warc, resolve_revisits, write_warc
from seriesprep.session import materialize
from tests.llm.corpus import MANY_PARTITIONS_CONFIG, generate_text, table
from tests.support import LARGE_DATA_CONFIG, configured, collect_sorted_rows

N_ROWS = 600
DUPLICATE_IDS = range(0, N_ROWS, 3)


@pytest.fixture(autouse=True)
def without_adaptive_splits(spark):
    no_skew_join_config = {"spark.sql.adaptive.skewJoin.enabled": "false"}
    with configured(
        spark, LARGE_DATA_CONFIG | MANY_PARTITIONS_CONFIG | no_skew_join_config
    ):
        yield


def make_rows_with_duplicates(spark, make_value, schema):
    duplicate_value = make_value()
    rows = [
        (i, duplicate_value if i in DUPLICATE_IDS else make_value())
        for i in range(N_ROWS)
    ]
    return materialize(table(spark, rows, schema).repartition(8))


def make_texts_with_duplicates(spark, n_words, schema="doc_id long, text string"):
    rng = Random(22)
    return make_rows_with_duplicates(spark, lambda: generate_text(rng, n_words), schema)


def collect_and_assert_distributed(df, id_column):
    """Assert that the duplicates are spread across partitions and return all rows sorted by ID."""
    rows = df.withColumn("task", spark_partition_id()).collect()
    duplicates_per_partition = Counter(
        row.task for row in rows if row[id_column] in DUPLICATE_IDS
    )
    assert len(rows) == N_ROWS and max(duplicates_per_partition.values()) < 0.7 * len(
        DUPLICATE_IDS
    )
    return sorted(rows, key=lambda row: row[id_column])


@pytest.mark.parametrize("sizes", [None, "count"])
def test_join_spreads_hot_key_across_partitions(spark, sizes):
    df = spark.range(N_ROWS, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    joined = join_spread(
        df, materialize(df.groupBy("key").count()), ["key"], sizes=sizes
    )
    counts = [row["count"] for row in collect_and_assert_distributed(joined, "id")]
    assert counts == [
        len(DUPLICATE_IDS) if i in DUPLICATE_IDS else 1 for i in range(N_ROWS)
    ]


def test_connected_components_merges_two_large_star_graphs(spark):
    edges = spark.range(1, N_ROWS).selectExpr(
        "id AS node", "if(id = 1, 0, id % 2) AS other"
    )
    assert collect_sorted_rows(connected_components(edges)) == [
        (i, 0) for i in range(1, N_ROWS)
    ]


def test_simhash_handles_skewed_fingerprints(spark):
    groups = collect_and_assert_distributed(
        SimHash().label(make_texts_with_duplicates(spark, 30)), "doc_id"
    )
    assert [row.component_id for row in groups] == [
        0 if i in DUPLICATE_IDS else i for i in range(N_ROWS)
    ]


def test_embedding_dedup_handles_skewed_vectors(spark):
    rng = np.random.default_rng(22)
    schema = "vec_id long, embedding array<double>"
    vectors = make_rows_with_duplicates(
        spark, lambda: rng.standard_normal(64).tolist(), schema
    )
    groups = collect_and_assert_distributed(link_embeddings(vectors), "vec_id")
    expected = [
        (len(DUPLICATE_IDS) - 1, 0) if i in DUPLICATE_IDS else (0, i)
        for i in range(N_ROWS)
    ]
    assert [(row.n_links, row.component_id) for row in groups] == expected


def test_substring_dedup_handles_skewed_passages(spark):
    docs = remove_duplicate_substrings(make_texts_with_duplicates(spark, 120)).collect()
    assert len(docs) == N_ROWS
    assert all(
        doc.kept_text == ("" if doc.doc_id in DUPLICATE_IDS else doc.text)
        for doc in docs
    )


def test_scoring_handles_frequent_word_too_long_to_broadcast(spark):
    text_expr = "if(id % 3 = 0, repeat('long', 9), concat('w', id)) AS text"
    docs = spark.range(N_ROWS, numPartitions=8).selectExpr("id AS doc_id", text_expr)
    scores = collect_sorted_rows(
        score_texts(docs, lit(True)), "doc_id", "n_known", "base_score"
    )
    n_distinct = N_ROWS - len(DUPLICATE_IDS) + 2
    total = 2 * N_ROWS + 0.5 * (n_distinct + 1)
    counts = (len(DUPLICATE_IDS) if i in DUPLICATE_IDS else 1 for i in range(N_ROWS))
    expected = (log10((count + 0.5) * (N_ROWS + 0.5) / total**2) for count in counts)
    assert scores == [(i, 2, pytest.approx(score)) for i, score in enumerate(expected)]


def test_warc_round_trip_handles_skewed_payloads(spark, tmp_path):
    pages = make_texts_with_duplicates(
        spark, 250, "page_id long, html string"
    ).withColumn("url", lit("u"))
    write_warc(pages, str(tmp_path / "a"))
    records = resolve_revisits(materialize(read_warc(spark, str(tmp_path / "a"))))
    records = records.withColumn("html", col("payload").cast("string"))
    assert collect_sorted_rows(records, "page_id", "html", "refers_to") == [
        (i, html, DUPLICATE_IDS[-1] if i in DUPLICATE_IDS[:-1] else None)
        for i, html in collect_sorted_rows(pages, "page_id", "html")
    ]
