"""Tests for the helpers shared by the corpus operators."""

import subprocess
import sys
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from seriesprep.llm.common.arrays import KeyTable, portions
from seriesprep.llm.common.components import connected_components
from seriesprep.llm.common.scratch import ScratchStorage
from seriesprep.llm.common.tasks import map_groups
from seriesprep.llm.common.texts import TextBuffer
from seriesprep.llm.decontamination import BenchmarkIndex, MatchSettings
from seriesprep.llm.jobs import COUNTING_TOKENIZER_FILE
from seriesprep.llm.language_id import Vocabulary
from seriesprep.llm.token_counts import TwoTierCounter, load_encoder
from seriesprep.session import get_checkpoint_dir
from tests.llm.corpus import (
    MANY_PARTITIONS_CONFIG,
    reference_connected_components,
    table,
    tokenizer_file,
)
from tests.support import configured, collect_sorted_rows


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aZ É\t\n\x0b\x1c ", max_size=9), max_size=6))
def test_normalization_lowercases_and_collapses_whitespace(texts):
    word_lists = [(text or "").encode().lower().split() for text in texts]
    normalized = TextBuffer.of(pa.array(texts, pa.string())).normalized()
    assert normalized.to_arrow().to_pylist() == [
        b" ".join([*words, b""]) for words in word_lists
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=15), unique=True), st.lists(st.binary(max_size=20)))
def test_key_table_finds_only_exact_matches(stored, extra_queries):
    queries = stored + extra_queries + [key + b"\0" for key in stored]
    stored_keys, query_keys = (
        TextBuffer.of(pa.array(k, pa.binary())).keys() for k in (stored, queries)
    )
    expected = [stored.index(key) if key in stored else -1 for key in queries]
    assert KeyTable(stored_keys).find(query_keys).tolist() == expected


def test_slices_respect_size_limit_except_for_oversized_element():
    assert list(portions(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(*bounds) for bounds in pairwise([0, 2, 3, 5, 6])
    ]


def test_map_groups_does_not_split_groups_across_arrow_batches(spark):
    def count_by_key(batch):
        yield np.unique(batch["key"].to_numpy(), return_counts=True)

    df = spark.range(70).selectExpr("id % 7 AS key")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert collect_sorted_rows(
            map_groups(df, ["key"], count_by_key, "key long, n long")
        ) == [(key, 10) for key in range(7)]


def test_connected_components_match_reference_on_path_star_and_random_edges(spark):
    rng = Random(1)
    path = rng.sample(range(300), 300)
    random_edges = [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(90)
    ]
    edges = [
        *pairwise(path),
        *((499, leaf) for leaf in range(300, 499)),
        *random_edges,
        (700, 700),
    ]
    with configured(spark, MANY_PARTITIONS_CONFIG):
        roots = collect_sorted_rows(
            connected_components(table(spark, edges, "node long, other long"))
        )
    expected = enumerate(reference_connected_components(701, edges))
    assert roots == [(node, root) for node, root in expected if node != root]


def test_broadcast_models_unpickle_without_package_installed(tmp_path):
    models = (
        BenchmarkIndex(
            TextBuffer.of(pa.array(["an item that is made up for this test"])),
            MatchSettings(),
        ),
        TwoTierCounter(
            load_encoder(tokenizer_file(COUNTING_TOKENIZER_FILE)), pa.array([b"a"]), 10
        ),
        Vocabulary([b"ab"]),
    )
    unpickle_cmd = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        unpickle_cmd, input=cloudpickle.dumps(models), cwd=tmp_path, check=True
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchStorage(spark, "short_lived") as scratch:
        assert scratch.store(spark.range(5)).count() == 5
        assert list(Path(get_checkpoint_dir(spark)).glob("short_lived-*"))
    assert not list(Path(get_checkpoint_dir(spark)).glob("short_lived-*"))
