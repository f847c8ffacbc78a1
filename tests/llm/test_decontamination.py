"""Tests for the filtered benchmark search against brute-force alignment of every passage and text."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from seriesprep.llm import decontamination
from seriesprep.llm.common.texts import TextBuffer
from seriesprep.llm.decontamination import (
    BenchmarkIndex,
    MatchSettings,
    drop_leaks,
    flag_leaks,
)
from seriesprep.llm.jobs import benchmark_leaks
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import as_pandas, get_physical_plan, read_pandas_table, values

ITEMS_SCHEMA = "item_id long, text string"


def folded(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_edit_distance(passage, text):
    characters = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for row, passage_char in enumerate(passage, 1):
        costs = np.append(
            row, np.minimum(costs[:-1] + (characters != passage_char), costs[1:] + 1)
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def reference_match_distances(item, text):
    item, text = folded(item), folded(text) + " "
    length = min(len(item), 72)
    starts = {*range(0, len(item) - length, 8), len(item) - length}
    distances = [
        min_edit_distance(item[start : start + length], text) for start in starts
    ]
    return [
        n for n in distances if n <= min(length // 10, length // 8 - 1) and length >= 24
    ]


def corrupt_text(rng, text, n_edits):
    """Return a synthetic corrupted copy of ``text`` with ``n_edits`` random character edits."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "ж", "ж" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [50, 10**6])
def test_filtered_search_matches_brute_force(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(17)
    items = [
        *(generate_text(rng, n_words) for n_words in (2, 5, 8, 12, 20)),
        "ab " * 30,
    ]
    texts = [
        generate_text(rng, rng.randint(0, 6))
        + corrupt_text(rng, item, n)
        + generate_text(rng, n % 3)
        for item in items
        for n in range(0, len(item) // 5 + 1)
    ]
    expected = [
        [i, j, len(distances), min(distances)]
        for i, text in enumerate(texts)
        for j, item in enumerate(items)
        if (distances := reference_match_distances(item, text))
    ]
    assert 0.3 * len(texts) < len(expected) < 0.9 * len(texts)
    index = BenchmarkIndex(TextBuffer.of(pa.array(items)), MatchSettings())
    assert index.search(TextBuffer.of(pa.array(texts))).T.tolist() == expected


def test_flags_sample_documents_without_shuffle(spark, medium_dir):
    result = benchmark_leaks(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result)
    docs = as_pandas(result).merge(read_pandas_table(medium_dir, "documents"))
    items = [folded(item) for item in read_pandas_table(medium_dir, "benchmark").text]
    contains_item = [
        any(item in text for item in items) for text in map(folded, docs.text)
    ]
    assert any(contains_item) and docs.is_contaminated.tolist() == contains_item


@pytest.mark.parametrize("block_chars", [100, 10**6])
def test_handles_edge_case_rows(spark, block_chars):
    rng = Random(18)
    item = generate_text(rng, 14, "cc")[:70].strip()
    null_id_item = generate_text(rng, 20, "bb")
    benchmark = table(
        spark,
        [(1, item), (1, item), (None, null_id_item), (2, None), (3, "")],
        ITEMS_SCHEMA,
    )
    reformatted = item.upper().replace(" ", ",\n")
    rows = [(1, None), (2, ""), (3, item[:35]), (4, item[35:]), (5, reformatted)]
    rows += [
        (6, f"{generate_text(rng, 150_000)} {item} {null_id_item}"),
        (None, null_id_item),
        (None, null_id_item),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "leaks")
    result = (
        flag_leaks(docs, benchmark, block_chars=block_chars).orderBy("doc_id").collect()
    )
    leaked_ids = [[leak.item_id for leak in row.leaks] for row in result]
    assert leaked_ids == [[None], [None], [], [], [], [], [1], [None, 1]]
    assert [row.is_contaminated for row in result] == list(map(bool, leaked_ids))
    assert preserves_clashing_columns(result)
    clean_df = drop_leaks(docs, benchmark)
    assert clean_df.columns == docs.columns and values(
        clean_df, "doc_id", "doc_id"
    ) == [1, 2, 3, 4]


def test_handles_empty_inputs(spark):
    docs = make_documents(spark, [(1, "word " * 30)])
    benchmark = table(spark, [(1, "x" * 40)], ITEMS_SCHEMA)
    assert drop_leaks(docs, table(spark, [], ITEMS_SCHEMA)).count() == 1
    assert flag_leaks(make_documents(spark, []), benchmark).collect() == []
