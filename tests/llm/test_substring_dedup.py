"""Tests for substring deduplication against a brute-force count of every sliding window."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesprep.llm.common.texts import TextBuffer
from seriesprep.llm.jobs import repeated_passages
from seriesprep.llm.substring_dedup import (
    remove_duplicate_substrings,
    find_duplicate_windows,
)
from tests.llm.corpus import (
    MANY_PARTITIONS_CONFIG,
    make_documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import configured, collect_sorted_rows, read_pandas_table


def hash_windows(data, width):
    return [hash(data[start : start + width]) for start in range(len(data) - width + 1)]


def reference_substring_dedup(texts, width):
    """Yield the removed spans and remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        window_hash for data in texts for window_hash in hash_windows(data, width)
    )
    for data in texts:
        mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data, width)):
            if counts[window_hash] > 1:
                mask[start : start + width] = b"x" * width
        spans = tuple(run.span() for run in re.finditer(b"x+", mask))
        yield spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )


def assert_matches_reference(rows, result, width):
    actual = [
        (r.doc_id, tuple(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in result
    ]
    ids, texts = zip(*rows)
    assert Counter(actual) == Counter(
        (i, *expected)
        for i, expected in zip(ids, reference_substring_dedup(texts, width))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=70), min_size=1, max_size=8), st.integers(8, 21))
def test_duplicate_windows_match_brute_force(texts, width):
    text_buffer = TextBuffer.of(pa.array(texts))
    windows = [
        (start, window_hash)
        for offset, text in zip(text_buffer.offsets, texts)
        for start, window_hash in enumerate(hash_windows(text, width), offset)
    ]
    counts = Counter(window_hash for _, window_hash in windows)
    assert find_duplicate_windows(text_buffer, width).tolist() == [
        pos for pos, h in windows if counts[h] > 1
    ]


def test_sample_documents_match_reference(spark, medium_dir):
    docs = read_pandas_table(medium_dir, "documents").sort_values("doc_id")
    expected = [
        (
            i,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for i, text, (spans, kept_bytes) in zip(
            docs.doc_id, docs.text, reference_substring_dedup(docs.text, 400)
        )
    ]
    assert collect_sorted_rows(repeated_passages(spark, medium_dir)) == expected


@pytest.mark.parametrize("segments_per_task", [2, 1024])
def test_handles_frequent_passage_periodic_text_and_boundary_length_matches(
    spark, segments_per_task
):
    rng = Random(5)
    passage = generate_text(rng, 25)
    other = generate_text(rng, 30)
    texts = [
        generate_text(rng, 12) + passage + generate_text(rng, 12) for _ in range(60)
    ]
    texts += [
        f"1{other[:50]}2",
        f"3{other[:50]}4",
        f"5{other[60:109]}6",
        f"7{other[60:109]}8",
    ]
    texts += [
        "x" * 50,
        "y" * 51,
        "z" * 700,
        "abc" * 17 + "ab",
        "pq" * 25 + "p",
        "0123456789" * 40,
    ]
    texts += [other[110:140], other[140:170], other[110:170]]
    rows = list(enumerate(texts))
    with configured(spark, MANY_PARTITIONS_CONFIG):
        result = remove_duplicate_substrings(
            make_documents(spark, rows), 50, segments_per_task=segments_per_task
        )
        assert_matches_reference(rows, result.collect(), 50)


def test_handles_edge_case_rows(spark):
    rng = Random(6)
    long_text = generate_text(rng, 60_000)
    duplicate_text = generate_text(rng, 90)
    shared_text = generate_text(rng, 90, "cc")
    rows = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (3, "short"),
        (4, long_text + long_text[900:2000]),
    ]
    rows += [(None, f"aя{shared_text}ш"), (None, f"bÏ{shared_text}щ")]
    docs = with_clashing_columns(make_documents(spark, rows), "kept_bytes")
    result = remove_duplicate_substrings(docs).collect()
    assert_matches_reference(rows, result, 400)
    assert preserves_clashing_columns(result)
    assert {row.kept_text for row in result if row.doc_id != 4} == {
        None,
        "",
        "short",
        "a",
        "b",
    }


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).collect() == []
