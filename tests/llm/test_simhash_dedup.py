"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from seriesprep.llm.jobs import simhash_groups
from seriesprep.llm.simhash_dedup import SimHash, manhattan_distance
from tests.llm.corpus import (
    MANY_PARTITIONS_CONFIG,
    make_documents,
    preserves_clashing_columns,
    generate_text,
    reference_connected_components,
    table,
    with_clashing_columns,
)
from tests.support import configured, collect_sorted_rows, read_pandas_table


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(fingerprints, max_distance=4):
    pairs = combinations(enumerate(fingerprints), 2)
    links = [(i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance]
    return reference_connected_components(len(fingerprints), links)


def test_sample_documents_match_brute_force(spark, medium_dir):
    docs = read_pandas_table(medium_dir, "documents").sort_values("doc_id")
    ids = docs.doc_id.tolist()
    fingerprints = [reference_simhash(text) for text in docs.text]
    expected = [
        (i, f"{fp:016x}", ids[root])
        for i, fp, root in zip(ids, fingerprints, groups(fingerprints))
    ]
    assert collect_sorted_rows(simhash_groups(spark, medium_dir)) == expected


@pytest.mark.parametrize(
    "options",
    [{"block_size": 5}, {"grid_radius": 2}, {"max_distance": 7}, {"max_distance": 1}],
)
def test_grid_join_components_match_brute_force(spark, options):
    simhash = SimHash(**options)
    rng = Random(2)
    fingerprints = set()
    for n_neighbours in [60, *[1] * 400]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(1, 8)) for _ in range(n_neighbours)
        )
        fingerprints |= {
            centre,
            *(centre ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        }
    fingerprints = sorted(fingerprints)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    with configured(spark, MANY_PARTITIONS_CONFIG):
        links = simhash.links(table(spark, zip(signed), "fingerprint long")).collect()
    actual = reference_connected_components(
        len(fingerprints), (tuple(map(signed.index, link)) for link in links)
    )
    assert actual == groups(fingerprints, simhash.max_distance)


def test_manhattan_distance_of_segment_popcounts_is_hamming_lower_bound():
    left, right = np.random.default_rng(3).integers(0, 2**64, (2, 500), np.uint64)
    shifts = np.arange(0, 64, 2, np.uint64)
    popcounts = [
        np.bitwise_count(side[:, None] >> shifts & 3).astype(int)
        for side in (left, right)
    ]
    assert (
        manhattan_distance(left, right) == abs(popcounts[0] - popcounts[1]).sum(axis=1)
    ).all()
    assert (manhattan_distance(left, right) <= np.bitwise_count(left ^ right)).all()


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(4), 150_000)
    rows = [
        (5, None),
        (3, ""),
        (None, " \n"),
        (7, "One TWO"),
        (7, "One TWO"),
        (8, "one\ttwo"),
    ]
    rows += [
        (7, "É other"),
        (None, "nameless"),
        (9, long_text),
        (10, long_text + " more"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows), "fingerprint", "tiebreak")
    labels = Counter(
        (i, fp % 2**64, root) for i, fp, root in SimHash().label(docs).collect()
    )
    roots = [3, 3, 3, 7, 7, 7, 7, None, 9, 9]
    assert labels == Counter(
        (i, reference_simhash(text), root) for (i, text), root in zip(rows, roots)
    )
    deduplicated = SimHash().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        rows[i] for i in (1, 3, 6, 7, 8)
    )
    assert preserves_clashing_columns(deduplicated)


def test_handles_empty_input(spark):
    assert SimHash().label(make_documents(spark, [])).count() == 0
