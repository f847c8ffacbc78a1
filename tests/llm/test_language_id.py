"""Tests for language identification: the lattice against exhaustive enumeration, and held-out accuracy."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from seriesprep.llm.common.texts import TextBuffer
from seriesprep.llm.jobs import load_language_vocabulary, predicted_languages
from seriesprep.llm.language_id import (
    Lattice,
    Vocabulary,
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    preserves_clashing_columns,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import as_pandas, read_pandas_table, values

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(7)
    rows = [
        (generate_text(rng, 50, language), language)
        for language in SYLLABLES
        for _ in range(40)
    ]
    rows += [(None, "aa"), ("12 34", "digits"), (generate_text(rng, 50), None)]
    return fit_languages(
        table(spark, rows, LABELLED_SCHEMA),
        load_language_vocabulary(),
        texts_per_language=20,
    )


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary([b"ab", b"ba", b" a", b"aba", b" abab", b"bb", b"b a"])
    log_weights = np.log(np.random.default_rng(8).random(len(vocabulary.pieces)))
    words = [b"ababa", b"b", b"abbabab\xff"]
    lattice = Lattice(
        vocabulary, TextBuffer.of(pa.array([word + b" " for word in words]))
    )
    log_likelihoods, reference_counts = [], Counter()
    for word in words:
        paths = list(enumerate_segmentations(b" " + word, vocabulary.pieces))
        log_likelihoods.append(
            math.log(sum(math.exp(log_weights[path].sum()) for path in paths))
        )
        for path in paths:
            for piece_id in path:
                reference_counts[piece_id] += math.exp(
                    log_weights[path].sum() - log_likelihoods[-1]
                )
    assert lattice.log_likelihoods(log_weights[:, None])[:, 0] == pytest.approx(
        log_likelihoods
    )
    posterior_counts = np.bincount(
        lattice.pieces, lattice.edge_posteriors(log_weights[lattice.pieces])
    )
    assert posterior_counts[list(reference_counts)] == pytest.approx(
        list(reference_counts.values())
    )


def test_held_out_accuracy(spark, medium_dir):
    docs = as_pandas(predicted_languages(spark, medium_dir)).merge(
        read_pandas_table(medium_dir, "documents")
    )
    assert len(docs) == 1000 and docs.score.between(0, 1).all()
    held_out = docs[docs.held_out & (docs.lang_pred != "und")]
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() > 0.97


def test_handles_edge_case_rows(spark, model):
    rng = Random(9)
    mixed_language_text = (
        generate_text(rng, 300, "aa") + " " + generate_text(rng, 100_000, "cc")
    )
    unspaced_text = generate_text(rng, 3000, "bb").replace(" ", "")
    texts = [
        None,
        "",
        "12 + 3",
        "KARI TOMU",
        "KARI TOMU",
        mixed_language_text,
        unspaced_text,
    ]
    docs = with_clashing_columns(make_documents(spark, enumerate(texts)), "SCORE")
    result = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in result] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "cc",
        "bb",
    ]
    assert [row.score for row in result] == pytest.approx(
        [0, 0, 0, 1, 1, 1, 1], abs=1e-3
    )
    assert preserves_clashing_columns(result)
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and values(
        filtered_df, "doc_id", "doc_id"
    ) == [3, 4, 5, 6]
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_rejects_script_unseen_in_training(spark, model):
    docs = make_documents(
        spark, [(1, "καμου ριτο νεσα λοπι"), (2, "kamu rito νεσα lopi")]
    )
    scores = values(identify_languages(docs, model), "score", "doc_id")
    assert scores == pytest.approx([0, 1], abs=0.01)
    assert values(filter_by_language_score(docs, model), "doc_id", "doc_id") == [2]


def test_tie_is_broken_alphabetically_and_rejected_as_low_confidence(spark):
    rows = [("same words", language) for language in ("zz", "mm", "yy")]
    model = fit_languages(
        table(spark, rows, LABELLED_SCHEMA), Vocabulary([]), iterations=1
    )
    docs = make_documents(spark, [(1, "same")])
    assert identify_languages(docs, model).first()[2:] == ("mm", pytest.approx(1 / 3))
    assert filter_by_language_score(docs, model).count() == 0


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_languages(
        table(spark, [("words", None)], LABELLED_SCHEMA), Vocabulary([])
    )
    docs = make_documents(spark, [(1, "words"), (2, "?")])
    assert values(identify_languages(docs, model), "lang_pred", "doc_id") == [
        "und",
        "und",
    ]
    assert values(filter_by_language_score(docs, model), "doc_id", "doc_id") == [1]
