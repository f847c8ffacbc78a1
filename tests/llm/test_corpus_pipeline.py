"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    preserves_clashing_columns,
    generate_text,
    table,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a data directory and the expected text of each document that reaches source mixing."""
    rng = Random(21)
    data_dir = tmp_path_factory.mktemp("corpus")
    shared_passage = generate_text(rng, 90)
    benchmark_text = generate_text(rng, 25)
    original_text = generate_text(rng, 3000)
    clean_texts = {
        i: generate_text(rng, 80, ("aa", "bb")[i % 2]) for i in range(20)
    } | {20: original_text}
    texts = clean_texts | {21: original_text + " ka", 22: "12 34", 23: None, 24: ""}
    overlapping_texts = {
        26: f"{generate_text(rng, 90)}!{shared_passage}(to",
        28: f"ne?{shared_passage}){generate_text(rng, 90)}",
    }
    texts |= overlapping_texts | {30: f"kamu {benchmark_text} rito"}
    rows = [(i, t, ("aa", "bb")[i % 2], None, len(t or "")) for i, t in texts.items()]
    rows += [rows[0], (None, "mune salo pivek", None, None, None)]
    docs_df = with_clashing_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "score", "leaks", "kept_text"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    deduplicated_texts = {
        i: text.replace(shared_passage, "") for i, text in overlapping_texts.items()
    }
    return str(data_dir), clean_texts | deduplicated_texts | {None: "mune salo pivek"}


def test_each_stage_removes_only_its_injected_case(spark, planted):
    data_dir, expected = planted
    samples = corpus_pipeline.run(spark, data_dir).collect()
    first_epoch = [sample for sample in samples if sample.epoch == 0]
    assert len(expected) == len(first_epoch) < len(samples)
    assert {sample.doc_id: sample.text for sample in first_epoch} == expected
    assert all(
        sample.n_chars == len(sample.text)
        for sample in samples
        if sample.doc_id is not None
    )
    assert preserves_clashing_columns(samples)
    assert {(sample.score, sample.leaks, sample.kept_text) for sample in samples} == {
        ("own",) * 3
    }


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2], ids=["empty", "all_null"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_or_all_null_input(spark, planted, name, stage, rows):
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    result_df = stage(spark, docs_df, planted[0])
    expected_count = {
        "simhash_dedup": 1,
        "suffix_array_dedup": 2,
        "decontamination": 2,
    }.get(name, 0)
    assert len(result_df.collect()) == (expected_count if rows else 0)
    assert result_df.dtypes[: 5 if name == "source_mixing" else None] == docs_df.dtypes
