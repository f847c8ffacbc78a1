"""Tests for token counts against encoding each full text directly with the tokenizer."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from seriesprep.llm.jobs import COUNTING_TOKENIZER_FILE, token_counts
from seriesprep.llm.token_counts import count_tokens, load_encoder
from tests.llm.corpus import (
    make_documents,
    preserves_clashing_columns,
    generate_text,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, read_pandas_table

FRAGMENTS = [*"    \n\t\r\0▁ \u0085 　́.'1é中😀", "the", "'s", "</s>", "<|endoftext|>"]


def reference_token_counts(filename, texts):
    if filename.endswith(".model"):
        tokenizer = SentencePieceProcessor(model_file=tokenizer_file(filename))
        return [len(tokenizer.encode(text or "")) for text in texts]
    tokenizer = Tokenizer.from_file(tokenizer_file(filename))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_counts_sample_document_tokens_without_shuffle(spark, medium_dir):
    docs = read_pandas_table(medium_dir, "documents").sort_values("doc_id")
    counts = reference_token_counts(COUNTING_TOKENIZER_FILE, docs.text)
    docs_with_counts = zip(docs.doc_id, docs.text, counts)
    expected = [(i, len(text.encode()), n, n > 4096) for i, text, n in docs_with_counts]
    result = token_counts(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result)
    assert collect_sorted_rows(result) == expected


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_handles_edge_case_rows_with_small_lookup_table_and_cache(spark, name):
    rng = Random(13)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(4000)]
    texts += [
        None,
        "",
        " ",
        "twice",
        "twice",
        generate_text(rng, 100_000, "cc"),
        "x" * 5000,
    ]
    docs = with_clashing_columns(make_documents(spark, enumerate(texts)), "n_tokens")
    counts_df = count_tokens(
        docs, tokenizer_file(name), table_entries=30, cache_entries=50
    )
    result = counts_df.orderBy("doc_id").collect()
    assert [row.n_tokens for row in result] == reference_token_counts(name, texts)
    assert preserves_clashing_columns(result)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_or_all_null_input(spark, rows):
    counts_df = count_tokens(
        make_documents(spark, rows), tokenizer_file(COUNTING_TOKENIZER_FILE)
    )
    assert collect_sorted_rows(counts_df) == [(*row, 0) for row in rows]


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        str(tmp_path / "whole.json")
    )
    with pytest.raises(ValueError, match="more than one word"):
        load_encoder(str(tmp_path / "whole.json"))
