"""Text scoring with a context-tree weighting model and a word-unigram baseline."""

from __future__ import annotations

from math import log2, log10

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from seriesprep.llm.common.rows import ROW_KEY, pack_rows, row_key, unpack_rows
from seriesprep.llm.common.scratch import ScratchStorage
from seriesprep.llm.context_tree import weigh_contexts
from seriesprep.llm.text_units import ByteGrams, Words, count_units, sum_unit_values
from seriesprep.session import materialize

_PSEUDO_COUNT = 0.5


def score_texts(
    docs: DataFrame,
    is_training: Column,
    *,
    depth: int = 4,
    id_column: str = "doc_id",
    text: str = "text",
    broadcast_units: int = 1_000_000,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Texts are tokenized into ASCII-lowercased words plus an end-of-text token. A null, empty or
    blank text has only that token. All rows are preserved, each duplicate counts in training, and
    ids may be null or non-unique. These columns are added, overwriting any of the same name:

    - ``score``: the log10 probability under context-tree weighting with ``depth`` bytes of context.
    - ``bits_per_byte``: the same score as a code length; 8 if there is no training data.
    - ``base_score``: the log10 probability under a unigram model with add-0.5 smoothing.
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (training total).

    The models are tables that grow with the corpus. ``broadcast_units`` limits how much of each is
    broadcast and does not affect the result.
    """
    rows = pack_rows(docs, **row_key(id_column, text))
    texts = pack_rows(
        docs, **row_key(id_column, text), text=col(text), is_training=is_training
    )
    texts = texts.drop("row").fillna({"is_training": False})
    with ScratchStorage(docs.sparkSession, "scores") as scratch:
        baseline_scores = _baseline_scores(texts, scratch, broadcast_units)
        tree_scores = _tree_scores(texts, depth, scratch, broadcast_units)
        scores = materialize(baseline_scores.join(tree_scores, ROW_KEY))
    return unpack_rows(rows.join(scores, ROW_KEY), *scores.drop(*ROW_KEY).columns)


def _tree_scores(
    texts: DataFrame, depth: int, scratch: ScratchStorage, broadcast_units: int
) -> DataFrame:
    units = ByteGrams(depth)
    train_counts = count_units(texts.where("is_training"), units)
    held_out_ngrams = count_units(texts.where("NOT is_training"), units).withColumn(
        "count", lit(0)
    )
    counts = scratch.store(
        train_counts.union(held_out_ngrams)
        .groupBy("unit")
        .agg(F.sum("count").alias("count"))
    )
    ngram_scores = scratch.store(weigh_contexts(counts, depth))
    scores = sum_unit_values(
        texts, units, ngram_scores, scratch, broadcast_units
    ).select(
        *ROW_KEY,
        col("total").alias("score"),
        (-log2(10) * col("total") / col("n_units")).alias("bits_per_byte"),
    )
    return scratch.store(scores)


def _baseline_scores(
    texts: DataFrame, scratch: ScratchStorage, broadcast_units: int
) -> DataFrame:
    """Score all tokens as out-of-vocabulary, then add a count-based adjustment for known ones."""
    counts = scratch.store(count_units(texts.where("is_training"), Words()))
    n_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    oov_log_prob = log10(_PSEUDO_COUNT / (n_tokens + _PSEUDO_COUNT * (vocab_size + 1)))
    adjustments = counts.withColumn("value", F.log10(1 + col("count") / _PSEUDO_COUNT))
    scores = sum_unit_values(
        texts, Words(), adjustments, scratch, broadcast_units
    ).select(
        *ROW_KEY,
        col("n_units").alias("n_tokens"),
        col("n_found").alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (oov_log_prob * col("n_units") + col("total")).alias("base_score"),
    )
    return scratch.store(scores)
