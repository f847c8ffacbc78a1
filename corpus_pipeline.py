"""Five-stage pipeline that turns raw documents into an ordered training mix.

Each stage takes the session, the output of the previous stage, and the data directory. Stages
accept nulls in any column and duplicate rows, and return empty output for empty input. Extra columns
pass through unchanged regardless of name, except that the last stage overwrites the columns it adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from seriesprep.llm.common.rows import pack_rows, unpack_rows
from seriesprep.llm.common.scratch import ScratchStorage
from seriesprep.llm.common.texts import WORD_PATTERN, word_count
from seriesprep.llm.curriculum import training_order
from seriesprep.llm.decontamination import drop_leaks
from seriesprep.llm.jobs import load_language_vocabulary, read_corpus, plan_standard_mix
from seriesprep.llm.language_id import fit_languages, filter_by_language_score
from seriesprep.llm.simhash_dedup import SimHash
from seriesprep.llm.substring_dedup import remove_duplicate_substrings
from seriesprep.sources.folders import Folder

# Minimum duplicate substring length: about fifty words, long enough to exclude common phrases.
PASSAGE_BYTES = 300


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labels, and drop texts with no letters or no confident match.

    ``lang`` is unchanged, even if null. If no text is labelled, all texts with a letter are kept.
    """
    return filter_by_language_score(
        docs, fit_languages(docs, load_language_vocabulary())
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the smallest id per SimHash group."""
    return SimHash().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least ``PASSAGE_BYTES`` bytes, and update ``n_chars``.

    A document is dropped only if the removal leaves no words. Unaffected documents are unchanged.
    """
    deduped_df = remove_duplicate_substrings(
        pack_rows(docs, doc_id=col("doc_id"), text=col("text")), PASSAGE_BYTES
    )
    has_removed_spans = size("removed_spans") > 0
    return unpack_rows(
        deduped_df.where(~has_removed_spans | col("kept_text").rlike(WORD_PATTERN)),
        text=col("kept_text"),
        n_chars=when(has_removed_spans, length("kept_text")).otherwise(
            col("row.n_chars")
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited passage from the ``benchmark`` table."""
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the training mix, ordered by ``position``.

    Adds ``size``, ``source_size``, ``target``, ``epoch`` and ``position``. A null source is treated
    as a separate source, and documents with no words are never sampled.
    """
    return training_order(
        plan_standard_mix(docs, word_count(col("text")), ("doc_id", "text"))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage is checkpointed to Parquet, so losing an executor recomputes at most part of one
    stage. Only the final output is retained, in ``output_dir`` or else in a new directory under
    ``spark.checkpoint.dir``. Sorting its files by name gives the training order.
    """
    *cleaning_stages, (_, mix_stage) = STAGES
    path = Folder.for_output(spark, output_dir, "training_mix").path
    docs = read_corpus(spark, sf_dir)
    with ScratchStorage(spark, "corpus_stages") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        mix_stage(spark, docs, sf_dir).write.parquet(path)
    return spark.read.parquet(path)
