"""Report jobs that run on a data directory, one for each corpus operator.

The directory contains these Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars),
``embeddings`` (vec_id, embedding), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html)
and ``conversations`` (conv_id, turn, role, text). Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
)

from seriesprep.llm.chat_format import format_chats, with_text_parts
from seriesprep.llm.common.texts import word_count
from seriesprep.llm.curriculum import Schedule, plan_mix, training_order
from seriesprep.llm.decontamination import flag_leaks
from seriesprep.llm.embedding_dedup import link_embeddings
from seriesprep.llm.language_id import Vocabulary, fit_languages, identify_languages
from seriesprep.llm.lm_scoring import score_texts
from seriesprep.llm.simhash_dedup import SimHash
from seriesprep.llm.substring_dedup import remove_duplicate_substrings
from seriesprep.llm.token_counts import count_tokens
from seriesprep.llm.warc import read_warc, resolve_revisits, write_warc
from seriesprep.session import materialize
from seriesprep.sources.folders import Folder
from seriesprep.sources.tables import get_table_path

LANGUAGE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# Mean weights are 5, 2 and 1. Training shifts from high-weight sources towards low-weight ones.
CURRICULUM = (Schedule.ramp(6.5, 3.5), Schedule.ramp(2, 2), Schedule.ramp(0.25, 1.75))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's link count, component and ``kept`` flag at cosine similarity 0.9."""
    return link_embeddings(read_corpus(spark, data_dir, "embeddings"))


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, with 25% ``held_out`` from training for evaluation."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _in_fold(2, n_folds=4))
    model = fit_languages(
        docs.where("NOT held_out"), load_language_vocabulary(tokenizer_dir)
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400 bytes or more and report the result for each document.

    The report includes the number of bytes and spans removed, and a digest of the remaining bytes.
    """
    docs = remove_duplicate_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return docs.select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        (_n_bytes() - length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the first id in its near-duplicate group."""
    groups = SimHash().label(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``plan_standard_mix`` samples per document, in order of first use."""
    sizes = read_corpus(spark, data_dir).withColumn("size", word_count(col("text")))
    plan = plan_standard_mix(
        materialize(sizes.select("doc_id", "source", "size")), col("size")
    )
    plan = plan.withColumn("taken", col("size") * F.size("positions"))
    first_epoch = training_order(plan, keep_undrawn=True).where(
        "coalesce(epoch, 0) = 0"
    )
    return first_epoch.select(
        "doc_id", "size", "source_size", "target", "taken", "position"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER_FILE)
    return count_tokens(read_corpus(spark, data_dir), tokenizer_path).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with a loss mask."""
    return format_chats(with_text_parts(read_corpus(spark, data_dir, "conversations")))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood given the rest of the corpus, with 20% ``held_out``."""
    docs = read_corpus(spark, data_dir)
    docs = docs.select("doc_id", "text", _in_fold(1, n_folds=5).alias("held_out"))
    return score_texts(docs, is_training=~col("held_out")).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and how many benchmark items it matches."""
    docs = flag_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return docs.select(
        "doc_id", "is_contaminated", F.size("leaks").cast("long").alias("n_items")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive in ``output``, read it back and report each page's record."""
    archive_path = Folder.for_output(spark, output, "warc").path
    write_warc(read_corpus(spark, data_dir, "pages"), archive_path)
    n_bytes = length("payload").cast("long")
    stats = {"payload_bytes": n_bytes, "payload_digest": sha1("payload")}
    records = materialize(
        read_warc(spark, archive_path).withColumns(stats).drop("payload", "url")
    )
    records = resolve_revisits(records, list(stats))
    return records.select("page_id", *stats, "record_type", "refers_to")


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(spark, data_dir, table))


def load_language_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary used for language identification."""
    return Vocabulary.from_ranks(
        _tokenizer_path(tokenizer_dir, LANGUAGE_VOCABULARY_FILE)
    )


def plan_standard_mix(
    docs: DataFrame, size: Column, identity: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Plan a training mix of 150% of the corpus size, with at most two epochs.

    The ``CURRICULUM`` schedules are assigned to sources round-robin.
    """
    return plan_mix(
        docs,
        lambda sources: dict(zip(sources, cycle(CURRICULUM))),
        budget_ratio=1.5,
        max_epochs=2,
        size=size,
        identity=identity,
    )


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. The split is deterministic and skips null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _n_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")
