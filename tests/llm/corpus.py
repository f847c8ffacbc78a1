"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka ri to mu ne sa lo pi vek dur".split(),
    "bb": "ße ü öl chen wä tz ung pf bor gei".split(),
    "cc": "да не ск ов при ли то ма шу вы".split(),
}
MANY_PARTITIONS_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
INTERNAL_COLUMN_NAMES = (
    "row",
    "id",
    "id_hash",
    "spans",
    "data",
    "order",
    "language",
    "area",
    "a.b",
)


def generate_text(rng: Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns and ``output_cols``."""
    return df.select(
        "*",
        *(lit("own").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *output_cols)),
    )


def preserves_clashing_columns(rows: Iterable) -> bool:
    return all(row[name] == "own" for row in rows for name in INTERNAL_COLUMN_NAMES)


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
