"""Helpers for broadcasting models and running Python functions over Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seriesprep.llm.common.arrays import find_runs

Kernel = Callable[[pa.RecordBatch], Iterable[Sequence]]

_ROWS_PER_BATCH = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB, unless the session already configures a size.

    Each batch is buffered several times in both the JVM and Python, and text data reaches the
    default limit of 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with its class. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch.

    The kernel yields zero or more output batches, each a sequence of columns matching ``schema``.
    """
    return map_partitions(
        df, lambda batches: (out for b in batches for out in kernel(b)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Like ``map_batches``, but each batch contains complete groups, sorted by ``keys``.

    The keys must be numeric and non-null, and the caller must bound the group sizes.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in _rebatch_by_group(batches, keys):
            yield from kernel(batch)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but call ``kernel`` once per partition with an iterator of batches."""
    set_default_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, kernel: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``kernel`` as row tuples, in small chunks to limit memory."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                columns = batch.slice(start, _ROWS_PER_BATCH).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        results = iter(kernel(iter_rows(batches)))
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield list(zip(*rows))

    return map_partitions(df, process_partition, schema)


def numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list:
    """Return the named columns as NumPy arrays. They must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Align sorted batches to group boundaries by carrying each last group into the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_runs(*numpy_columns(batch, *keys))[0][-1]
        pending = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from pending


class _Pickled:
    """Wrapper around pickled bytes that deserializes directly to the original object."""

    def __init__(self, pickled: bytes) -> None:
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
