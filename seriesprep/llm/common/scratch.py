"""Temporary storage for intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesprep.session import get_checkpoint_dir
from seriesprep.sources.folders import Folder, CreatedPathTracker

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchStorage:
    """Compressed tables that survive executor loss and are deleted when the ``with`` block exits.

    Any result needed after the block must be materialized inside it.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._own = CreatedPathTracker()
        self._folder = self._own.new(Folder(spark, get_checkpoint_dir(spark)), name)

    def __enter__(self) -> ScratchStorage:
        return self

    def __exit__(self, *_: object) -> None:
        self._own.discard(self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, so that it is computed only once.

        Its shuffle files are cleaned up immediately because they are never read again.
        """
        path = self._own.new(self._folder, "table").path
        previous_setting = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return self._spark.read.schema(df.schema).parquet(path)
