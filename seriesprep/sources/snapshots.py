"""Snapshots: output tables with a commit marker that distinguishes complete from partial writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation
from pyspark.sql.types import ArrayType, StructType

from seriesprep.operators.columns import aliased
from seriesprep.operators.lookup import Lookup
from seriesprep.session import run_concurrently
from seriesprep.sources import csv_files
from seriesprep.sources.folders import Folder

MARKER_FILE = "_snapshot.json"

# Overlapping sequences share long runs that Zstandard compresses well but dictionary encoding
# obscures. Pages are compressed independently, and the 1 MB default fits fewer than 200 sequences.
_ARRAY_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.enable.dictionary": "false",
    "parquet.page.size": str(8 * 2**20),
}
# Readings have low cardinality and fit a small dictionary. Derived values overflow it and fall back
# to plain encoding, which compresses better than a large dictionary plus its indexes.
_FLAT_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(32 * 2**10)}


class IncompleteSnapshotError(RuntimeError):
    """Raised when a requested snapshot has not been committed."""


class Snapshot:
    """A named table in a folder, stored as Parquet or as CSV with a header.

    A commit marker with the schema and writer metadata is written after the data, and a snapshot
    without one is never read. An ownership marker (claim) is written next to the folder before the
    data, to prevent overwriting folders that are not snapshots.
    """

    def __init__(self, parent: Folder, name: str):
        self.folder = parent / name
        self._claim = f"_claims/{self.folder.name}"

    @property
    def paths(self) -> tuple[Folder, Folder]:
        """The paths created by a write: the data folder and the ownership marker."""
        return self.folder, self.folder.parent / self._claim

    @property
    def is_started(self) -> bool:
        """Whether a snapshot write has ever started at this path."""
        return self.folder.parent.contains(self._claim)

    @property
    def is_finished(self) -> bool:
        """Whether the snapshot has been committed."""
        return self.folder.contains(MARKER_FILE)

    @property
    def notes(self) -> dict[str, Any]:
        """The custom metadata stored with the snapshot."""
        return self._marker()["notes"]

    @property
    def counts(self) -> dict[str, int]:
        """The values of the ``counters`` observed during the write."""
        return self._marker().get("counts", {})

    def write(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        free_text: bool = False,
        notes: dict[str, Any] | None = None,
        counters: Mapping[str, Column] | None = None,
        compress_csv: bool = False,
    ) -> Snapshot:
        """Write ``df``, overwriting any existing snapshot with this name.

        Set ``free_text`` if CSV values may contain line breaks. ``counters`` are integer aggregates
        observed during the write and stored in the commit marker. ``compress_csv`` produces
        ``.csv.gz`` files, each with a header.
        """
        if not self.is_started:
            if self.folder.parent.contains(self.folder.name) and not self.is_finished:
                raise FileExistsError(
                    f"{self.folder.path} exists and is not a snapshot"
                )
            self.folder.parent.write_text(self._claim, "")
        if partition_by:
            # Rebalance to avoid small files while still splitting oversized partitions.
            df = df.hint("rebalance", *partition_by)
        write_opts, read_opts = _parquet_options(df), {}
        if file_format == "csv":
            compression = csv_files.COMPRESSED_OPTIONS if compress_csv else {}
            write_opts = csv_files.WRITE_OPTIONS | compression
            read_opts = csv_files.READ_OPTIONS | (
                csv_files.FREE_TEXT_OPTIONS if free_text else {}
            )
        observation = Observation()
        df = df.observe(observation, *aliased(counters)) if counters else df
        df.write.save(
            self.folder.path, file_format, "overwrite", list(partition_by), **write_opts
        )
        marker = {
            "format": file_format,
            "options": read_opts,
            "schema": df.schema.jsonValue(),
            "notes": notes or {},
            "counts": (
                {name: n or 0 for name, n in observation.get.items()}
                if counters
                else {}
            ),
        }
        self.folder.publish_json(MARKER_FILE, marker)
        return self

    def reader(self) -> DataFrameReader:
        """Return a reader configured with the snapshot's format and schema."""
        marker = self._marker()
        reader = self.folder.spark.read.format(marker["format"]).options(
            **marker["options"]
        )
        return reader.schema(StructType.fromJson(marker["schema"]))

    def read(self) -> DataFrame:
        """Read the snapshot using the schema it was written with."""
        return self.reader().load(self.folder.path)

    def _marker(self) -> dict[str, Any]:
        if not self.is_finished:
            raise IncompleteSnapshotError(f"no finished snapshot in {self.folder.path}")
        return self.folder.read_json(MARKER_FILE)


def _parquet_options(df: DataFrame) -> dict[str, str]:
    has_arrays = any(isinstance(field.dataType, ArrayType) for field in df.schema)
    return _ARRAY_OPTIONS if has_arrays else _FLAT_OPTIONS


def save(
    df: DataFrame, folder: Folder, name: str, file_format: str = "parquet", **how: Any
) -> DataFrame:
    """Write a snapshot and read it back, truncating the lineage for downstream steps."""
    return Snapshot(folder, name).write(df, file_format, **how).read()


def save_snapshots(
    folder: Folder, tables: dict[str, DataFrame], file_format: str = "parquet"
) -> list[DataFrame]:
    """Run ``save`` on multiple tables concurrently."""
    writes = (
        partial(save, df, folder, name, file_format) for name, df in tables.items()
    )
    return run_concurrently(folder.spark, *writes)


def save_lookup(lookup: Lookup, folder: Folder, name: str) -> Lookup:
    """Write fitted statistics as a snapshot and return a lookup backed by it."""
    metadata = {"keys": lookup.keys, "max_bytes": lookup.max_bytes}
    Snapshot(folder, name).write(lookup.table, notes=metadata)
    return load_lookup(folder, name)


def load_lookup(folder: Folder, name: str) -> Lookup:
    """Load the statistics written by ``save_lookup``."""
    snapshot = Snapshot(folder, name)
    metadata = snapshot.notes
    return Lookup(snapshot.read(), tuple(metadata["keys"]), metadata["max_bytes"])


def load_or_fit_lookup(fit: Callable[[], Lookup], folder: Folder, name: str) -> Lookup:
    """Load the saved statistics, or fit and save them if they do not exist yet."""
    is_saved = Snapshot(folder, name).is_finished
    return load_lookup(folder, name) if is_saved else save_lookup(fit(), folder, name)
