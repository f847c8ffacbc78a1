"""Merge-on-read Parquet tables with keyed updates whose cost scales with the size of the change.

Each change is written as a separate *layer*, and readers merge the layers by key. In every affected
partition, preceding layers that are not much larger than the new one are compacted into it. A
partition of ``n`` rows therefore has about ``log n`` layers, each row is rewritten at most that
many times, and a large partition is compacted only once its deltas are a sizable fraction of it.

A numbered manifest, committed last, lists the layers of each version. An interrupted job leaves the
previous version intact, and rerunning it completes the change. Only one writer may run at a time.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from seriesprep.operators.lookup import Lookup
from seriesprep.session import materialize
from seriesprep.sources.folders import Folder, CreatedPathTracker
from seriesprep.sources.snapshots import IncompleteSnapshotError

# Number of versions a writer retains, so that in-flight reads of an older version can finish.
RETAINED_VERSIONS = 3

_COMPACTION_RATIO = 2


@dataclass(frozen=True)
class _Manifest:
    """Version metadata. ``parts`` maps partitions to layers (oldest first) and row count bounds."""

    number: int
    schema: dict
    batch_id: int | None
    parts: dict[str, dict[str, int]]

    @property
    def file_name(self) -> str:
        return f"version-{self.number:010d}.json"

    @property
    def names(self) -> set[str]:
        """The names of this version's manifest file and layer folders."""
        return {self.file_name}.union(*self.parts.values())


class KeyedTable:
    """A table that uses ``combine`` to reduce all rows for a key to the current row.

    ``combine`` must accept its own output as input, and is only applied to changed keys.
    ``partition`` derives a calendar period from the keys, as a non-null date or number.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        partition: Column,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._folder = folder
        self._keys = tuple(keys)
        self._combine = combine
        self._part = partition.cast("string").alias("part")
        self._own = CreatedPathTracker()
        self._published = deque[_Manifest]()

    @property
    def version(self) -> int:
        """The number of commits, including the initial write."""
        manifest = self._manifest()
        return manifest.number if manifest else 0

    def create(self, df: DataFrame) -> None:
        """Write the initial version if the table does not exist yet."""
        if not self.version:
            layer = self._write(df)
            counts = self._count(
                self._folder.spark.read.schema(df.schema).parquet(layer.path)
            )
            parts = {part: {layer.name: n_rows} for part, n_rows in counts.items()}
            self._publish(_Manifest(1, df.schema.jsonValue(), None, parts))

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the partitions in ``touched_by``."""
        manifest = self._manifest()
        if manifest is None:
            raise IncompleteSnapshotError(
                f"nothing has been written to {self._folder.path} yet"
            )
        parts = manifest.parts if touched_by is None else self._count(touched_by)
        return self._resolve(
            manifest, {part: manifest.parts.get(part, ()) for part in parts}
        )

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Merge ``changes``, which must have at most one row per key.

        Empty input commits a version only if the table has none yet. Streaming jobs pass
        ``batch_id`` so that batches that were already merged are skipped.
        """
        current = self._manifest() or _Manifest(0, changes.schema.jsonValue(), None, {})
        if (
            batch_id is not None
            and current.batch_id is not None
            and batch_id <= current.batch_id
        ):
            return
        changes = materialize(changes)
        counts = self._count(changes)
        if current.number and not counts:
            return
        parts = {part: dict(layers) for part, layers in current.parts.items()}
        to_compact = {}
        for part in counts:
            layers, to_compact[part] = parts.setdefault(part, {}), []
            while (
                layers
                and layers[next(reversed(layers))] <= _COMPACTION_RATIO * counts[part]
            ):
                name, n_rows = layers.popitem()
                to_compact[part].insert(0, name)
                counts[part] += n_rows
        layer = self._write(self._resolve(current, to_compact, changes))
        for part, n_rows in counts.items():
            parts[part][layer.name] = n_rows
        batch_id = current.batch_id if batch_id is None else batch_id
        self._publish(_Manifest(current.number + 1, current.schema, batch_id, parts))

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, skipping no-op updates. Requires ``combine`` to select one row per key."""
        keys = Lookup.of(df.select(*self._keys), self._keys)
        existing = materialize(keys.attach(self.read(touched_by=df), "semi"))
        self.merge(self._combine(existing.unionByName(df)).subtract(existing))

    def leftovers(self) -> list[str]:
        """List the paths that the current version does not reference.

        A writer only deletes files it created, so the table owner must clean up after earlier runs.
        """
        referenced = manifest.names if (manifest := self._manifest()) else ()
        names = self._folder.file_names("{layer,version}-*")
        return [(self._folder / name).path for name in names if name not in referenced]

    def _resolve(
        self,
        manifest: _Manifest,
        layers: dict[str, Iterable[str]],
        changes: DataFrame | None = None,
    ) -> DataFrame:
        """Merge the given layers of each partition. Unchanged base rows bypass the aggregation."""
        spark = self._folder.spark
        schema = StructType.fromJson(manifest.schema)
        base_paths, delta_paths = [], []
        for part, names in layers.items():
            paths = [(self._folder / name / f"part={part}").path for name in names]
            base_paths, delta_paths = base_paths + paths[:1], delta_paths + paths[1:]
        base, deltas = (
            spark.read.schema(schema).parquet(*paths)
            for paths in (base_paths, delta_paths)
        )
        if changes is not None:
            deltas = deltas.unionByName(changes, allowMissingColumns=True)
        elif not delta_paths:
            return base
        if not base_paths:
            return deltas
        changed_keys = Lookup.of(deltas.select(*self._keys), self._keys)
        combined = self._combine(changed_keys.attach(base, "semi").unionByName(deltas))
        return changed_keys.attach(base, "anti").unionByName(combined)

    def _manifest(self) -> _Manifest | None:
        names = self._folder.file_names("version-*.json")
        return _Manifest(**self._folder.read_json(names[-1])) if names else None

    def _count(self, df: DataFrame) -> dict[str, int]:
        return dict(df.groupBy(self._part).count().collect())

    def _write(self, df: DataFrame) -> Folder:
        layer = self._own.new(self._folder, "layer")
        df = df.select("*", self._part).hint("rebalance", "part")
        df.write.parquet(layer.path, partitionBy="part")
        return layer

    def _publish(self, manifest: _Manifest) -> None:
        self._own.reserve(self._folder / manifest.file_name)
        self._folder.publish_json(manifest.file_name, asdict(manifest))
        self._published.append(manifest)
        if len(self._published) > RETAINED_VERSIONS:
            for name in self._published.popleft().names - self._published[0].names:
                self._own.discard(self._folder / name)
