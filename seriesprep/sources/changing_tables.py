"""Append-only Parquet tables and versioned state, stored as numbered snapshots.

Existing files are immutable: each change writes a new snapshot, which becomes visible on commit.
A table therefore stays readable if a job is interrupted, and rerunning the job completes the
change. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesprep.sources.folders import Folder, CreatedPathTracker
from seriesprep.sources.snapshots import Snapshot, IncompleteSnapshotError


class SnapshotVersions:
    """Consecutively numbered snapshot versions in a folder.

    If ``keep`` is set, a writer deletes a version it created once that many newer versions exist.
    """

    def __init__(self, parent: Folder, name: str, keep: int | None = None):
        self.folder = parent / name
        self._keep = keep
        self._own = CreatedPathTracker()
        self._first: int | None = None
        self._next = 0

    def __getitem__(self, version: int) -> Snapshot:
        return Snapshot(self.folder, f"{version:010d}")

    def finished(self, before: int | None = None) -> range:
        """Return the committed versions, listing the folder once and then probing for new ones."""
        if self._first is None and (names := self.folder.file_names("[0-9]*")):
            self._first, self._next = int(names[0]), int(names[-1])
        while self[self._next].is_finished:
            self._next += 1
        return range(
            self._first or 0, self._next if before is None else min(before, self._next)
        )

    def next_number(self) -> int:
        """Return the version number following the latest committed snapshot."""
        return self.finished().stop

    def latest(self, before: int | None = None) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        versions = self.finished(before)
        return self[versions[-1]] if versions else None

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or raise ``IncompleteSnapshotError``."""
        snapshot = self.latest()
        if snapshot is None:
            raise IncompleteSnapshotError(
                f"nothing has been written to {self.folder.path} yet"
            )
        return snapshot

    def write_once(
        self, df: DataFrame, version: int, notes: dict[str, Any] | None = None
    ) -> None:
        """Write snapshot ``version``, unless an earlier attempt already committed it."""
        if self[version].is_finished:
            return
        for path in self[version].paths if self._keep else ():
            self._own.reserve(path)
        self[version].write(df, notes=notes)
        for path in self[version - self._keep].paths if self._keep else ():
            self._own.discard(path)


class AppendTable:
    """An append-only table that writes each batch ID exactly once.

    Rows may have a non-null timestamp column (``stamp``), which must be equal for rows with the
    same key. Each batch records the running maximum timestamp, so key lookups can skip batches that
    predate the earliest incoming row.
    """

    def __init__(self, parent: Folder, name: str):
        self._batches = SnapshotVersions(parent, name)

    @property
    def exists(self) -> bool:
        """Whether at least one batch has been committed."""
        return bool(self._batches.finished())

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID below ``before``."""
        return self._read(self._batches.finished(before))

    def append(self, df: DataFrame, batch_id: int, max_ts: str | None = None) -> None:
        """Append a batch idempotently. ``max_ts`` is its maximum timestamp, as a string."""
        previous = self._batches.latest(before=batch_id)
        max_ts = max(max_ts or "", previous.notes.get("newest", "") if previous else "")
        self._batches.write_once(df, batch_id, {"newest": max_ts})

    def unseen(
        self,
        df: DataFrame,
        keys: Sequence[str],
        min_ts: str | None,
        before: int | None = None,
    ) -> DataFrame:
        """Return rows with new keys. ``min_ts`` is the minimum timestamp in ``df``, or None."""
        prior_ids = reversed(self._batches.finished(before)) if min_ts else ()
        batch_ids = list(
            takewhile(lambda n: self._batches[n].notes["newest"] >= min_ts, prior_ids)
        )
        if not batch_ids:
            return df
        return df.join(self._read(batch_ids), list(keys), "anti").select(*df.columns)

    def append_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        stamp: str,
        batch_id: int | None = None,
    ) -> DataFrame:
        """Deduplicate by key within and across batches, then append and return the new rows."""
        batch_id = self._batches.next_number() if batch_id is None else batch_id
        min_ts, max_ts = df.agg(
            F.min(stamp).cast("string"), F.max(stamp).cast("string")
        ).first()
        new_rows = self.unseen(df.dropDuplicates(list(keys)), keys, min_ts, batch_id)
        self.append(new_rows, batch_id, max_ts)
        return self._batches[batch_id].read()

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        paths = [self._batches[batch_id].folder.path for batch_id in batch_ids]
        return self._batches.current().reader().load(paths)
