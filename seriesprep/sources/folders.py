"""Folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from seriesprep.session import get_checkpoint_dir


@dataclass(frozen=True)
class Folder:
    """A folder with minimal file I/O for markers and logs. Data is read and written by Spark."""

    spark: SparkSession
    path: str

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None, job_name: str) -> Folder:
        """Return the folder at ``path``, defaulting to a unique one in the checkpoint directory."""
        if path is not None:
            return cls(spark, str(path))
        return cls(spark, get_checkpoint_dir(spark)) / f"{job_name}-{uuid.uuid4().hex}"

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(self.spark, posixpath.dirname(self.path.rstrip("/")) or ".")

    def contains(self, pattern: str) -> bool:
        """Return whether any path under the folder matches a glob pattern."""
        return bool(self._matches(pattern))

    def file_names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and folders matching a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        file_system, path = self._locate(name)
        stream = file_system.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file."""
        self.write_text(name, json.dumps(content))

    def publish_json(self, name: str, content: Any) -> None:
        """Create a small JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_json(temp_name, content)
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file in this folder. The target must not already exist."""
        file_system, target = self._locate(new_name)
        if not file_system.rename(self._locate(name)[1], target):
            raise OSError(f"could not publish {new_name} in {self.path}")

    def _matches(self, pattern: str) -> list:
        file_system, path = self._locate(pattern)
        return list(file_system.globStatus(path) or [])

    def _locate(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path((self / name).path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class CreatedPathTracker:
    """Tracks the paths a job creates, so that cleanup never deletes pre-existing data."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def new(self, parent: Folder, prefix: str) -> Folder:
        """Reserve and return a unique folder path under ``parent``."""
        return self.reserve(parent / f"{prefix}-{uuid.uuid4().hex}")

    def reserve(self, folder: Folder) -> Folder:
        """Track a folder or file as created by this job, unless it already exists."""
        file_system, path = folder.parent._locate(folder.name)
        if not file_system.exists(path):
            self._made.add(folder.path)
        return folder

    def discard(self, folder: Folder) -> None:
        """Delete ``folder`` only if this job created it."""
        if folder.path in self._made:
            file_system, path = folder.parent._locate(folder.name)
            file_system.delete(path, True)
            self._made.remove(folder.path)
