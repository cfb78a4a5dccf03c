"""Folders and small control files on any file system that Spark is configured for."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

# File systems where a rename is atomic and fails if the destination exists.
ATOMIC_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "abfs", "abfss", "ofs", "o3fs")


@dataclass(frozen=True)
class Folder:
    """A folder path, which need not exist yet. ``folder / "name"`` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self) -> list[str]:
        """List the folder's entry names in sorted order, excluding hidden files."""
        folder_path = self._hadoop_path(self.path)
        if not self._file_system.exists(folder_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(folder_path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def create(self) -> None:
        """Create the folder and its parents."""
        self._file_system.mkdirs(self._hadoop_path(self.path))

    @contextmanager
    def temporary_child(self) -> Iterator[Folder]:
        """Yield a uniquely named subfolder and delete it on exit."""
        child = self / f"temporary-{uuid4().hex}"
        try:
            yield child
        finally:
            self._file_system.delete(self._hadoop_path(child.path), True)

    def move_to(self, target: Folder) -> None:
        """Rename the folder, so that all its files appear at the target at once."""
        if not self._file_system.rename(
            self._hadoop_path(self.path), self._hadoop_path(target.path)
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON control file."""
        stream = self._file_system.open(self._hadoop_path(self.path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: dict) -> None:
        """Create or overwrite a JSON control file. Assumes a single writer."""
        stream = self._file_system.create(self._hadoop_path(self.path, name), True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> bool:
        """Atomically create a JSON control file if absent. Only the caller that creates it gets True."""
        temp_name = f".draft-{uuid4().hex}"
        self.write_json(temp_name, content)
        temp_path = self._hadoop_path(self.path, temp_name)
        temp_uri = self._file_system.resolvePath(temp_path).toUri()
        try:
            if temp_uri.getScheme() in ATOMIC_RENAME_SCHEMES:
                return self._file_system.rename(
                    temp_path, self._hadoop_path(self.path, name)
                )
            if temp_uri.getScheme() != "file":
                raise OSError(
                    f"{temp_uri.getScheme()} cannot create a file only if it is absent, as commits need"
                )
            # A local rename overwrites an existing destination, whereas a hard link fails.
            os.link(
                temp_uri.getPath(),
                os.path.join(os.path.dirname(temp_uri.getPath()), name),
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._file_system.delete(temp_path, False)

    def modified_at(self, name: str) -> datetime | None:
        """Return a file's modification time, or None if it does not exist."""
        file_path = self._hadoop_path(self.path, name)
        if not self._file_system.exists(file_path):
            return None
        millis = self._file_system.getFileStatus(file_path).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
