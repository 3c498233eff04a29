"""Path operations on any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import os
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


class ContentSummary(NamedTuple):
    files: int
    bytes: int


class Folder:
    """A Hadoop path wrapper with the metadata operations needed to publish outputs."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        if not path:
            raise ValueError("a folder path is required")
        self.spark = spark
        self.path = os.fspath(path).rstrip("/") or "/"

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, _PATH_CLASS)(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._location).toString()

    @property
    def escaped_uri(self) -> str:
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    @property
    def escaped_path(self) -> str:
        """The path without scheme and host, escaped as in Spark's ``_metadata.file_path``."""
        return self._files.makeQualified(self._location).toUri().getRawPath()

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def beside(self, sibling_dir: str) -> Folder:
        """Return the matching path in a sibling folder: ``a/b`` becomes ``a/<sibling_dir>/b``."""
        parent, _, name = self.uri.rpartition("/")
        return Folder(self.spark, f"{parent}/{sibling_dir}/{name}")

    def overlaps(self, other: Folder) -> bool:
        """Return whether the two folders are the same or one contains the other."""
        self_prefix = f"{self.uri}/"
        other_prefix = f"{other.uri}/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def contents(self) -> ContentSummary:
        """Return the path's recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._location)
        return ContentSummary(summary.getFileCount(), summary.getLength())

    def modified(self) -> int:
        """Return the modification time of the path itself, in epoch milliseconds."""
        return self._files.getFileStatus(self._location).getModificationTime()

    def subfolders(self) -> list[str]:
        entries = self._files.listStatus(self._location)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def children(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def matches(self) -> list[Folder]:
        """Expand this path as a glob pattern and return the matching paths."""
        entries = self._files.globStatus(self._location) or []
        return [Folder(self.spark, entry.getPath().toString()) for entry in entries]

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete the path recursively. Use only on paths the caller created in the same run."""
        self._files.delete(self._location, True)

    def write_note(self, name: str, text: str = "") -> None:
        """Write a marker or a small text file into the folder."""
        stream = self._files.create((self / name)._location, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
