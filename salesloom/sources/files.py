"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# These file systems expose partial writes, but support an atomic link or rename that never
# overwrites. On the others, a new file becomes visible atomically when it is closed.
_LOCAL = "file"
_HIERARCHICAL = ("hdfs", "viewfs", "abfs", "abfss")

# Folders owned by this process. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


class StorageUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    bytes: int


class FileStore:
    """A wrapper around the file system containing ``root``. Never overwrites a file."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def usage(self, folder: str) -> StorageUsage:
        """Return the file count and total size of a folder, including subfolders."""
        summary = self._system.getContentSummary(self._path(folder))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def last_change(self, folder: str) -> float:
        """Return the latest modification time in a folder tree, in Unix epoch seconds."""
        latest_mtime_ms = 0
        stack = [self._system.getFileStatus(self._path(folder))]
        while stack:
            entry = stack.pop()
            latest_mtime_ms = max(latest_mtime_ms, entry.getModificationTime())
            if entry.isDirectory():
                stack += self._system.listStatus(entry.getPath())
        return latest_mtime_ms / 1000

    def read(self, path: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, path: str, text: str) -> bool:
        """Atomically create a small file if absent; only one concurrent writer succeeds.

        Object stores must support conditional writes, but need not support renames.
        """
        scheme = self._system.getUri().getScheme()
        if scheme != _LOCAL and scheme not in _HIERARCHICAL:
            return self._put_if_absent(path, text)
        staging_folder = self.new_folder(f"{path.rpartition('/')[0]}/_draft-")
        source = self._path(f"{staging_folder}/text")
        target = self._path(path)
        try:
            self._put(f"{staging_folder}/text", text)
            if scheme == _LOCAL:
                return _try_link(source.toUri().getPath(), target.toUri().getPath())
            return self._system.rename(source, target)
        finally:
            self.remove_own(staging_folder)

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents, if absent."""
        self._system.mkdirs(self._path(folder))

    def new_folder(self, prefix: str) -> str:
        """Return a unique path starting with ``prefix`` and mark it as owned by this process."""
        folder = prefix + uuid.uuid4().hex
        _own_folders.add(folder)
        return folder

    def remove_own(self, folder: str) -> bool:
        """Delete a path at or under a ``new_folder`` of this process; otherwise return False."""
        segments = folder.split("/")
        ancestors = (
            "/".join(segments[:depth]) for depth in range(1, len(segments) + 1)
        )
        owned_root = next(
            (ancestor for ancestor in ancestors if ancestor in _own_folders), None
        )
        if owned_root is None or ".." in folder.removeprefix(owned_root).split("/"):
            return False
        self._system.delete(self._path(folder), True)
        return True

    def publish(self, staging_folder: str, target: str) -> None:
        """Rename a completed staging folder to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._system.rename(self._path(staging_folder), self._path(target)):
            raise OSError(f"could not publish {staging_folder} as {target}")

    def _put(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), False)
        stream.write(text.encode())
        stream.close()

    def _put_if_absent(self, path: str, text: str) -> bool:
        try:
            self._put(path, text)
        except Py4JJavaError:
            # "Already exists" errors vary by store, and the store's own retry can trigger one.
            if (existing_text := self.read(path)) is None:
                raise
            return existing_text == text
        return True


def _try_link(source: str, target: str) -> bool:
    try:
        os.link(source, target)
    except FileExistsError:
        return False
    return True
