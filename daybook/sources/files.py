"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Serialize renames across threads: HDFS rejects an existing target, but other file systems may not.
_CREATE_LOCK = threading.Lock()


@dataclass(frozen=True)
class Folder:
    """A path accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def child(self, name: str) -> Folder:
        """Return the child path ``name`` under this folder."""
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        fs, path = self.child(name)._resolve()
        return fs.exists(path)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from this folder."""
        fs, path = self.child(name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file; see :meth:`create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        fs, target_path = self.child(name)._resolve()
        _, temp_path = self.child(f".draft-{uuid.uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _CREATE_LOCK:
            if fs.exists(target_path) or not fs.rename(temp_path, target_path):
                error_type = FileExistsError if fs.exists(target_path) else OSError
                raise error_type(f"could not create {self.child(name).path}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
