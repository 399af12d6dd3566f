"""Helpers for small metadata files on any file system Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def remove_folder(self, path: str) -> None:
        """Delete a directory recursively. Callers must only pass directories they created."""
        self._files.delete(self._path(path), True)

    def subfolders(self, path: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
            if status.isDirectory()
        ]

    def total_bytes(self, path: str) -> int:
        return self._files.getContentSummary(self._path(path)).getLength()

    def change_suffix(self, folder: str, old_suffix: str, new_suffix: str) -> None:
        """Rename the files in `folder` that end in `old_suffix` to end in `new_suffix`."""
        for status in self._files.listStatus(self._path(folder)):
            path = status.getPath()
            name = path.toString()
            if name.endswith(old_suffix) and not self._files.rename(
                path, self._path(name.removesuffix(old_suffix) + new_suffix)
            ):
                raise OSError(f"Could not rename {name}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(path) and self._files.rename(temp_path, self._path(path))

    @contextmanager
    def temporary_folder(self, purpose: str) -> Iterator[str]:
        """Create a uniquely named directory under this location and delete only that directory on exit."""
        temp_dir = f"{self._location}/{purpose}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self.remove_folder(temp_dir)
