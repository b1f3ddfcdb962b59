"""Small-file I/O and directory listings on any file system supported by the session's Hadoop configuration."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class FileSystemClient:
    """A wrapper around the Hadoop `FileSystem` that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root = self._system.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file; raise `FileExistsError` if `path` already exists."""
        staging_path = self._path(f"{path}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(staging_path, self._path(path)):
            raise FileExistsError(path)

    def remembered(self, path: str, compute_value: Callable[[], Any]) -> Any:
        """Return the JSON value at `path`, computing and saving it if missing, so a restarted job reuses it."""
        if not self.exists(path):
            self.create_text(path, json.dumps(compute_value()))
        return json.loads(self.read_text(path))

    def create_folder(self, path: str, write_contents: Callable[[str], object]) -> None:
        """Atomically create a directory populated by `write_contents`; do nothing if it already exists."""
        if not self.exists(path):
            target_path = self._path(path)
            staging_path = self._path(
                target_path.getParent(), f"_pending-{uuid.uuid4().hex}"
            )
            write_contents(staging_path.toString())
            if self.exists(path) or not self._system.rename(staging_path, target_path):
                raise FileExistsError(path)

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Yield a new, uniquely named directory under `root`, and delete only that directory on exit."""
        temp_dir = f"{self.root}/work-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
