"""Small-file operations on any file system that Spark supports: local, HDFS or object stores."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self.path = str(path)
        self._jvm = sc._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._child().getFileSystem(sc._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._child()).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists. Checks the folder itself by default."""
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size of the named file or subfolder in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def modified(self, name: str) -> int:
        """Return the named entry's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._child(name)).getModificationTime()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._child())
        )
        return sorted(name for name in entry_names if not name.startswith("."))

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            io_utils = getattr(self._jvm, "org.apache.commons.io.IOUtils")
            return json.loads(io_utils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file, failing if it already exists."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content), "utf-8"))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _child(self, name: str = "") -> Any:
        return self._hadoop_path(f"{self.path}/{name}")


class NewFolder(Folder):
    """A uniquely named folder, which therefore contains only files written by this run."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._fs.delete(self._child(), True)
