"""Utilities for table directories and JSON metadata files on any file system configured in Spark."""

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        hadoop_fs = sc._jvm.org.apache.hadoop.fs
        self._to_path = hadoop_fs.Path
        self._system = self._to_path(root).getFileSystem(sc._jsc.hadoopConfiguration())
        self._rename = hadoop_fs.FileUtil.rename
        self._overwrite = sc._gateway.new_array(hadoop_fs.Options.Rename, 1)
        self._overwrite[0] = hadoop_fs.Options.Rename.OVERWRITE
        self.root = self._system.makeQualified(self._to_path(root)).toString()

    def url(self, path: str) -> str:
        """Return the fully qualified path for use with Spark readers and writers."""
        return f"{self.root}/{path}"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def children(self, path: str) -> list[str]:
        """Return the sorted data file and partition directory names in `path`, or an empty list if it is missing."""
        statuses = (
            self._system.listStatus(self._path(path)) if self.exists(path) else []
        )
        return sorted(
            child
            for status in statuses
            if not (child := status.getPath().getName()).startswith(("_", "."))
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, or move its children if `target` exists. Retrying completes a partial move."""
        if not self.exists(source):
            return
        if not self.exists(target):
            self._system.mkdirs(self._path(target).getParent())
            if not self._system.rename(self._path(source), self._path(target)):
                raise OSError(
                    f"{self.url(source)} could not be moved to {self.url(target)}"
                )
        elif self._system.getFileStatus(self._path(source)).isDirectory():
            for child in self.children(source):
                self.move(f"{source}/{child}", f"{target}/{child}")

    def read_json(self, path: str) -> Any:
        """Read a JSON file, returning None if it does not exist."""
        if self.exists(path):
            return json.loads(self._read(path))
        # A crash during a non-atomic rename can leave only the temporary file. Use it if it is valid JSON.
        try:
            return (
                json.loads(self._read(f"{path}.draft"))
                if self.exists(f"{path}.draft")
                else None
            )
        except json.JSONDecodeError:
            return None

    def write_json(self, path: str, value: Any) -> None:
        """Write JSON via a temporary file so that a crash leaves the old or new contents, never a partial write."""
        temp_path = self._path(f"{path}.draft")
        with closing(self._system.create(temp_path)) as stream:
            stream.write(json.dumps(value).encode())
        self._rename(self._system, temp_path, self._path(path), self._overwrite)

    @contextmanager
    def staging_folder(self) -> Iterator[str]:
        """Yield the relative path of a new staging directory, deleted on success and kept for recovery on failure."""
        staging_path = f"_staging/{uuid4().hex}"
        self._system.mkdirs(self._path(staging_path))
        yield staging_path
        self._system.delete(self._path(staging_path), True)

    def _read(self, path: str) -> bytes:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes()

    def _path(self, path: str) -> Any:
        return self._to_path(self.url(path))
