"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.time import from_micros


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for `location`, using the cluster's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified `path`, which resolves identically in any process."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri_path(self, path: str) -> str:
        """Return the absolute, percent-encoded form of `path`, without scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toUri().getRawPath()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file."""
        self._fs.createNewFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        return sorted(status.getPath().getName() for status in self._list(directory))

    def modification_times(self, directory: str) -> dict[str, datetime]:
        """Map each entry name in `directory` to its modification time."""
        return {
            status.getPath().getName(): from_micros(status.getModificationTime() * 1000)
            for status in self._list(directory)
        }

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under `directory`."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    @contextmanager
    def draft(self, parent_dir: str) -> Iterator[str]:
        """Yield a new hidden staging path, which is deleted on exit unless it was published."""
        path = f"{parent_dir}/_draft-{uuid4().hex}"
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)

    def publish(self, staging_path: str, path: str) -> None:
        """Atomically rename a staged file or directory to `path`. Never overwrites."""
        target = self._path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._path(staging_path), target
        ):
            if self._fs.exists(target):
                raise FileExistsError(path)
            raise OSError(f"Could not rename {staging_path} to {path}")

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes(path))

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Atomically create a small JSON file. Raise `FileExistsError` if it already exists."""
        with self.draft(path.rpartition("/")[0]) as staging_path:
            stream = self._fs.create(self._path(staging_path))
            try:
                stream.write(json.dumps(value).encode())
            finally:
                stream.close()
            self.publish(staging_path, path)

    def _list(self, directory: str) -> Any:
        path = self._path(directory)
        return self._fs.listStatus(path) if self._fs.exists(path) else ()


def create_file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every file under a directory exactly once."""
    # By default, the file source skips files over a week older than the latest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader
