"""File system helpers for any location that Spark can read."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system, such as HDFS, S3 or local disk, selected by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds(self, other: Folder) -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri.rstrip('/')}/")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        escaped_uri = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.uri)
        matches = (
            self._files.globStatus(self._new_path(f"{escaped_uri}/{pattern}")) or []
        )
        return sorted(match.getPath().toString() for match in matches)

    def touch(self, name: str) -> None:
        """Create an empty file in this directory."""
        self._files.createNewFile(self._new_path(self._path, name))

    def write_json(self, name: str, value: Any) -> None:
        """Write a small value to a new JSON file in this directory."""
        stream = self._files.create(self._new_path(self._path, name), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def rename_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def create_until_exit(self) -> None:
        """Create this directory and mark it for deletion when the application exits."""
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the files under a path by name, size and modification time, without reading them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    count, digest = files.selectExpr(
        "count(1)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{Folder(spark, path).uri} ({count} files, digest {digest})"
