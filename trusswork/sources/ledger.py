"""Atomically committed tables for resuming interrupted jobs and replaying batches."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trusswork.errors import ProgressMismatch
from trusswork.sources.folders import Folder

_COMPLETE, _NOTES = "_COMPLETE", "_notes.json"


class AtomicTableStore:
    """A directory of named Parquet tables, each committed atomically.

    Each write attempt goes to a new subdirectory and is committed by creating a marker file. Partial
    writes are therefore never visible, and no renames or deletes are needed, which also suits object
    stores. Only one application may write to a store at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        # Committed tables are immutable, so their paths and metadata can be cached.
        self._folders: dict[str, str] = {}
        self._notes: dict[str, Mapping[str, Any]] = {}

    def completed(self) -> dict[str, str]:
        """Map each committed table's name to its directory, sorted by name."""
        markers = Folder(self.spark, self.path).find(f"*/*/{_COMPLETE}")
        return {marker.split("/")[-3]: marker.rpartition("/")[0] for marker in markers}

    def newest_first(self, before: str | None = None) -> Iterator[tuple[str, str]]:
        """Yield ``(name, path)`` for committed tables in descending name order, checking each lazily."""
        for path in reversed(Folder(self.spark, self.path).find("[^_]*")):
            name = path.rpartition("/")[2]
            if (before is None or name < before) and (table_dir := self._folder(name)):
                yield name, table_dir

    def __contains__(self, name: str) -> bool:
        return self._folder(name) is not None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._complete_folder(name))

    def entry(self, name: str) -> tuple[str, Mapping[str, Any]]:
        """Return a table's directory and the metadata committed with it."""
        table_dir = self._complete_folder(name)
        if name not in self._notes:
            self._notes[name] = Folder(self.spark, table_dir).read_json(_NOTES)
        return table_dir, self._notes[name]

    def record(
        self, name: str, write_fn: Callable[[str], Mapping[str, Any] | None]
    ) -> None:
        """Run ``write_fn`` on a new directory and commit it with the returned metadata, unless ``name`` exists."""
        if name in self:
            return
        path = f"{self.path}/{name}/{uuid.uuid4().hex}"
        folder = Folder(self.spark, path)
        metadata = write_fn(path)
        if metadata is not None:
            folder.write_json(_NOTES, metadata)
        folder.touch(_COMPLETE)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` unless ``name`` is already committed, and return the stored table."""
        return self.ensure(name, lambda: df)

    def ensure(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table ``name``, building and writing it first if it isn't committed."""
        if name in self:
            return self.read(name)
        df = build_fn()
        self.record(name, df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(self._complete_folder(name))

    def claim(self, **settings: object) -> str:
        """Bind the store to these settings and return their digest.

        Raises :class:`ProgressMismatch` if it is already bound to different settings.
        """
        digest = hashlib.sha256(
            json.dumps(settings, sort_keys=True).encode()
        ).hexdigest()
        folder = Folder(self.spark, self.path)
        if any(not marker.endswith(digest) for marker in folder.find("_CLAIM-*")):
            raise ProgressMismatch(
                f"{self.path} holds work that was not made for {settings}"
            )
        folder.touch(f"_CLAIM-{digest}")
        return digest

    def _folder(self, name: str) -> str | None:
        if name not in self._folders:
            if markers := Folder(self.spark, self.path).find(f"{name}/*/{_COMPLETE}"):
                self._folders[name] = markers[-1].rpartition("/")[0]
        return self._folders.get(name)

    def _complete_folder(self, name: str) -> str:
        if (table_dir := self._folder(name)) is None:
            raise KeyError(f"{self.path} holds no complete table {name!r}")
        return table_dir
