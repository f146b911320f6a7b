"""Versioned results with atomic commits, so readers never see a partial write.

Each version is written to a new, unreferenced directory. It is then committed by renaming a small,
numbered pointer file into place, which is a single step on every file system. The highest-numbered
pointer is the current version. Nothing is overwritten or deleted, so an interrupted write never
affects earlier versions or their active readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from trusswork.sources.folders import Folder

# Spark's built-in readers skip underscore-prefixed directories, so they never mix versions.
_VERSIONS_DIR = "_versions"


@dataclass(frozen=True)
class Version:
    """A committed version, with its data path and writer-supplied metadata."""

    number: int
    path: str
    published_at: datetime
    notes: Mapping[str, Any]


class VersionLog:
    """A log of the versions stored under a directory, numbered from 1.

    Concurrent writers get distinct version numbers if the file system rejects a rename onto an existing
    file, as HDFS does. Otherwise, only one application may publish at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self.path = spark, path.rstrip("/")
        self._root = f"{self.path}/{_VERSIONS_DIR}"

    @property
    def exists(self) -> bool:
        """Whether the directory is versioned, even if no version is committed yet."""
        return Folder(self._spark, self._root).exists()

    @property
    def next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    def numbers(self) -> list[int]:
        pointers = Folder(self._spark, self._root).find("[0-9]*.json")
        return [
            int(pointer.rpartition("/")[2].removesuffix(".json"))
            for pointer in pointers
        ]

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self._read(number) for number in self.numbers()]

    def get(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Raises ``FileNotFoundError`` if missing."""
        numbers = self.numbers()
        number = max(numbers, default=1) if number is None else number
        if number not in numbers:
            raise FileNotFoundError(f"{self.path} holds no complete version {number}")
        return self._read(number)

    def check_folder(self) -> None:
        """Reject a directory with unversioned files, which other readers would still treat as the result."""
        if Folder(self._spark, self.path).find("[^_.]*"):
            raise FileExistsError(
                f"{self.path} holds a result without versions; choose another folder"
            )

    def publish(
        self, write_fn: Callable[[str], object], number: int | None = None, **notes: Any
    ) -> Version:
        """Call ``write_fn`` to populate a new directory, then commit it as the current version.

        Idempotent when ``number`` is given: an already committed version is left unchanged.
        """
        if number in self.numbers():
            return self._read(number)
        if number not in (None, self.next_number):
            raise ValueError(
                f"the next version of {self.path} is {self.next_number}, not {number}"
            )
        self.check_folder()
        data_dir = f"data-{uuid.uuid4().hex}"
        write_fn(f"{self._root}/{data_dir}")
        return self._point_to(data_dir, notes, number)

    def restore(self, number: int) -> Version:
        """Restore an earlier version under a new version number, without copying its data."""
        version = self.get(number)
        return self._point_to(
            version.path.rpartition("/")[2], {**version.notes, "restores": number}
        )

    def _point_to(
        self, data_dir: str, notes: Mapping[str, Any], number: int | None = None
    ) -> Version:
        temp_name = f"draft-{uuid.uuid4().hex}"
        now = datetime.now(timezone.utc).isoformat()
        Folder(self._spark, self._root).write_json(
            temp_name, {"data": data_dir, "published_at": now, "notes": notes}
        )
        while True:
            target_number = number or self.next_number
            pointer = Folder(
                self._spark, f"{self._root}/{_pointer_file_name(target_number)}"
            )
            try:
                Folder(self._spark, f"{self._root}/{temp_name}").rename_to(pointer)
            except FileExistsError:
                if not pointer.exists():
                    raise
                if number is None:
                    continue
            return self._read(target_number)

    def _read(self, number: int) -> Version:
        pointer = Folder(self._spark, self._root).read_json(_pointer_file_name(number))
        published_at = datetime.fromisoformat(pointer["published_at"])
        return Version(
            number, f"{self._root}/{pointer['data']}", published_at, pointer["notes"]
        )


def _pointer_file_name(number: int) -> str:
    return f"{number:012d}.json"
