"""Parquet tables with idempotent batch appends and upserts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trusswork.plans.joins import lookup_join, bloom_filter_join
from trusswork.plans.snapshots import Snapshot, snapshot, sum_size_metrics
from trusswork.sources.buckets import (
    BucketedFolder,
    BucketSelection,
    compute_bucket_count,
)
from trusswork.sources.ledger import AtomicTableStore

# A folder holds one batch's delta, all deltas since the base (oldest live) folder, or the entire table.
_ADDED = "added"
_RECENT = "recent"
_WHOLE = "whole"
_MOST_FOLDERS = 64
# The base folder is rewritten only once the deltas reach this fraction of its row count.
_REWRITE_SHARE = 0.25


class BatchTable:
    """A merge-on-read table written in numbered, idempotent batches.

    Each batch writes only its own rows. With a ``key``, writes are upserts and rows are bucketed by the
    first key column, so a lookup reads only the buckets for its keys. Batches are compacted
    automatically once enough of them accumulate.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._ledger = AtomicTableStore(spark, path)
        self._schema = StructType.fromDDL(f"{schema}, _batch bigint")
        self._columns = self._schema.names[:-1]
        self._key = list(key)

    def __contains__(self, batch_id: int) -> bool:
        return self._entry(batch_id) is not None

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID, below ``before`` if given."""
        return max(self._live(before), default=None)

    def write(
        self,
        batch_id: int,
        rows: DataFrame,
        most_rows: int | None = None,
        replace: bool = False,
        **metrics: Column,
    ) -> Snapshot:
        """Write a batch unless it is already committed, and return its stored rows.

        ``most_rows`` is an upper bound that avoids counting the rows first. With ``replace``, the batch
        supersedes all earlier rows. ``metrics`` are numeric aggregates to store with the batch.
        """
        if batch_id not in self:
            live = self._live()
            if live and batch_id < max(live):
                raise ValueError(
                    f"batch {batch_id} cannot follow batch {max(live)} in {self._ledger.path}"
                )
            self._store(
                batch_id, _WHOLE if replace else _ADDED, rows, most_rows, **metrics
            )
            if len(live) >= _MOST_FOLDERS and not replace:
                self._fold()
        return self.read_batch(batch_id)

    def write_unseen(self, batch_id: int, rows: DataFrame) -> Snapshot:
        """Like :meth:`write`, but deduplicate the rows against earlier batches.

        The stored table is first semi-joined with the batch, so a small batch avoids a full-table shuffle.
        """
        rows = snapshot(rows)
        existing = self.read(before=batch_id).join(
            rows.sized_for_join(), self._columns, "left_semi"
        )
        return self.write(
            batch_id, rows.join(existing, self._columns, "left_anti"), rows.row_count
        )

    def accumulate(
        self, batch_id: int, rows: DataFrame, **aggregations: Callable[[str], Column]
    ) -> Snapshot:
        """Like :meth:`write`, but first combine new and stored rows by key using per-column aggregations."""
        rows = snapshot(rows)
        grouped = rows.unionByName(self.read(before=batch_id, matching=rows)).groupBy(
            *self._key
        )
        aggregated = grouped.agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )
        return self.write(batch_id, aggregated, rows.row_count)

    def read_batch(self, batch_id: int) -> Snapshot:
        """Return the rows written by one batch, with their metrics."""
        folder = self._folder(batch_id)
        rows = BucketSelection().read(self._spark, [folder], self._schema)
        return Snapshot(rows.drop("_batch"), [], folder.metrics)

    def metrics(self, batch_id: int) -> Mapping[str, Any]:
        """Return the metrics recorded when a batch was written, without listing its data files."""
        return self._folder(batch_id).metrics

    def read(
        self, before: int | None = None, matching: Snapshot | None = None
    ) -> DataFrame:
        """Read the current table, or the version preceding batch ``before``.

        ``matching`` filters to the given keys. It may contain just a prefix of the key columns.
        """
        return self._merged(list(self._live(before).values()), matching)

    def compact(self) -> None:
        """Rewrite the current rows into one folder so that reads no longer need earlier batches."""
        if live := self._live():
            self._store(
                max(live), _WHOLE, self.read(), _total_row_count(list(live.values()))
            )

    def _fold(self) -> None:
        """Compact to one or two folders. Small deltas are merged without rewriting a large base."""
        live = self._live()
        base, *deltas = live.values()
        if _total_row_count(deltas) >= _REWRITE_SHARE * _total_row_count([base]):
            self.compact()
        else:
            self._store(
                max(live),
                _RECENT,
                self._merged(deltas),
                _total_row_count(deltas),
                since=F.lit(min(live)),
            )

    def _merged(
        self, folders: Sequence[BucketedFolder], matching: Snapshot | None = None
    ) -> DataFrame:
        selection, join_keys = BucketSelection(), []
        if matching is not None:
            join_keys = [name for name in self._key if name in matching.columns]
            if not join_keys or join_keys != self._key[: len(join_keys)]:
                raise ValueError(
                    f"{matching.columns} are not leading columns of the key {self._key}"
                )
            # Cast to the table schema because the bucket hash also depends on the data type.
            casts = (
                f"CAST({name} AS {self._schema[name].dataType.simpleString()}) AS {name}"
                for name in join_keys
            )
            matching = matching.project(*casts)
            selection = BucketSelection.of(matching, folders)

        def scan(selected_folders: Sequence[BucketedFolder]) -> DataFrame:
            rows = selection.read(self._spark, selected_folders, self._schema)
            if join_keys and join_keys != self._key:
                return lookup_join(rows, matching, join_keys, "left_semi")
            return (
                bloom_filter_join(rows, matching, join_keys, "left_semi")
                if join_keys
                else rows
            )

        def get_latest_per_key(rows: DataFrame) -> DataFrame:
            latest_row = F.max_by(F.struct(*self._columns), "_batch").alias("row")
            return rows.groupBy(*self._key).agg(latest_row).select("row.*")

        if not self._key or len(folders) < 2:
            return scan(folders).select(*self._columns)
        # The base folder usually holds most rows, so anti-join it with the updates to avoid shuffling it.
        updates = Snapshot(
            scan(folders[1:]),
            [],
            sum_size_metrics([folder.metrics for folder in folders[1:]]),
        )
        unchanged = bloom_filter_join(
            scan(folders[:1]), updates, self._key, "left_anti"
        )
        return unchanged.select(*self._columns).unionByName(
            updates.select(*self._columns)
            if len(folders) == 2
            else get_latest_per_key(updates)
        )

    def _store(
        self,
        batch_id: int,
        kind: str,
        rows: DataFrame,
        most_rows: int | None,
        **metrics: Column,
    ) -> None:
        if self._key and most_rows is None:
            rows = snapshot(rows)
            most_rows = rows.row_count
        num_buckets = compute_bucket_count(self._spark, most_rows) if self._key else 1
        batch_rows = rows.select(*self._columns, F.lit(batch_id).alias("_batch")).to(
            self._schema
        )
        self._ledger.record(
            _name(batch_id, kind),
            lambda path: BucketedFolder.write(
                batch_rows, path, self._key, num_buckets, **metrics
            ).metrics,
        )

    def _entry(self, batch_id: int) -> str | None:
        names = (_name(batch_id, kind) for kind in (_ADDED, _WHOLE))
        return next((name for name in names if name in self._ledger), None)

    def _folder(self, batch_id: int) -> BucketedFolder:
        if (name := self._entry(batch_id)) is None:
            raise KeyError(f"{self._ledger.path} holds no batch {batch_id}")
        return BucketedFolder(*self._ledger.entry(name))

    def _live(self, before: int | None = None) -> dict[int, BucketedFolder]:
        """Return the table's live folders by batch ID, skipping those superseded by compaction."""
        folders, base_batch_id = {}, None
        for name, _ in self._ledger.newest_first(
            None if before is None else _name(before, "")
        ):
            batch_id, kind = name.split("_")
            folders[int(batch_id)] = BucketedFolder(*self._ledger.entry(name))
            if kind != _ADDED:
                base_batch_id = folders[int(batch_id)].metrics.get("since")
                break
        if base_batch_id is not None:
            folders |= self._live(before=base_batch_id + 1)
        return dict(sorted(folders.items()))


def _name(batch_id: int, kind: str) -> str:
    return f"{batch_id:012d}_{kind}"


def _total_row_count(folders: Sequence[BucketedFolder]) -> int:
    return sum(folder.metrics["row_count"] for folder in folders)
