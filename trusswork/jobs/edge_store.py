"""A persistent edge table maintained by merging a change feed of inserts and deletes."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.operators.adjacency import Adjacency
from trusswork.operators.changes import (
    EdgeDelta,
    latest_changes,
    rejected_changes,
    valid_changes,
)
from trusswork.plans.snapshots import scratch_scope, snapshot
from trusswork.sources.adjacency_table import AdjacencyTable
from trusswork.sources.batch_table import BatchTable
from trusswork.sources.tables import CHANGE_SCHEMA, id_fields_ddl, with_id_type

_EDGE_KEYS = ["src", "dst"]
_STATE_SCHEMA = (
    "present boolean, was_present boolean, changed_at timestamp, change_id bigint"
)
_CHANGE_PREDICATES = {
    "added": "present AND NOT was_present",
    "removed": "was_present AND NOT present",
}


class EdgeStore:
    """Stores each edge with the latest change applied to it.

    Deleted edges are kept as tombstones so that an older, late-arriving insert cannot restore them.
    The initial graph is batch 0. Merges are atomic and idempotent per batch.
    ``id_type`` is ``long``, or ``string`` for named vertices.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "long") -> None:
        self.spark, self.id_type = spark, id_type
        self._pairs = BatchTable(
            spark,
            f"{path}/edges",
            f"{id_fields_ddl(id_type, *_EDGE_KEYS)}, {_STATE_SCHEMA}",
            key=_EDGE_KEYS,
        )
        quarantine_schema = f"{with_id_type(CHANGE_SCHEMA, id_type)}, problem string"
        self.quarantine = BatchTable(spark, f"{path}/quarantine", quarantine_schema)
        self._adjacency = AdjacencyTable(spark, f"{path}/adjacency", id_type)

    def create(self, edges: DataFrame) -> None:
        """Write the initial graph if the store has not been initialized."""
        self.insert(0, edges)

    def insert(self, batch_id: int, edges: DataFrame) -> None:
        """Insert the simple ``edges`` that have no stored row or tombstone. Any feed change overrides them."""
        if batch_id in self._pairs:
            return
        with scratch_scope(self.spark):
            edges = incoming = snapshot(edges)
            if batch_id:
                edges = incoming.join(
                    self._pairs.read(matching=incoming), _EDGE_KEYS, "left_anti"
                )
            null_change_cols = (
                "timestamp(NULL) AS changed_at",
                "bigint(NULL) AS change_id",
            )
            added = edges.selectExpr(
                *_EDGE_KEYS,
                "true AS present",
                "false AS was_present",
                *null_change_cols,
            )
            self._write(batch_id, added, incoming.row_count)

    def merge(self, batch_id: int, feed: DataFrame) -> None:
        """Merge a batch of the change feed and quarantine rejected changes. Batch IDs start at 1."""
        if batch_id < 1:
            raise ValueError(f"batches of changes are numbered from 1, not {batch_id}")
        if batch_id in self._pairs:
            return
        self.quarantine.write(batch_id, rejected_changes(feed))
        with scratch_scope(self.spark):
            incoming = snapshot(latest_changes(valid_changes(feed)))
            stored = self._pairs.read(matching=incoming).selectExpr(
                *_EDGE_KEYS,
                "present AS was_present",
                "struct(changed_at, change_id) AS decided",
            )
            upserts = incoming.join(stored, _EDGE_KEYS, "left").where(
                "decided IS NULL OR struct(changed_at, change_id) > decided"
            )
            self._write(
                batch_id, upserts.fillna({"was_present": False}), incoming.row_count
            )

    def edges(self, as_of: int | None = None) -> DataFrame:
        """Return ``(src, dst, change_id)`` for the current edges, or those present after batch ``as_of``."""
        pairs = self._pairs.read(before=None if as_of is None else as_of + 1)
        return pairs.where("present").select(*_EDGE_KEYS, "change_id")

    def delta(self, batch_id: int) -> EdgeDelta:
        """Return the net edge additions and removals of a merged batch."""
        rows = self._pairs.read_batch(batch_id)
        return EdgeDelta(
            **{
                name: rows.narrow(predicate, name).project(*_EDGE_KEYS)
                for name, predicate in _CHANGE_PREDICATES.items()
            }
        )

    def graph(self, batch_id: int) -> Adjacency:
        """Return the graph as of a merged batch, bucketed by vertex so that lookups avoid a full scan.

        The adjacency table is updated lazily by applying the changes from each missing batch.
        """
        pending_ids = []
        current_id = self._pairs.latest(before=batch_id + 1)
        while current_id is not None and current_id not in self._adjacency:
            pending_ids.append(current_id)
            current_id = self._pairs.latest(before=current_id)
        for current_id in reversed(pending_ids):
            changes = self._pairs.read_batch(current_id).narrow(
                "present <> was_present"
            )
            with scratch_scope(self.spark):
                self._adjacency.apply(
                    current_id,
                    changes.project(*_EDGE_KEYS, "if(present, 1, -1) AS shift"),
                )
        return self._adjacency.as_of(batch_id)

    def _write(self, batch_id: int, df: DataFrame, max_rows: int) -> None:
        counts = {
            name: F.count_if(F.expr(predicate))
            for name, predicate in _CHANGE_PREDICATES.items()
        }
        self._pairs.write(batch_id, df, max_rows, **counts)


def split_by_load_time(df: DataFrame, count: int) -> list[DataFrame]:
    """Split a backlog into ``count`` batches covering equal ``loaded_at`` intervals, oldest first."""
    load_micros = F.unix_micros("loaded_at")
    min_micros, max_micros = df.agg(
        F.zeroifnull(F.min(load_micros)), F.zeroifnull(F.max(load_micros))
    ).first()
    span = max_micros + 1 - min_micros
    boundaries = [
        F.timestamp_micros(F.lit(min_micros + span * step // count))
        for step in range(count + 1)
    ]
    loaded_at = F.col("loaded_at")
    return [
        df.where((loaded_at >= start) & (loaded_at < end))
        for start, end in itertools.pairwise(boundaries)
    ]
