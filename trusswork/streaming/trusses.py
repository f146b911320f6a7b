"""Incrementally maintain a graph's trusses over a stream of edge inserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trusswork.jobs.edge_store import EdgeStore
from trusswork.jobs.maintained import TrussnessTable, TrussTracker
from trusswork.streaming.runner import start_foreach_batch


class TrussUpdater:
    """Merges each batch of changes into ``store``, then publishes the full set of trusses.

    Load the initial graph with ``store.create(edges)`` before starting the query for the first time.
    """

    def __init__(
        self, spark: SparkSession, path: str, k: int, id_type: str = "long"
    ) -> None:
        self._path = path
        self.store = EdgeStore(spark, f"{path}/graph", id_type)
        self._trusses = TrussTracker(self.store, f"{path}/trusses", k)

    def start(
        self, change_feed: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(change_feed, self._follow, self._path, interval)

    def read(self) -> DataFrame:
        """Return ``(truss_id, src, dst)`` as of the latest batch, or for the initial graph if none has run."""
        return self._trusses.trusses(self._trusses.latest or 0)

    def _follow(self, batch_id: int, changes: DataFrame) -> None:
        # Spark batch IDs start at 0, but the store reserves batch 0 for the initial graph.
        self.store.merge(batch_id + 1, changes)
        self._trusses.refresh(batch_id + 1)


class TrussnessUpdater:
    """Like :class:`TrussUpdater`, but for all values of k: ``levels`` stores the trussness of every edge."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "long") -> None:
        self._path = path
        self.store = EdgeStore(spark, f"{path}/graph", id_type)
        self.levels = TrussnessTable(self.store, f"{path}/trussness")

    def start(
        self, change_feed: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(change_feed, self._follow, self._path, interval)

    def read(self) -> DataFrame:
        """Return ``(src, dst, trussness)`` as of the latest batch, or for the initial graph if none has run."""
        return self.levels.read(self.levels.latest or 0)

    def _follow(self, batch_id: int, changes: DataFrame) -> None:
        self.store.merge(batch_id + 1, changes)
        self.levels.refresh(batch_id + 1)
