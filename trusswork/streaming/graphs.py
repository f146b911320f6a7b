"""Maintain an append-only graph, along with each edge's support and truss membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trusswork.jobs.edge_store import EdgeStore
from trusswork.jobs.maintained import SupportTable, TrussTracker
from trusswork.operators.edges import select_endpoints, canonicalize_edges
from trusswork.streaming.runner import start_foreach_batch


class GraphUpdater:
    """Inserts each batch of raw edges into ``store`` and refreshes the derived tables. Edges never expire.

    ``id_type`` is ``long``, or ``string`` for vertices identified by name.
    """

    def __init__(
        self, spark: SparkSession, path: str, k: int, id_type: str = "long"
    ) -> None:
        self._path = path
        self.store = EdgeStore(spark, f"{path}/graph", id_type)
        self._support = SupportTable(self.store, f"{path}/support")
        self._trusses = TrussTracker(self.store, f"{path}/trusses", k)

    def start(self, edges: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            canonicalize_edges(select_endpoints(edges)),
            self._follow,
            self._path,
            interval,
        )

    def read(self) -> DataFrame:
        """Return ``(src, dst, support, truss_id)`` as of the last completed batch; a null ID means no truss."""
        batch_id = self._trusses.latest
        if batch_id is None:
            return self._support.read(before=0).withColumn(
                "truss_id", F.lit(None).cast(self.store.id_type)
            )
        return self._support.read(before=batch_id + 1).join(
            self._trusses.trusses(batch_id), ["src", "dst"], "left"
        )

    def _follow(self, batch_id: int, edges: DataFrame) -> None:
        self.store.insert(batch_id, edges.distinct())
        self._support.refresh(batch_id)
        # Refresh the trusses last, so that their version marks the batch as complete.
        self._trusses.refresh(batch_id)
