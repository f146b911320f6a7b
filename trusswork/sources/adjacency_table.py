"""Versioned graph storage that supports neighbourhood lookups without a full scan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.functions.measures import total
from trusswork.operators.adjacency import Adjacency
from trusswork.operators.edges import both_directions
from trusswork.plans.concurrency import run_concurrently
from trusswork.plans.snapshots import Snapshot
from trusswork.sources.batch_table import BatchTable
from trusswork.sources.tables import id_fields_ddl


class AdjacencyTable:
    """Storage for vertex degrees and both directions of each edge, bucketed by vertex.

    Each batch writes only changed edges and degrees, and earlier versions remain readable.
    ``attributes`` is the DDL for additional edge columns, such as ``"weight double"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        id_type: str = "long",
        attributes: str = "",
    ) -> None:
        self._spark = spark
        fields = filter(
            None, [id_fields_ddl(id_type, "id", "neighbour"), attributes, "shift int"]
        )
        self._arcs = BatchTable(
            spark, f"{path}/arcs", ", ".join(fields), key=["id", "neighbour"]
        )
        self._degrees = BatchTable(
            spark, f"{path}/degrees", f"id {id_type}, degree bigint", key=["id"]
        )

    def __contains__(self, batch_id: int) -> bool:
        return batch_id in self._arcs and batch_id in self._degrees

    def latest(self, before: int | None = None) -> int | None:
        """Return the ID of the latest fully or partially written batch, below ``before`` if given."""
        return max(
            {self._arcs.latest(before), self._degrees.latest(before)} - {None},
            default=None,
        )

    def as_of(self, batch_id: int) -> Adjacency:
        """Return the graph after the given batch. The graph is empty before the first batch."""
        return _StoredGraph(self._arcs, self._degrees, batch_id + 1)

    def apply(self, batch_id: int, changes: Snapshot) -> None:
        """Idempotently apply ``changes``: one ``(src < dst, shift)`` row per edge, plus its attributes.

        ``shift`` is 1 for an insert, -1 for a delete, and 0 for an attribute update.
        """
        self._write(batch_id, changes, self.as_of(batch_id - 1).edge_count)

    def replace(self, batch_id: int, edges: Snapshot) -> None:
        """Replace the entire graph with ``edges``, which must form a simple graph."""
        self._write(batch_id, edges.project("*", "1 AS shift"), earlier_edges=0)

    def _write(self, batch_id: int, changes: Snapshot, earlier_edges: int) -> None:
        arcs = both_directions(changes, "* EXCEPT (src, dst)")
        max_rows = 2 * changes.row_count
        degree_deltas = (
            arcs.groupBy("id").agg(F.sum("shift").alias("degree")).where("degree <> 0")
        )
        edge_count = earlier_edges + total(F.expr("if(id < neighbour, shift, 0)"))

        def write_degrees() -> None:
            if earlier_edges:
                self._degrees.accumulate(
                    batch_id, changes.derive(degree_deltas, growth=2), degree=F.sum
                )
            else:
                self._degrees.write(batch_id, degree_deltas, max_rows, replace=True)

        def write_arcs() -> None:
            self._arcs.write(
                batch_id, arcs, max_rows, replace=not earlier_edges, edges=edge_count
            )

        run_concurrently(self._spark, write_arcs, write_degrees)


@dataclass(frozen=True)
class _StoredGraph(Adjacency):
    arc_table: BatchTable
    degree_table: BatchTable
    before: int

    @property
    def edges(self) -> DataFrame:
        canonical_arcs = self.arc_table.read(self.before).where(
            "shift >= 0 AND id < neighbour"
        )
        return canonical_arcs.selectExpr(
            "id AS src", "neighbour AS dst", "* EXCEPT (id, neighbour, shift)"
        )

    @property
    def edge_count(self) -> int:
        latest_batch_id = self.arc_table.latest(self.before)
        return (
            0
            if latest_batch_id is None
            else self.arc_table.metrics(latest_batch_id)["edges"]
        )

    def degrees(self, vertices: Snapshot) -> DataFrame:
        return self.degree_table.read(self.before, vertices).where("degree > 0")

    def arcs(self, keys: Snapshot) -> DataFrame:
        return self.arc_table.read(self.before, keys).where("shift >= 0").drop("shift")
