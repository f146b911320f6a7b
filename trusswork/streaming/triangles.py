"""Emit each triangle once, in the batch where its last edge arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trusswork.operators.edges import canonicalize_edges
from trusswork.operators.incidence import SIDES
from trusswork.operators.triangles import triangles_through
from trusswork.plans.concurrency import run_concurrently
from trusswork.plans.snapshots import Snapshot, snapshot
from trusswork.sources.adjacency_table import AdjacencyTable
from trusswork.sources.batch_table import BatchTable
from trusswork.sources.tables import id_fields_ddl
from trusswork.streaming.runner import track_seen_keys, start_foreach_batch


class TriangleReporter:
    """Appends ``(a, b, c, closed_at)``, where ``closed_at`` is the latest arrival time of the three edges.

    An edge's arrival time is its earliest ``loaded_at`` in the first batch that contains it.
    Edges never expire, and batches may arrive out of ``loaded_at`` order.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "long") -> None:
        self._path = path
        self._graph = AdjacencyTable(
            spark, f"{path}/graph", id_type, "arrival timestamp"
        )
        vertex_fields = id_fields_ddl(id_type, "a", "b", "c")
        self.triangles = BatchTable(
            spark, f"{path}/triangles", f"{vertex_fields}, closed_at timestamp"
        )

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        edges = track_seen_keys(
            canonicalize_edges(records),
            ["src", "dst"],
            F.min("loaded_at").alias("arrival"),
        )
        return start_foreach_batch(
            edges.where("is_new").drop("is_new"), self._close, self._path, interval
        )

    def read(self) -> DataFrame:
        return self.triangles.read()

    def _close(self, batch_id: int, new_edges: Snapshot) -> None:
        if batch_id in self.triangles:
            return
        arrival_micros = F.unix_micros("arrival")
        prev_batch_id = self.triangles.latest()
        _, (min_arrival, max_arrival) = run_concurrently(
            new_edges.sparkSession,
            lambda: self._graph.apply(batch_id, new_edges.project("*", "1 AS shift")),
            new_edges.agg(F.min(arrival_micros), F.max(arrival_micros)).first,
        )
        prev_max_arrival = (
            None
            if prev_batch_id is None
            else self.triangles.metrics(prev_batch_id)["latest"]
        )

        graph = self._graph.as_of(batch_id)
        # A stored edge can only have a new triangle's latest arrival time if the batch is out of order.
        if (
            None not in (min_arrival, prev_max_arrival)
            and min_arrival < prev_max_arrival
        ):
            new_triangles = snapshot(triangles_through(new_edges, graph))
            edge_arrivals = graph.among(
                snapshot(SIDES.explode(new_triangles).drop("role").distinct())
            )
            with_arrivals = SIDES.attach(new_triangles, edge_arrivals, how="left")
        else:
            with_arrivals = triangles_through(new_edges, graph, keep=["arrival"])
        closed_triangles = with_arrivals.withColumn(
            "closed_at", F.greatest(*SIDES.attached("arrival"))
        )
        running_max = F.greatest(
            *(F.lit(micros).cast("long") for micros in (max_arrival, prev_max_arrival))
        )
        self.triangles.write(batch_id, closed_triangles, latest=running_max)
