"""Incrementally maintain connected components over a stream of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trusswork.operators.components import connected_components
from trusswork.operators.edges import canonicalize_edges
from trusswork.operators.incidence import ENDPOINTS
from trusswork.plans.joins import lookup_join
from trusswork.plans.snapshots import snapshot
from trusswork.sources.batch_table import BatchTable
from trusswork.sources.tables import id_fields_ddl
from trusswork.streaming.runner import start_foreach_batch


class ComponentTracker:
    """Maintains ``(id, component)``, where the component label is the smallest reachable vertex ID.

    No edges are stored. Each batch's edges are contracted to their endpoints' labels, and components are
    computed on that small graph alone. Only new and relabelled vertices are upserted.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "long") -> None:
        self._path = path
        self._labels = BatchTable(
            spark,
            f"{path}/labels",
            id_fields_ddl(id_type, "id", "component"),
            key=["id"],
        )

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            canonicalize_edges(records.select("src", "dst")),
            self._merge,
            self._path,
            interval,
        )

    def read(self) -> DataFrame:
        return self._labels.read()

    def _merge(self, batch_id: int, batch_df: DataFrame) -> None:
        edges = snapshot(batch_df.distinct())
        vertices = snapshot(ENDPOINTS.explode(edges).select("id").distinct())
        existing_labels = snapshot(
            self._labels.read(before=batch_id, matching=vertices)
        )
        contracted_edges = ENDPOINTS.attach(
            edges, existing_labels, how="left"
        ).selectExpr(
            "coalesce(src_component, src) AS src", "coalesce(dst_component, dst) AS dst"
        )
        merged_labels = connected_components(contracted_edges.where("src <> dst"))

        label_mapping = merged_labels.where("id <> component").toDF(
            "component", "absorber"
        )
        relabelled = lookup_join(
            self._labels.read(before=batch_id), label_mapping, ["component"]
        )
        new_vertices = merged_labels.join(
            existing_labels.sized_for_join(), "id", "left_anti"
        )
        self._labels.write(
            batch_id,
            new_vertices.unionByName(
                relabelled.selectExpr("id", "absorber AS component")
            ),
        )
