"""Degree and adjacency lookups for small sets of vertices and edges in a simple graph."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.operators.edges import both_directions
from trusswork.plans.joins import lookup_join
from trusswork.plans.snapshots import Snapshot, as_snapshot


class Adjacency(ABC):
    """Lookup interface for searching a simple graph. Lookup inputs may contain duplicate rows."""

    @property
    @abstractmethod
    def edges(self) -> DataFrame:
        """All edges, in canonical form (``src < dst``)."""

    @property
    @abstractmethod
    def edge_count(self) -> int:
        """The exact number of edges."""

    @abstractmethod
    def degrees(self, vertices: Snapshot) -> DataFrame:
        """Return ``(id, degree)`` for each of the ``vertices`` that has at least one edge."""

    @abstractmethod
    def arcs(self, lookup_keys: Snapshot) -> DataFrame:
        """Return the ``(id, neighbour)`` edges matching ``lookup_keys``, which has ``id`` or both columns."""

    def among(self, pairs: Snapshot) -> DataFrame:
        """Return the ``pairs`` (with ``src < dst``) that are edges of the graph."""
        matched_df = self.arcs(pairs.project("src AS id", "dst AS neighbour"))
        return matched_df.withColumnsRenamed({"id": "src", "neighbour": "dst"})


class EdgeTableAdjacency(Adjacency):
    """Adjacency backed by a plain edge table, which is scanned once per lookup."""

    def __init__(self, edges: DataFrame) -> None:
        self._edges = as_snapshot(edges.select("src", "dst"))

    @property
    def edges(self) -> DataFrame:
        return self._edges

    @property
    def edge_count(self) -> int:
        return self._edges.row_count

    def degrees(self, vertices: Snapshot) -> DataFrame:
        return (
            self.arcs(vertices.project("id"))
            .groupBy("id")
            .agg(F.count("*").alias("degree"))
        )

    def arcs(self, lookup_keys: Snapshot) -> DataFrame:
        return lookup_join(
            both_directions(self._edges), lookup_keys, lookup_keys.columns, "left_semi"
        )


def as_adjacency(graph: DataFrame | Adjacency) -> Adjacency:
    return graph if isinstance(graph, Adjacency) else EdgeTableAdjacency(graph)
