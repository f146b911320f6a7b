"""Score the edges of a large dense graph without materializing triangles or shuffling replicated edges.

Vertices are hash-partitioned into *strips*. Each strip is stored once, as a single row holding the packed
adjacency lists of its vertices, and a larger graph gets more strips rather than larger ones. A task reads
two strips, which gives it all common neighbours of the edges between them. Each edge is scored in exactly
one task, and shuffle and write volumes scale with the edge count. Only read volume grows faster, since
each strip is read once per pair it belongs to.
"""

from __future__ import annotations

import functools
import itertools
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trusswork.functions import packed_lists
from trusswork.operators.incidence import ENDPOINTS
from trusswork.plans.joins import materialize_for_lookup, union_all
from trusswork.plans.settings import session_setting
from trusswork.plans.snapshots import Snapshot, settled, snapshot

log = logging.getLogger(__name__)

# At this size, the adjacency lists of a strip take up to 24 MB.
_STRIP_ARCS = 6_000_000
# Strips are made smaller so that every CPU core gets a pair, but never smaller than this.
_FEWEST_STRIP_ARCS = 200_000
# A smaller graph fits in one matrix, and wedge-based counting is usually cheaper for a sparser one.
_FEWEST_VERTICES, _LEAST_MEAN_DEGREE = 2048, 256
# Re-reading an edge costs about as much as this many neighbour lookups.
_LOOKUPS_PER_READ = 4
# A strip is a single row, so splitting its file only creates empty tasks, which the self-join multiplies.
_ONE_FILE_PER_TASK = ("spark.sql.files.openCostInBytes", "128m")


def strip_count(edges: DataFrame, edge_count: int) -> int:
    """Return the number of strips to use for a graph with ``edge_count`` edges."""
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    strips_for_parallelism = min(
        math.isqrt(2 * parallelism), 2 * edge_count // _FEWEST_STRIP_ARCS
    )
    return max(1, strips_for_parallelism, math.ceil(2 * edge_count / _STRIP_ARCS))


@dataclass(frozen=True)
class StripedGraph:
    """A graph stored as ``count`` strips in ``rows``, with ``numbers`` mapping vertex IDs to integer indices."""

    rows: Snapshot
    numbers: Snapshot
    count: int
    by: Sequence[str]

    @classmethod
    def if_dense(cls, edges: Snapshot, by: Sequence[str] = ()) -> StripedGraph | None:
        """Build the strips if the graph is large and dense overall, otherwise return None."""
        if 2 * edges.row_count < _FEWEST_VERTICES * _LEAST_MEAN_DEGREE:
            return None
        endpoints = ENDPOINTS.explode(edges, *by)
        arc_count, vertex_count = endpoints.agg(
            F.count("*"), F.approx_count_distinct(F.xxhash64(*by, "id"))
        ).first()
        min_mean_degree = max(
            _LEAST_MEAN_DEGREE, _LOOKUPS_PER_READ * strip_count(edges, arc_count // 2)
        )
        if (
            vertex_count <= _FEWEST_VERTICES
            or arc_count < min_mean_degree * vertex_count
        ):
            return None
        return cls.of(edges.select(*by, "src", "dst"), arc_count // 2, by)

    @classmethod
    def of(
        cls, edges: DataFrame, edge_count: int, by: Sequence[str] = ()
    ) -> StripedGraph:
        """Pack distinct ``edges``, in either orientation, into strips. The input is read more than once."""
        count = strip_count(edges, edge_count)
        strip_id = F.pmod(F.xxhash64(*by, "id"), F.lit(count))
        local_index = (
            F.row_number().over(Window.partitionBy(strip_id).orderBy(*by, "id")) - 1
        )
        vertices = ENDPOINTS.explode(edges, *by).drop("role").distinct()
        vertex_indices = snapshot(
            vertices.withColumn("number", (local_index * count + strip_id).cast("int"))
        )
        chunks = (
            ENDPOINTS.attach(edges, vertex_indices, by)
            .select(*ENDPOINTS.attached("number"))
            .mapInArrow(
                functools.partial(packed_lists.strip_pieces, count=count),
                "strip bigint, places binary, neighbours binary",
            )
        )
        rows = _gathered(chunks, count).mapInArrow(
            packed_lists.whole_strips, "strip bigint, degrees binary, neighbours binary"
        )
        return cls(
            snapshot(rows).project("*", "binary(NULL) AS bounds"),
            vertex_indices,
            count,
            by,
        )

    def support(self) -> DataFrame:
        """Return one ``(src, dst, support)`` row per edge, including edges with zero support."""
        count_pair = functools.partial(packed_lists.pair_support, count=self.count)
        return self._named(
            _pairs(self.rows).mapInArrow(count_pair, "src int, dst int, support bigint")
        )

    def vertex_triangles(self) -> DataFrame:
        """Return ``(id, degree, triangles)`` per vertex. Tasks pre-aggregate, so no per-edge rows are emitted."""
        count_pair = functools.partial(
            packed_lists.pair_vertex_counts, count=self.count
        )
        counts = _pairs(self.rows).mapInArrow(
            count_pair, "number int, degree bigint, sides bigint"
        )
        aggregates = (
            F.expr("sum(degree) AS degree"),
            F.expr("sum(sides) div 2 AS triangles"),
        )
        vertex_totals = (
            counts.groupBy("number")
            .agg(*aggregates)
            .join(self.numbers.sized_for_join(), "number")
        )
        return vertex_totals.select(*self.by, "id", "degree", "triangles")

    def levels(self) -> DataFrame:
        """Return ``(src, dst, level)``: the highest minimum support of any subgraph containing the edge.

        Upper bounds start at the support, and each pass lowers them to the h-index of the edge's triangles until
        convergence (Sariyuce, Seshadhri and Pinar 2018). A pass is one pruning round for all k at once.
        """
        rows = self.rows
        compute_bounds = functools.partial(packed_lists.pair_bounds, count=self.count)
        schema = rows.selectExpr("*", "0L AS sunk").schema.toNullable()
        for iteration in itertools.count(1):
            updates = _pairs(rows).mapInArrow(
                compute_bounds, "strip bigint, arcs binary, lowered binary"
            )
            rows_and_updates = _gathered(union_all([updates, rows]), self.count)
            updated_rows = rows_and_updates.mapInArrow(
                packed_lists.lowered_strips, schema
            )
            with session_setting(rows.sparkSession, *_ONE_FILE_PER_TASK):
                previous_rows, rows = rows, settled(
                    updated_rows, sunk=F.zeroifnull(F.sum("sunk"))
                )
            if previous_rows is not self.rows:
                previous_rows.release()
            log.info(
                "pass %d over %d strips lowered %d edges",
                iteration,
                self.count,
                rows.metrics["sunk"] // 2,
            )
            if not rows.metrics["sunk"]:
                break
        unpack = functools.partial(packed_lists.bounded_edges, count=self.count)
        return self._named(rows.mapInArrow(unpack, "src int, dst int, level bigint"))

    def _named(self, indexed_edges: DataFrame) -> DataFrame:
        id_lookup = self.numbers.project(
            "number AS id", f"struct({', '.join([*self.by, 'id'])}) AS name"
        )
        return ENDPOINTS.attach(
            materialize_for_lookup(indexed_edges, id_lookup), id_lookup
        ).selectExpr(
            *(f"src_name.{column}" for column in self.by),
            "least(src_name.id, dst_name.id) AS src",
            "greatest(src_name.id, dst_name.id) AS dst",
            indexed_edges.columns[-1],
        )


def _gathered(rows: DataFrame, count: int) -> DataFrame:
    return rows.repartitionById(count, F.col("strip").cast("int")).sortWithinPartitions(
        "strip"
    )


def _pairs(rows: Snapshot) -> DataFrame:
    """Join each strip with itself and every later strip. Tasks read both from storage, without a shuffle."""
    other_strips = rows.toDF(*(f"other_{name}" for name in rows.columns))
    return rows.join(
        other_strips.hint("shuffle_replicate_nl"), F.expr("strip <= other_strip")
    )
