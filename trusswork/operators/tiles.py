"""List the triangles of a dense core at a cost that scales with its edges rather than its wedges.

Each vertex is hashed to one of c colours, which partitions the adjacency matrix into c by c blocks. A *tile*
is a combination of three colours and receives the blocks between them (Park and Chung 2013). Each edge is
therefore replicated c times, regardless of its wedge count, and each tile finds its common neighbours of one
colour using bitsets. When only counts are needed, :mod:`trusswork.operators.strips` avoids the replication.

More colours keep the tiles of a larger core within a task's memory, but increase replication. The core is
therefore limited to the highest-degree vertices, for which replication is cheaper than enumerating wedges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.functions.bitsets import tile_triangles
from trusswork.functions.measures import power_of_two_floor
from trusswork.operators.strips import StripedGraph
from trusswork.plans.snapshots import Snapshot, get_shuffle_partitions

_TILE_EDGES = 1_000_000
_FEWEST_COLOURS = 3
# Shuffling and processing one edge replica costs about as much as this many wedges.
_WEDGES_PER_COPY = 8


@dataclass(frozen=True)
class DenseCore:
    """The vertices with degree at least ``min_degree`` in the oriented adjacency ``lists``.

    Their higher-ranked neighbours are also in the core, so it contains every triangle whose lowest vertex is in it.
    """

    lists: Snapshot
    by: Sequence[str]
    min_degree: int
    colours: int
    edge_count: int

    @classmethod
    def find(
        cls, adj_lists: Snapshot, by: Sequence[str] = (), is_open: str = "true"
    ) -> DenseCore | None:
        """Return the core with the largest estimated savings from tiling, or None if tiling saves nothing.

        Only wedges in adjacency lists that satisfy the SQL predicate ``is_open`` count towards the savings.
        """
        if adj_lists.metrics["widest"] <= 2 * _FEWEST_COLOURS * _WEDGES_PER_COPY:
            return None
        out_degree = F.size("higher").cast("long")
        eligible_wedges = F.when(
            F.expr(is_open), out_degree * (out_degree - 1) / 2
        ).otherwise(0)
        buckets = adj_lists.groupBy(power_of_two_floor("degree")).agg(
            F.sum(out_degree), F.sum(eligible_wedges)
        )
        best_core = None
        max_savings = 0
        edge_count = 0
        wedge_count = 0
        for min_degree, bucket_edges, bucket_wedges in sorted(
            buckets.collect(), reverse=True
        ):
            edge_count = edge_count + bucket_edges
            wedge_count = wedge_count + bucket_wedges
            # The largest tiles have three blocks, each with 2 / c^2 of the edges.
            num_colours = max(
                _FEWEST_COLOURS, math.ceil(math.sqrt(6 * edge_count / _TILE_EDGES))
            )
            if (
                savings := wedge_count - _WEDGES_PER_COPY * num_colours * edge_count
            ) > max_savings:
                best_core = cls(adj_lists, by, min_degree, num_colours, edge_count)
                max_savings = savings
        return best_core

    @property
    def rest(self) -> Snapshot:
        """The adjacency lists of the vertices outside the core."""
        return self.lists.narrow(f"degree < {self.min_degree}")

    def triangles(self) -> DataFrame:
        """Return ``(home, a, b, c)`` for each triangle in the core."""
        tiles = self._tiles("home")
        schema_template = tiles.selectExpr(
            *self.by, "home", "src AS a", "src AS b", "src AS c"
        )
        return tiles.mapInArrow(tile_triangles, schema_template.schema.toNullable())

    def support(self) -> DataFrame:
        """Return one ``(src, dst, support)`` row per core edge, counting only triangles within the core."""
        adj_lists = self.lists.where(F.col("degree") >= self.min_degree)
        edges = adj_lists.selectExpr(*self.by, "id AS src", "explode(higher) AS dst")
        return StripedGraph.of(edges, self.edge_count, self.by).support()

    def _tiles(self, *keep: str) -> DataFrame:
        num_colours = self.colours
        edges = (
            self.lists.where(F.col("degree") >= self.min_degree)
            .select(
                *self.by,
                locality_key(self.by),
                "id",
                F.explode("higher").alias("neighbour"),
            )
            .selectExpr(
                *self.by,
                "least(id, neighbour) AS src",
                "greatest(id, neighbour) AS dst",
                *keep,
            )
        )
        colours = {
            f"{end}_colour": F.pmod(F.xxhash64(*self.by, end), F.lit(num_colours))
            for end in ("src", "dst")
        }
        replicas = edges.withColumns(colours).selectExpr(
            "*", f"explode(sequence(0L, {num_colours - 1})) AS third"
        )

        # Tile IDs are contiguous so that tiles are distributed evenly across tasks.
        low, high = (
            f"{func}(src_colour, dst_colour, third)" for func in ("least", "greatest")
        )
        middle = f"(src_colour + dst_colour + third - {low} - {high})"
        tile_id = f"{high} * ({high} + 1) * ({high} + 2) div 6 + {middle} * ({middle} + 1) div 2 + {low}"
        num_tasks = min(
            get_shuffle_partitions(edges.sparkSession), math.comb(num_colours + 2, 3)
        )
        tiles = replicas.withColumn("tile", F.expr(tile_id)).repartitionById(
            num_tasks, F.expr(f"int(tile % {num_tasks})")
        )
        return tiles.sortWithinPartitions("tile")


def locality_key(by: Sequence[str]) -> Column:
    """Return the ``home`` key for an adjacency list's triangles: a hash of its highest-ranked non-hub vertex."""
    return F.xxhash64(*by, F.expr("coalesce(get(higher, peers - 1), id)")).alias("home")
