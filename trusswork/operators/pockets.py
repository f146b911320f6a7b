"""Find the triangles in any number of dense communities at a constant cost per edge.

The replication factor of colour tiling grows with the total edge count, which is too expensive for a graph
with a million communities. However, members of a community have similar lists of higher-ranked neighbours,
so they tend to share a MinHash (Broder 1997). Vertices with the same MinHash form a cluster, identified by
``pocket``, which fetches each required adjacency list once rather than once per member. A clique's lists are
therefore shuffled 1.5 times on average, and a task counts its triangles with two masked matrix products.

A cluster is used only if its measured size fits in one task and fetching its lists costs less than checking
its wedges. Either way, each triangle is found exactly once, from its lowest-ranked vertex.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.functions.measures import total
from trusswork.functions.products import pocket_support, pocket_triangles
from trusswork.operators.incidence import sort_corners
from trusswork.operators.tiles import locality_key
from trusswork.plans.joins import lookup_join, materialize_for_lookup, union_all
from trusswork.plans.snapshots import Snapshot, get_shuffle_partitions, snapshot

# At the vertex limit, the adjacency matrix takes 16 MiB and a clique's edge count is just under the copy limit.
_MOST_VERTICES, _MOST_COPIES = 2048, 2**21
# Below these thresholds, intersecting adjacency lists finds a community's triangles faster.
_FEWEST_WEDGES, _NARROW_LIST = 10_000, 48
# Fetching one adjacency list entry costs about as much as checking this many wedges.
_WEDGES_PER_COPY = 4


def assign_clusters(adjacency: Snapshot, by: Sequence[str] = ()) -> Snapshot | None:
    """Add a nullable cluster id, ``pocket``, to the higher-neighbour lists in ``adjacency``.

    Returns None if no cluster is cost-effective.
    """
    if adjacency.metrics["widest"] <= _NARROW_LIST:
        return None
    hashed = adjacency.withColumn("leader", _min_hash(0))
    key = [*by, "leader"]
    degree = F.size("higher")
    # Lists that share little beyond the first MinHash differ on a second one, so skip sizing those groups.
    has_overlap = F.count("*") >= 2 * F.count_distinct(_min_hash(1))
    may_fit = F.max(degree) < _MOST_VERTICES
    candidates = snapshot(
        hashed.groupBy(*key)
        .agg(
            (has_overlap & may_fit).alias("is_likely"),
            F.sum(degree / 2 * (degree - 1)).alias("wedges"),
        )
        .where(F.col("is_likely") & (F.col("wedges") >= _FEWEST_WEDGES))
    )
    if not candidates.row_count:
        return None

    members = lookup_join(hashed, candidates, key).selectExpr(
        *key, "wedges", "explode(higher || array(id)) AS id"
    )
    degrees = adjacency.derive(adjacency.select(*by, "id", degree.alias("width")))
    clusters = snapshot(
        lookup_join(
            materialize_for_lookup(members.distinct(), degrees),
            degrees,
            [*by, "id"],
            "left",
        )
        .groupBy(*key, "wedges")
        .agg(F.count("*").alias("vertices"), total("width").alias("copies"))
        .where(f"vertices <= {_MOST_VERTICES} AND copies <= {_MOST_COPIES}")
        .where(f"{_WEDGES_PER_COPY} * copies <= wedges")
        .select(*key, F.monotonically_increasing_id().alias("pocket"))
    )
    if not clusters.row_count:
        return None
    assigned = snapshot(lookup_join(hashed, clusters, key, "left").drop("leader"))
    return Snapshot(assigned, assigned.paths, adjacency.metrics | assigned.metrics)


@dataclass(frozen=True)
class DenseClusters:
    """The ``apexes`` whose triangles are computed per cluster, and the higher-neighbour ``lists`` of all vertices."""

    apexes: DataFrame
    lists: Snapshot
    by: Sequence[str]

    def triangles(self) -> DataFrame:
        """Return ``(home, a, b, c)`` for each triangle whose lowest-ranked vertex is in ``apexes``."""
        partitioned = self._gathered()
        schema_df = partitioned.selectExpr(
            *self.by, "id", "home", "id AS middle", "id AS top"
        )
        triangles = partitioned.mapInArrow(
            pocket_triangles, schema_df.schema.toNullable()
        )
        return sort_corners(triangles, ("id", "middle", "top"), [*self.by, "home"])

    def support(self) -> DataFrame:
        """Return partial counts of :meth:`triangles` as ``(src, dst, support)``, at most one per edge and cluster."""
        partitioned = self._gathered()
        schema_df = partitioned.selectExpr(
            *self.by, "id", "id AS neighbour", "0L AS support"
        )
        return partitioned.mapInArrow(
            pocket_support, schema_df.schema.toNullable()
        ).selectExpr(
            *self.by,
            "least(id, neighbour) AS src",
            "greatest(id, neighbour) AS dst",
            "support",
        )

    def _gathered(self) -> DataFrame:
        key = [*self.by, "id"]
        apexes = self.apexes.select(*key, "pocket", locality_key(self.by))
        neighbours = self.apexes.select(
            *self.by, F.explode("higher").alias("id"), "pocket"
        )
        members = (
            union_all([apexes, neighbours])
            .groupBy(*key, "pocket")
            .agg(F.max("home").alias("home"))
        )
        adjacency = self.lists.project(*key, "higher")
        return (
            lookup_join(
                materialize_for_lookup(members, adjacency), adjacency, key, "left"
            )
            .select(*key, "higher", "home", "pocket")
            .repartition(get_shuffle_partitions(members.sparkSession), "pocket")
            .sortWithinPartitions("pocket")
        )


def _min_hash(seed: int) -> Column:
    """Compute the MinHash of a vertex and its higher-ranked neighbours.

    Hubs are excluded, since a hub would merge all its adjacent communities into a single cluster.
    """
    hashes = f"transform(slice(higher, 1, peers) || array(id), peer -> xxhash64({seed}, peer))"
    return F.array_min(F.expr(hashes))
