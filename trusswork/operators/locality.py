"""Split a graph into compact partitions of bounded weight, keeping most edges within a partition.

Each node starts as its own partition. In each round, every low-weight partition selects a neighbour,
preferably another low-weight one, and the partitions connected by those selections are merged. This at
least halves the number that can still grow, so the round count is logarithmic in the partition weight,
regardless of the graph's size or diameter.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.operators.components import compose_labels, connected_components
from trusswork.operators.edges import canonicalize_edges
from trusswork.operators.incidence import ENDPOINTS
from trusswork.plans.joins import lookup_join
from trusswork.plans.ordering import RangePartitionedRows, top_per_group
from trusswork.plans.snapshots import Snapshot, snapshot

_BOTH_DIRECTIONS_SQL = (
    "stack(2, src, src_weight, dst, dst_weight, dst, dst_weight, src, src_weight)"
    " AS (id, own, neighbour, other)"
)


def partition_by_locality(
    nodes: DataFrame, edges: DataFrame, max_weight: int
) -> Snapshot:
    """Return ``(id, part)`` for ``nodes`` ``(id, weight)`` with 64-bit ids and ``edges`` ``(src, dst)``.

    Only a single-node partition can exceed ``max_weight``. A partition under a third of that weight
    has no neighbour it could merge with and stay within the limit.
    """
    merge_threshold = max_weight // 3
    nodes = snapshot(nodes)
    label_mappings = [snapshot(nodes.selectExpr("id", "id AS component"))]
    for iteration in itertools.count(1):
        edges = snapshot(canonicalize_edges(edges).distinct())
        candidates = ENDPOINTS.attach(edges, nodes).selectExpr(
            f"xxhash64({iteration}, src, dst) AS lot", _BOTH_DIRECTIONS_SQL
        )
        candidates = candidates.where(
            f"own < {merge_threshold} AND own + other <= {max_weight}"
        )
        best = top_per_group(
            candidates,
            ["id"],
            [F.col("other") >= merge_threshold, "lot", "neighbour"],
            1,
        )
        merge_edges = snapshot(best.selectExpr("id AS src", "neighbour AS dst"))
        if not merge_edges.row_count:
            return compose_labels(label_mappings).project("id", "component AS part")

        label_mappings.append(
            merged := _merge(
                nodes, merge_edges, merge_threshold, max_weight, seed=iteration
            )
        )
        nodes = merged.derive(
            merged.groupBy("component").agg(F.sum("weight")).toDF("id", "weight")
        )
        labelled_edges = ENDPOINTS.attach(edges, merged.project("id", "component"))
        edges = labelled_edges.selectExpr(
            "src_component AS src", "dst_component AS dst"
        )


def _merge(
    nodes: Snapshot,
    merge_edges: Snapshot,
    merge_threshold: int,
    max_weight: int,
    seed: int,
) -> Snapshot:
    """Return ``(id, weight, component)``, bin-packing oversized components into several partitions."""
    labelled = nodes.join(
        connected_components(merge_edges).sized_for_join(), "id", "left"
    )
    grouped = nodes.derive(
        labelled.withColumn("component", F.coalesce("component", "id")), growth=2
    )
    totals = grouped.derive(
        grouped.groupBy("component").agg(F.sum("weight").alias("total"))
    )
    needs_packing = F.expr(f"total > {max_weight} AND weight < {merge_threshold}")
    merged = snapshot(
        lookup_join(grouped, totals, ["component"]),
        overflowing=F.count_if(needs_packing),
    )
    if not merged.metrics["overflowing"]:
        return merged

    # Only low-weight nodes select a neighbour, so a component has at most one high-weight node,
    # which stays in its own partition.
    ordered = RangePartitionedRows.of(
        merged.where(needs_packing), ["component"], ["id"]
    )
    bin_id = F.expr(
        f"xxhash64({seed}, component, (filled - weight) div {max_weight - merge_threshold})"
    )
    packed = ordered.with_running_sums(filled=F.col("weight")).rows.withColumn(
        "component", bin_id
    )
    return snapshot(merged.where(~needs_packing).unionByName(packed.drop("filled")))
