"""Connected components by iterative contraction.

Each round partitions the edges by one of their endpoints, chosen by a reseeded hash, and computes
local components within each partition. A vertex that appears in several partitions links their local
components, and these links form the next, smaller graph. Even a path shrinks by a third per round, so
the number of rounds is logarithmic in the graph size rather than proportional to its diameter.

The labels are correct for any partitioning of the edges, so Spark can safely split skewed partitions
and coalesce small ones when rebalancing. Without adaptive query execution (AQE), this falls back to
:mod:`trusswork.operators.stars`.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trusswork.errors import RoundLimitExceeded
from trusswork.functions.forests import local_roots
from trusswork.operators.edges import both_directions
from trusswork.operators.incidence import ENDPOINTS
from trusswork.operators.stars import star_components
from trusswork.plans.joins import is_aqe_enabled, lookup_join, rebalance_by_key
from trusswork.plans.snapshots import Snapshot, snapshot

log = logging.getLogger(__name__)


def connected_components(
    edges: DataFrame,
    by: Sequence[str] = (),
    max_rounds: int | None = None,
    stars: bool = False,
) -> Snapshot:
    """Label each vertex with the smallest vertex id in its component: ``(id, component)``.

    Endpoints may be numbers, strings or structs of them, but not null. Reversed and duplicate edges
    are allowed.

    With ``max_rounds``, each round merges a vertex with only one neighbour, roughly halving a path.
    This is slower, but the number of rounds then depends only on the graph, not on its partitioning.
    Exceeding the limit raises :class:`RoundLimitExceeded`.

    ``stars`` selects star contraction, which takes more jobs but runs no Python on the executors. Its
    number of rounds also depends only on the graph.
    """
    if stars or (
        max_rounds is None
        and not is_aqe_enabled(edges.sparkSession)
        and not _is_broadcastable(edges)
    ):
        return star_components(edges, by, max_rounds)
    if max_rounds is None:
        return compose_labels(list(_contract_by_partition(edges, by)), by)
    labels = compose_labels(list(_contract_by_neighbours(edges, by, max_rounds)), by)
    min_ids = labels.derive(
        labels.groupBy(*by, "component").agg(F.min("id").alias("smallest"))
    )
    with_min_ids = lookup_join(labels, min_ids, [*by, "component"])
    return snapshot(with_min_ids.selectExpr(*by, "id", "smallest AS component"))


def _contract_by_partition(edges: DataFrame, by: Sequence[str]) -> Iterator[Snapshot]:
    """Yield ``(id, component)`` per round. Components that are still linked become the next round's ids."""
    for round_no in itertools.count(1):
        merged = _merge_blocks(edges, by, seed=round_no)
        num_cross_edges = merged.row_count - merged.metrics["vertices"]
        log.info(
            "contraction %d left %d links between pieces", round_no, num_cross_edges
        )
        yield merged.narrow("root = component", "vertices").project(
            *by, "id", "component"
        )
        if not num_cross_edges:
            return
        edges = (
            merged.selectExpr(*by, "component AS src", "root AS dst")
            .where("src <> dst")
            .distinct()
        )
        if merged.is_small:
            edges = merged.derive(edges)


def _contract_by_neighbours(
    edges: DataFrame, by: Sequence[str], max_rounds: int
) -> Iterator[Snapshot]:
    """Yield ``(id, component)`` per round, labelling by the minimum hash of a vertex and its neighbours."""
    edges = snapshot(edges.select(*by, "src", "dst"))
    for round_no in itertools.count(1):
        if round_no > max_rounds and edges.row_count:
            raise RoundLimitExceeded("labelling", max_rounds)
        hash_exprs = (
            f"struct(xxhash64({round_no}, {endpoint}) AS lot, {endpoint} AS id)"
            for endpoint in ("id", "neighbour")
        )
        representative = F.expr(f"min(least({', '.join(hash_exprs)})).id AS component")
        merged = snapshot(
            both_directions(edges, *by).groupBy(*by, "id").agg(representative)
        )
        yield merged
        cross_edges = ENDPOINTS.attach(edges, merged, by).where(
            "src_component <> dst_component"
        )
        edges = snapshot(
            cross_edges.selectExpr(
                *by, "src_component AS src", "dst_component AS dst"
            ).distinct()
        )
        if not edges.row_count:
            return


def compose_labels(contractions: list[Snapshot], by: Sequence[str] = ()) -> Snapshot:
    """Propagate the final labels back to the original vertices, releasing intermediate snapshots."""
    labels = contractions.pop()
    for previous_labels in reversed(contractions):
        label_mapping = labels.project(*by, "id AS component", "component AS merged")
        relabelled = lookup_join(
            previous_labels, label_mapping, [*by, "component"], "left"
        )
        labels = snapshot(
            relabelled.selectExpr(*by, "id", "coalesce(merged, component) AS component")
        )
        previous_labels.release()
        label_mapping.release()
    return labels


def _merge_blocks(edges: DataFrame, by: Sequence[str], seed: int) -> Snapshot:
    """Return one row per vertex and local ``root``, with the vertex's smallest root as ``component``."""
    partition_key = F.greatest(
        *(F.xxhash64(F.lit(seed), *by, endpoint) for endpoint in ("src", "dst"))
    )
    keyed_edges = edges.select(*by, "src", "dst", partition_key.alias("_home"))
    is_small = _is_broadcastable(edges)
    roots = (
        (
            keyed_edges.coalesce(1)
            if is_small
            else rebalance_by_key(keyed_edges, "_home")
        )
        # Sort for determinism: a retried task must split its edges into the same blocks.
        .sortWithinPartitions("_home", *by, "src", "dst")
        .drop("_home")
        .mapInArrow(
            local_roots, edges.selectExpr(*by, "src AS id", "src AS root").schema
        )
    )
    vertex_window = Window.partitionBy("id", *by).orderBy("root")
    return snapshot(
        (roots if is_small else roots.repartition("id", *by))
        .distinct()
        .withColumn(
            "component",
            F.first("root").over(
                vertex_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        ),
        vertices=F.expr("count_if(root = component)"),
    )


def _is_broadcastable(edges: DataFrame) -> bool:
    """Return whether ``edges`` is known to fit in a broadcast, and so can be merged without a shuffle."""
    return isinstance(edges, Snapshot) and edges.is_small
