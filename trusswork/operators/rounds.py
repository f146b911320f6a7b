"""Finding the pruning round in which each edge falls, without a Spark job for every round.

Edges in doubt affect each other only through shared triangles. The first rounds run over the whole
graph and break it into small regions that have no such link, and a task then plays through all
remaining rounds of many regions at once. A region that stays too large for a task is cut into parts by
:mod:`trusswork.operators.borders`. The rounds are the same wherever they are played.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.functions.cascades import simulate_pruning_rounds
from trusswork.operators.borders import peel_partitioned
from trusswork.operators.components import connected_components
from trusswork.operators.incidence import SIDES
from trusswork.operators.peeling import Subgraph, peel_rounds
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.snapshots import Snapshot, snapshot

# Computing regions costs as much as a few rounds, so first try after this many, then back off exponentially.
_ROUNDS_BEFORE_SPLITTING = 4
# Partitioning a region costs even more, so first give pruning a chance to break it up.
_ROUNDS_BEFORE_CUTTING = 8
_MOST_REGION_ROWS = 1_000_000
_LOT_ROWS = 250_000


def peeled_edges(
    graph: Subgraph,
    threshold: Column | float,
    strength: Column | None = None,
    max_rounds: int | None = None,
) -> Snapshot:
    """Return ``(src, dst, round, strength)`` for the candidate edges that :func:`peel_rounds` would remove.

    The ``rounds`` metric counts the rounds that remove at least one edge. Once it exceeds ``max_rounds``,
    later rounds may be missing. Edges are scored by triangle count or, if they have a ``probability``,
    as in :func:`simulate_pruning_rounds`, in which case ``strength`` must be the matching aggregate.
    """
    graph = graph.saved()
    removals = []
    rounds_done = 0
    while True:
        if graph.triangles.is_small and graph.listed.is_small:
            removals.append(
                _peel_in_tasks(
                    _rows(graph).withColumn("lot", F.lit(0)),
                    graph,
                    threshold,
                    rounds_done,
                )
            )
            break
        if rounds_done:
            batches, graph = _split_by_region_size(graph)
            removals.append(_peel_in_tasks(batches, graph, threshold, rounds_done))
        if rounds_done >= _ROUNDS_BEFORE_CUTTING and not graph.listed.isEmpty():
            if (
                removed_edges := peel_partitioned(graph, threshold, _MOST_REGION_ROWS)
            ) is not None:
                removals.append(
                    removed_edges.withColumn("round", F.col("round") + rounds_done)
                )
                break
        target_round = rounds_done + max(rounds_done, _ROUNDS_BEFORE_SPLITTING)
        target_round = (
            target_round
            if max_rounds is None
            else max(1, min(target_round, max_rounds + 1))
        )
        for pruning in itertools.islice(
            peel_rounds(graph, threshold, strength), target_round - rounds_done
        ):
            graph = pruning.remaining
            rounds_done = rounds_done + 1
            removals.append(pruning.removed.withColumn("round", F.lit(rounds_done)))
        if rounds_done < target_round or (
            max_rounds is not None and rounds_done > max_rounds
        ):
            break
        graph = graph.saved()
    return snapshot(
        union_all([_empty_removals(graph), *removals]),
        rounds=F.zeroifnull(F.max("round")),
    )


def with_regions(graph: Subgraph) -> Subgraph:
    """Label the candidate edges and their triangles with ``region``, their triangle-connected component.

    Edges are identified by hash, which is safe because a collision would only merge two regions.
    """
    edge_key = [*graph.by, "src", "dst"]
    side_ids = ", ".join(SIDES.attached("id"))
    candidates = graph.listed.withColumn("id", F.xxhash64(*edge_key))
    with_side_ids = SIDES.attach(
        graph.triangles, candidates.select(*edge_key, "id"), graph.by, "left"
    )
    triangles = snapshot(
        with_side_ids.selectExpr("*", f"least({side_ids}) AS id").dropna(subset="id")
    )
    links = triangles.selectExpr(
        "id AS src", f"explode(array({side_ids})) AS dst"
    ).where("src < dst")
    labels = connected_components(triangles.derive(links, growth=2))

    def assign_region(df: DataFrame) -> DataFrame:
        labelled = lookup_join(df.drop(*SIDES.attached("id")), labels, ["id"], "left")
        return labelled.selectExpr(
            "* EXCEPT (id, component)", "coalesce(component, id) AS region"
        )

    return Subgraph(assign_region(triangles), assign_region(candidates), graph.by)


def _rows(graph: Subgraph) -> DataFrame:
    """Union the triangles and candidate edges into one DataFrame. Edge rows have a null ``c``."""
    return union_all(
        [graph.triangles, graph.listed.withColumnsRenamed({"src": "a", "dst": "b"})]
    )


def _empty_removals(graph: Subgraph) -> DataFrame:
    return graph.listed.selectExpr(
        *graph.by, "src", "dst", "0 AS round", "0D AS strength"
    ).limit(0)


def _peel_in_tasks(
    batches: DataFrame, graph: Subgraph, threshold: Column | float, rounds_done: int
) -> DataFrame:
    by = list(graph.by)
    input_columns = [
        name
        for name in (*by, "a", "b", "c", "probability", "lot")
        if name in batches.columns
    ]
    removed_edges = (
        batches.select(*input_columns, F.lit(threshold).alias("minimum"))
        .groupBy("lot")
        .applyInArrow(
            lambda batch: simulate_pruning_rounds(batch, by),
            _empty_removals(graph).schema.toNullable(),
        )
    )
    return removed_edges.withColumn("round", F.col("round") + rounds_done)


def _split_by_region_size(graph: Subgraph) -> tuple[DataFrame, Subgraph]:
    """Return the batched rows of the regions that fit in one task, and the subgraph of the larger regions."""
    rows = snapshot(_rows(with_regions(graph)))
    large_regions = snapshot(
        rows.groupBy("region").count().where(f"count > {_MOST_REGION_ROWS}")
    ).sized_for_join()
    batch_id = F.pmod(
        F.xxhash64("region"), F.lit(math.ceil(rows.row_count / _LOT_ROWS) or 1)
    )
    batches = rows.join(large_regions, "region", "left_anti").withColumn(
        "lot", batch_id
    )

    large_region_rows = rows.join(large_regions, "region", "left_semi")
    triangles = large_region_rows.where("c IS NOT NULL").select(
        *graph.triangles.columns
    )
    candidates = large_region_rows.where("c IS NULL").withColumnsRenamed(
        {"a": "src", "b": "dst"}
    )
    return batches, Subgraph(
        triangles, candidates.select(*graph.listed.columns), graph.by
    )
