"""Trusses: connected subgraphs in which every edge has a minimum triangle support.

The k-truss is the largest set of edges in which each edge lies in at least k - 2 triangles of that
same set, so a clique of k vertices is a k-truss. Each of its connected components is a truss, identified
by its smallest vertex. Additional edge columns, such as weights, are preserved.
"""

from __future__ import annotations

import numbers
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.errors import RoundLimitExceeded
from trusswork.operators.components import connected_components
from trusswork.operators.dense import start_pruning
from trusswork.operators.incidence import SIDES
from trusswork.operators.peeling import Subgraph
from trusswork.operators.pruning import (
    finish_pruning,
    init_pruning,
    prune_triangles,
    surviving_edges,
    unverified_subgraph,
)
from trusswork.operators.rounds import peeled_edges
from trusswork.operators.triangles import (
    edge_support,
    triangles_with_locality,
    triangles,
)
from trusswork.plans.joins import lookup_join
from trusswork.plans.snapshots import Snapshot, quoted, snapshot

# Probabilities are floating-point sums that vary with summation order, which must not decide threshold ties.
_ROUNDING_TOLERANCE = 1e-12


def validate_k(k: object) -> int:
    """Return ``k`` if it is an integer of at least 2, otherwise raise :class:`ValueError`."""
    if isinstance(k, bool) or not isinstance(k, numbers.Integral) or k < 2:
        raise ValueError(f"k must be an integer of at least 2, not {k!r}")
    return int(k)


def prune_edges(edges: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Run one pruning pass, returning the edges in at least k - 2 input triangles with their ``support``."""
    min_support = validate_k(k) - 2
    return edge_support(edges, by).where(F.col("support") >= min_support)


def truss_subgraph(edges: DataFrame, k: int, by: Sequence[str] = ()) -> Subgraph:
    """Return the k-truss of a simple graph, together with its triangles."""
    if validate_k(k) == 2:
        edges = snapshot(edges)
        return Subgraph(triangles(edges, by), edges, by).saved()
    pruning = prune_triangles(
        triangles_with_locality(edges, by, min_degree=k - 1),
        k - 2,
        by,
        keep_triangles=True,
    )
    return Subgraph(pruning.cells.drop("level"), surviving_edges(pruning), by)


def truss_from_triangles(
    edges: DataFrame, triangle_rows: DataFrame, k: int
) -> DataFrame:
    """Return the edges of the k-truss, using the graph's precomputed triangles."""
    return (
        edges
        if validate_k(k) == 2
        else surviving_edges(prune_triangles(triangle_rows, k - 2))
    )


def k_truss(
    edges: DataFrame, k: int, by: Sequence[str] = (), max_rounds: int | None = None
) -> DataFrame:
    """Prune a simple graph until every remaining edge lies in at least k - 2 remaining triangles.

    Raises :class:`RoundLimitExceeded` if more than ``max_rounds`` rounds would remove edges.
    """
    if validate_k(k) == 2:
        return edges
    edges = snapshot(edges)
    if max_rounds is not None:
        unverified = unverified_subgraph(
            edges, start_pruning(edges, k, by, for_rounds=True)
        )
        removed_edges = peeled_edges(unverified, k - 2, max_rounds=max_rounds)
        if removed_edges.row_count and removed_edges.metrics["rounds"] > max_rounds:
            raise RoundLimitExceeded("pruning", max_rounds)
        return edges.join(
            removed_edges.sized_for_join(), [*by, "src", "dst"], "left_anti"
        )
    truss_edges = surviving_edges(finish_pruning(start_pruning(edges, k, by)))
    if set(truss_edges.columns) == set(edges.columns):
        return truss_edges
    return edges.join(truss_edges, truss_edges.columns, "left_semi")


def trusses(
    edges: DataFrame, k: int, by: Sequence[str] = (), max_rounds: int | None = None
) -> DataFrame:
    """Return the k-truss of a simple graph, labelled by connected component: ``(truss_id, src, dst)``."""
    return label_trusses(k_truss(edges, k, by, max_rounds), by)


def truss_members(truss_edges: DataFrame, by: Sequence[str] = ()) -> Snapshot:
    """Assign each vertex of an already pruned graph to its truss: ``(id, truss_id)``."""
    return connected_components(truss_edges, by).project(
        *by, "id", "component AS truss_id"
    )


def label_trusses(truss_edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each edge of an already pruned graph, replacing any existing label: ``(truss_id, src, dst)``."""
    truss_edges = snapshot(truss_edges)
    labels = truss_members(truss_edges, by).project(*by, "id AS src", "truss_id")
    unlabelled = truss_edges.drop("truss_id")
    edge_columns = [quoted(column) for column in unlabelled.columns if column not in by]
    return lookup_join(unlabelled, labels, [*by, "src"]).select(
        *by, "truss_id", *edge_columns
    )


def truss_sizes(
    truss_edges: DataFrame, members: Snapshot, by: Sequence[str] = ()
) -> DataFrame:
    """Count the vertices and edges in each truss: ``(truss_id, vertices, edges)``."""
    edge_counts = truss_edges.groupBy(*by, F.col("src").alias("id")).agg(
        F.count("*").alias("edges")
    )
    return (
        members.join(edge_counts, [*by, "id"], "left")
        .groupBy(*by, "truss_id")
        .agg(F.count("*").alias("vertices"), F.sum("edges").alias("edges"))
    )


def pruning_history(edges: DataFrame, k: int) -> DataFrame:
    """Return the round in which each edge is pruned: ``(src, dst, dropped_round, last_support)``.

    ``last_support`` is the edge's triangle count at the start of the round that removed it. For a
    surviving edge, ``dropped_round`` is null and ``last_support`` is its support in the k-truss.
    """
    min_support = validate_k(k) - 2
    edges = snapshot(edges)
    if min_support == 0:
        null_round = "int(NULL) AS dropped_round"
        return edge_support(edges).selectExpr(
            "src", "dst", null_round, "support AS last_support"
        )

    pruning = init_pruning(min_support, keep_triangles=True).start(
        triangles_with_locality(edges)
    )
    unverified = unverified_subgraph(edges, pruning)
    removed_edges = peeled_edges(unverified, min_support)
    remaining = pruning.settled_cells.select("a", "b", "c").unionByName(
        unverified.without(removed_edges).triangles
    )
    removal_history = removed_edges.selectExpr(
        "src", "dst", "round AS dropped_round", "bigint(strength) AS last_support"
    )
    return removal_history.union(
        Subgraph(remaining).support().selectExpr("src", "dst", "NULL", "support")
    )


def probabilistic_truss(edges: DataFrame, min_chance: float) -> DataFrame:
    """Compute the 4-truss of a graph whose edges exist independently, each with a ``probability`` in (0, 1].

    Returns the largest set in which each edge's ``chance``, the probability that it exists and lies in two
    or more existing triangles of that set, is at least ``min_chance`` (Huang, Lu and Lakshmanan 2016).
    """
    if min_chance <= 0:
        raise ValueError(f"min_chance must be positive, not {min_chance}")
    edges = snapshot(
        edges.where(F.col("probability") >= min_chance).select(
            "src", "dst", "probability"
        )
    )
    graph = Subgraph(
        SIDES.attach(snapshot(triangles(edges, min_degree=3)), edges), edges
    ).saved()
    closure_probability = F.expr(
        """CASE role WHEN 'ab' THEN ac_probability * bc_probability
                     WHEN 'ac' THEN ab_probability * bc_probability
                     WHEN 'bc' THEN ab_probability * ac_probability END"""
    )
    support_probability = F.max("probability") * _probability_at_least_two(
        closure_probability
    )
    pruned_graph = graph.without(
        peeled_edges(graph, min_chance * (1 - _ROUNDING_TOLERANCE), support_probability)
    )
    return (
        pruned_graph.incidences()
        .groupBy("src", "dst")
        .agg(support_probability.alias("chance"))
    )


def _probability_at_least_two(probability: Column) -> Column:
    """Aggregate the probability that at least two independent events occur, using only sums and counts."""
    p_uncertain = F.when(probability < 1, probability)
    num_certain = F.count_if(probability >= 1)
    p_none = F.exp(F.coalesce(F.sum(F.log1p(-p_uncertain)), F.lit(0.0)))
    p_one = p_none * F.coalesce(F.sum(p_uncertain / (1 - p_uncertain)), F.lit(0.0))
    return (
        F.when(num_certain >= 2, 1.0)
        .when(num_certain == 1, 1 - p_none)
        .otherwise(1 - p_none - p_one)
    )
