"""Spanning forests: minimal sets of edges that keep each component of a graph connected.

In each round, every component selects its cheapest outgoing edge and the joined components are merged
(Boruvka 1926), which at least halves their number. Once the remaining edges between components are
small enough, a single task completes the forest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.functions.forests import first_links
from trusswork.operators.components import compose_labels, connected_components
from trusswork.operators.edges import degrees, canonicalize_edges
from trusswork.operators.incidence import ENDPOINTS
from trusswork.plans.joins import union_all
from trusswork.plans.ordering import top_per_group
from trusswork.plans.snapshots import Snapshot, combine, snapshot, sum_size_metrics

_LINK_COLUMNS = ["src", "dst", "rank", "edge"]
_BOTH_DIRECTIONS_SQL = (
    "stack(2, src, src_degree, dst, dst_degree, dst, dst_degree, src, src_degree)"
    " AS (id, own, neighbour, other)"
)


def spanning_forest(
    edges: DataFrame, cost: Sequence[Column] = (), ends: Sequence[str] = ("src", "dst")
) -> Snapshot:
    """Return the rows of the simple graph ``edges`` that form its minimum spanning forest by ``cost``.

    Costs are compared column by column, nulls first. Ties are broken by ``(src, dst)``, so the forest is
    unique. ``ends`` can specify alternative endpoint columns to connect, such as vertex group ids.
    """
    src_col, dst_col = ends
    rank = F.struct(
        *(cost_col.alias(f"cost_{i}") for i, cost_col in enumerate(cost)), "src", "dst"
    )
    links = snapshot(
        edges.select(src_col, dst_col, rank, F.struct("*"))
        .toDF(*_LINK_COLUMNS)
        .where("src <> dst")
    )
    selected_links = []
    while not links.is_small:
        cheapest_links = top_per_group(
            ENDPOINTS.explode(links, "*"), ["id"], ["rank"], 1
        )
        selected_links.append(snapshot(_best_link_per_pair(cheapest_links)))
        labelled = ENDPOINTS.attach(
            links, connected_components(selected_links[-1].project("src", "dst"))
        )
        contracted = labelled.selectExpr(
            "src_component AS src", "dst_component AS dst", "rank", "edge"
        )
        links = snapshot(_best_link_per_pair(contracted))
    if links.row_count:
        links = snapshot(
            links.coalesce(1)
            .sortWithinPartitions("rank")
            .mapInArrow(first_links, links.schema)
        )
    return combine([*selected_links, links]).project("edge.*")


def hub_first_cost() -> list[Column]:
    """Return cost columns that favour high-degree neighbours, so that a cut splits off few vertices."""
    return [
        -F.greatest(*ENDPOINTS.attached("degree")),
        -F.least(*ENDPOINTS.attached("degree")),
    ]


def hub_spanning_forest(edges: Snapshot) -> tuple[Snapshot, Snapshot]:
    """Return the spanning forest ``(src, dst)`` by :func:`hub_first_cost` and ``(id, component)`` labels.

    A vertex's cheapest edge leads to its highest-degree neighbour, so the first round needs neither a
    materialised cost per edge nor a copy for the higher-degree endpoint. Only the few edges between the
    resulting components are passed to later rounds.
    """
    vertex_degrees = edges.derive(degrees(edges), growth=2)
    oriented_arcs = (
        ENDPOINTS.attach(edges, vertex_degrees)
        .selectExpr(_BOTH_DIRECTIONS_SQL)
        .where("own <= other")
        .drop("own")
    )
    cheapest_arcs = top_per_group(
        oriented_arcs, ["id"], [F.desc("other"), "neighbour"], 1
    )
    initial_edges = snapshot(
        canonicalize_edges(
            cheapest_arcs.selectExpr("id AS src", "neighbour AS dst")
        ).distinct()
    )
    labelled = vertex_degrees.join(
        connected_components(initial_edges).sized_for_join(), "id", "left"
    )
    initial_labels = snapshot(
        labelled.withColumn("component", F.coalesce("component", "id"))
    )

    cross_edges = spanning_forest(
        ENDPOINTS.attach(edges, initial_labels),
        hub_first_cost(),
        ends=ENDPOINTS.attached("component"),
    )
    merged_labels = connected_components(
        cross_edges.project("src_component AS src", "dst_component AS dst")
    )
    forest = union_all([initial_edges, cross_edges.select("src", "dst")])
    return Snapshot(
        forest, [], sum_size_metrics([initial_edges.metrics, cross_edges.metrics])
    ), compose_labels([initial_labels, merged_labels])


def _best_link_per_pair(links: DataFrame) -> DataFrame:
    return top_per_group(canonicalize_edges(links), ["src", "dst"], ["rank"], 1).select(
        *_LINK_COLUMNS
    )
