"""An initial pruning pass that avoids enumerating most triangles in very dense regions.

A clique of n vertices has n^3 / 6 triangles, but a few per edge are enough to verify that all of it is
in the k-truss. Large fans are therefore first closed only at their highest-ranked vertices, which are
mostly shared across a dense region. The remainder of each fan is then searched for all triangles with
an unverified edge. The skipped triangles cannot change the result, so it is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.operators.edges import canonicalize_edges
from trusswork.operators.incidence import Incidence
from trusswork.operators.levels import Decomposition
from trusswork.operators.pruning import init_pruning
from trusswork.operators.triangles import (
    fan_triangles,
    fans,
    higher_neighbours,
    list_triangles,
)
from trusswork.plans.snapshots import Snapshot

# If no vertex has more higher-ranked neighbours than this, enumerating triangles in one pass is cheaper.
_WIDE_LIST = 150
# Dense regions are salted into buckets of about k times this many apexes, enough to verify their edges.
_APEXES_PER_HOME = 25

_FAN_ENDS = Incidence(("id",), {"apex": ("apex",), "middle": ("middle",)})


def start_pruning(
    edges: DataFrame, k: int, by: Sequence[str] = (), for_rounds: bool = False
) -> Decomposition:
    """Run the first k-truss pruning pass, for k >= 3.

    Every vertex of a k-truss has at least k - 1 neighbours. Triangles at lower-degree vertices only delay
    edge removal, so they are included only when ``for_rounds`` is set to count pruning rounds.
    """
    adjacency = higher_neighbours(edges, by, min_degree=2 if for_rounds else k - 1)
    pruning = init_pruning(k - 2, by)
    all_fans = fans(adjacency, by)
    if adjacency.metrics["widest"] <= max(_WIDE_LIST, 4 * k):
        return pruning.start(list_triangles(adjacency, by))

    split_fans = all_fans.withColumn(
        "deferred", F.expr(f"if(size(beyond) > {4 * k}, size(beyond) - {2 * k}, 0)")
    )
    truncated_fans = split_fans.withColumn(
        "beyond", F.expr("slice(beyond, deferred + 1, size(beyond))")
    )
    salt = F.expr(f"pmod(xxhash64(apex), 1 + deferred div {_APEXES_PER_HOME * k})")
    first_pass = pruning.start(
        fan_triangles(truncated_fans, adjacency, by, salt=[salt])
    )
    deferred_fans = split_fans.where("deferred > 0").withColumn(
        "beyond", F.expr("slice(beyond, 1, deferred)")
    )
    return first_pass.with_open(
        fan_triangles(
            _filter_unverified_fans(deferred_fans, adjacency, first_pass.floors, by),
            adjacency,
            by,
        )
    )


def _filter_unverified_fans(
    open_fans: DataFrame,
    adjacency: Snapshot,
    verified_edges: DataFrame,
    by: Sequence[str],
) -> DataFrame:
    """Filter each fan to the vertices that would form a triangle with at least one unverified edge."""
    arcs = adjacency.selectExpr(*by, "id", "explode(higher) AS neighbour")
    unverified_neighbours = (
        canonicalize_edges(arcs.selectExpr("*", "id AS src", "neighbour AS dst"))
        .join(verified_edges, [*by, "src", "dst"], "left_anti")
        .groupBy(*by, "id")
        .agg(F.collect_list("neighbour").alias("doubts"))
    )
    unverified_sql = "flatten(array_compact(array(apex_doubts, middle_doubts)))"
    filtered_sql = f"if(array_contains(apex_doubts, middle), beyond, array_intersect(beyond, {unverified_sql}))"
    return (
        _FAN_ENDS.attach(open_fans, unverified_neighbours, by, "left")
        .where("apex_doubts IS NOT NULL OR middle_doubts IS NOT NULL")
        .withColumn("beyond", F.expr(filtered_sql))
    )
