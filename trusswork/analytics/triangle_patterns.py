"""Triangle analytics based on the direction and weight of the underlying contact records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.operators.incidence import SIDES
from trusswork.operators.records import directed_edges, weighted_edges
from trusswork.operators.triangles import triangles
from trusswork.plans.ordering import top_rows
from trusswork.plans.snapshots import snapshot
from trusswork.plans.tallies import tally

TRIANGLE_KINDS = (
    "cycle",
    "transitive",
    "third_sends",
    "third_receives",
    "third_relays",
    "two_mutual",
    "all_mutual",
)

# Top fractions of edges by weight to search before the full graph. Those with too few edges are skipped.
_HEAVY_SHARES = (0.001, 0.01, 0.1)
_FEWEST_HEAVY_EDGES = 10_000


def directed_triangle_census(records: DataFrame) -> DataFrame:
    """Count the triangles of each kind in :data:`TRIANGLE_KINDS`, returning ``(kind, triangles)``.

    Triangles are classified by their number of mutual edges. Those with exactly one are further
    classified by whether the opposite vertex sends, receives or relays.
    """
    edges = snapshot(directed_edges(records))
    # Orient each flow along the cycle a -> b -> c -> a. With one mutual edge, ``sent`` is the
    # opposite vertex's out-degree minus its in-degree within the triangle.
    triangle_flows = (
        SIDES.attach(snapshot(triangles(edges)), edges)
        .selectExpr("ab_flow AS ab", "bc_flow AS bc", "-ac_flow AS ca")
        .selectExpr(
            "3 - abs(ab) - abs(bc) - abs(ca) AS mutual",
            "abs(ab + bc + ca) = 3 AS runs_round",
            "CASE 0 WHEN ab THEN ca - bc WHEN bc THEN ab - ca ELSE bc - ab END AS sent",
        )
    )
    kinds = triangle_flows.selectExpr("""CASE WHEN mutual = 3 THEN 'all_mutual'
                WHEN mutual = 2 THEN 'two_mutual'
                WHEN mutual = 0 THEN if(runs_round, 'cycle', 'transitive')
                WHEN sent > 0 THEN 'third_sends'
                WHEN sent < 0 THEN 'third_receives'
                ELSE 'third_relays' END AS kind""")
    return tally(
        kinds,
        {kind: F.col("kind") == kind for kind in TRIANGLE_KINDS},
        "kind",
        "triangles",
    )


def heaviest_triangles(records: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` triangles by minimum edge weight as ``(place, a, b, c, strength)``.

    Once the edges above a weight threshold form ``count`` triangles, no triangle with a lighter edge
    can rank among them, so the search usually avoids enumerating most triangles.
    """
    edges = snapshot(weighted_edges(records))
    quantiles = [
        1 - fraction
        for fraction in _HEAVY_SHARES
        if fraction * edges.row_count >= _FEWEST_HEAVY_EDGES
    ]
    thresholds = (
        edges.approxQuantile("total_weight", quantiles, _HEAVY_SHARES[0] / 2)
        if quantiles
        else []
    )
    for threshold in [*sorted(set(thresholds), reverse=True), None]:
        heavy_edges = (
            edges
            if threshold is None
            else edges.derive(edges.where(F.col("total_weight") >= threshold))
        )
        candidates = snapshot(triangles(heavy_edges))
        if candidates.row_count >= count:
            break
    scored_triangles = SIDES.attach(candidates, heavy_edges).selectExpr(
        "a",
        "b",
        "c",
        "least(ab_total_weight, ac_total_weight, bc_total_weight) AS strength",
    )
    return top_rows(scored_triangles, [F.desc("strength"), "a", "b", "c"], count)
