"""Score vertices by their deviation from the egonet density power law (Akoglu et al. 2010)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.operators.triangles import vertex_triangles
from trusswork.plans.snapshots import snapshot


def neighbourhood_outliers(edges: DataFrame) -> DataFrame:
    """Compare each vertex's egonet edge count with the count predicted from its degree.

    Returns ``(id, degree, ego_edges, expected, ratio)`` for vertices of degree 2 or more, using a log-log
    least-squares fit. A high ``ratio`` indicates a near-clique and a low one a near-star.
    """
    x, y = F.log("degree"), F.log("ego_edges")
    vertices = vertex_triangles(edges).where("degree > 1")
    egonets = snapshot(
        vertices.selectExpr("id", "degree", "degree + triangles AS ego_edges"),
        slope=F.zeroifnull(F.regr_slope(y, x)),
        mean_x=F.zeroifnull(F.avg(x)),
        mean_y=F.zeroifnull(F.avg(y)),
    )
    fit = egonets.metrics
    expected = F.exp(fit["mean_y"] + fit["slope"] * (x - fit["mean_x"]))
    return egonets.withColumns(
        {"expected": expected, "ratio": F.col("ego_edges") / expected}
    )
