"""Connected components by star contraction, using only built-in Spark SQL.

Two steps alternate (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). In the
*large-star* step, each vertex reconnects its larger neighbours to the smallest vertex in its neighbourhood.
In the *small-star* step it does the same for its smaller neighbours and itself. Neither step increases the
edge count or changes a component, and each component converges to a star centred on its smallest vertex.

These stars are maximally skewed. However, minima are partially aggregated before each shuffle and the joins
are salted, so no task receives all edges of a hub, with or without adaptive query execution (AQE).
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.errors import RoundLimitExceeded
from trusswork.operators.edges import both_directions
from trusswork.plans.joins import lookup_join
from trusswork.plans.snapshots import Snapshot, snapshot

log = logging.getLogger(__name__)


def star_components(
    edges: DataFrame, by: Sequence[str] = (), max_rounds: int | None = None
) -> Snapshot:
    """Return ``(id, component)``, or raise :class:`RoundLimitExceeded` beyond ``max_rounds`` pairs of steps."""
    links = snapshot(
        edges.selectExpr(
            *by, "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    )
    for rounds_done in itertools.count():
        vertex_stats = snapshot(
            both_directions(links, *by)
            .groupBy(*by, "id")
            .agg(
                F.expr("min(least(id, neighbour)) AS component"),
                F.expr("count_if(neighbour < id) AS smaller"),
                F.expr("count_if(neighbour > id) AS larger"),
            ),
            # At convergence, a centre has no smaller neighbour and a leaf is adjacent only to its centre.
            unsettled=F.expr("count_if(smaller > 0 AND smaller + larger > 1)"),
        )
        log.info(
            "%d star rounds left %d vertices unsettled",
            rounds_done,
            vertex_stats.metrics["unsettled"],
        )
        if not vertex_stats.metrics["unsettled"]:
            links.release()
            return vertex_stats.project(*by, "id", "component")
        if max_rounds is not None and rounds_done >= max_rounds:
            raise RoundLimitExceeded("labelling", max_rounds)

        labelled = lookup_join(
            links, vertex_stats.project(*by, "id AS src", "component"), [*by, "src"]
        )
        large_star_links = snapshot(
            labelled.selectExpr(*by, "component AS src", "dst").distinct()
        )
        links.release()
        vertex_stats.release()
        links = _small_star(large_star_links, by)
        large_star_links.release()


def _small_star(links: Snapshot, by: Sequence[str]) -> Snapshot:
    min_src = links.derive(links.groupBy(*by, "dst").agg(F.min("src").alias("lowest")))
    relinked = lookup_join(links, min_src, [*by, "dst"]).selectExpr(
        *by, "lowest", "if(src = lowest, dst, src)"
    )
    return snapshot(relinked.toDF(*by, "src", "dst").distinct())
