"""Trusses over time. Each period is a separate graph, and all periods are pruned in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.functions.dates import utc_month
from trusswork.operators.edges import simplify
from trusswork.operators.truss import k_truss, truss_members, truss_sizes
from trusswork.plans.joins import union_all
from trusswork.plans.snapshots import snapshot


def sliding_window_trusses(records: DataFrame, k: int, months: int) -> DataFrame:
    """Return truss sizes for each sliding window of ``months`` UTC calendar months over ``seen_at``."""
    group_cols = ["window_start"]
    window_starts = F.array(
        *(F.add_months(utc_month("seen_at"), -offset) for offset in range(months))
    )
    edges = simplify(
        records.withColumn("window_start", F.explode(window_starts)), by=group_cols
    )
    truss = snapshot(k_truss(edges, k, group_cols))
    return truss_sizes(truss, truss_members(truss, group_cols), group_cols)


def truss_evolution(records: DataFrame, k: int) -> DataFrame:
    """Track trusses across consecutive UTC months by their shared members.

    A truss with no ``predecessors`` is new, and one with several is a merge. Likewise, a truss with
    no ``successors`` disappeared, and one with several split. ``previous_id`` is the predecessor with
    the most ``shared`` members.
    """
    group_cols = ["month_start"]
    edges = simplify(
        records.withColumn("month_start", utc_month("seen_at")), by=group_cols
    )
    members = truss_members(k_truss(edges, k, group_cols), group_cols)
    previous_members = members.selectExpr(
        "add_months(month_start, 1) AS month_start", "id", "truss_id AS previous_id"
    )
    predecessor_links = snapshot(
        members.join(previous_members, [*group_cols, "id"])
        .groupBy(*group_cols, "truss_id", "previous_id")
        .agg(F.count("*").alias("shared"))
    )
    successor_links = predecessor_links.selectExpr(
        "add_months(month_start, -1) AS month_start",
        "previous_id AS truss_id",
        "truss_id AS next_id",
    )
    return (
        union_all([members, predecessor_links, successor_links])
        .groupBy(*group_cols, "truss_id")
        .agg(
            F.count("id").alias("members"),
            F.count("previous_id").alias("predecessors"),
            F.count("next_id").alias("successors"),
            F.expr(
                "min(if(shared > 0, struct(-shared, previous_id), NULL)).previous_id AS previous_id"
            ),
            F.zeroifnull(F.max("shared")).alias("shared"),
        )
    )
