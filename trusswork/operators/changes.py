"""Change feeds of edge additions and removals.

The latest change to a vertex pair by ``(changed_at, change_id)`` determines whether the edge exists,
so out-of-order and duplicate changes do not affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.functions.parsing import normalise_keyword
from trusswork.operators.adjacency import Adjacency
from trusswork.operators.edges import canonicalize_edges
from trusswork.operators.incidence import SIDES
from trusswork.operators.triangles import triangles_through
from trusswork.plans.concurrency import run_concurrently
from trusswork.plans.joins import union_all
from trusswork.plans.ordering import RangePartitionedRows, top_per_group
from trusswork.plans.snapshots import Snapshot, snapshot

_EDGE_KEY = ["src", "dst"]


def valid_changes(change_feed: DataFrame) -> DataFrame:
    """Return the valid changes as ``(src < dst, changed_at, change_id, present)``."""
    return canonicalize_edges(change_feed.where(_rejection_reason().isNull())).select(
        *_EDGE_KEY,
        "changed_at",
        "change_id",
        (normalise_keyword(F.col("op")) == "add").alias("present"),
    )


def rejected_changes(change_feed: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the rejection reason in ``problem``."""
    return change_feed.withColumn("problem", _rejection_reason()).where(
        "problem IS NOT NULL"
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each edge. A null ``changed_at`` is treated as the oldest."""
    return top_per_group(
        changes, _EDGE_KEY, [F.desc("changed_at"), F.desc("change_id")], 1
    ).drop("place")


def edge_periods(edges: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return the validity periods of each edge: ``(src, dst, period_no, valid_from, valid_to)``.

    The initial ``edges`` open a period with a null ``valid_from``; ``valid_to`` is null while a
    period is open. Adding an existing edge or removing a missing one is a no-op.
    """
    edges = snapshot(edges)
    changes = snapshot(valid_changes(change_feed).distinct())
    changed_keys = changes.derive(
        changes.select(*_EDGE_KEY).distinct()
    ).sized_for_join()
    unchanged = edges.join(changed_keys, _EDGE_KEY, "left_anti").selectExpr(
        *_EDGE_KEY, "1 AS period_no"
    )
    initial_states = edges.join(changed_keys, _EDGE_KEY, "left_semi").selectExpr(
        *_EDGE_KEY, "true AS present"
    )
    transitions = (
        RangePartitionedRows.of(
            union_all([changes, initial_states]), _EDGE_KEY, ["changed_at", "change_id"]
        )
        .with_previous(was_present=F.col("present"))
        .where("present <> coalesce(was_present, false)")
        .with_running_sums(period_no=F.col("present").cast("int"))
    )
    periods = transitions.rows.groupBy(
        *_EDGE_KEY, F.col("period_no").cast("int").alias("period_no")
    ).agg(
        F.expr("max(if(present, changed_at, NULL)) AS valid_from"),
        F.expr("max(if(present, NULL, changed_at)) AS valid_to"),
    )
    return union_all([periods, unchanged])


def apply_changes(edges: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Apply all of ``change_feed`` to ``edges`` and return the resulting simple graph."""
    latest = snapshot(latest_changes(valid_changes(change_feed)))
    unchanged = edges.select(*_EDGE_KEY).join(
        latest.sized_for_join(), _EDGE_KEY, "left_anti"
    )
    return unchanged.unionByName(latest.where("present").select(*_EDGE_KEY))


def edges_as_of(periods: DataFrame, timestamp: Column) -> DataFrame:
    """Reconstruct the graph from :func:`edge_periods` as of ``timestamp``, inclusive."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
    not_ended = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return periods.where(has_started & not_ended).select(*_EDGE_KEY)


@dataclass(frozen=True)
class EdgeDelta:
    """The net edge additions and removals for a graph."""

    added: Snapshot
    removed: Snapshot

    @classmethod
    def of(cls, changes: DataFrame, flag_col: str) -> EdgeDelta:
        """Split ``changes`` into additions (``flag_col`` is true) and removals (it is false)."""
        changes = snapshot(
            changes, added=F.count_if(flag_col), removed=F.count_if(~F.col(flag_col))
        )
        added = changes.narrow(flag_col, "added")
        removed = changes.narrow(f"NOT {flag_col}", "removed")
        return cls(added.project(*_EDGE_KEY), removed.project(*_EDGE_KEY))


def changed_triangles(
    before: Adjacency, after: Adjacency, delta: EdgeDelta
) -> DataFrame:
    """Return ``(a, b, c, shift)`` for the triangles that ``delta`` adds (1) and removes (-1)."""
    removed_triangles, added_triangles = run_concurrently(
        delta.added.sparkSession,
        lambda: triangles_through(delta.removed, before).withColumn("shift", F.lit(-1)),
        lambda: triangles_through(delta.added, after).withColumn("shift", F.lit(1)),
    )
    return removed_triangles.unionByName(added_triangles)


def support_deltas(before: Adjacency, after: Adjacency, delta: EdgeDelta) -> DataFrame:
    """Return ``(src, dst, shift, present)`` for edges that are in ``delta`` or whose support it changes.

    ``present`` is true for an added edge, false for a removed one and null otherwise.
    """
    contributions = [
        SIDES.explode(changed_triangles(before, after, delta), "shift"),
        delta.added.selectExpr(*_EDGE_KEY, "0 AS shift", "true AS present"),
        delta.removed.selectExpr(*_EDGE_KEY, "0 AS shift", "false AS present"),
    ]
    return (
        union_all(contributions)
        .groupBy(*_EDGE_KEY)
        .agg(F.sum("shift").alias("shift"), F.max("present").alias("present"))
        .where("shift <> 0 OR present IS NOT NULL")
    )


def _rejection_reason() -> Column:
    is_known_op = F.coalesce(
        normalise_keyword(F.col("op")).isin("add", "remove"), F.lit(False)
    )
    return (
        F.when(~is_known_op, "unknown_op")
        .when(F.isnull("changed_at"), "no_time")
        .when(F.isnull("src") | F.isnull("dst"), "null_end")
        .when(F.col("src") == F.col("dst"), "loop")
    )
