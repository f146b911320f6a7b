"""Iteratively remove weak edges, for callers that need per-round results or a custom strength metric.

Removing an edge never creates a triangle, so triangles are enumerated once and only filtered after
that. Early rounds remove many edges, so the tables are rewritten after each one. The many later rounds
remove few edges: they skip the rewrite, anti-join the tables against the small set of removed edges,
and recompute strength only for edges adjacent to the latest removals.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.operators.incidence import ENDPOINTS, SIDES
from trusswork.plans.snapshots import Snapshot, combine, snapshot

log = logging.getLogger(__name__)

# Pending changes are compacted into a table once they exceed a fraction of its row count (clamped to
# the range below), or once they span too many rounds' files.
_PENDING_FRACTION = 0.05
_PENDING_ROWS_RANGE = (20_000, 100_000)
_MAX_PENDING_ROUNDS = 24


@dataclass(frozen=True)
class Subgraph:
    """A graph represented by its triangles ``(a, b, c)`` and an optional edge list.

    Without ``listed``, edges are derived from the triangles and dropped with their last triangle,
    which is the cheapest form to prune. With ``listed``, an edge is kept until a round removes it,
    and unlisted triangle edges are never removed.
    """

    triangles: DataFrame
    listed: DataFrame | None = None
    by: Sequence[str] = ()

    @property
    def edges(self) -> DataFrame:
        if self.listed is None:
            return SIDES.explode(self.triangles, *self.by).drop("role").distinct()
        return self.listed

    def incidences(self) -> DataFrame:
        """Return one row per edge of each triangle, plus one row with a null ``role`` per listed edge."""
        sides = SIDES.explode(self.triangles, "* EXCEPT (a, b, c)")
        return (
            sides
            if self.listed is None
            else sides.unionByName(self.listed, allowMissingColumns=True)
        )

    def support(self) -> DataFrame:
        """Count the triangles containing each edge, returning ``(src, dst, support)``."""
        return (
            self.incidences()
            .groupBy(*self.by, "src", "dst")
            .agg(F.count("role").alias("support"))
        )

    def without(self, removed: DataFrame) -> Subgraph:
        """Return the subgraph without the ``removed`` edges or any triangle that contains one."""
        removed, listed = snapshot(removed), self.listed
        if listed is not None:
            listed = listed.join(
                removed.sized_for_join(), [*self.by, "src", "dst"], "left_anti"
            )
        return Subgraph(
            SIDES.attach(self.triangles, removed, self.by, "left_anti"), listed, self.by
        )

    def saved(self) -> Subgraph:
        listed = None if self.listed is None else snapshot(self.listed)
        return Subgraph(snapshot(self.triangles), listed, self.by)

    def release(self) -> None:
        """Free the storage of a subgraph materialized by :meth:`saved`."""
        self.triangles.release()
        if self.listed is not None:
            self.listed.release()


@dataclass(frozen=True)
class PruningRound:
    """The edges removed in one round, with their final ``strength``, and the remaining subgraph.

    ``remaining`` can be read until the next round has been yielded; ``removed`` stays readable.
    """

    number: int
    removed: Snapshot
    remaining: Subgraph


def peel_rounds(
    graph: Subgraph, min_strength: Column | float, strength: Column | None = None
) -> Iterator[PruningRound]:
    """Repeatedly remove all edges below ``min_strength``, yielding each round that removes any.

    ``strength`` aggregates an edge's :meth:`Subgraph.incidences` and must not increase when triangles
    are removed. It defaults to the triangle count.
    """
    strength = F.count("role") if strength is None else strength
    if graph.listed is not None:
        strength = F.when(F.bool_or(F.isnull("role")), strength)
    strength_col = strength.alias("strength")
    is_weak = F.col("strength") < min_strength

    initial = base = graph.saved()
    pending: list[Snapshot] = []
    candidates = base.incidences()
    for iteration in itertools.count(1):
        removed = snapshot(
            candidates.groupBy(*graph.by, "src", "dst").agg(strength_col).where(is_weak)
        )
        if not removed.row_count:
            return
        log.info("pruning round %d removed %d edges", iteration, removed.row_count)
        pending.append(removed)
        pending_removals = combine(pending)
        remaining = base.without(pending_removals)
        if not _should_defer_rewrite(pending_removals, base.triangles):
            remaining = remaining.saved()
            if base is not initial:
                base.release()
            base, pending = remaining, []
        yield PruningRound(iteration, removed, remaining)
        candidates = remaining.incidences()
        if _should_defer_rewrite(removed, base.triangles):
            candidates = candidates.where(_is_adjacent_to(removed, graph.by))


def _should_defer_rewrite(changes: Snapshot, table: Snapshot) -> bool:
    """Return whether applying ``changes`` on every read of ``table`` costs less than rewriting it once."""
    min_rows, max_rows = _PENDING_ROWS_RANGE
    limit = min(max(min_rows, _PENDING_FRACTION * table.row_count), max_rows)
    return (
        changes.is_small
        and changes.row_count <= limit
        and len(changes.paths) <= _MAX_PENDING_ROUNDS
    )


def _is_adjacent_to(changed_edges: Snapshot, by: Sequence[str]) -> Column:
    """Build a predicate matching edges ``(src, dst)`` that share a vertex with a changed edge.

    Only these edges can share a triangle with a changed edge, so only their strength can change.
    A hash collision just causes an unnecessary recomputation.
    """
    endpoints = ENDPOINTS.explode(changed_edges, *by).select(F.xxhash64(*by, "id"))
    endpoints = endpoints.hint("broadcast") if changed_edges.is_small else endpoints
    return F.xxhash64(*by, "src").isin(endpoints) | F.xxhash64(*by, "dst").isin(
        endpoints
    )
