"""Compute the levels of a nested decomposition by tightening upper and lower bounds in a few passes.

A *cell* is a triangle or an edge, and its *parts* are its three edges or two vertices. A part's level
is the largest h such that it belongs to h cells whose parts all have level h or more, and a cell's
level is the minimum over its parts.

Cells store an upper bound on their level, and parts store a lower bound, ``floor``. A cell is *open*
until the lower bounds of its parts reach its upper bound, and *settled* after that. Each pass has two
steps, and is correct regardless of how the cells are partitioned:

1. Compute each part's bounds over the whole graph using the rule above. Iterating this to convergence
   would find all levels (Sariyuce, Seshadhri and Pinar 2018), but only advances one step per pass.
2. Co-locate cells that share parts under one partition key, ``home``, so a single task can propagate
   all cascading updates among them. A fully co-located community is settled in that task.

Later passes skip settled cells, since the lower bounds summarize them. Each pass therefore costs only
a fraction of the previous one instead of another full scan. On a scale with slack, a cell is settled
as soon as its upper bound is within that factor of the lower bounds, which converges much earlier.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trusswork.functions.blocks import MOST_GROUP_ROWS
from trusswork.functions.bounds import LevelScale, local_bounds
from trusswork.operators.components import connected_components
from trusswork.operators.incidence import Incidence
from trusswork.operators.locality import partition_by_locality
from trusswork.plans.joins import lookup_join, rebalance_by_key, union_all
from trusswork.plans.snapshots import Snapshot, as_snapshot, snapshot

log = logging.getLogger(__name__)

# Don't co-locate a part's cells if it has more than this many, as an edge between hubs might.
_MOST_GATHERED_CELLS = 100
# Convergence is considered slow if a pass leaves more than this fraction of its cells open.
_SLOW_SHRINKAGE = 2 / 3
# Merging partition keys costs as much as several passes, so only long-running searches do it. The
# cells under a merged key must fit in one block.
_PASSES_BEFORE_MERGING = 6
_MOST_MERGED_CELLS = MOST_GROUP_ROWS


@dataclass(frozen=True)
class Decomposition:
    """State of a search for levels on a ``scale``, over cells of one ``shape`` in graphs keyed by ``by``.

    ``passes`` holds the output of :func:`local_bounds` for each completed pass. Results are upper
    bounds until ``is_exact`` is true, and omit cells and parts with level 0.
    """

    shape: Incidence
    by: Sequence[str] = ()
    scale: LevelScale = LevelScale()
    keep_cells: bool = False
    passes: Sequence[Snapshot] = ()
    is_exact: bool = False

    def run(self, cells: DataFrame, floors: DataFrame | None = None) -> Decomposition:
        """Call :meth:`start`, then tighten the bounds until they are exact."""
        state = self.start(cells, floors)
        while not state.is_exact:
            should_merge = len(state.passes) % _PASSES_BEFORE_MERGING == 0
            state = state.narrow(
                state._in_merged_homes() if should_merge else state.open_cells,
                state.floors,
            )
        return state

    def start(self, cells: DataFrame, floors: DataFrame | None = None) -> Decomposition:
        """Run the first pass, using the ``level`` of each part in ``floors`` as its lower bound.

        ``cells`` may include a ``level`` column as an upper bound, and a ``home`` partition key that
        groups cells likely to share parts.
        """
        # A community's own cells can usually verify a single level, which avoids a global aggregation.
        if self.scale.is_single and "home" in cells.columns and floors is None:
            return self._settle(self._placed(cells))
        cells = self._placed(snapshot(cells))
        if floors is not None:
            return self.narrow(cells, floors)
        counts = (
            self.shape.explode(cells, *self.by)
            .groupBy(*self._key)
            .agg(F.expr("count(1) AS cells"))
        )
        return self._settle(self.shape.attach(cells, counts, self.by))

    def narrow(self, cells: DataFrame, floors: DataFrame) -> Decomposition:
        """Run another pass over the open ``cells``."""
        # Counting a part's cells regardless of level is cheaper, and sufficient while convergence is fast.
        open_counts = [result.metrics["open"] for result in self.passes]
        by_level = (
            not self.scale.is_single
            and len(open_counts) > 1
            and open_counts[-1] > _SLOW_SHRINKAGE * open_counts[-2]
        )
        bounds = snapshot(
            self._ratings(cells, floors, by_level),
            steady=F.expr("sum(if(sinks, 0, cells))"),
        )
        is_stable = open_counts and bounds.metrics["steady"] == open_counts[-1] * len(
            self.shape.roles
        )
        if is_stable and (by_level or self.scale.is_single):
            return replace(self, is_exact=True)

        # Left join to keep cells with a part below the minimum level, as removing them starts the cascade.
        bounds_lookup = bounds.project(*self._key, "floor", "ceiling", "cells", "home")
        next_state = self._settle(
            self.shape.attach(cells, bounds_lookup, self.by, "left").selectExpr(
                *self.by,
                *self.shape.columns,
                f"greatest(home, {', '.join(self.shape.attached('home'))}) AS home",
                f"least(level, {', '.join(self.shape.attached('ceiling'))}) AS level",
                *self.shape.attached("floor"),
                *self.shape.attached("cells"),
            )
        )
        bounds.release()
        return next_state

    def with_open(self, cells: DataFrame) -> Decomposition:
        """Add cells omitted from the first pass. This is valid if that pass only established lower bounds."""
        *earlier, latest = self.passes
        added = self._placed(cells).selectExpr("*", "true AS open")
        updated = snapshot(latest.unionByName(added), open=F.count_if("open"))
        return replace(self, passes=earlier)._after(updated)

    def resume(self, saved_passes: Iterable[DataFrame]) -> Decomposition:
        """Resume from the saved ``passes`` of an earlier search."""
        state = self
        for table in saved_passes:
            state = state._after(as_snapshot(table, open=F.count_if("open")))
        return state

    @property
    def parts(self) -> DataFrame:
        """One or more rows per part. Its level is between their maximum and slack times that maximum."""
        lower_bounds = self._floors_in(union_all(self.passes))
        if not self._open_count:
            return lower_bounds
        level_expr = f"ceil(level / {self.scale.slack}) AS level"
        return lower_bounds.unionByName(
            self.shape.explode(self.open_cells, *self.by, level_expr).drop("role")
        )

    @property
    def cells(self) -> DataFrame:
        """Each cell with its ``home`` and its ``level``."""
        return (
            self.settled_cells.union(self.open_cells)
            if self._open_count
            else self.settled_cells
        )

    @property
    def settled_cells(self) -> DataFrame:
        if not self.keep_cells:
            raise ValueError("settled cells are only available with keep_cells")
        return union_all(self.passes).where("NOT open").drop("open")

    @property
    def open_cells(self) -> Snapshot:
        return self.passes[-1].narrow("open").project("* EXCEPT (open)")

    @property
    def floors(self) -> DataFrame:
        """The parts for which the latest pass established a lower bound, given as ``level``."""
        return self._floors_in(self.passes[-1])

    @property
    def _open_count(self) -> int:
        return self.passes[-1].metrics["open"]

    @property
    def _key(self) -> list[str]:
        return [*self.by, *self.shape.key]

    def _floors_in(self, rows: DataFrame) -> DataFrame:
        first_role = next(iter(self.shape.roles.values()))
        return (
            rows.where("open IS NULL")
            .select(*self.by, *first_role, "level")
            .toDF(*self._key, "level")
        )

    def _placed(self, cells: DataFrame) -> DataFrame:
        hashes = (
            f"xxhash64({', '.join([*self.by, vertex])})"
            for vertex in self.shape.columns
        )
        home_expr = (
            "home"
            if "home" in cells.columns
            else f"greatest({', '.join(hashes)}) AS home"
        )
        level_expr = f"least({'level' if 'level' in cells.columns else 'NULL'}, {self.scale.highest}L) AS level"
        return cells.selectExpr(*self.by, *self.shape.columns, home_expr, level_expr)

    def _in_merged_homes(self) -> DataFrame:
        """Return the open cells with ``home`` keys merged by connected component, splitting large components."""
        cells = self.open_cells
        home_edges = snapshot(
            self.shape.explode(cells, *self.by, "home")
            .groupBy(*self._key)
            .agg(
                F.min("home").alias("one"),
                F.max("home").alias("other"),
                F.count("*").alias("cells"),
            )
            .where(f"one < other AND cells <= {_MOST_GATHERED_CELLS}")
            .selectExpr("one AS src", "other AS dst")
        )
        weights = cells.groupBy(F.col("home").alias("id")).agg(
            F.count("*").alias("weight")
        )
        labels = snapshot(connected_components(home_edges).join(weights, "id"))
        sizes = labels.groupBy("component").agg(F.sum("weight").alias("cells"))
        oversized = snapshot(sizes.where(f"cells > {_MOST_MERGED_CELLS}").drop("cells"))
        home_mapping = labels.project("id AS home", "component AS merged")
        if oversized.row_count:
            to_split, to_keep = (
                lookup_join(labels, oversized, ["component"], how)
                for how in ("semi", "anti")
            )
            partitions = partition_by_locality(
                to_split.select("id", "weight"), home_edges, _MOST_MERGED_CELLS
            )
            home_mapping = (
                to_keep.select("id", "component")
                .union(partitions)
                .toDF("home", "merged")
            )
        return lookup_join(cells, home_mapping, ["home"], "left").withColumn(
            "home", F.coalesce("merged", "home")
        )

    def _ratings(
        self, cells: DataFrame, floors: DataFrame, by_level: bool
    ) -> DataFrame:
        """Compute the bounds, open cell count and target ``home`` for each part of an open cell."""
        counts = self.shape.explode(
            cells, *self.by, "home", "level", "level AS reached", "1 AS cells"
        )
        if by_level:
            counts = _counts_by_level(counts, self._key)
        scaled_floor = f"{self.scale.slack} * max(floor)"
        upper_bound = f"greatest({scaled_floor}, least(max(reached), sum(cells)))"
        should_colocate = f"zeroifnull({scaled_floor}) < max(level) AND sum(cells) <= {_MOST_GATHERED_CELLS}"
        return (
            union_all([counts, floors.withColumnRenamed("level", "floor")])
            .groupBy(*self._key)
            .agg(
                F.expr("max(floor) AS floor"),
                F.expr(f"{upper_bound} AS ceiling"),
                F.expr(f"{upper_bound} < max(level) AS sinks"),
                F.expr("sum(cells) AS cells"),
                F.expr(f"if({should_colocate}, max(home), NULL) AS home"),
            )
            .where(f"cells > 0 AND ceiling >= {self.scale.lowest}")
        )

    def _settle(self, cells: DataFrame) -> Decomposition:
        """Rebalance cells by ``home``, letting Spark split skewed partitions, and tighten bounds locally."""
        keys = {role: [*self.by, *names] for role, names in self.shape.roles.items()}
        tighten = functools.partial(
            local_bounds, keys=keys, scale=self.scale, keep_cells=self.keep_cells
        )
        schema = cells.selectExpr(
            *self.by, *self.shape.columns, "home", "level", "true AS open"
        ).schema
        partitioned = rebalance_by_key(cells, "home").sortWithinPartitions("home")
        result = snapshot(
            partitioned.mapInArrow(tighten, schema.toNullable()),
            open=F.count_if("open"),
        )
        log.info(
            "pruning round %d left %d cells open",
            len(self.passes) + 1,
            result.metrics["open"],
        )
        return self._after(result)

    def _after(self, result: Snapshot) -> Decomposition:
        return replace(
            self, passes=(*self.passes, result), is_exact=not result.metrics["open"]
        )


def _counts_by_level(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count each part's cells by level. ``reached`` is the level capped by the cell count at or above it.

    The maximum ``reached`` is the part's h-index. Aggregating first keeps window partitions small for hubs.
    """
    window = (
        Window.partitionBy(*key)
        .orderBy(F.desc("level"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        counts.groupBy(*key, "level")
        .agg(F.expr("sum(cells) AS cells"), F.expr("max(home) AS home"))
        .withColumn("reached", F.least("level", F.sum("cells").over(window)))
    )
