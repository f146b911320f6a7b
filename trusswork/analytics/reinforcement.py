"""Truss maximization: select a few new edges that bring many existing edges into the k-truss.

Inserting an edge raises the trussness of other edges by at most one, so the search targets edges one or two
levels below k. These are grouped by shared triangles into *regions*, whose gains are independent.
Each region gets a *plan*: an ordered list of new edges, rescored after each insertion, with the cumulative
gain of every prefix. The budget is then allocated across plans as a knapsack problem, so edges that
only yield a gain in combination are compared fairly with single edges.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trusswork.functions.bounds import LevelScale
from trusswork.functions.completions import plan_regions
from trusswork.operators.decomposition import edge_trussness
from trusswork.operators.incidence import CORNERS, SIDES, sort_corners
from trusswork.operators.induced import induced_edges
from trusswork.operators.levels import Decomposition
from trusswork.operators.overlap import neighbourhoods, shared_groups
from trusswork.operators.peeling import Subgraph
from trusswork.operators.pruning import prune_listed_edges
from trusswork.operators.rounds import peeled_edges, with_regions
from trusswork.operators.triangles import triangles_with_locality, triangles
from trusswork.operators.truss import validate_k, truss_subgraph
from trusswork.plans.closure import closure
from trusswork.plans.joins import lookup_join
from trusswork.plans.ordering import top_per_group
from trusswork.plans.snapshots import (
    Snapshot,
    combine,
    get_shuffle_partitions,
    snapshot,
)

_EDGE = ["src", "dst"]
_CANDIDATE = ["new_src", "new_dst"]

_LEVELS_SHORT = 2
# Maximum edges in a region planned within a single task. Larger regions get the same plan via Spark joins.
_MOST_PLANNED_EDGES = 20_000


class _Step(NamedTuple):
    """A new edge and the cumulative gain (``gained``) of the plan up to and including it."""

    src: Any
    dst: Any
    gained: int


def recommend_reinforcing_edges(edges: DataFrame, k: int, budget: int) -> DataFrame:
    """Recommend up to ``budget`` new edges as ``(place, src, dst, gained_edges, total_gained)``.

    Adding the first n edges grows the k-truss by at least ``total_gained`` existing edges. An edge with
    zero gain is a prerequisite for the next. Budget is left unused only if no planned sequence or single
    edge yields a further gain. The result is heuristic, as finding the optimum is NP-hard.
    """
    if validate_k(k) < 3:
        raise ValueError("every edge is in the 2-truss already")
    edges = snapshot(edges.select(*_EDGE))
    steps = _select_best_prefixes(_plan_per_region(edges, edges, k, budget), budget)
    while len(steps) < budget and (
        extra_steps := _plan_remaining_steps(edges, steps, k, budget - len(steps))
    ):
        steps = _concat_plans([steps, extra_steps])

    totals = [0, *(step.gained for step in steps)]
    rows = [
        (n, src, dst, total - totals[n - 1], total)
        for n, (src, dst, total) in enumerate(steps, 1)
    ]
    id_type = edges.schema["src"].dataType.simpleString()
    schema = f"place int, src {id_type}, dst {id_type}, gained_edges bigint, total_gained bigint"
    return edges.sparkSession.createDataFrame(rows, schema)


def edge_gains(
    edges: DataFrame, k: int, target_edges: DataFrame | None = None
) -> DataFrame:
    """Return ``(new_src, new_dst, src, dst)`` for each edge that enters the k-truss if the new edge is added.

    The result is exact for every non-edge. One insertion raises the trussness of other edges by at most one,
    so only the *shell* between the (k - 1)-truss and the k-truss can be promoted, and only by a candidate
    with k - 2 triangles in the (k - 1)-truss. A shell edge can be promoted only by a new triangle or by the
    promotion of an edge pruned before it, which limits each trial to a small neighbourhood. If
    ``target_edges`` is given, only their gains are returned, and only trials that can reach one are run.
    """
    if validate_k(k) < 3:
        raise ValueError("every edge is in the 2-truss already")
    edges = snapshot(edges)
    outer_truss = truss_subgraph(edges, k - 1).saved()
    shell = peeled_edges(outer_truss, k - 2).project(*_EDGE, "round AS layer")
    target_edges = None if target_edges is None else snapshot(target_edges)
    trials = _build_candidate_subgraphs(
        Subgraph(outer_truss.triangles, shell),
        _find_new_triangles(outer_truss.edges, edges, k),
        target_edges,
    )
    keyed_triangles = trials.triangles.withColumn("home", F.xxhash64(*_CANDIDATE))
    retained_edges = prune_listed_edges(
        Subgraph(keyed_triangles, trials.listed, trials.by), k - 2
    )
    gains = retained_edges.where("src <> new_src OR dst <> new_dst")
    if target_edges is not None:
        gains = gains.join(target_edges.sized_for_join(), _EDGE, "left_semi")
    return gains.select(*_CANDIDATE, *_EDGE)


def _build_candidate_subgraphs(
    shell: Subgraph, new_triangles: DataFrame, target_edges: Snapshot | None = None
) -> Subgraph:
    """Build a subgraph per candidate, listing it and the shell edges (pruned in some ``layer``) it may promote."""
    edge_keys = [*shell.by, *_EDGE]
    trial_keys = [*shell.by, *_CANDIDATE]
    shell_triangles, new_triangles = _shell_edge_triangles(shell), snapshot(
        new_triangles
    )
    seed_edges = lookup_join(
        SIDES.explode(new_triangles, *trial_keys).drop("role"),
        shell.listed,
        edge_keys,
        "left_semi",
    )
    dependent_edges = snapshot(_find_dependent_edges(shell_triangles, shell.by))
    reachable_edges = closure(
        seed_edges,
        lambda frontier: lookup_join(frontier, dependent_edges, edge_keys).select(
            *trial_keys, "dependant.*"
        ),
    )

    if target_edges is not None:
        relevant_trials = snapshot(
            lookup_join(reachable_edges, target_edges, edge_keys, "left_semi")
            .select(*trial_keys)
            .distinct()
        )
        reachable_edges, new_triangles, seed_edges = (
            lookup_join(df, relevant_trials, trial_keys, "left_semi")
            for df in (reachable_edges, new_triangles, seed_edges)
        )

    # Keep the existing triangles whose shell edges are all reachable. Their other edges cannot be pruned.
    existing_triangles = (
        lookup_join(
            reachable_edges,
            shell_triangles.select(*edge_keys, "a", "b", "c", "shell_sides"),
            edge_keys,
        )
        .groupBy(*trial_keys, "a", "b", "c", "shell_sides")
        .count()
        .where("count = shell_sides")
        .select(*new_triangles.columns)
    )
    new_edges = seed_edges.selectExpr(
        *trial_keys, "new_src AS src", "new_dst AS dst"
    ).distinct()
    return Subgraph(
        existing_triangles.union(new_triangles),
        reachable_edges.unionByName(new_edges),
        trial_keys,
    )


def _plan_remaining_steps(
    edges: Snapshot, added: Sequence[_Step], k: int, budget: int
) -> list[_Step]:
    """Plan the steps after ``added``, either by replanning the regions or greedily, whichever gains more."""
    if not added:
        return _plan_greedily(edges, edges, k, budget)
    new_edges = edges.sparkSession.createDataFrame(
        [step[:2] for step in added], edges.schema
    )
    graph = snapshot(edges.union(new_edges))
    greedy_steps = _plan_greedily(graph, edges, k, budget)
    region_steps = _select_best_prefixes(
        _plan_per_region(graph, edges, k, budget), budget
    )
    return max(
        greedy_steps, region_steps, key=lambda steps: steps[-1].gained if steps else 0
    )


def _plan_per_region(
    edges: Snapshot, target_edges: Snapshot, k: int, budget: int
) -> list[list[_Step]]:
    """Return the top ``budget`` region plans for each prefix length. An optimal allocation needs no others."""
    depth = min(_LEVELS_SHORT, k - 3)
    if depth < 1 or budget < 1:
        return []
    levels = Decomposition(
        SIDES, scale=LevelScale(k - depth - 2, k - 2), keep_cells=True
    )
    levels = levels.run(triangles_with_locality(edges, min_degree=k - depth - 1))
    edges_with_trussness = snapshot(edge_trussness(edges, levels))
    shell_edges = edges_with_trussness.where(
        f"trussness BETWEEN {k - depth} AND {k - 1}"
    ).select(*_EDGE)
    regions = with_regions(Subgraph(levels.cells, shell_edges))
    region_targets = snapshot(
        regions.listed.join(target_edges.sized_for_join(), _EDGE, "left_semi")
    )
    if not region_targets.row_count:
        return []
    region_vertices = (
        CORNERS.explode(regions.triangles, "region").drop("role").distinct()
    )
    region_edges = snapshot(
        induced_edges(edges_with_trussness, region_vertices, ["region"])
        .join(region_targets.withColumn("own", F.lit(True)), ["region", *_EDGE], "left")
        .selectExpr("region", *_EDGE, "trussness", "own IS true AS own")
    )
    large_regions = snapshot(
        region_edges.groupBy("region").count().where(f"count > {_MOST_PLANNED_EDGES}")
    )

    def join_large_regions(how: str) -> DataFrame:
        return lookup_join(region_edges, large_regions, ["region"], how)

    schema = edges.selectExpr(
        "array(struct(src, dst, 0L AS gained)) AS steps"
    ).schema.toNullable()
    plan_partition = functools.partial(
        plan_regions, k=k, depth=depth, budget=budget, schema=to_arrow_schema(schema)
    )
    plans = (
        join_large_regions("left_anti")
        .repartition(get_shuffle_partitions(edges.sparkSession), "region")
        .groupBy("region")
        .agg(F.expr("collect_list(struct(src, dst, trussness, own)) AS edges"))
        .mapInArrow(plan_partition, schema)
    )
    if large_regions.row_count:
        plans = plans.union(
            _plan_with_joins(
                join_large_regions("left_semi"), range(k - depth + 1, k + 1), budget
            )
        )
    prefix_gains = plans.selectExpr(
        "steps", "posexplode(steps.gained) AS (spent, gained)"
    )
    top_plans = top_per_group(
        prefix_gains.where("gained > 0"), ["spent"], [F.desc("gained"), "steps"], budget
    )
    return sorted(
        [_Step(*step) for step in row.steps]
        for row in top_plans.select("steps").distinct().collect()
    )


def _plan_with_joins(region_edges: DataFrame, levels: range, budget: int) -> DataFrame:
    """Compute the same ``steps`` as :func:`plan_regions` for regions of any size, advancing all in lockstep."""
    # Rename ``region`` to ``site`` to avoid a collision with the regions that pruning computes.
    graph = snapshot(region_edges.withColumnRenamed("region", "site"))
    selections = []
    site_triangles = snapshot(triangles(graph.project("site", *_EDGE), ["site"]))
    sort_order = [*(F.desc(f"gain_{level}") for level in reversed(levels)), *_CANDIDATE]
    for step in range(budget):
        new_triangles = snapshot(_find_new_triangles_by_site(graph, levels[0]))
        best_candidates = top_per_group(
            _compute_level_gains(graph, site_triangles, new_triangles, levels),
            ["site"],
            sort_order,
            1,
        )
        best_candidates = snapshot(best_candidates.withColumn("step", F.lit(step)))
        selections.append(best_candidates)
        if not best_candidates.row_count or len(selections) == budget:
            break
        closed_triangles = lookup_join(
            new_triangles, best_candidates, ["site", *_CANDIDATE], "left_semi"
        )
        site_triangles = snapshot(
            site_triangles.union(closed_triangles.select(*site_triangles.columns))
        )
        graph = snapshot(
            graph.union(
                best_candidates.selectExpr(
                    "site", *_CANDIDATE, "0 AS trussness", "false AS own"
                )
            )
        )

    cumulative_gain_expr = (
        f"sum(gain_{levels[-1]}) OVER (PARTITION BY site ORDER BY step) AS gained"
    )
    return (
        combine(selections)
        .selectExpr(
            "site", "step", "new_src AS src", "new_dst AS dst", cumulative_gain_expr
        )
        .groupBy("site")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(step, struct(src, dst, gained) AS pick))) AS picks"
            )
        )
        .selectExpr("picks.pick AS steps")
    )


def _compute_level_gains(
    graph: Snapshot, site_triangles: Snapshot, new_triangles: Snapshot, levels: range
) -> DataFrame:
    """Count the ``own`` edges promoted to each level (``gain_<level>``), per site and candidate with any gain."""

    def explode_levels(df: Snapshot) -> Snapshot:
        return df.derive(
            df.withColumn("goal", F.explode(F.lit(list(levels)))), growth=len(levels)
        )

    by = ["site", "goal"]
    min_support = F.col("goal") - 2
    site_triangles = explode_levels(site_triangles)
    edges_below_goal = explode_levels(graph).narrow("trussness < goal")
    pruned_edges = peeled_edges(
        Subgraph(site_triangles, edges_below_goal.project(*by, *_EDGE), by), min_support
    )
    shell = Subgraph(
        site_triangles, pruned_edges.project(*by, *_EDGE, "round AS layer"), by
    )
    trials = _build_candidate_subgraphs(shell, explode_levels(new_triangles)).saved()
    pruned_trial_edges = peeled_edges(trials, min_support)
    promoted_edges = trials.listed.join(
        pruned_trial_edges.sized_for_join(), [*trials.by, *_EDGE], "left_anti"
    )
    return (
        lookup_join(
            promoted_edges, edges_below_goal.narrow("own"), [*by, *_EDGE], "left_semi"
        )
        .groupBy("site", *_CANDIDATE)
        .agg(
            *(
                F.count_if(F.col("goal") == level).alias(f"gain_{level}")
                for level in levels
            )
        )
    )


def _plan_greedily(
    graph: Snapshot, target_edges: Snapshot, k: int, budget: int
) -> list[_Step]:
    """Repeatedly select the new edge that promotes the most remaining ``target_edges``."""
    gains = snapshot(edge_gains(graph, k, target_edges))
    steps = []
    while len(steps) < budget and gains.row_count:
        src, dst, gained = (
            gains.groupBy(*_CANDIDATE)
            .count()
            .orderBy(F.desc("count"), *_CANDIDATE)
            .first()
        )
        steps = _concat_plans([steps, [_Step(src, dst, gained)]])
        promoted_edges = gains.derive(
            gains.where((F.col("new_src") == src) & (F.col("new_dst") == dst)).select(
                *_EDGE
            )
        )
        gains = snapshot(lookup_join(gains, promoted_edges, _EDGE, "left_anti"))
    return steps


def _select_best_prefixes(plans: Sequence[Sequence[_Step]], budget: int) -> list[_Step]:
    """Select a prefix of each plan to maximize gain with the fewest steps, highest gain per step first."""
    best_by_cost = {0: (0, [])}
    for plan in plans:
        for cost, (gained, prefixes) in list(best_by_cost.items()):
            for length, step in enumerate(plan[: budget - cost], 1):
                if (
                    step.gained
                    and gained + step.gained > best_by_cost.get(cost + length, (0,))[0]
                ):
                    best_by_cost[cost + length] = (
                        gained + step.gained,
                        [*prefixes, plan[:length]],
                    )
    _, prefixes = best_by_cost[
        max(sorted(best_by_cost), key=lambda cost: best_by_cost[cost][0])
    ]
    return _concat_plans(
        sorted(prefixes, key=lambda prefix: -prefix[-1].gained / len(prefix))
    )


def _concat_plans(plans: Sequence[Sequence[_Step]]) -> list[_Step]:
    """Concatenate plans, accumulating their gains and deduplicating shared edges."""
    steps: list[_Step] = []
    for plan in plans:
        gain_offset = steps[-1].gained if steps else 0
        for step in plan:
            credited_step = (
                steps.pop() if step[:2] in (earlier[:2] for earlier in steps) else step
            )
            steps.append(credited_step._replace(gained=gain_offset + step.gained))
    return steps


def _shell_edge_triangles(shell: Subgraph) -> DataFrame:
    """Return one row per shell edge ``(src, dst)`` and incident triangle, with the layers of all three sides."""
    triangles_with_layers = snapshot(
        SIDES.attach(shell.triangles, shell.listed, shell.by, "left")
        .withColumn(
            "shell_sides",
            F.expr("size(array_compact(array(ab_layer, ac_layer, bc_layer)))"),
        )
        .where("shell_sides > 0")
    )
    return SIDES.explode(triangles_with_layers, "*").where(
        f"{SIDES.own('layer')} IS NOT NULL"
    )


def _find_new_triangles(outer_edges: DataFrame, edges: Snapshot, k: int) -> DataFrame:
    """Return the triangles that each non-edge would close, for those that would close at least k - 2."""
    open_wedges = lookup_join(
        shared_groups(neighbourhoods(outer_edges), k - 2), edges, _EDGE, "left_anti"
    )
    candidates = open_wedges.withColumnsRenamed(dict(zip(_EDGE, _CANDIDATE)))
    return sort_corners(candidates, [*_CANDIDATE, "group_id"], _CANDIDATE)


def _find_new_triangles_by_site(graph: Snapshot, k: int) -> DataFrame:
    """Apply :func:`_find_new_triangles` to each ``site`` independently, even if sites share vertices."""
    namespaced_edges = graph.project(
        *(f"struct(site, {endpoint} AS vertex) AS {endpoint}" for endpoint in _EDGE)
    )
    new_triangles = _find_new_triangles(namespaced_edges, namespaced_edges, k)
    return new_triangles.selectExpr(
        "a.site", *(f"{name}.vertex AS {name}" for name in new_triangles.columns)
    )


def _find_dependent_edges(shell_triangles: DataFrame, by: Sequence[str]) -> DataFrame:
    """Map each shell edge to each ``dependant``: a later-pruned side of a triangle it was pruned from first."""
    min_layer_expr = "least(ab_layer, ac_layer, bc_layer)"
    first_pruned_edges = shell_triangles.where(
        f"{SIDES.own('layer')} = {min_layer_expr}"
    )
    return (
        SIDES.explode(
            first_pruned_edges,
            *by,
            "struct(src, dst) AS breaker",
            "ab_layer",
            "ac_layer",
            "bc_layer",
        )
        .where(f"{SIDES.own('layer')} > {min_layer_expr}")
        .selectExpr(*by, "breaker.*", "struct(src, dst) AS dependant")
        .distinct()
    )
