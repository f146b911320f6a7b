"""Peel a subgraph that is too large for one task, using partitions that exchange only boundary updates.

Candidate edges are partitioned by locality, and each partition is stored as one row with all triangles
incident to its edges. A task simulates every peeling round for its partition, using the removal rounds
known so far for neighbouring partitions' edges, and sends those partitions the removal rounds of its own
boundary edges. Only partitions that receive updates are read and recomputed.

Updates can only move a removal to an earlier round, and each round depends only on earlier rounds, so the
result is exact once no updates remain. A removal cascade propagates through a whole partition per
superstep instead of one layer per round.
"""

from __future__ import annotations

import functools
import itertools
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.functions.cascades import play_parts
from trusswork.operators.incidence import SIDES, Incidence
from trusswork.operators.locality import partition_by_locality
from trusswork.operators.peeling import Subgraph
from trusswork.plans.joins import union_all
from trusswork.plans.snapshots import Snapshot, new_scratch_path, snapshot
from trusswork.sources.buckets import BucketedFolder, BucketSelection

log = logging.getLogger(__name__)

_SIDE_IDS = Incidence(("id",), {role: (f"{role}_id",) for role in SIDES.roles})
_MESSAGE_SCHEMA = "part bigint, id bigint, round int"


def peel_partitioned(
    graph: Subgraph, min_strength: Column | float, most_rows: int
) -> DataFrame | None:
    """Return ``(src, dst, round, strength)`` for the edges in ``graph.listed`` that peeling removes.

    Partitions are limited to ``most_rows``. Returns None if a single listed edge has more triangles than
    fit in one partition.
    """
    edge_key = [*graph.by, "src", "dst"]
    side_cols = _SIDE_IDS.columns
    attribute_cols = [
        F.lit(min_strength).cast("double").alias("minimum"),
        *set(graph.listed.columns) & {"probability"},
    ]
    edges = snapshot(
        graph.listed.select(
            *edge_key, F.monotonically_increasing_id().alias("id"), *attribute_cols
        )
    )
    triangles_with_ids = SIDES.attach(
        graph.triangles, edges.project(*edge_key, "id"), graph.by, "left"
    )
    triangles = snapshot(triangles_with_ids.select(*side_cols).dropna(how="all"))

    edge_refs = (
        _SIDE_IDS.explode(triangles).select("id").dropna().union(edges.select("id"))
    )
    weights = snapshot(
        edge_refs.groupBy("id").agg(F.count("*").alias("weight")),
        heaviest=F.max("weight"),
    )
    if (weights.metrics["heaviest"] or 0) > most_rows:
        return None
    edge_pairs = triangles.selectExpr(
        "stack(3, ab_id, ac_id, ab_id, bc_id, ac_id, bc_id) AS (src, dst)"
    )
    assignments = partition_by_locality(weights, edge_pairs, most_rows)

    packed_df = _pack_partitions(edges.drop(*edge_key), triangles, assignments)
    num_partitions = assignments.select("part").distinct().count()
    folders = [
        BucketedFolder.write(
            packed_df,
            new_scratch_path(packed_df.sparkSession),
            ["part"],
            max(1, num_partitions),
        )
    ]

    def run_superstep(
        inbox: Snapshot, all_partitions: bool, schema: str, boundary_only: bool
    ) -> DataFrame:
        selection = (
            BucketSelection()
            if all_partitions
            else BucketSelection.of(inbox.project("part"), folders)
        )
        partitions = selection.read(packed_df.sparkSession, folders, packed_df.schema)
        joined_df = partitions.join(
            inbox.sized_for_join(), "part", "left" if all_partitions else "inner"
        )
        return joined_df.mapInArrow(
            functools.partial(play_parts, borders_only=boundary_only), schema
        )

    messages = weights.narrow("false").project(
        "id AS part", "id", "0 AS round", "true AS is_news"
    )
    for superstep in itertools.count(1):
        new_messages = run_superstep(
            _group_messages(messages).narrow("has_news"),
            superstep == 1,
            _MESSAGE_SCHEMA,
            boundary_only=True,
        )
        messages = snapshot(
            union_all(
                [new_messages, messages.selectExpr("part", "id", "round AS known")]
            )
            .groupBy("part", "id")
            .agg(
                F.expr("least(min(round), min(known)) AS round"),
                F.expr("min(known) IS NULL OR min(round) < min(known) AS is_news"),
            ),
            news=F.count_if("is_news"),
        )
        log.info(
            "exchange %d among %d parts moved %d border edges",
            superstep,
            num_partitions,
            messages.metrics["news"],
        )
        if not messages.metrics["news"]:
            break
    removals = run_superstep(
        _group_messages(messages),
        True,
        "id bigint, round int, strength double",
        boundary_only=False,
    )
    return removals.join(edges.project(*edge_key, "id").sized_for_join(), "id").select(
        *edge_key, "round", "strength"
    )


def _pack_partitions(
    edges: DataFrame, triangles: Snapshot, assignments: Snapshot
) -> DataFrame:
    """Build one row per partition (``part``) with its ``triangles``, ``edges`` and ``watchers``.

    ``edges`` includes ghost edges, which are replicas of edges owned by other partitions. ``watchers``
    lists the partitions that hold replicas of this partition's own edges.
    """
    triangles_with_owners = _SIDE_IDS.attach(triangles, assignments, how="left")
    owners_expr = (
        f"array_distinct(array_compact(array({', '.join(SIDES.attached('part'))})))"
    )
    triangle_replicas = snapshot(
        triangles_with_owners.selectExpr("*", f"explode({owners_expr}) AS part")
    )
    sides = _SIDE_IDS.explode(triangle_replicas, "*").selectExpr(
        "id", "part", f"{SIDES.own('part')} AS owner"
    )
    ghost_edges = snapshot(sides.where("owner <> part").distinct())

    partition_edges = union_all([assignments, ghost_edges]).join(edges, "id")
    partition_edges = partition_edges.withColumn(
        "minimum", F.when(F.isnull("owner"), F.col("minimum"))
    )
    content_dfs = [
        triangle_replicas.select(
            "part", F.struct(*_SIDE_IDS.columns).alias("triangles")
        ),
        partition_edges.select("part", F.struct(*edges.columns).alias("edges")),
        ghost_edges.selectExpr(
            "owner", "struct(id, part) AS watchers"
        ).withColumnRenamed("owner", "part"),
    ]
    agg_exprs = (
        F.collect_list(name).alias(name) for name in ("triangles", "edges", "watchers")
    )
    # Repartition first, since a map-side collect_list would not reduce the shuffle size.
    return union_all(content_dfs).repartition("part").groupBy("part").agg(*agg_exprs)


def _group_messages(messages: Snapshot) -> Snapshot:
    removals = F.collect_list(F.struct("id", "round")).alias("falls")
    return messages.derive(
        messages.groupBy("part").agg(removals, F.bool_or("is_news").alias("has_news"))
    )
