"""Incremental connected components under edge inserts and deletes, with cost proportional to the change.

A spanning forest is stored with the graph. Deleting a non-forest edge leaves the components unchanged.
Deleting a forest edge splits off a fragment, whose incident edges are then searched for a replacement
edge. The fragment becomes a separate component only if none is found.

Each vertex references its *tree*, and only the tree row stores the component ID. A merge therefore does
not rewrite the vertices of the largest component, and a new minimum vertex ID updates a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.operators.adjacency import Adjacency
from trusswork.operators.changes import EdgeDelta
from trusswork.operators.components import connected_components
from trusswork.operators.cuts import SplitComponents, find_split_components
from trusswork.operators.forest import (
    hub_spanning_forest,
    hub_first_cost,
    spanning_forest,
)
from trusswork.operators.incidence import ENDPOINTS
from trusswork.plans.concurrency import run_concurrently
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.snapshots import Snapshot, scratch_scope, snapshot
from trusswork.sources.adjacency_table import AdjacencyTable
from trusswork.sources.batch_table import BatchTable

_EDGE_KEYS = ["src", "dst"]


class StoredComponents:
    """A persisted simple graph and the component of every vertex, versioned by batch number.

    A batch is committed once all its tables are written. Its result depends only on the stored state
    and the delta, so an interrupted batch can be retried and replaying a committed batch is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "long") -> None:
        def open_table(name: str, schema: str, *key_cols: str) -> BatchTable:
            return BatchTable(spark, f"{path}/{name}", schema, key_cols)

        self._spark = spark
        self._graph = AdjacencyTable(spark, path, id_type, "in_forest boolean")
        self._vertices = open_table("vertices", f"id {id_type}, tree string", "id")
        self._members = open_table(
            "members", f"tree string, id {id_type}, present boolean", "tree", "id"
        )
        self._trees = open_table(
            "trees", f"tree string, component {id_type}, size bigint", "tree"
        )
        self._tables = (self._trees, self._members, self._vertices, self._graph)

    def __contains__(self, batch: int) -> bool:
        return all(batch in table for table in self._tables)

    @property
    def latest(self) -> int | None:
        """The number of the latest committed batch."""
        batch = self._trees.latest()
        while batch is not None and batch not in self:
            batch = self._trees.latest(before=batch)
        return batch

    def graph(self, batch: int) -> Adjacency:
        """Return the graph after ``batch``, with an ``in_forest`` flag on each edge."""
        return self._graph.as_of(batch)

    def read(self, batch: int, vertices: Snapshot | None = None) -> DataFrame:
        """Return ``(id, component)`` after ``batch``. If ``vertices`` is given, only those are read."""
        vertex_trees = self._vertices.read(batch + 1, vertices).dropna()
        if vertices is not None:
            vertex_trees = snapshot(vertex_trees)
        labels = self._trees.read(
            batch + 1, None if vertices is None else _distinct_trees(vertex_trees)
        ).drop("size")
        return lookup_join(vertex_trees, labels, ["tree"]).select("id", "component")

    def rebuild(self, batch: int, edges: DataFrame) -> None:
        """Replace the stored graph with the simple graph ``edges`` and recompute all components."""
        if batch in self:
            return
        with scratch_scope(self._spark):
            edges = snapshot(edges).project(*_EDGE_KEYS)
            forest, labels = hub_spanning_forest(edges)
            members = labels.select(
                "*",
                _tree_key(batch, "component").alias("tree"),
                F.lit(True).alias("present"),
            )
            trees = members.groupBy("tree", "component").agg(F.count("*").alias("size"))
            run_concurrently(
                self._spark,
                lambda: self._graph.replace(
                    batch, edges.derive(_mark_forest_edges(edges, forest), growth=2)
                ),
                lambda: self._vertices.write(
                    batch, members, labels.row_count, replace=True
                ),
                lambda: self._members.write(
                    batch, members, labels.row_count, replace=True
                ),
                lambda: self._trees.write(batch, trees, labels.row_count, replace=True),
            )

    def update(self, batch: int, delta: EdgeDelta) -> None:
        """Apply an edge delta, reading and writing only the affected subgraph. Batch numbers must increase."""
        if batch in self:
            return
        previous = max(
            {table.latest(before=batch) for table in self._tables} - {None},
            default=None,
        )
        if previous is not None and previous not in self:
            raise ValueError(
                f"batch {previous} was stopped, and must be given again before batch {batch}"
            )
        with scratch_scope(self._spark):
            splits = self._splinters(batch, delta.removed)
            signed_edges = ((delta.added, 1), (delta.removed, -1), (splits.exits, 0))
            edges = snapshot(
                union_all(
                    [
                        df.selectExpr(*_EDGE_KEYS, f"{sign} AS shift")
                        for df, sign in signed_edges
                    ]
                )
            )
            affected = snapshot(self._touched(batch, edges, splits))

            candidate_edges = ENDPOINTS.attach(
                edges.where("shift >= 0"), affected.project("id", "piece", "degree")
            )
            merge_edges = spanning_forest(
                candidate_edges, hub_first_cost(), ends=ENDPOINTS.attached("piece")
            )
            reassigned = snapshot(self._moves(batch, affected, merge_edges))
            membership_expr = "stack(2, tree, true, old_tree, false) AS (tree, present)"
            member_delta = reassigned.derive(
                reassigned.selectExpr("id", membership_expr).dropna(), growth=2
            )
            changes = edges.derive(
                _mark_forest_edges(edges, merge_edges).where("shift <> 0 OR in_forest"),
                growth=2,
            )
            run_concurrently(
                self._spark,
                lambda: self._graph.apply(batch, changes),
                lambda: self._vertices.write(batch, reassigned),
                lambda: self._members.write(batch, member_delta),
                lambda: self._trees.write(
                    batch,
                    self._changed_trees(batch, member_delta),
                    member_delta.row_count,
                ),
            )

    def _members_of(self, batch: int, trees: Snapshot) -> DataFrame:
        return (
            self._members.read(batch, trees.project("tree"))
            .where("present")
            .drop("present")
        )

    def _splinters(self, batch: int, removed: Snapshot) -> SplitComponents:
        graph = self.graph(batch - 1)
        if removed.row_count:
            src_trees = self._vertices.read(
                batch, removed.project("src AS id")
            ).withColumnRenamed("id", "src")
            forest_edges = graph.among(removed).where("in_forest")
            cut_edges = snapshot(
                lookup_join(forest_edges, removed.derive(src_trees, growth=2), ["src"])
            )
            if cut_edges.row_count:
                return find_split_components(
                    graph,
                    removed,
                    cut_edges,
                    lambda trees: self._members_of(batch, trees),
                )
        empty_edges = removed.narrow("false")
        return SplitComponents(
            empty_edges.project("src AS id", "src AS piece"), empty_edges
        )

    def _touched(
        self, batch: int, edges: Snapshot, splits: SplitComponents
    ) -> DataFrame:
        """Return ``(id, old_tree, piece, degree)`` for the endpoints of ``edges`` and the vertices in ``splits``.

        ``piece`` identifies a fragment: a split-off subtree, a new vertex, or the remainder of an existing tree.
        """
        degree_deltas = ENDPOINTS.explode(edges, "shift AS degree").drop("role")
        vertex_delta = snapshot(
            union_all([degree_deltas, splits.vertices])
            .groupBy("id")
            .agg(F.sum("degree").alias("degree"), F.max("piece").alias("piece"))
        )
        partials = [
            vertex_delta,
            self._vertices.read(batch, vertex_delta),
            self.graph(batch - 1).degrees(vertex_delta),
        ]
        fragment_key = F.coalesce(
            _tree_key(batch, F.max("piece")), F.max("tree"), _tree_key(batch, "id")
        )
        return (
            union_all(partials)
            .groupBy("id")
            .agg(
                F.max("tree").alias("old_tree"),
                fragment_key.alias("piece"),
                F.sum("degree").alias("degree"),
            )
        )

    def _moves(
        self, batch: int, affected: Snapshot, merge_edges: Snapshot
    ) -> DataFrame:
        """Return ``(id, old_tree, tree)`` for reassigned vertices. Connected fragments merge into the largest."""
        assignments = affected.withColumn("tree", F.col("piece"))
        if merge_edges.row_count:
            merge_targets = snapshot(self._absorbed(batch, affected, merge_edges))
            other_members = self._members_of(
                batch, merge_targets.project("piece AS tree")
            )
            other_members = other_members.join(
                affected.sized_for_join(), "id", "left_anti"
            )
            candidates = union_all(
                [
                    affected,
                    other_members.selectExpr("id", "tree AS old_tree", "tree AS piece"),
                ]
            )
            assignments = lookup_join(candidates, merge_targets, ["piece"], "left")
        resolved = assignments.selectExpr(
            "id", "old_tree", "if(degree = 0, NULL, coalesce(tree, piece)) AS tree"
        )
        return resolved.where("old_tree IS DISTINCT FROM tree")

    def _absorbed(
        self, batch: int, affected: Snapshot, merge_edges: Snapshot
    ) -> DataFrame:
        """Return ``(piece, tree)`` for each fragment that ``merge_edges`` connect to a larger one."""
        groups = connected_components(
            merge_edges.project("src_piece AS src", "dst_piece AS dst")
        )
        groups = groups.project("id AS tree", "component AS joined")
        partials = [
            groups,
            self._trees.read(batch, groups).selectExpr(
                "tree", "size", "true AS is_old"
            ),
            affected.selectExpr("stack(2, piece, 1, old_tree, -1) AS (tree, size)"),
        ]
        priority = F.expr(
            "struct(sum(size) AS size, count(is_old) AS age, tree) AS claim"
        )
        fragment_stats = (
            union_all(partials)
            .groupBy("tree")
            .agg(F.max("joined").alias("joined"), priority)
            .dropna()
        )
        fragments = groups.derive(fragment_stats, growth=3)
        largest = fragments.derive(
            fragments.groupBy("joined").agg(F.max("claim")["tree"].alias("largest"))
        )
        smaller = lookup_join(fragments, largest, ["joined"]).where("tree <> largest")
        return smaller.selectExpr("tree AS piece", "largest AS tree")

    def _changed_trees(self, batch: int, member_delta: Snapshot) -> DataFrame:
        """Return the size and component ID of each tree in ``member_delta``. Empty trees get a null ID."""
        removed = member_delta.narrow("NOT present").project(
            "id AS component", "true AS has_left"
        )
        stored_trees = snapshot(
            self._trees.read(batch, _distinct_trees(member_delta)).join(
                removed.sized_for_join(), "component", "left"
            ),
            nameless=F.count("has_left"),
        )
        partials = [
            member_delta.selectExpr(
                "tree",
                "if(present, 1, -1) AS size",
                "if(present, id, NULL) AS component",
            ),
            stored_trees.selectExpr(
                "tree", "size", "if(has_left, NULL, component) AS component"
            ),
        ]
        if stored_trees.metrics["nameless"]:
            candidates = self._members_of(
                batch, stored_trees.narrow("has_left")
            ).withColumnRenamed("id", "component")
            partials.append(
                candidates.join(removed.sized_for_join(), "component", "left_anti")
            )
        aggregates = (
            F.min("component").alias("component"),
            F.sum("size").alias("size"),
        )
        return union_all(partials).groupBy("tree").agg(*aggregates)


def _tree_key(batch: int, vertex: Column | str) -> Column:
    """Build the key of a tree created in ``batch`` from one of its vertices. A null vertex gives a null key."""
    return F.concat(
        F.lit(f"{batch}:"),
        (F.col(vertex) if isinstance(vertex, str) else vertex).cast("string"),
    )


def _distinct_trees(df: Snapshot) -> Snapshot:
    return df.derive(df.select("tree").distinct())


def _mark_forest_edges(edges: DataFrame, forest: Snapshot) -> DataFrame:
    forest_flags = forest.project(*_EDGE_KEYS, "true AS in_forest").sized_for_join()
    return edges.join(forest_flags, _EDGE_KEYS, "left").fillna({"in_forest": False})
