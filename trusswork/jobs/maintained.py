"""Incrementally maintained materialized views over an :class:`EdgeStore`.

Call ``refresh`` with batch 0 to build a view, then with each merged batch in order. Refreshes are
idempotent. A small batch reads and writes only the neighborhood of its changes, regardless of the
size of the graph.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from trusswork.jobs.edge_store import EdgeStore
from trusswork.jobs.stored_components import StoredComponents
from trusswork.operators.changes import EdgeDelta, support_deltas
from trusswork.operators.decomposition import trussness
from trusswork.operators.level_repairs import trussness_changes
from trusswork.operators.repairs import truss_changes
from trusswork.operators.triangles import edge_support
from trusswork.operators.truss import validate_k, k_truss, label_trusses
from trusswork.plans.concurrency import run_concurrently
from trusswork.plans.joins import lookup_join
from trusswork.plans.snapshots import Snapshot, scratch_scope, snapshot
from trusswork.sources.batch_table import BatchTable
from trusswork.sources.ledger import AtomicTableStore
from trusswork.sources.tables import id_fields_ddl

_EDGE_KEYS = ["src", "dst"]


class SupportTable:
    """The triangle support of every edge, updated from the triangles that each batch adds and removes."""

    def __init__(self, store: EdgeStore, path: str) -> None:
        self._store = store
        schema = f"{id_fields_ddl(store.id_type, *_EDGE_KEYS)}, old_support bigint, new_support bigint"
        self._table = BatchTable(store.spark, path, schema, key=_EDGE_KEYS)

    def refresh(self, batch_id: int) -> DataFrame:
        """Apply a batch and return ``(src, dst, old_support, new_support)`` for edges whose support changed."""
        if batch_id not in self._table:
            if batch_id and batch_id - 1 not in self._table:
                raise ValueError(
                    f"refresh batch {batch_id - 1} before batch {batch_id}"
                )
            with scratch_scope(self._store.spark):
                if batch_id:
                    self._follow(batch_id)
                else:
                    run_concurrently(
                        self._store.spark, self._build, lambda: self._store.graph(0)
                    )
        return self._table.read_batch(batch_id)

    def read(
        self, before: int | None = None, pairs: Snapshot | None = None
    ) -> DataFrame:
        """Return ``(src, dst, support)`` as of now or just ``before`` a batch, optionally filtered to ``pairs``."""
        return (
            self._table.read(before, pairs)
            .selectExpr(*_EDGE_KEYS, "new_support AS support")
            .dropna()
        )

    def _build(self) -> None:
        edges = self._store.delta(0).added
        rows = edge_support(edges).selectExpr(
            "*", "bigint(NULL) AS old_support", "support AS new_support"
        )
        self._table.write(0, rows, edges.row_count)

    def _follow(self, batch_id: int) -> None:
        before = self._store.graph(batch_id - 1)
        after = self._store.graph(batch_id)
        deltas = snapshot(support_deltas(before, after, self._store.delta(batch_id)))
        rows = deltas.join(
            deltas.derive(self.read(batch_id, deltas)).sized_for_join(),
            _EDGE_KEYS,
            "left",
        ).selectExpr(
            *_EDGE_KEYS,
            "support AS old_support",
            "if(present IS false, NULL, coalesce(support, 0) + shift) AS new_support",
        )
        self._table.write(batch_id, rows, deltas.row_count)


class TrussnessTable:
    """The trussness of every edge, used to derive the trusses for any k and batch without pruning.

    Starting at an arbitrary batch or skipping batches is supported, at the cost of one full decomposition.
    """

    def __init__(self, store: EdgeStore, path: str) -> None:
        self._store = store
        schema = f"{id_fields_ddl(store.id_type, *_EDGE_KEYS)}, old_trussness int, new_trussness int"
        self._table = BatchTable(store.spark, path, schema, key=_EDGE_KEYS)

    @property
    def latest(self) -> int | None:
        """The ID of the latest applied batch."""
        return self._table.latest()

    def refresh(self, batch_id: int) -> DataFrame:
        """Apply a batch and return ``(src, dst, old_trussness, new_trussness)`` for the changed edges."""
        if batch_id not in self._table:
            with scratch_scope(self._store.spark):
                changes = (
                    self._followed(batch_id) if batch_id - 1 in self._table else None
                )
                self._table.write(
                    batch_id, self._decomposed(batch_id) if changes is None else changes
                )
        return self._table.read_batch(batch_id)

    def read(self, batch_id: int, pairs: Snapshot | None = None) -> DataFrame:
        """Return ``(src, dst, trussness)`` as of a batch, optionally filtered to ``pairs``."""
        self.refresh(batch_id)
        return self._before(batch_id + 1, pairs)

    def trusses(self, batch_id: int, k: int) -> DataFrame:
        """Return ``(truss_id, src, dst)`` as of a batch."""
        return label_trusses(
            self.read(batch_id)
            .where(f"trussness >= {validate_k(k)}")
            .select(*_EDGE_KEYS)
        )

    def _before(self, batch_id: int, pairs: Snapshot | None = None) -> DataFrame:
        return (
            self._table.read(batch_id, pairs)
            .selectExpr(*_EDGE_KEYS, "new_trussness AS trussness")
            .dropna()
        )

    def _followed(self, batch_id: int) -> DataFrame | None:
        before = self._store.graph(batch_id - 1)
        after = self._store.graph(batch_id)
        return trussness_changes(
            before, after, partial(self._before, batch_id), self._store.delta(batch_id)
        )

    def _decomposed(self, batch_id: int) -> DataFrame:
        old = self._before(batch_id).toDF(*_EDGE_KEYS, "old_trussness")
        new = trussness(self._store.edges(as_of=batch_id).select(*_EDGE_KEYS)).toDF(
            *_EDGE_KEYS, "new_trussness"
        )
        return old.join(new, _EDGE_KEYS, "full").where(
            "old_trussness IS DISTINCT FROM new_trussness"
        )


class ComponentTable:
    """The connected component of every vertex, maintained under both edge inserts and deletes."""

    def __init__(self, store: EdgeStore, path: str) -> None:
        self._store = store
        self._components = StoredComponents(store.spark, path, store.id_type)

    def refresh(self, batch_id: int) -> None:
        if batch_id - 1 in self._components:
            self._components.update(batch_id, self._store.delta(batch_id))
        else:
            self._components.rebuild(batch_id, self._store.edges(as_of=batch_id))

    def read(self, batch_id: int, vertices: Snapshot | None = None) -> DataFrame:
        """Return ``(id, component)`` as of a batch, optionally filtered to ``vertices``."""
        self.refresh(batch_id)
        return self._components.read(batch_id, vertices)


class TrussTracker:
    """Maintains the trusses for one k. Each committed batch remains readable as a complete version."""

    def __init__(self, store: EdgeStore, path: str, k: int) -> None:
        self._store = store
        self._k = validate_k(k)
        AtomicTableStore(store.spark, path).claim(k=self._k)
        self._trusses = StoredComponents(store.spark, path, store.id_type)

    @property
    def latest(self) -> int | None:
        """The batch ID of the latest complete version."""
        return self._trusses.latest

    def refresh(self, batch_id: int) -> None:
        """Apply a batch incrementally, or recompute in full if it affects a large fraction of the graph."""
        if batch_id in self._trusses:
            return
        with scratch_scope(self._store.spark):
            graph, changes = self._store.graph(batch_id), None
            if batch_id - 1 in self._trusses:
                old_truss = self._trusses.graph(batch_id - 1)
                changes = truss_changes(
                    graph, old_truss, self._store.delta(batch_id), self._k
                )
            if changes is None:
                self._trusses.rebuild(
                    batch_id,
                    k_truss(
                        self._store.edges(as_of=batch_id).select(*_EDGE_KEYS), self._k
                    ),
                )
            else:
                self._trusses.update(batch_id, EdgeDelta.of(changes, "inside"))

    def truss_edges(self, batch_id: int) -> DataFrame:
        """Return ``(src, dst)`` for the edges of the k-truss as of a batch."""
        self.refresh(batch_id)
        return self._trusses.graph(batch_id).edges.select(*_EDGE_KEYS)

    def members(self, batch_id: int, vertices: Snapshot | None = None) -> DataFrame:
        """Return ``(id, truss_id)`` for the truss members as of a batch, optionally filtered to ``vertices``."""
        self.refresh(batch_id)
        return self._trusses.read(batch_id, vertices).withColumnRenamed(
            "component", "truss_id"
        )

    def trusses(self, batch_id: int) -> DataFrame:
        """Return ``(truss_id, src, dst)`` as of a batch."""
        labels = self.members(batch_id).withColumnRenamed("id", "src")
        return lookup_join(self.truss_edges(batch_id), labels, ["src"]).select(
            "truss_id", *_EDGE_KEYS
        )


class MembershipTable:
    """Tracks truss membership and reports which vertices joined, left or changed truss in a batch."""

    def __init__(self, store: EdgeStore, path: str, k: int) -> None:
        self._tracker = TrussTracker(store, path, k)

    def refresh(self, batch_id: int) -> DataFrame:
        """Return ``(id, old_truss_id, new_truss_id)`` for all members before or after the batch."""
        before = self._tracker.members(batch_id - 1) if batch_id else None
        after = self._tracker.members(batch_id)
        return join_old_and_new_labels(
            after.limit(0) if before is None else before, after
        )

    def read(self) -> DataFrame:
        """Return ``(id, truss_id)`` for the current members."""
        return self._tracker.members(self._tracker.latest or 0)


def join_old_and_new_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join two ``(id, label)`` tables on ``id``, giving nullable ``old_<label>`` and ``new_<label>``."""
    _, label = before.columns
    return before.toDF("id", f"old_{label}").join(
        after.toDF("id", f"new_{label}"), "id", "full"
    )
