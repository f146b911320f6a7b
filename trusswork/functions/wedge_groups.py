"""Prune a self-contained region of a bipartite graph within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trusswork.functions.blocks import dense_ranks, positions, stack_as_structs


def prune_wedges(wedges: pa.Table, min_support: int) -> pa.Table:
    """Return ``(group_id, id, rectangles)`` for edges in at least ``min_support`` rectangles after pruning.

    Each input row is a wedge, with its two edges and two endpoints. Two wedges with the same endpoints
    form a rectangle (4-cycle). Each round revisits only the endpoint pairs that just lost a wedge.
    """
    edge_keys = stack_as_structs(
        wedges, [["near_group", "near_id"], ["far_group", "far_id"]], ["group_id", "id"]
    )
    edge_ids = dense_ranks(edge_keys)
    pair_ids = dense_ranks(
        stack_as_structs(wedges, [["top", "opposite"]], ["top", "opposite"])
    )
    by_edge = _InvertedIndex(edge_ids)
    by_pair = _InvertedIndex(pair_ids)
    edge_ids = edge_ids.reshape(2, -1)

    wedge_counts = by_pair.counts.copy()
    is_active = np.ones(len(wedges), dtype=bool)
    support = np.zeros(len(by_edge.counts), dtype=np.int64)
    np.add.at(support, edge_ids.ravel(), np.tile(wedge_counts[pair_ids] - 1, 2))
    edges_to_remove = np.flatnonzero(support < min_support)
    while len(edges_to_remove):
        removed_wedges = np.unique(by_edge.places(edges_to_remove) % len(wedges))
        removed_wedges = removed_wedges[is_active[removed_wedges]]
        affected_wedges = by_pair.places(np.unique(pair_ids[removed_wedges]))
        affected_wedges = affected_wedges[is_active[affected_wedges]]
        old_support = wedge_counts[pair_ids[affected_wedges]] - 1
        is_active[removed_wedges] = False
        np.subtract.at(wedge_counts, pair_ids[removed_wedges], 1)
        lost_support = old_support - is_active[affected_wedges] * (
            wedge_counts[pair_ids[affected_wedges]] - 1
        )
        np.subtract.at(
            support, edge_ids[:, affected_wedges].ravel(), np.tile(lost_support, 2)
        )
        affected_edges = np.unique(edge_ids[:, affected_wedges])
        edges_to_remove = affected_edges[support[affected_edges] < min_support]

    edges = pa.Table.from_struct_array(edge_keys.take(positions(edge_ids.ravel())))
    return edges.append_column("rectangles", [support]).filter(support >= min_support)


class _InvertedIndex:
    """Maps each value in an array of dense integer IDs to the positions where it occurs."""

    def __init__(self, ids: np.ndarray) -> None:
        self.counts = np.bincount(ids)
        self._order = np.argsort(ids)
        self._ends = np.cumsum(self.counts)

    def places(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.counts[ids]
        return self._order[
            np.repeat(self._ends[ids] - np.cumsum(sizes), sizes)
            + np.arange(sizes.sum())
        ]
