"""Playing through all pruning rounds of a region, or of one part of it, inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from trusswork.functions.blocks import RankedKeys
from trusswork.functions.memory import release_memory, releases_memory


def simulate_pruning_rounds(table: pa.Table, by: list[str]) -> pa.Table:
    """Return the pruned edges, each with its 1-based removal ``round`` and its ``strength`` at removal.

    ``table`` holds triangles ``(a, b, c)``, and edges ``(a, b)`` with their required ``minimum`` strength.
    Triangle sides not listed as edges are never pruned. Strength is the triangle count or, if edges have
    a ``probability``, the probability that the edge exists and lies in at least two existing triangles.
    """
    pruned_edges = _find_pruned_edges(table, by)
    release_memory()
    return pruned_edges


def _find_pruned_edges(table: pa.Table, by: list[str]) -> pa.Table:
    edges = table.filter(table["c"].is_null())
    edge_key = [*by, "a", "b"]
    triangles = table.select([*edge_key, "c"]).filter(table["c"].is_valid())
    side_keys = ([*by, *side] for side in ("ab", "ac", "bc"))
    ranks = RankedKeys(
        [edges.select(edge_key), *map(triangles.select, side_keys)], edge_key
    ).ranks
    edge_indices = ranks[: len(edges)]
    side_indices = ranks[len(edges) :]
    rounds, strength = _peel_edges(
        edges, edge_indices, side_indices, np.zeros(ranks.max() + 1, dtype=np.int32)
    )

    result = edges.select(edge_key).rename_columns([*by, "src", "dst"])
    result = result.append_column("round", [rounds[edge_indices]]).append_column(
        "strength", [strength[edge_indices]]
    )
    return result.filter(rounds[edge_indices] > 0)


@releases_memory
def play_parts(
    batches: Iterable[pa.RecordBatch], borders_only: bool
) -> Iterator[pa.RecordBatch]:
    """Simulate pruning for each row: a partition with its ``edges`` and the ``triangles`` over their ids.

    An edge without a ``minimum`` belongs to another partition and is pruned only if ``falls`` schedules it.
    Yields ``(id, round, strength)`` for the partition's own pruned edges or, with ``borders_only``,
    ``(part, id, round)`` for the ``watchers`` of pruned edges.
    """
    for partition in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        edges, triangles, removals, watchers = (
            pa.Table.from_struct_array(partition[name].flatten())
            for name in ("edges", "triangles", "falls", "watchers")
        )
        edges = edges.sort_by("id")
        ids = edges["id"].to_numpy()
        # All sides with a null id share a sentinel index after the last edge.
        side_ids = np.concatenate(
            [side.fill_null(ids[-1] + 1) for side in triangles.columns]
        )
        forced_rounds = np.zeros(len(ids) + 1, dtype=np.int32)
        forced_rounds[np.searchsorted(ids, removals["id"])] = removals["round"]
        rounds, strength = _peel_edges(
            edges, np.arange(len(ids)), np.searchsorted(ids, side_ids), forced_rounds
        )

        if borders_only:
            watched_rounds = rounds[np.searchsorted(ids, watchers["id"])]
            messages = watchers.select(["part", "id"]).append_column(
                "round", [watched_rounds]
            )
            yield from messages.filter(watched_rounds > 0).to_batches()
        else:
            pruned = np.flatnonzero((rounds > 0) & (forced_rounds == 0))
            yield pa.record_batch(
                {
                    "id": ids[pruned],
                    "round": rounds[pruned],
                    "strength": strength[pruned],
                }
            )


def _peel_edges(
    edges: pa.Table,
    edge_indices: np.ndarray,
    sides: np.ndarray,
    forced_rounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's removal round (0 if it survives) and its strength at removal.

    Edges are indexed by position in ``forced_rounds``, where a nonzero entry removes the edge in that
    round regardless of strength. ``edge_indices`` holds the indices of ``edges``, and ``sides`` those
    of all first triangle sides, followed by all second and all third sides.
    """
    num_edges = len(forced_rounds)
    num_triangles = len(sides) // 3
    min_strength = np.full(num_edges, -np.inf)
    min_strength[edge_indices] = (
        edges["minimum"].cast(pa.float64(), safe=False).fill_null(-np.inf)
    )
    if is_probabilistic := "probability" in edges.column_names:
        probs = np.ones(num_edges)
        probs[edge_indices] = edges["probability"]
        wedge_probs = np.roll(probs[sides], num_triangles) * np.roll(
            probs[sides], -num_triangles
        )
    support = np.bincount(sides, minlength=num_edges).astype(np.int32)
    by_edge = np.argsort(sides).astype(np.int32)
    counts = support.copy()
    end_offsets = np.cumsum(support)
    is_active = np.ones(num_triangles, dtype=bool)

    def find_incidences(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each active triangle on the given edges, return the edge's position in ``indices`` and ``sides``."""
        owners = np.repeat(np.arange(len(indices)), counts[indices])
        offsets = by_edge[
            (end_offsets[indices] - np.cumsum(counts[indices]))[owners]
            + np.arange(len(owners))
        ]
        active_mask = is_active[offsets % num_triangles]
        return owners[active_mask], offsets[active_mask]

    pending = np.flatnonzero(forced_rounds)[
        np.argsort(forced_rounds[forced_rounds != 0])
    ]
    pending_rounds = forced_rounds[pending]
    rounds = np.zeros(num_edges, dtype=np.int32)
    strength = np.zeros(num_edges)
    dirty, current_round = edge_indices, 0
    while len(dirty) or len(pending):
        current_round = current_round + 1 if len(dirty) else int(pending_rounds[0])
        if is_probabilistic:
            owners, offsets = find_incidences(dirty)
            strength[dirty] = probs[dirty] * _probability_at_least_two(
                owners, wedge_probs[offsets], len(dirty)
            )
        else:
            strength[dirty] = support[dirty]
        num_forced = np.searchsorted(pending_rounds, np.int32(current_round), "right")
        pruned = np.concatenate(
            [dirty[strength[dirty] < min_strength[dirty]], pending[:num_forced]]
        )
        pending = pending[num_forced:]
        pending_rounds = pending_rounds[num_forced:]
        rounds[pruned] = current_round
        removed_triangles = np.unique(find_incidences(pruned)[1] % num_triangles)
        is_active[removed_triangles] = False
        affected, decrements = np.unique(
            sides.reshape(3, -1)[:, removed_triangles], return_counts=True
        )
        support[affected] -= decrements
        dirty = affected[rounds[affected] == 0]
    return rounds, strength


def _probability_at_least_two(
    group_ids: np.ndarray, probs: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return, for each group, the probability that at least two of its independent events occur."""
    uncertain_probs = np.where(probs < 1, probs, 0)
    num_certain = np.bincount(group_ids, probs >= 1, num_groups)
    prob_zero = np.exp(np.bincount(group_ids, np.log1p(-uncertain_probs), num_groups))
    prob_one = prob_zero * np.bincount(
        group_ids, uncertain_probs / (1 - uncertain_probs), num_groups
    )
    return np.select(
        [num_certain >= 2, num_certain == 1],
        [1.0, 1 - prob_zero],
        1 - prob_zero - prob_one,
    )
