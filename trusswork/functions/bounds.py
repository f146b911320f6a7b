"""Task-local bounds on cell levels, used as the combiner of a decomposition.

See :mod:`trusswork.operators.levels` for terminology.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trusswork.functions.blocks import RankedKeys, group_aligned_blocks, spans
from trusswork.functions.memory import apply_sequentially, releases_memory

# No graph that can be stored reaches this level, which requires over 10^27 triangles.
MAX_LEVEL = 2**31 - 1
# Propagating a removal takes about 200 bytes per cell, and most of a block may be removed at once.
_CELLS_PER_CHUNK = 2**15


@dataclass(frozen=True)
class LevelScale:
    """The range of levels to resolve: from ``lowest`` to ``highest``, to within a factor of ``slack``."""

    lowest: int = 1
    highest: int = MAX_LEVEL
    slack: int = 1

    @property
    def is_single(self) -> bool:
        return self.lowest == self.highest

    def round_down(self, levels: np.ndarray) -> np.ndarray:
        return np.where(levels < self.lowest, 0, np.minimum(levels, self.highest))


@releases_memory
def local_bounds(
    batches: Iterable[pa.RecordBatch],
    keys: Mapping[str, Sequence[str]],
    scale: LevelScale,
    keep_cells: bool,
) -> Iterator[pa.RecordBatch]:
    """Tighten each cell's upper bound (``level``) and each part's lower bound (floor), block by block.

    ``keys`` maps each role to the key columns of its part. When known, ``<role>_floor`` holds the
    part's floor and ``<role>_cells`` its cell count across all blocks. Upper bounds assume that all
    cells in other blocks survive peeling, and lower bounds assume that none do.

    Yields the unresolved (``open``) cells, the resolved cells if ``keep_cells`` is set, and the
    floors. A floor row populates only ``level`` and the key columns of the first role.
    """
    yield from apply_sequentially(
        _compute_block_bounds,
        group_aligned_blocks(batches, "home"),
        keys,
        scale,
        keep_cells,
    )


def _compute_block_bounds(
    block: pa.Table,
    keys: Mapping[str, Sequence[str]],
    scale: LevelScale,
    keep_cells: bool,
) -> Iterator[pa.RecordBatch]:
    """Compute one block's bounds in a separate scope, so its arrays are freed before the next is read."""
    part_keys = RankedKeys(map(block.select, keys.values()), next(iter(keys.values())))
    upper, is_open, floors = _tighten_bounds(
        block, list(keys), part_keys.ranks.reshape(len(keys), -1), scale
    )

    columns = [*dict.fromkeys(name for key in keys.values() for name in key), "home"]
    cell_bounds = (
        block.select(columns)
        .append_column("level", [upper])
        .append_column("open", [is_open])
    )
    output_mask = upper > 0 if keep_cells else is_open
    # Floor rows leave some columns null, and all batches must share one schema.
    template = pa.schema(
        field.with_nullable(True) for field in cell_bounds.schema
    ).empty_table()
    cell_chunks = (
        cell_bounds[span].filter(output_mask[span]) for span in spans(len(cell_bounds))
    )
    floor_chunks = (
        parts.append_column("level", [floors[ranks]])
        for ranks, parts in part_keys.chosen(floors > 0)
    )
    for chunk in itertools.chain(cell_chunks, floor_chunks):
        yield from filter(
            len,
            pa.concat_tables([template, chunk], promote_options="default").to_batches(),
        )


def _tighten_bounds(
    block: pa.Table, roles: Sequence[str], parts: np.ndarray, scale: LevelScale
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's upper bound, a mask of the unresolved cells, and each part's floor."""
    floors = _values_per_part(
        block, [f"{role}_floor" for role in roles], parts, unknown=0
    )
    cell_index = _CellIndex(parts, scale)
    support = _values_per_part(
        block, [f"{role}_cells" for role in roles], parts, unknown=2 * MAX_LEVEL
    )
    upper = cell_index.peel(block["level"].to_numpy(), support, floors, scale.slack)
    support[:] = cell_index.counts()
    lower = cell_index.peel(upper, support, floors)
    for part_ids in parts:
        np.maximum.at(floors, part_ids, lower)
    return upper, scale.slack * lower < upper, floors


def _values_per_part(
    block: pa.Table, columns: Sequence[str], parts: np.ndarray, unknown: int
) -> np.ndarray:
    values = np.full(parts.max() + 1, unknown)
    for column, part_ids in zip(columns, parts):
        if column in block.column_names:
            values[part_ids] = block[column].fill_null(0)
    return values


class _CellIndex:
    """An inverted index from parts to the cells of one block, built from one row of part ids per role."""

    def __init__(self, parts: np.ndarray, scale: LevelScale) -> None:
        self._parts, self._scale = parts, scale
        self._by_part = np.argsort(parts.ravel()).astype(np.int32) % parts.shape[1]
        self._starts = np.zeros(parts.max() + 2, dtype=np.int32)
        np.add.at(self._starts[1:], parts.ravel(), np.int32(1))
        np.cumsum(self._starts, out=self._starts)

    def counts(self) -> np.ndarray:
        """Return the number of cells that contain each part."""
        return np.diff(self._starts)

    def peel(
        self,
        upper_bounds: np.ndarray,
        support: np.ndarray,
        floors: np.ndarray,
        slack: int = 1,
    ) -> np.ndarray:
        """Remove cells in ascending level order, and return the level at which each was removed.

        ``support`` is decremented in place. A part's effective support is at least ``slack`` times its floor.
        """

        def get_effective_support(parts: np.ndarray) -> np.ndarray:
            return np.maximum(support[parts], slack * floors[parts])

        remaining = np.arange(len(upper_bounds))
        levels = np.full(len(upper_bounds), -1)
        while len(remaining):
            max_levels = self._reach(remaining, upper_bounds, get_effective_support)
            level = max_levels.min()
            if level == max_levels.max():
                return np.where(levels < 0, level, levels)
            frontier = remaining[max_levels == level]
            levels[frontier] = level
            while len(frontier):
                next_frontier = []
                for span in spans(len(frontier), _CELLS_PER_CHUNK):
                    affected, decrements = np.unique(
                        self._parts[:, frontier[span]], return_counts=True
                    )
                    support[affected] -= decrements
                    cells = self._holding(
                        affected[
                            self._scale.round_down(get_effective_support(affected))
                            <= level
                        ]
                    )
                    next_frontier.append(np.unique(cells[levels[cells] < 0]))
                    levels[next_frontier[-1]] = level
                frontier = np.concatenate(next_frontier)
            remaining = remaining[levels[remaining] < 0]
        return levels

    def _reach(
        self,
        cells: np.ndarray,
        upper_bounds: np.ndarray,
        get_support: Callable[..., np.ndarray],
    ) -> np.ndarray:
        max_levels = upper_bounds[cells]
        for span in spans(len(cells), _CELLS_PER_CHUNK):
            chunk_bounds = max_levels[span]
            for part_ids in self._parts:
                chunk_bounds = np.minimum(
                    chunk_bounds, get_support(part_ids[cells[span]])
                )
            max_levels[span] = self._scale.round_down(chunk_bounds)
        return max_levels

    def _holding(self, parts: np.ndarray) -> np.ndarray:
        end_offsets = self._starts[parts + 1]
        sizes = end_offsets - self._starts[parts]
        return self._by_part[
            np.repeat(end_offsets - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        ]
