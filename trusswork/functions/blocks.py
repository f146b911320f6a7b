"""Utilities for processing a task's Arrow batches in blocks of bounded size."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Processing a block uses several times its size in memory, in each of an executor's Python workers.
BLOCK_BYTES = 8 * 1024 * 1024
# A block is extended only to keep a group's rows together, up to these per-group limits.
MOST_GROUP_ROWS = 1_000_000
MOST_GROUP_BYTES = 128 * 1024 * 1024
BATCH_ROWS = 100_000


def blocks(
    batches: Iterable[pa.RecordBatch], most_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Buffer batches into non-empty tables, flushing whenever the buffer reaches ``most_bytes``."""
    buffer, buffer_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= most_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def group_aligned_blocks(
    batches: Iterable[pa.RecordBatch], key_col: str, most_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Table]:
    """Buffer batches like :func:`blocks`, but flush at group boundaries.

    Batches must be sorted by the integer column ``key_col``. A group is split only if it alone
    exceeds ``MOST_GROUP_ROWS`` or ``MOST_GROUP_BYTES``.
    """
    buffer = []
    buffer_bytes = 0
    current_key = None
    group_rows = 0
    group_bytes = 0
    for batch in filter(len, batches):
        if (key := batch[key_col][-1]) != current_key:
            group_start = pc.index(batch[key_col], key).as_py()
            if group_start > 0:
                buffer.append(batch[:group_start])
                buffer_bytes = buffer_bytes + buffer[-1].nbytes
                batch = batch[group_start:]
            if buffer_bytes >= most_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffer_bytes = [], 0
            current_key, group_rows, group_bytes = key, 0, 0
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        group_rows = group_rows + len(batch)
        group_bytes = group_bytes + batch.nbytes
        if group_rows > MOST_GROUP_ROWS or group_bytes > MOST_GROUP_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer = []
            buffer_bytes = 0
            group_rows = 0
            group_bytes = 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def groups(batches: Iterable[pa.RecordBatch], key_col: str) -> Iterator[pa.Table]:
    """Yield one table per key from batches sorted by the integer column ``key_col``."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = [0, *np.flatnonzero(np.diff(batch[key_col])) + 1, len(batch)]
            yield from (
                batch[start:stop] for start, stop in itertools.pairwise(boundaries)
            )

    for _, group_batches in itertools.groupby(
        split_by_key(), key=lambda run: run[key_col][0]
    ):
        yield pa.Table.from_batches(group_batches).combine_chunks()


def spans(count: int, step: int = BATCH_ROWS) -> Iterator[slice]:
    """Split ``count`` indices into slices, to limit memory when temporary arrays exceed the input size."""
    return (slice(start, start + step) for start in range(0, count, step))


def stack_as_structs(
    block: pa.Table, column_groups: Iterable[Sequence[str]], names: Sequence[str]
) -> pa.StructArray:
    """Stack the column groups vertically into one struct array with the given field ``names``."""
    projections = (
        block.select(columns).rename_columns(names) for columns in column_groups
    )
    return (
        pa.concat_tables(projections, promote_options="default")
        .to_struct_array()
        .combine_chunks()
    )


def dense_ranks(values: pa.Array) -> np.ndarray:
    """Return zero-based dense ranks in Spark's sort order. Structs compare field by field."""
    if pa.types.is_struct(values.type):
        ranks, *remaining_fields = (dense_ranks(field) for field in values.flatten())
        for field in remaining_fields:
            ranks = dense_ranks(pa.array(ranks * len(values) + field))
        return ranks
    encoded = values.dictionary_encode()
    dictionary_ranks = pc.rank(encoded.dictionary).to_numpy().astype(np.int64) - 1
    return dictionary_ranks[encoded.indices.to_numpy()]


def positions(ranks: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each rank."""
    indices = np.empty(ranks.max() + 1, dtype=np.int64)
    indices[ranks] = np.arange(len(ranks))
    return indices


class RankedKeys:
    """The concatenated rows of tables with matching columns, and their 32-bit dense ``ranks``.

    The ranks match :func:`dense_ranks`, but only one column is copied at a time. Integers are ranked
    by sorting, because a hash table would use many times the memory of the block.
    """

    def __init__(self, tables: Iterable[pa.Table], names: Sequence[str]) -> None:
        renamed = (table.rename_columns(names) for table in tables)
        self._rows = pa.concat_tables(renamed, promote_options="default")
        self.ranks = _joint_ranks(self._rows.columns)

    def distinct(self) -> pa.Table:
        """Return the distinct keys, ordered so that the row index equals the rank."""
        return self._rows.take(self._places())

    def chosen(self, mask: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Table]]:
        """Yield batches of ``(ranks, keys)`` for the ranks selected by ``mask``, in rank order."""
        row_by_rank = self._places()
        batches = self._rows.to_batches()
        offsets = np.cumsum([0, *map(len, batches)])
        for span in spans(len(row_by_rank)):
            if len(ranks := span.start + np.flatnonzero(mask[span])):
                # Take from each batch, because Table.take would first copy every column in full.
                row_idx, inverse = np.unique(row_by_rank[ranks], return_inverse=True)
                selections = zip(
                    batches,
                    offsets,
                    np.split(row_idx, np.searchsorted(row_idx, offsets[1:-1])),
                )
                key_batches = [
                    batch.take(indices - offset)
                    for batch, offset, indices in selections
                    if len(indices)
                ]
                yield ranks, pa.Table.from_batches(key_batches).take(inverse)

    def _places(self) -> np.ndarray:
        row_by_rank = np.empty(self.ranks.max() + 1, dtype=np.int32)
        row_by_rank[self.ranks] = np.arange(len(self.ranks), dtype=np.int32)
        return row_by_rank


def _joint_ranks(columns: Sequence[pa.ChunkedArray]) -> np.ndarray:
    ranks = _column_ranks(columns[0])
    for column in columns[1:]:
        packed_keys = _column_ranks(column).astype(np.int64)
        for span in spans(len(packed_keys)):
            packed_keys[span] |= ranks[span].astype(np.int64) << 32
        _rank_in_place(ranks, packed_keys)
        del packed_keys
    return ranks


def _column_ranks(column: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_struct(column.type):
        return _joint_ranks(column.flatten())
    if pa.types.is_integer(column.type):
        values = np.concatenate([chunk.to_numpy() for chunk in column.chunks])
        return _rank_in_place(np.empty(len(values), dtype=np.int32), values)
    return dense_ranks(column.combine_chunks()).astype(np.int32)


def _rank_in_place(ranks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Overwrite ``ranks`` with the dense ranks of ``values`` and return it."""
    order = np.argsort(values)
    ranks[order[:1]] = 0
    for span in spans(len(order) - 1):
        prev_idx = order[:-1][span]
        next_idx = order[1:][span]
        ranks[next_idx] = ranks[prev_idx[0]] + np.cumsum(
            values[prev_idx] != values[next_idx], dtype=np.int32
        )
    return ranks
