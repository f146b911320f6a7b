"""Triangle counting and enumeration within one pocket (subgraph), using its adjacency matrix.

Each row of a pocket is a vertex ``id`` with its ``higher`` neighbours. ``home`` is non-null only if the
pocket owns the triangles in which that vertex is the lowest. Columns before ``id`` identify the graph.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trusswork.functions.blocks import BATCH_ROWS, groups, spans
from trusswork.functions.memory import apply_sequentially, releases_memory


@releases_memory
def pocket_support(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, neighbour, support)``: the number of pocket-owned triangles on each edge, if nonzero."""
    yield from apply_sequentially(_support, groups(batches, "pocket"))


def _support(pocket: pa.Table) -> Iterator[pa.RecordBatch]:
    # No count exceeds the number of vertices, so single precision is exact.
    arcs = _arcs(pocket)
    apexes = _apex_indices(pocket)
    apex_arcs = arcs[apexes].astype(np.float32)
    support = apex_arcs.T @ apex_arcs
    adjacency = np.add(arcs, arcs.T, dtype=np.float32)
    for span in _iter_row_slices(apex_arcs):
        support[apexes[span]] += apex_arcs[span] @ adjacency
    support *= arcs
    for lower, higher in _iter_nonzero_cells(support):
        edges = (
            _named(pocket)
            .take(lower)
            .append_column("neighbour", pocket["id"].take(higher))
        )
        yield from edges.append_column(
            "support", [support[lower, higher].astype(np.int64)]
        ).to_batches()


@releases_memory
def pocket_triangles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``(id, home, middle, top)`` for each triangle that the pocket owns."""
    for pocket in groups(batches, "pocket"):
        arcs, ids = _arcs(pocket), pocket["id"]
        for apex in _apex_indices(pocket):
            neighbours = np.flatnonzero(arcs[apex])
            for middles, tops in _iter_nonzero_cells(
                arcs[np.ix_(neighbours, neighbours)]
            ):
                triangles = _named(pocket, "home").take(np.full(len(tops), apex))
                triangles = triangles.append_column(
                    "middle", ids.take(neighbours[middles])
                )
                yield from triangles.append_column(
                    "top", ids.take(neighbours[tops])
                ).to_batches()


def _arcs(pocket: pa.Table) -> np.ndarray:
    """Build the directed adjacency matrix from each vertex to its higher neighbours.

    Neighbours outside the pocket are dropped, as they cannot form a triangle within it.
    """
    ids = pocket["id"].combine_chunks()
    arcs = np.zeros((len(pocket),) * 2, dtype=bool)
    for span in _iter_row_slices(arcs):
        neighbour_lists = pocket["higher"][span].combine_chunks()
        lower = np.repeat(
            np.arange(len(neighbour_lists)),
            neighbour_lists.value_lengths().fill_null(0).to_numpy(),
        )
        higher = pc.index_in(neighbour_lists.flatten(), ids).fill_null(-1).to_numpy()
        in_pocket = higher >= 0
        arcs[span.start + lower[in_pocket], higher[in_pocket]] = True
    return arcs


def _apex_indices(pocket: pa.Table) -> np.ndarray:
    return np.flatnonzero(pocket["home"].is_valid().to_numpy())


def _named(pocket: pa.Table, *extra_columns: str) -> pa.Table:
    return pocket.select(
        [*pocket.column_names[: pocket.column_names.index("id") + 1], *extra_columns]
    )


def _iter_nonzero_cells(matrix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices of the nonzero cells, one batch at a time."""
    for span in _iter_row_slices(matrix):
        rows, columns = np.nonzero(matrix[span])
        if len(rows):
            yield span.start + rows, columns


def _iter_row_slices(matrix: np.ndarray) -> Iterator[slice]:
    """Return row slices that each cover about ``BATCH_ROWS`` cells."""
    return spans(len(matrix), max(1, BATCH_ROWS // max(1, matrix.shape[1])))
