"""Exact top-k maximum inner product search using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot (Jagadish et al., "iDistance",
2005). Vectors are sorted by this key and packed into cells of bounded size, so a skewed pivot just
produces more cells. Each query first searches near its own key to get a score threshold (``floor``): a
lower bound on its k-th best score. It then uses the triangle inequality to prune the pivots and annuli
that cannot reach the threshold.

Neither side is broadcast. Both are partitioned over a grid with roughly one tile per task, so shuffle
size grows only linearly with the data. Each task keeps its shard of the queries in memory and raises
their thresholds as it streams through the cells. Pruning depends on the data: vectors distributed
uniformly over many dimensions are compared exhaustively.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.llm.frames import quoted_col
from trusswork.llm.kernels import annuli
from trusswork.llm.kernels.arrays import (
    lists,
    mix64,
    counts_to_offsets,
    ragged_indices,
    run_boundaries,
)
from trusswork.llm.vectors import grid_shape
from trusswork.plans.joins import union_all
from trusswork.plans.ordering import top_per_group
from trusswork.plans.snapshots import Snapshot, get_shuffle_partitions, snapshot

# Maximum number of vector components in the pivots and in the sample they are chosen from.
MAX_SAMPLED_COMPONENTS = 2**23

_SAMPLES_PER_PIVOT = 32
_QUERIES_PER_BLOCK = 1024
# Vectors are padded to the maximum length, so cap the number of components in a padded matrix.
_MAX_MATRIX_COMPONENTS = 2**22
_CELLS_PER_BUCKET = 4

_CELL_SCHEMA = "pivot int, inner double, outer double, longest double, ids array<long>, vectors binary"
_QUERY_BLOCK_SCHEMA = (
    "tile int, query_ids array<long>, floors array<long>, queries binary"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score long"

# Pairs of a tile id and a boolean mask of the queries routed to that tile.
_Routes = Iterator[tuple[int, np.ndarray]]


class _PivotIndex(NamedTuple):
    """Per-pivot metadata: coordinates, bounding annulus (``rings``) and bucket count (``lanes``)."""

    pivots: np.ndarray
    rings: np.ndarray
    lanes: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """An index of integer vectors, such as those produced by :func:`trusswork.llm.vectors.quantize`.

    Indexed rows and queries are dropped if their id, vector or any component is null. Vectors of
    unequal length are treated as zero-padded, and an empty vector scores 0. A search fails if a score
    overflows 64 bits, rather than ranking it incorrectly. Other columns are ignored.
    """

    cells: Snapshot
    directory: _PivotIndex

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        max_pivots: int = 1024,
        cell_vectors: int = 2048,
    ) -> PivotIndex:
        """Index every row. Sampling is only used to select pivots, which never affects search results."""
        valid_df = snapshot(
            _select_valid_vectors(vectors, id_col, vector_col),
            width=F.max(F.size("vector")),
        )
        pivots = _pivots(
            valid_df, min(max_pivots, 1 + math.isqrt(valid_df.row_count) // 2)
        )
        keyed_df = snapshot(
            valid_df.mapInArrow(
                partial(_key, pivots),
                "id long, vector array<long>, pivot int, radius double",
            )
        )
        sort_key = ("pivot", "radius", "id")
        sorted_df = keyed_df.repartitionByRange(*sort_key).sortWithinPartitions(
            *sort_key
        )
        cells = snapshot(
            sorted_df.mapInArrow(
                partial(_pack_cells, pivots.shape[1], cell_vectors), _CELL_SCHEMA
            )
        )
        valid_df.release()
        keyed_df.release()

        bounds = np.zeros((len(pivots), 3))
        bucket_counts = np.zeros(len(pivots), dtype=np.int64)
        agg_exprs = (F.count("*"), F.min("inner"), F.max("outer"), F.max("longest"))
        for pivot, cell_count, *pivot_bounds in (
            cells.groupBy("pivot").agg(*agg_exprs).collect()
        ):
            bounds[pivot], bucket_counts[pivot] = pivot_bounds, math.ceil(
                cell_count / _CELLS_PER_BUCKET
            )
        return cls(cells, _PivotIndex(pivots, bounds, bucket_counts))

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        skip_own_id: bool = False,
    ) -> DataFrame:
        """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score)``.

        Ties are broken by the smaller ``vec_id``. Query rows are deduplicated, and different queries with
        the same id are ranked together. Duplicate indexed rows are separate candidates. The result is
        empty if the index is empty or there are no queries.
        """
        if k < 1:
            raise ValueError("k must be positive")
        query_df = snapshot(
            _select_valid_vectors(queries, id_col, vector_col)
            .distinct()
            .withColumnRenamed("id", "query_id")
        )
        shared = query_df.sparkSession.sparkContext.broadcast(tuple(self.directory))
        # Block-cell pairs are expensive for their size, so these partitions must not be coalesced by size.
        num_tasks = min(
            get_shuffle_partitions(query_df.sparkSession), max(1, self.cells.row_count)
        )

        def find_top_k(df: DataFrame, search_fn: Callable) -> DataFrame:
            matches = df.mapInArrow(
                partial(search_fn, shared, k, skip_own_id), _RESULT_SCHEMA
            )
            ranked_df = top_per_group(
                matches, ["query_id"], [F.desc("score"), "vec_id"], k
            )
            return ranked_df.select(
                "query_id", F.col("place").alias("rank"), "vec_id", "score"
            )

        unbounded_df = query_df.withColumn("floor", F.lit(None).cast("long"))
        bucketed_cells = self._in_lanes()
        blocks = unbounded_df.mapInArrow(
            partial(_route_queries, shared, _route_to_nearest_bucket),
            _QUERY_BLOCK_SCHEMA,
        )
        blocks, cells = (
            df.repartition(num_tasks, "tile") for df in (blocks, bucketed_cells)
        )
        initial_top_k = find_top_k(
            blocks.join(cells.hint("merge"), "tile"), _search_pairs
        )
        thresholds = initial_top_k.where(F.col("rank") == k).selectExpr(
            "query_id", "score AS floor"
        )
        bounded_df = snapshot(query_df.join(thresholds, "query_id", "left"))

        query_bytes = query_df.row_count * 8 * (self.directory.pivots.shape[1] + 3 * k)
        query_shards, cell_shards = grid_shape(
            query_bytes, self.cells.metrics["byte_count"], num_tasks
        )
        route_fn = partial(
            _route_queries,
            shared,
            partial(_route_to_candidate_tiles, query_shards, cell_shards),
        )
        tile_ids = F.expr(
            f"explode(sequence(tile % {cell_shards}, {query_shards * cell_shards - 1}, {cell_shards}))"
        )
        tiles = union_all(
            [
                bounded_df.mapInArrow(route_fn, _QUERY_BLOCK_SCHEMA),
                bucketed_cells.withColumn("tile", tile_ids),
            ]
        )
        return find_top_k(
            tiles.repartitionById(num_tasks, "tile").sortWithinPartitions(
                "tile", "pivot"
            ),
            _search_tiles,
        )

    def _in_lanes(self) -> DataFrame:
        """Hash each cell into one of its pivot's buckets and add the bucket id as ``tile``."""
        bucket_counts = self.directory.lanes
        offset, count = (
            F.lit(values)[F.col("pivot")]
            for values in (counts_to_offsets(bucket_counts), bucket_counts.clip(min=1))
        )
        return self.cells.withColumn(
            "tile", (offset + F.pmod(F.xxhash64("ids"), count)).cast("int")
        )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    selected_df = df.select(
        quoted_col(id_col).cast("long").alias("id"),
        quoted_col(vector_col).alias("vector"),
    )
    if selected_df.dtypes[1][1] not in (
        "array<tinyint>",
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    ):
        raise TypeError(
            f"{vector_col} must hold arrays of integers; see trusswork.llm.vectors.in_steps"
        )
    valid_df = selected_df.where(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_df.withColumn("vector", F.col("vector").cast("array<long>"))


def _pivots(df: Snapshot, count: int) -> np.ndarray:
    width = df.metrics["width"] or 1
    sample_size = max(
        1, min(count * _SAMPLES_PER_PIVOT, MAX_SAMPLED_COMPONENTS // width)
    )
    id_hash = F.pmod(F.xxhash64("id"), F.lit(max(1, df.row_count)))
    sample = (
        df.where(id_hash < 2 * sample_size)
        .orderBy(id_hash, "id")
        .limit(sample_size)
        .toArrow()["vector"]
        .combine_chunks()
    )
    return (
        annuli.choose_pivots(_to_matrix(sample, width), count)
        if len(sample)
        else np.zeros((1, width))
    )


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Stack vectors as zero-padded rows. Query components past ``width`` would multiply zeros, so are dropped."""
    rows, cols = ragged_indices(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    in_bounds = cols < width
    matrix[rows[in_bounds], cols[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix


def _pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialise the matrix using the narrowest signed integer type that fits all its values."""
    return matrix.astype(np.min_scalar_type(min(matrix.min(), ~matrix.max()))).tobytes()


def _unpack_matrix(data: bytes, num_rows: int, width: int) -> np.ndarray:
    return np.frombuffer(data, f"i{len(data) // (num_rows * width)}").reshape(
        num_rows, width
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int, width: int = 1
) -> Iterator[pa.RecordBatch]:
    max_rows = max(1, min(max_rows, _MAX_MATRIX_COMPONENTS // width))
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _key(
    pivots: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _split_batches(batches, _QUERIES_PER_BLOCK, pivots.shape[1]):
        distances = annuli.pairwise_distances(
            _to_matrix(chunk["vector"], pivots.shape[1]), pivots
        )
        keys = [
            pa.array(distances.argmin(axis=1), pa.int32()),
            pa.array(distances.min(axis=1)),
        ]
        yield pa.record_batch(
            [*chunk.columns, *keys], [*chunk.column_names, "pivot", "radius"]
        )


def _pack_cells(
    width: int, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = run_boundaries(batch["pivot"].to_numpy())
        for cell in _split_batches(
            (batch[start:stop] for start, stop in zip(bounds, bounds[1:])), size, width
        ):
            vectors = _to_matrix(cell["vector"], width)
            yield pa.record_batch(
                {
                    "pivot": cell["pivot"][:1],
                    "inner": cell["radius"][:1],
                    "outer": cell["radius"][-1:],
                    "longest": [annuli.squared_norms(vectors).max()],
                    "ids": lists([len(cell)], cell["id"]),
                    "vectors": [_pack_matrix(vectors)],
                }
            )


def _route_to_nearest_bucket(
    directory: _PivotIndex, queries: np.ndarray, ids: np.ndarray, _: np.ndarray
) -> _Routes:
    """Route each query to one bucket of its nearest pivot, chosen by hashing the query id."""
    pivot_ids = annuli.pairwise_distances(queries, directory.pivots).argmin(axis=1)
    hashes = mix64(ids.view(np.uint64)).view(np.int64)
    buckets = (
        counts_to_offsets(directory.lanes)[pivot_ids]
        + hashes % directory.lanes.clip(min=1)[pivot_ids]
    )
    return ((bucket, buckets == bucket) for bucket in np.unique(buckets))


def _route_to_candidate_tiles(
    shares: int,
    stripes: int,
    directory: _PivotIndex,
    queries: np.ndarray,
    ids: np.ndarray,
    floors: np.ndarray,
) -> _Routes:
    """Hash the block to one query shard and route each query to the tiles that may reach its threshold."""
    is_candidate = (
        annuli.score_upper_bounds(queries, directory.pivots, directory.rings)
        >= floors[:, None]
    )
    query_shard, (pivot_ids, _) = int(
        mix64(ids.view(np.uint64)).sum()
    ) % shares, ragged_indices(directory.lanes)
    for cell_shard in range(stripes):
        yield query_shard * stripes + cell_shard, is_candidate[
            :, np.unique(pivot_ids[cell_shard::stripes])
        ].any(axis=1)


def _route_queries(
    shared: Broadcast, address: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack queries into blocks for the tiles returned by the routing function ``address``."""
    directory = _PivotIndex(*shared.value)
    for chunk in _split_batches(batches, _QUERIES_PER_BLOCK, directory.pivots.shape[1]):
        ids = chunk["query_id"].to_numpy()
        thresholds = chunk["floor"].fill_null(annuli.NO_SCORE_THRESHOLD).to_numpy()
        queries = _to_matrix(chunk["vector"], directory.pivots.shape[1])
        for tile, mask in address(directory, queries, ids, thresholds):
            if mask.any():
                yield pa.record_batch(
                    {
                        "tile": pa.array([tile], pa.int32()),
                        "query_ids": [ids[mask]],
                        "floors": [thresholds[mask]],
                        "queries": [_pack_matrix(queries[mask])],
                    }
                )


def _search_pairs(
    shared: Broadcast, k: int, skip_own_id: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k matches for each input row, which pairs a query block with a cell."""
    pivots = _PivotIndex(*shared.value).pivots
    for pair in _split_batches(batches, 1):
        block = _QueryBlock(pair, pivots, k, skip_own_id)
        block.search(pair)
        yield block.found()


def _search_tiles(
    shared: Broadcast, k: int, skip_own_id: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k matches for each tile. A tile's query block rows must precede its cell rows."""
    pivots = _PivotIndex(*shared.value).pivots
    for _, rows in itertools.groupby(
        _split_batches(batches, 1), key=lambda row: row["tile"][0]
    ):
        blocks = []
        for row in rows:
            if row["pivot"].null_count:
                blocks.append(_QueryBlock(row, pivots, k, skip_own_id))
            else:
                for block in blocks:
                    block.search(row)
        yield from (block.found() for block in blocks)


class _QueryBlock:
    """A block of queries and their running top-k matches over the cells searched so far."""

    def __init__(
        self, row: pa.RecordBatch, pivots: np.ndarray, k: int, skip_own_id: bool
    ) -> None:
        self._pivots, self._k = pivots, k
        self._ids, self._floors = (
            np.array(row[name].flatten()) for name in ("query_ids", "floors")
        )
        self._own_ids = self._ids if skip_own_id else None
        self._queries = _unpack_matrix(
            row["queries"][0].as_py(), len(self._ids), pivots.shape[1]
        )
        self._best = np.empty((0, 3), dtype=np.int64)

    def search(self, cell: pa.RecordBatch) -> None:
        pivot = self._pivots[cell["pivot"][0].as_py()]
        ids = cell["ids"].flatten().to_numpy()
        vectors = _unpack_matrix(cell["vectors"][0].as_py(), len(ids), len(pivot))
        matches = annuli.search_cell(
            pivot, ids, vectors, self._queries, self._own_ids, self._floors, self._k
        )
        if len(matches):
            self._best = annuli.update_top_k(
                np.r_[self._best, matches], self._floors, self._k
            )

    def found(self) -> pa.RecordBatch:
        query_indices, ids, scores = self._best.T
        return pa.record_batch(
            {"query_id": self._ids[query_indices], "vec_id": ids, "score": scores}
        )
