"""Hard negative mining for contrastive training, with exact scores from a residue number system.

A useful negative is similar to the anchor, but clearly less similar than a positive: one that scores
almost as high is probably mislabelled. Each positive therefore defines a *score window*, and its
negatives are the top-scoring rows in that window with a different label.

Anchors are scored against all candidates on a grid of tiles. Each task holds a bounded shard of anchors
in memory, streams a shard of candidates and keeps only the top k per window. Nothing is broadcast, score
matrices stay local to a task, and rows are partitioned by id, so frequent labels or vectors cause no skew.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.llm.frames import quoted_col
from trusswork.llm.kernels import residues
from trusswork.llm.kernels.arrays import batch_slices, ragged_indices, run_boundaries
from trusswork.llm.kernels.leaderboards import NO_SCORE, WindowedTopK
from trusswork.llm.vectors import grid_shape, is_finite_vector
from trusswork.plans.ordering import top_per_group
from trusswork.plans.snapshots import Snapshot, settled, get_shuffle_partitions

# Minimum number of pairs that justifies a separate task.
_TILE_PAIRS = 2**21
# Anchors and candidates per matrix product, sized so that the result fits in the CPU cache.
_PANEL_ANCHORS, _PANEL_ROWS = 128, 2048
_PANEL_COMPONENTS = 2**20
_ENTRY_BYTES = 16

_INTEGER_TYPES = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31, "bigint": math.inf}
_ROLES = ("is_anchor", "is_candidate")
_FOUND_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, id long, score long"
)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window_percent: tuple[int, int] = (30, 90),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    is_candidate: Column | None = None,
) -> DataFrame:
    """Return training triplets ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A row's score is the inner product of its integer vector with the anchor's. Rows are ranked by score
    descending, then id ascending. An anchor's positives are the top-ranked other rows with the same label.
    For each positive, the negatives are the top-ranked rows with a different label whose score is within
    ``window_percent`` (inclusive) of the positive's. A positive that scores below zero has no negatives.

    If ``is_candidate`` is given, only rows where it is true can be positives or negatives. This allows
    mining questions against passages without comparing questions to each other.

    Rows with a null id, label, vector or vector component are dropped, and a null ``is_anchor`` is
    treated as false. Rows are deduplicated by id, keeping the smallest by label and vector.
    Vectors may have any length: shorter ones are treated as zero-padded, and an empty one scores 0.
    Other columns are ignored, and empty input returns no rows. Raises :class:`OverflowError` if the
    vector norms are large enough that a score could exceed 64 bits.
    """
    low, high = window_percent
    if positives < 1 or negatives < 1 or not 0 <= low < high:
        raise ValueError(
            "positives and negatives must be at least 1, and window_percent must rise from 0 up"
        )
    roles = (is_anchor, F.lit(True) if is_candidate is None else is_candidate)
    pool = _build_candidate_pool(rows, roles, id_col, vector_col, label_col)
    max_norm = pool.metrics["longest"] or 0
    max_anchor_norm = pool.metrics["longest_anchor"] or 0
    primes = residues.select_primes(math.ceil(max_norm * max_anchor_norm * (1 + 1e-6)))
    element_type = next(
        name
        for name, limit in _INTEGER_TYPES.items()
        if (pool.metrics["largest"] or 0) < limit
    )
    projection = (
        "id",
        "label",
        f"CAST(vector AS array<{element_type}>) AS vector",
        "is_anchor",
    )
    anchors, pool = (pool.narrow(role).project(*projection) for role in _ROLES)

    unbounded = _score_window(
        F.lit(None), F.lit(None), F.lit(NO_SCORE + 1), F.lit(residues.MAX_SCORE)
    )
    top_positives = _best(
        anchors.withColumn("windows", F.array(unbounded)),
        1,
        pool,
        primes,
        positives,
        alike=True,
    )
    one_percent = F.col("score").cast("decimal(19, 0)") / 100
    window = _score_window(
        F.col("id"),
        F.col("score"),
        F.ceil(one_percent * low),
        F.floor(one_percent * high),
    )
    windows = (
        top_positives.groupBy("anchor_id")
        .agg(F.collect_list(window))
        .toDF("id", "windows")
    )
    anchors_with_windows = settled(anchors.join(windows.hint("merge"), "id"))
    top_negatives = _best(
        anchors_with_windows, positives, pool, primes, negatives, alike=False
    )
    triplets = top_negatives.select(
        "anchor_id", "positive_id", "place", "id", "positive_score", "score"
    )
    return triplets.withColumnsRenamed(
        {"place": "rank", "id": "negative_id", "score": "negative_score"}
    )


def _build_candidate_pool(
    rows: DataFrame,
    roles: Sequence[Column],
    id_col: str,
    vector_col: str,
    label_col: str,
) -> Snapshot:
    """Return the valid, deduplicated rows, with size metrics and the L2 norms that bound their scores."""
    input_cols = (
        quoted_col(id_col).cast("long"),
        quoted_col(label_col),
        quoted_col(vector_col),
    )
    role_flags = (role.eqNullSafe(True) for role in roles)
    selected = (
        rows.select(*input_cols, *role_flags)
        .toDF("id", "label", "vector", *_ROLES)
        .where(" OR ".join(_ROLES))
    )
    if dict(selected.dtypes)["vector"] not in [
        f"array<{name}>" for name in _INTEGER_TYPES
    ]:
        raise TypeError(
            f"{vector_col} must hold arrays of integers; see trusswork.llm.vectors.in_steps"
        )
    valid = selected.where(
        F.isnotnull("id") & F.isnotnull("label") & is_finite_vector(F.col("vector"))
    )
    deduplicated = top_per_group(
        valid, ["id"], ["label", "vector", *map(F.desc, _ROLES)], 1
    ).drop("place")
    return settled(
        deduplicated.selectExpr(
            "*",
            "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length",
        ),
        anchors=F.count_if("is_anchor"),
        longest=F.max("length"),
        longest_anchor=F.expr("max(if(is_anchor, length, 0))"),
        largest=F.expr("max(greatest(array_max(vector), ~array_min(vector)))"),
        components=F.expr("zeroifnull(sum(size(vector)))"),
        anchor_components=F.expr("zeroifnull(sum(if(is_anchor, size(vector), 0)))"),
    )


def _score_window(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    def clamp_to_int64(bound: Column) -> Column:
        return F.least(
            F.greatest(bound, F.lit(NO_SCORE + 1)), F.lit(residues.MAX_SCORE + 1)
        )

    fields = {"positive_id": positive_id, "positive_score": positive_score}
    fields |= {"low": clamp_to_int64(low), "high": clamp_to_int64(high)}
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _best(
    anchors: DataFrame,
    windows_per_anchor: int,
    pool: Snapshot,
    primes: Sequence[int],
    count: int,
    alike: bool,
) -> DataFrame:
    """Return the top ``count`` rows per anchor and window, from the same label if ``alike``, else from other labels."""
    metrics = pool.metrics
    num_partitions = get_shuffle_partitions(pool.sparkSession)
    top_k_bytes = _ENTRY_BYTES * windows_per_anchor * (count + 2) * metrics["anchors"]
    anchor_shards, candidate_shards = grid_shape(
        held_bytes=4 * len(primes) * metrics["anchor_components"] + top_k_bytes,
        streamed_bytes=2 * metrics["components"] + _ENTRY_BYTES * pool.row_count,
        tiles=min(
            num_partitions, 1 + metrics["anchors"] * pool.row_count // _TILE_PAIRS
        ),
    )

    def assign_tiles(
        df: DataFrame,
        shard_col: str,
        num_shards: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        replica_expr = f"explode(sequence(0L, {num_replicas - 1})) AS {replica_col}"
        return df.selectExpr(
            "*",
            f"pmod(xxhash64(id, '{shard_col}'), {num_shards}) AS {shard_col}",
            replica_expr,
        )

    build_side = assign_tiles(anchors, "line", anchor_shards, "lane", candidate_shards)
    stream_side = assign_tiles(
        pool, "lane", candidate_shards, "line", anchor_shards
    ).withColumn("is_anchor", F.lit(False))
    num_tasks = min(num_partitions, anchor_shards * candidate_shards)
    tile_results = (
        build_side.unionByName(stream_side, allowMissingColumns=True)
        .selectExpr(
            f"int(line * {candidate_shards} + lane) AS tile", "* EXCEPT (line, lane)"
        )
        # Tiles are compute-heavy for their size, so distribute them evenly and prevent partition coalescing.
        .repartitionById(num_tasks, "tile")
        .sortWithinPartitions(
            "tile",
            F.desc("is_anchor"),
            F.when(F.col("is_anchor"), F.col("label")),
            "id",
        )
        .mapInArrow(partial(_search_tiles, primes, count, alike), _FOUND_SCHEMA)
    )
    return top_per_group(
        tile_results, ["anchor_id", "positive_id"], [F.desc("score"), "id"], count
    )


def _search_tiles(
    primes: Sequence[int], count: int, alike: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's top matches. Within a tile, anchors must come first, then candidates sorted by id."""
    for _, chunks in itertools.groupby(
        _split_batches_by_tile(batches), key=lambda chunk: chunk["tile"][0]
    ):
        anchor_batches = []
        for chunk in chunks:
            if chunk["is_anchor"][0].as_py():
                anchor_batches.append(_AnchorBatch(chunk, primes, count))
            elif anchor_batches:
                slabs = residues.to_residue_slabs(chunk["vector"], primes)
                for anchor_batch in anchor_batches:
                    anchor_batch.meet(chunk, slabs, alike)
        yield from (anchor_batch.winners() for anchor_batch in anchor_batches)


def _split_batches_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches by tile and role (anchor or candidate) into chunks sized for one matrix product."""
    for batch in filter(len, batches):
        is_anchor = batch["is_anchor"].to_numpy(zero_copy_only=False)
        for start, stop in itertools.pairwise(
            run_boundaries(batch["tile"].to_numpy(), is_anchor)
        ):
            run, max_rows = batch[start:stop], (
                _PANEL_ANCHORS if is_anchor[start] else _PANEL_ROWS
            )
            weights = (
                run["vector"]
                .value_lengths()
                .to_numpy()
                .clip(min=_PANEL_COMPONENTS // max_rows)
            )
            yield from (
                run[chunk_slice]
                for chunk_slice in batch_slices(weights, _PANEL_COMPONENTS)
            )


class _AnchorBatch:
    """A batch of anchors, with a top-k buffer for each of their score windows."""

    def __init__(
        self, anchors: pa.RecordBatch, primes: Sequence[int], count: int
    ) -> None:
        self._ids = anchors["id"].to_numpy()
        self._primes = primes
        self._slabs = residues.to_residue_slabs(anchors["vector"], primes)
        self._labels = anchors["label"].dictionary_encode()
        self._windows = anchors["windows"].flatten()
        self._owners, self._places = ragged_indices(
            anchors["windows"].value_lengths().to_numpy()
        )
        self._boards = WindowedTopK(
            *(self._windows.field(bound).to_numpy() for bound in ("low", "high")), count
        )

    def meet(
        self, rows: pa.RecordBatch, slabs: Sequence[residues.ResidueSlab], alike: bool
    ) -> None:
        ids = rows["id"].to_numpy()
        label_codes = (
            pc.index_in(rows["label"], self._labels.dictionary).fill_null(-1).to_numpy()
        )
        if alike:
            # Anchors are sorted by label, so a batch has few labels and most candidates can skip scoring.
            label_mask = label_codes >= 0
            ids = ids[label_mask]
            label_codes = label_codes[label_mask]
            slabs = residues.filter_slabs(slabs, label_mask)
        same_label = self._labels.indices.to_numpy()[:, None] == label_codes
        excluded = ~same_label | (self._ids[:, None] == ids) if alike else same_label
        if excluded.all():
            return
        scores = residues.inner_products(
            self._slabs, slabs, excluded.shape, self._primes
        )
        np.putmask(scores, excluded, NO_SCORE)
        for position in range(self._places.max() + 1):
            window_indices = np.flatnonzero(self._places == position)
            anchor_indices = (
                slice(None)
                if len(window_indices) == len(scores)
                else self._owners[window_indices]
            )
            self._boards.offer(window_indices, scores[anchor_indices], ids)

    def winners(self) -> pa.RecordBatch:
        window_indices, ranks = np.nonzero(self._boards.scores != NO_SCORE)
        return pa.record_batch(
            {
                "anchor_id": self._ids[self._owners[window_indices]],
                "positive_id": self._windows.field("positive_id").take(window_indices),
                "positive_score": self._windows.field("positive_score").take(
                    window_indices
                ),
                "id": self._boards.ids[window_indices, ranks],
                "score": self._boards.scores[window_indices, ranks],
            }
        )
