"""Shared utilities for embedding operators. An embedding is a numeric array."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-task memory budget for one tile's in-memory vectors and their partial results.
TILE_BYTES = 128 * 1024 * 1024


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite. The result is never null."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(is_finite, F.lit(False))


def quantize(vector: Column, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null or non-finite.

    A finite component that overflows 64 bits when scaled fails the job, so no vector is silently dropped.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = F.raise_error(
            f"a component times {scale} exceeds 64 bits; quantise more coarsely"
        )
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).when(
            F.abs(x) < math.inf, overflow_error
        )

    return F.transform(vector, quantize_component)


def grid_shape(held_bytes: int, streamed_bytes: int, tiles: int) -> tuple[int, int]:
    """Return the shard counts of the in-memory and streamed sides for a target number of ``tiles``.

    Each side is replicated once per shard of the other, so the shuffle is smallest when both sides send
    the same number of bytes. For a fixed tile count, shuffle size therefore grows linearly with the data
    until the memory budget requires more shards.
    """
    balanced_shards = min(
        tiles, round(math.sqrt(tiles * held_bytes / max(1, streamed_bytes)))
    )
    in_memory_shards = max(1, balanced_shards, math.ceil(held_bytes / TILE_BYTES))
    return in_memory_shards, max(1, tiles // in_memory_shards)
