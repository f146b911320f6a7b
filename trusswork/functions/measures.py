"""Column expressions for simple metrics over degrees and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


def pair_density(count: Column | str, num_members: Column | str) -> Column:
    """Return ``count`` as a fraction of all pairs among ``num_members``, or 0 if there are no pairs.

    A vertex's triangle count and degree give its clustering coefficient; edge and vertex counts give density.
    """
    size = _to_column(num_members).cast("double")
    return F.when(size > 1, _to_column(count) / (size * (size - 1) / 2)).otherwise(0.0)


def power_of_two_floor(number: Column | str) -> Column:
    """Round a positive integer down to the nearest power of two."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(number)) - 1
    )


def hash_fraction(seed: str, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic pseudorandom number in [0, 1)."""
    hashed = F.xxhash64(F.lit(seed), *columns)
    return F.shiftrightunsigned(hashed, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
