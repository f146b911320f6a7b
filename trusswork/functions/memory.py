"""Memory management for Python workers.

Spark reuses workers, so memory retained by one step is unavailable to later steps.
"""

from __future__ import annotations

import ctypes
import functools
import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa

_Step = Callable[..., Iterator[pa.RecordBatch]]

# Memory from smaller tables is soon reused, which is cheaper than returning it to the OS.
_LARGE_THRESHOLD_BYTES = 4 * 1024 * 1024


def release_memory() -> None:
    """Return the memory of freed Arrow and NumPy arrays to the OS, where the allocators support it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releases_memory(step: _Step) -> _Step:
    """Decorate a batch generator to call :func:`release_memory` after its last batch."""

    @functools.wraps(step)
    def wrapper(*args: Any, **kwargs: Any) -> Iterator[pa.RecordBatch]:
        yield from step(*args, **kwargs)
        release_memory()

    return wrapper


def apply_sequentially(
    step: _Step, tables: Iterable[pa.Table], *args: Any
) -> Iterator[pa.RecordBatch]:
    """Run ``step(table, *args)`` on each table, releasing the table before the next one is read."""
    for table in tables:
        is_large = table.get_total_buffer_size() > _LARGE_THRESHOLD_BYTES
        yield from step(table, *args)
        del table
        if is_large:
            release_memory()
