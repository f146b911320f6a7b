import tracemalloc

import numpy as np
import pyarrow as pa

from trusswork.functions import blocks
from trusswork.functions.bounds import MAX_LEVEL, LevelScale, local_bounds
from trusswork.functions.forests import local_roots
from trusswork.operators.incidence import SIDES


def numbers(count):
    return (np.arange(start, start + 10_000) for start in range(0, count, 10_000))


def peak_bytes(batches, expected_rows):
    tracemalloc.start()
    try:
        assert sum(map(len, batches)) == expected_rows
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_local_bounds_peak_memory_is_bounded():
    def measure_peak(count):
        triangle_batches = (
            pa.record_batch(
                {
                    "a": 3 * n,
                    "b": 3 * n + 1,
                    "c": 3 * n + 2,
                    "home": n,
                    "level": n | MAX_LEVEL,
                }
            )
            for n in numbers(count)
        )
        return peak_bytes(
            local_bounds(triangle_batches, SIDES.roles, LevelScale(), False), 4 * count
        )

    assert 1.8 * measure_peak(300_000) > measure_peak(900_000)


def test_local_roots_peak_memory_is_bounded():
    def measure_peak(count):
        edge_batches = (
            pa.record_batch({"src": 2 * n, "dst": 2 * n + 1}) for n in numbers(count)
        )
        return peak_bytes(local_roots(edge_batches), 2 * count)

    assert 1.8 * measure_peak(600_000) > measure_peak(1_800_000)


def test_blocks_split_on_group_boundaries_unless_group_is_oversized(monkeypatch):
    monkeypatch.setattr(blocks, "MOST_GROUP_ROWS", 100)
    group_keys = np.repeat(np.arange(8), [7, 13, 100, 3, 40, 500, 25, 9])
    batches = pa.table({"home": group_keys}).to_batches(10)
    block_keys = [
        block["home"].to_pylist()
        for block in blocks.group_aligned_blocks(batches, "home", most_bytes=160)
    ]
    assert (
        sum(block_keys, []) == group_keys.tolist() and max(map(len, block_keys)) <= 130
    )
    assert [
        key for key in range(8) if sum(key in block for block in block_keys) > 1
    ] == [5]
