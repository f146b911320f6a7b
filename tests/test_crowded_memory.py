"""Worker memory stays bounded on the largest task inputs, such as skewed home groups, dense pockets and tiles."""

import math

import numpy as np
import pyarrow as pa

from tests.test_task_memory import numbers, peak_bytes
from tests.test_worker_memory import make_bounds_step, triangles
from trusswork.functions import blocks
from trusswork.functions.bitsets import tile_triangles
from trusswork.functions.bounds import LevelScale
from trusswork.functions.forests import local_roots
from trusswork.functions.products import pocket_support, pocket_triangles


def test_large_home_group_is_released_before_next_is_buffered():
    allocated_bytes = []

    def generate_batches():
        for n in numbers(600_000):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield triangles(n, home=n // 300_000).take(np.arange(len(n)))

    assert (
        sum(map(len, make_bounds_step(LevelScale(1, 1), False)(generate_batches())))
        == 3 * 600_000
    )
    assert (
        max(allocated_bytes) - allocated_bytes[0]
        < 1.2 * triangles(np.arange(300_000)).nbytes
    )


def test_later_pass_over_large_home_group_has_bounded_memory_per_edge():
    support_columns = dict.fromkeys(
        ["ab_cells", "ac_cells", "bc_cells"], np.full(10_000, 1)
    )
    batches = [triangles(n, home=0 * n, **support_columns) for n in numbers(500_000)]
    assert (
        peak_bytes(make_bounds_step(LevelScale(), False)(batches), 3 * 500_000)
        < 160 * 500_000
    )


def peak_arrow_bytes(batches, expected_rows):
    """Return the peak Arrow allocation above the baseline, sampled each time a batch is yielded."""
    baseline = pa.total_allocated_bytes()
    batch_sizes, allocated_bytes = zip(
        *((len(batch), pa.total_allocated_bytes()) for batch in batches)
    )
    assert sum(batch_sizes) == expected_rows
    return max(allocated_bytes) - baseline


def test_confirmed_edge_keys_are_materialized_in_batches():
    def measure_peak(count):
        batches = (triangles(n, home=0 * n) for n in numbers(count))
        return peak_arrow_bytes(
            make_bounds_step(LevelScale(1, 1), False)(batches), 3 * count
        )

    assert measure_peak(500_000) < 1.2 * measure_peak(100_000)


def test_ranked_keys_returns_selected_keys_in_order():
    ids = np.random.default_rng(0).integers(0, 400_000, 300_000)
    table = pa.Table.from_batches(pa.table({"id": ids}).to_batches(7_000))
    distinct = np.unique(ids)
    mask = (distinct % 3 == 0) & (np.arange(len(distinct)) >= blocks.BATCH_ROWS)
    ranks, keys = zip(*blocks.RankedKeys([table[:10], table[10:]], ["id"]).chosen(mask))
    assert np.array_equal(np.concatenate(ranks), np.flatnonzero(mask))
    assert np.array_equal(pa.concat_tables(keys)["id"], distinct[mask])


def make_clique_batches(size, num_apexes):
    ids = np.arange(size)
    higher_neighbours = [ids[n + 1 :] for n in ids]
    homes = pa.array(ids, mask=ids >= num_apexes)
    return [
        pa.record_batch(
            {"id": ids, "higher": higher_neighbours, "home": homes, "pocket": 0 * ids}
        )
    ]


def test_full_pocket_triangles_are_enumerated_in_batches():
    assert (
        peak_bytes(pocket_triangles(make_clique_batches(2048, 1)), math.comb(2047, 2))
        < 5 * 2048**2
    )


def test_full_pocket_support_peak_memory_is_about_three_matrices():
    assert (
        peak_bytes(pocket_support(make_clique_batches(2048, 2048)), math.comb(2048, 2))
        < 16 * 2048**2
    )


def count_memory_releases(monkeypatch, batches, expected_rows):
    """Consume the batches and return the number of ``release_memory`` calls."""
    calls = []
    monkeypatch.setattr(
        "trusswork.functions.memory.release_memory", lambda: calls.append(None)
    )
    assert sum(map(len, batches)) == expected_rows
    return len(calls)


def test_memory_is_released_after_enumerating_pocket_triangles(monkeypatch):
    assert (
        count_memory_releases(
            monkeypatch,
            pocket_triangles(make_clique_batches(500, 1)),
            math.comb(499, 2),
        )
        == 1
    )


def make_tile_batches(src, dst):
    zero_columns = dict.fromkeys(
        ["home", "src_colour", "dst_colour", "third", "tile"], 0 * src
    )
    return [pa.record_batch({"src": src, "dst": dst} | zero_columns)]


def test_tile_bitsets_use_less_than_twice_the_input_size():
    src, dst = np.divmod(np.arange(490_000), 700)
    edges = make_tile_batches(src, dst + 700)
    assert peak_bytes(tile_triangles(edges), 0) < 2 * edges[0].nbytes


def test_memory_is_released_after_each_full_block_of_links(monkeypatch):
    links = (
        pa.record_batch({"src": 2 * n, "dst": 2 * n + 1}) for n in numbers(1_100_000)
    )
    num_full_blocks = 16 * 1_100_000 // blocks.BLOCK_BYTES
    assert (
        count_memory_releases(monkeypatch, local_roots(links), 2 * 1_100_000)
        == num_full_blocks + 1
    )


def test_dense_tile_triangles_are_unpacked_in_batches():
    edges = make_tile_batches(*np.triu_indices(200, 1))
    assert (
        peak_bytes(tile_triangles(edges), math.comb(200, 3)) < 150 * blocks.BATCH_ROWS
    )


def test_root_keys_of_linked_edges_are_materialized_in_batches():
    n = np.arange(250_000)
    src_edges, dst_edges = (
        pa.StructArray.from_arrays([3 * n, 3 * n + offset], ["src", "dst"])
        for offset in (1, 2)
    )
    links = pa.record_batch({"src": src_edges, "dst": dst_edges})
    assert peak_arrow_bytes(local_roots([links]), 2 * len(n)) < 1.5 * links.nbytes
