"""Test that worker memory is bounded by one block regardless of input size and is released after each task."""

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.test_task_memory import numbers, peak_bytes
from trusswork.functions import blocks
from trusswork.functions.bounds import MAX_LEVEL, LevelScale, local_bounds
from trusswork.functions.cascades import simulate_pruning_rounds
from trusswork.functions.forests import first_links, local_roots
from trusswork.functions.memory import release_memory
from trusswork.operators.incidence import SIDES

IDS = st.sampled_from([-(2**63), -1, 0, 2**63 - 1])


def triangles(n, **more):
    corners = {"a": 3 * n, "b": 3 * n + 1, "c": 3 * n + 2}
    return pa.record_batch(corners | {"home": n, "level": n | MAX_LEVEL} | more)


def peak_memory_ratio(step, make_batch, output_factor):
    """Return the ratio of the peak memory of ``step`` on three blocks to its peak on one block."""
    block_rows = (
        blocks.BLOCK_BYTES // make_batch(np.arange(10_000)).nbytes + 1
    ) * 10_000
    list(step(map(make_batch, numbers(10_000))))
    baseline, peak = (
        peak_bytes(step(map(make_batch, numbers(count))), output_factor * count)
        for count in (block_rows, 3 * block_rows)
    )
    return peak / baseline


def peak_arrow_bytes_between_blocks(make_columns):
    """Return the peak additional Arrow memory allocated when ``local_roots`` requests a batch."""
    allocated_bytes = []

    def generate_batches():
        for n in numbers(700_000):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield pa.record_batch(make_columns(n))

    assert sum(map(len, local_roots(generate_batches()))) > 700_000
    return max(allocated_bytes) - allocated_bytes[0]


def make_bounds_step(scale, keep_cells, keys=SIDES.roles):
    return lambda batches: local_bounds(batches, keys, scale, keep_cells)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(IDS, st.text("aé😀", max_size=2)), min_size=1))
def test_keys_are_ranked_lexicographically_across_tables(pairs):
    table = pa.table(dict(zip(("number", "name"), zip(*pairs))))
    expected = sorted(set(pairs))
    for rows in (table, pa.table({"pair": table.to_struct_array()})):
        keys = blocks.RankedKeys([rows[:2], rows[2:]], rows.column_names)
        assert keys.ranks.tolist() == list(map(expected.index, pairs))
        assert list(zip(*keys.distinct().flatten().to_pydict().values())) == expected


def test_decomposition_memory_is_bounded_when_keeping_triangles():
    assert peak_memory_ratio(make_bounds_step(LevelScale(), True), triangles, 4) < 1.05


def test_multilevel_local_roots_retains_no_arrow_memory_between_blocks():
    assert (
        peak_arrow_bytes_between_blocks(
            lambda n: {"k": n % 9, "src": 2 * n, "dst": 2 * n + 1}
        )
        == 0
    )


def test_worker_releases_memory_after_task():
    def rss_after_task(count):
        assert (
            sum(
                map(
                    len,
                    make_bounds_step(LevelScale(), True)(
                        map(triangles, numbers(count))
                    ),
                )
            )
            == 4 * count
        )
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    release_memory()
    baseline_rss = rss_after_task(10_000)
    assert rss_after_task(500_000) - baseline_rss < blocks.BLOCK_BYTES


def test_multilevel_local_roots_memory_is_bounded():
    def make_edge_batch(n):
        return pa.record_batch({"k": n % 9, "src": 2 * n, "dst": 2 * n + 1})

    assert peak_memory_ratio(local_roots, make_edge_batch, 2) < 1.05


def test_subsequent_pass_memory_is_bounded():
    prior_columns = dict.fromkeys(
        [*SIDES.attached("floor"), *SIDES.attached("cells")], np.full(10_000, 1)
    )
    assert (
        peak_memory_ratio(
            make_bounds_step(LevelScale(), False),
            lambda n: triangles(n, **prior_columns),
            3,
        )
        < 1.05
    )


def test_single_level_pruning_memory_is_bounded():
    assert (
        peak_memory_ratio(make_bounds_step(LevelScale(1, 1), False), triangles, 3)
        < 1.05
    )


def test_memory_is_bounded_with_unresolved_triangles():
    assert (
        peak_memory_ratio(make_bounds_step(LevelScale(2, 2), False), triangles, 1)
        < 1.05
    )


def test_truss_memory_is_bounded_when_keeping_triangles():
    assert (
        peak_memory_ratio(make_bounds_step(LevelScale(1, 1), True), triangles, 4) < 1.05
    )


def test_memory_is_bounded_with_skewed_partition_key(monkeypatch):
    monkeypatch.setattr(blocks, "MOST_GROUP_BYTES", blocks.BLOCK_BYTES)
    assert (
        peak_memory_ratio(
            make_bounds_step(LevelScale(10, 10), False),
            lambda n: triangles(n, home=0 * n),
            1,
        )
        < 1.05
    )


def test_local_roots_retains_no_arrow_memory_between_blocks_of_hub_edges():
    assert peak_arrow_bytes_between_blocks(lambda n: {"src": 0 * n, "dst": n + 1}) == 0


def test_decomposition_memory_is_bounded_with_multiple_graphs():
    keys = {role: ["trial", *endpoints] for role, endpoints in SIDES.roles.items()}
    assert (
        peak_memory_ratio(
            make_bounds_step(LevelScale(), False, keys),
            lambda n: triangles(n, trial=n % 6),
            4,
        )
        < 1.05
    )


def test_triangle_connectivity_memory_is_bounded():
    def make_edge_pair_batch(n):
        src_edges, dst_edges = (
            pa.StructArray.from_arrays([3 * n, 3 * n + offset], ["src", "dst"])
            for offset in (1, 2)
        )
        return pa.record_batch({"src": src_edges, "dst": dst_edges})

    assert peak_memory_ratio(local_roots, make_edge_pair_batch, 2) < 1.05


def test_deterministic_pruning_allocates_no_probability_table():
    corners = triangles(np.arange(100_000)).select(["a", "b", "c"])
    tables = [pa.table(corners), pa.table(corners.select(["a", "b"]))]
    region = pa.concat_tables(tables, promote_options="default").append_column(
        "minimum", [np.full(200_000, 2)]
    )
    simulate_pruning_rounds(region[-1:], [])
    assert peak_bytes(
        (simulate_pruning_rounds(rows, []) for rows in [region]), 100_000
    ) < 150 * len(region)


def test_first_links_memory_is_under_six_times_input_size():
    batches = [
        pa.record_batch({"src": 2 * n, "dst": 2 * n + 1}) for n in numbers(200_000)
    ]
    assert peak_bytes(first_links(batches), 200_000) < 6 * sum(
        batch.nbytes for batch in batches
    )
