import hashlib
import json
import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_counts,
    add_edge_case_columns,
    make_documents_df,
    get_executed_plan,
)
from trusswork.llm.queries import document_shards
from trusswork.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    plan_moves,
    write_shards,
)

NUM_KEYS = 40_000

UNEVEN_TREE = ShardTree(
    [
        *(
            Shard("north", "a", 0, 1),
            Shard("north", "a", 1, 3),
            Shard("north", "b", 2, 2),
        ),
        *(
            Shard("south", "a", 3, 0.5),
            Shard("south", "a", 4, 1),
            Shard("south", "c", 5, 4),
        ),
        *(Shard("west", "a", 6, 2), Shard("west", "b", 7, 1.5)),
    ],
    seed=5,
)


def brute_force(tree, key):
    """Place ``key`` by weighted rendezvous hashing at each level of a tree with no vacant shards.

    The hashes are chained starting from seed 42, as in Spark.
    """

    def rendezvous_score(path, weight):
        salt = hashlib.sha256(json.dumps([tree.seed, *path]).encode()).digest()[7::-1]
        key_hash = xxhash.xxh64_intdigest(str(key).encode(), 42).to_bytes(8, "little")
        salted_hash = xxhash.xxh64_intdigest(salt, xxhash.xxh64_intdigest(key_hash, 42))
        return -math.log(((salted_hash >> 12) + 0.5) / 2**52) / weight

    path = ()
    while len(path) < 3:
        weights = Counter()
        for shard in (
            shard for shard in tree.shards if shard.path[: len(path)] == path
        ):
            weights[shard.path[: len(path) + 1]] += shard.weight
        path = min(weights, key=lambda child: rendezvous_score(child, weights[child]))
    return key, path[0], path[1], int(path[2])


def count_shard_moves(spark, old_tree, new_tree):
    moves = plan_moves(spark.range(NUM_KEYS), old_tree, new_tree, "id").groupBy(
        "moved_from.shard", "moved_to.shard"
    )
    return {
        (source, target): count for source, target, count in moves.count().collect()
    }


def assert_share(count, share):
    assert abs(count - NUM_KEYS * share) <= 4.5 * math.sqrt(NUM_KEYS * share)


def assert_contiguous_slots(assigned_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in assigned_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_placement_matches_python_reference_without_shuffle(spark):
    assigned_df = spark.range(-200, 300).select(
        "id", UNEVEN_TREE.place(F.col("id")).alias("place")
    )
    assert row_counts(assigned_df, "id", "place.*") == Counter(
        brute_force(UNEVEN_TREE, key) for key in range(-200, 300)
    )
    assert not any(
        operator in get_executed_plan(assigned_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


@pytest.mark.parametrize(
    "tree", [UNEVEN_TREE, UNEVEN_TREE.drained(1, 5, 6, 7), ShardTree.regular(11)]
)
def test_distributes_keys_across_active_shards_by_weight(spark, tree):
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(tree.place(F.col("id"))["shard"])
        .count()
        .collect()
    )
    weights = {shard.number: shard.weight for shard in tree.shards if not shard.vacant}
    assert counts.keys() == weights.keys()
    for shard_id, weight in weights.items():
        assert_share(counts[shard_id], weight / sum(weights.values()))


@pytest.mark.parametrize("count", [1, 4, 7, 16, 17, 20, 23])
def test_adding_shard_moves_only_its_share_of_keys(spark, count):
    moves = count_shard_moves(
        spark, ShardTree.regular(count), ShardTree.regular(count + 1)
    )
    assert set(moves) == {(source, count) for source in range(count)}
    assert_share(sum(moves.values()), 1 / (count + 1))


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    assert set(
        count_shard_moves(spark, UNEVEN_TREE, UNEVEN_TREE.reweighted({0: 2, 1: 2}))
    ) == {(1, 0)}
    assert set().union(
        *count_shard_moves(spark, UNEVEN_TREE, UNEVEN_TREE.reweighted({1: 2, 2: 3}))
    ) == {0, 1, 2}
    assert {
        target
        for _, target in count_shard_moves(
            spark, UNEVEN_TREE, UNEVEN_TREE.reweighted({7: 5})
        )
    } == {6, 7}
    assert {
        source
        for source, _ in count_shard_moves(spark, UNEVEN_TREE, UNEVEN_TREE.drained(4))
    } == {4}
    assert (
        count_shard_moves(
            spark,
            UNEVEN_TREE,
            ShardTree(reversed(UNEVEN_TREE.shards), UNEVEN_TREE.seed),
        )
        == {}
    )


def test_scales_to_thousands_of_shards(spark):
    placement = ShardTree.regular(3000, shards_per_rack=16, racks_per_region=16).place(
        F.col("id")
    )
    assert spark.range(60_000).select(placement["shard"]).distinct().count() == 3000


def test_slots_are_contiguous_and_independent_of_partitioning(spark, either_size):
    single_partition_df, multi_partition_df = (
        assign_shards(spark.range(0, 3000, 1, n), UNEVEN_TREE, "id") for n in (1, 7)
    )
    assert_contiguous_slots(single_partition_df)
    assert row_counts(single_partition_df, "*") == row_counts(multi_partition_df, "*")


def test_slot_assignment_spreads_skewed_key_across_partitions(spark, as_if_huge):
    assigned_df = assign_shards(
        spark.range(8000).selectExpr("if(id < 100, id, 7) AS doc_id"), UNEVEN_TREE
    )
    assert_contiguous_slots(assigned_df)
    assert max(row_counts(assigned_df, F.spark_partition_id()).values()) < 2500


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 500_000]),
        (None, "a"),
        (None, "b"),
        (1, ""),
        (-(2**63), "c"),
    ]
    docs = add_edge_case_columns(
        make_documents_df(spark, rows),
        "place",
        "lot",
        "copy",
        "slice",
        "line",
        "Shard",
        "slot",
    )
    assigned_df = assign_shards(docs, UNEVEN_TREE)
    assert assigned_df.columns == [
        name for name in docs.columns if name not in ("Shard", "slot")
    ] + [*("region", "rack", "shard", "slot")]
    assert row_counts(assigned_df, "doc_id", "text", "lot") == Counter(
        (*row, "own lot") for row in rows
    )
    assert assigned_df.select("doc_id", "shard").distinct().count() == len(
        {id for id, _ in rows}
    )
    assert_contiguous_slots(assigned_df)
    assert assign_shards(docs.limit(0), UNEVEN_TREE).collect() == []

    write_shards(docs, UNEVEN_TREE, f"{tmp_path}/shards")
    columns = ("doc_id", "text", "region", "rack", "shard")
    assert row_counts(spark.read.parquet(f"{tmp_path}/shards"), *columns) == row_counts(
        assigned_df, *columns
    )


def test_rejects_invalid_trees():
    for shards in (
        [],
        [Shard("a", "a", 0, 0)],
        [Shard("a", "a", 0), Shard("b", "b", 0)],
    ):
        with pytest.raises(ValueError):
            ShardTree(shards)
    with pytest.raises(ValueError, match="no shards"):
        UNEVEN_TREE.drained(99)


def test_manifest_lists_every_document(spark, data_root):
    manifest = document_shards(spark, str(data_root / "sf0.01"))
    rows = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in rows}
    expected = Counter(
        (id, len(data) + 1, zlib.crc32(data), "key") for id, data in texts.items()
    )
    assert row_counts(manifest, "doc_id", "size", "text_crc32", "law") == expected
    assert_contiguous_slots(manifest)
    pairs = set(row_counts(manifest, "shard", "grown_shard"))
    assert {shard for shard, _ in pairs} == set(range(16))
    assert {new_shard for shard, new_shard in pairs if new_shard != shard} == {16}
