import itertools
import random
import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import settings
from tests.graphs import make_df, row_counts, rows
from trusswork.plans import snapshots
from trusswork.plans.concurrency import run_concurrently
from trusswork.plans.joins import lookup_join
from trusswork.plans.ordering import (
    RangePartitionedRows,
    with_row_number,
    top_per_group,
)
from trusswork.plans.snapshots import as_snapshot, scratch_scope, snapshot
from trusswork.sources.folders import Folder


def get_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_snapshot_is_written_to_checkpoint_dir_and_records_metrics(spark):
    snapshot_df = snapshot(spark.range(10), top=F.max("id"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Folder(spark, checkpoint_dir).holds(Folder(spark, snapshot_df.paths[0]))
    assert (snapshot_df.row_count, snapshot_df.metrics["top"]) == (10, 9)
    assert snapshot(snapshot_df) is snapshot_df


def test_checkpoint_dir_is_required_on_a_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        snapshots.resolve_checkpoint_dir(None, "yarn")
    assert (
        snapshots.resolve_checkpoint_dir("hdfs:///checkpoints/", "yarn")
        == "hdfs:///checkpoints"
    )
    assert snapshots.resolve_checkpoint_dir(None, "local[4]").startswith("file://")


def test_scratch_scope_deletes_only_its_own_snapshots(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/table")
    outer_df = snapshot(spark.range(3))
    with scratch_scope(spark):
        inner_df = snapshot(spark.range(3))
        as_snapshot(spark.read.parquet(f"{tmp_path}/table")).release()
    assert not Folder(spark, inner_df.paths[0]).exists()
    assert outer_df.count() == 3
    assert Path(tmp_path, "table").exists()


def test_concurrent_threads_share_one_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "_application_folders", {})
    paths = run_concurrently(spark, *[lambda: snapshots.new_scratch_path(spark)] * 8)
    assert len({Path(path).parent for path in paths}) == 1


def test_derived_table_is_materialized_only_if_size_bound_exceeds_broadcast_threshold(
    spark,
):
    with settings(spark, {snapshots.BROADCAST_BYTES_SETTING: "3000"}):
        base_df = snapshot(spark.range(100))
        assert not base_df.derive(base_df.where("id < 5")).paths
        assert base_df.derive(base_df.where("id < 5"), growth=2).row_count == 5


def test_broadcast_threshold_uses_uncompressed_string_size(spark):
    with settings(spark, {snapshots.BROADCAST_BYTES_SETTING: "100000"}):
        assert snapshot(spark.range(100).selectExpr("array('x') AS names")).is_small
        assert not snapshot(
            spark.range(100).selectExpr("array(repeat('x', 2000)) AS names")
        ).is_small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_huge, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN id END AS key"
    probe_df = spark.range(600).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 300, 2).selectExpr("id AS key", "-id AS value")
    assert row_counts(lookup_join(probe_df, lookup_df, ["key"], how)) == row_counts(
        probe_df.join(lookup_df, "key", how)
    )


def test_hot_key_is_spread_across_partitions(spark, as_if_huge):
    probe_df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = lookup_join(probe_df, spark.range(6000).toDF("key"), ["key"])
    partition_sizes = row_counts(joined_df.select(F.spark_partition_id()))
    assert max(partition_sizes.values()) < 1.5 * 6000 / 8


def test_top_per_group_limits_before_the_shuffle(spark, capsys):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS side", "id"), ["side"], [F.desc("id")], 2
    )
    assert "Partial" in get_explain_output(top_df, capsys)
    assert rows(top_df) == {(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)}


def test_row_numbers_are_contiguous_across_partitions(spark, as_if_huge):
    numbered_df = with_row_number(spark.range(500), [F.desc("id")], "n", start=0)
    assert rows(numbered_df) == {(499 - n, n) for n in range(500)}


def test_skewed_group_is_scanned_across_range_partitions(spark, as_if_huge):
    rng = random.Random(18)
    input_rows = sorted(
        (rng.choice([0, 5, 5, 5, 9, step]), step, rng.randint(-3, 3))
        for step in range(400)
    )
    partitioned = RangePartitionedRows.of(
        make_df(spark, input_rows, "team int, step int, amount int"), ["team"], ["step"]
    )
    assert partitioned.sliced.where("team = 5").select("_slice").distinct().count() > 2

    expected = set()
    for _, group in itertools.groupby(input_rows, key=lambda row: row[0]):
        running_sum, previous = 0, None
        for team, step, amount in group:
            running_sum += amount
            expected.add((team, step, amount, running_sum, previous))
            previous = amount
    result = partitioned.with_running_sums(running=F.col("amount")).with_previous(
        previous=F.col("amount")
    )
    assert rows(result.rows) == expected


def test_concurrent_jobs_share_scratch_scope_but_not_local_properties(spark):
    properties_set_barrier = threading.Barrier(2)

    def run_job(size):
        spark.sparkContext.setLocalProperty("chain", str(size))
        properties_set_barrier.wait(timeout=60)
        return snapshot(spark.range(int(spark.sparkContext.getLocalProperty("chain"))))

    with scratch_scope(spark):
        results = run_concurrently(spark, lambda: run_job(2), lambda: run_job(3))
    assert [result.row_count for result in results] == [2, 3]
    assert not any(Folder(spark, result.paths[0]).exists() for result in results)
