import shutil
from collections import Counter

import pytest

from tests.costs import collect_plan_metric
from tests.graphs import make_df
from tests.llm.corpora import row_counts, add_edge_case_columns, make_documents_df
from trusswork.llm.sharded_table import ShardedTable
from trusswork.llm.sharding import LAYOUT_FILE, ShardTree, write_shards

TREE = ShardTree.regular(7, seed=3).reweighted({0: 2.5})
ROWS = [*((id, f"text {id}") for id in range(1700)), (None, "a"), (None, None)]
ROWS += [(5, ""), (5, "long " * 200_000)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus") / "shards"
    write_shards(
        add_edge_case_columns(make_documents_df(spark, ROWS), "match", "rows"),
        TREE,
        str(path),
    )
    return path


def test_table_loads_shard_tree_and_passes_audit(spark, folder):
    table = ShardedTable(spark, str(folder))
    assert (table.tree.shards, table.tree.seed) == (TREE.shards, TREE.seed)
    assert row_counts(table.rows, "doc_id", "text") == Counter(ROWS)
    report = sorted(table.audit().collect())
    assert [(row.shard, row.intact) for row in report] == [
        (shard_id, True) for shard_id in range(8)
    ]
    assert report[0].fair_rows == pytest.approx(len(ROWS) * 2.5 / 8.5)
    assert all(
        abs(row.rows - row.fair_rows) <= 4.5 * row.fair_rows**0.5 for row in report
    )


def test_lookup_prunes_shards_by_key(spark, folder, either_size):
    table = ShardedTable(spark, str(folder))
    keys = make_df(spark, [(5,), (5,), (None,), (-1,)], "doc_id long")
    result_df = table.lookup(keys)
    assert result_df.columns == table.rows.columns
    assert row_counts(result_df, "doc_id", "text") == Counter(
        row for row in ROWS if row[0] in (5, None)
    )
    shards = {
        shard for (shard,) in keys.select(TREE.place(keys.doc_id)["shard"]).collect()
    }
    expected_num_files = sum(
        len(list(folder.glob(f"*/*/shard={shard}/*.parquet"))) for shard in shards
    )
    assert (
        collect_plan_metric(result_df, "numFiles")[0]
        == expected_num_files
        < len(list(folder.rglob("*.parquet")))
    )
    assert table.lookup(keys.where("doc_id > 9")).collect() == []


def test_audit_detects_missing_duplicate_and_misplaced_files(spark, folder, tmp_path):
    corrupt_dir = shutil.copytree(
        folder, tmp_path / "damaged", ignore=shutil.ignore_patterns("shard=1")
    )
    files = {
        shard_id: next(corrupt_dir.glob(f"*/*/shard={shard_id}/*.parquet"))
        for shard_id in (2, 3, 4)
    }
    shutil.copy(files[2], files[2].with_name("again.parquet"))
    shutil.copy(files[3], files[4].with_name("stray.parquet"))
    failures_df = ShardedTable(spark, str(corrupt_dir)).audit().where("NOT intact")
    summary_df = failures_df.selectExpr(
        "shard", "sign(rows - written_rows)", "misplaced_rows > 0"
    )
    assert sorted(summary_df.collect()) == [(1, -1, False), (2, 1, False), (4, 1, True)]


def test_rejects_directory_without_layout_file(spark, folder, tmp_path):
    incomplete_dir = shutil.copytree(
        folder, tmp_path / "unfinished", ignore=shutil.ignore_patterns(LAYOUT_FILE)
    )
    with pytest.raises(FileNotFoundError, match="no complete set"):
        ShardedTable(spark, str(incomplete_dir))


def test_empty_table_preserves_columns(spark, tmp_path):
    write_shards(make_documents_df(spark, []), TREE, f"{tmp_path}/shards")
    table = ShardedTable(spark, f"{tmp_path}/shards")
    assert table.rows.collect() == [] and {"doc_id", "text", "shard", "slot"} <= set(
        table.rows.columns
    )
    assert row_counts(table.audit(), "rows", "intact") == {(0, True): 8}


def rows_written_per_shard(table, path):
    return {
        segment.shard: segment.rows
        for segment in table.segments
        if segment.folder == str(path)
    }


def test_draining_shard_rewrites_only_its_rows_and_preserves_other_slots(
    spark, folder, tmp_path
):
    old = ShardedTable(spark, str(folder))
    new = old.revise(str(tmp_path / "next"), tree=TREE.drained(5))
    assert (
        sum(rows_written_per_shard(new, tmp_path / "next").values())
        == rows_written_per_shard(old, folder)[5]
    )
    assert row_counts(new.rows, "doc_id", "text") == Counter(ROWS) and row_counts(
        new.audit(), "intact"
    ) == {(True,): 8}
    placement_cols = ("doc_id", "shard", "slot")
    assert row_counts(old.rows.where("shard <> 5"), *placement_cols) < row_counts(
        new.rows, *placement_cols
    )


def test_reweighting_within_rack_rewrites_only_that_rack(spark, folder, tmp_path):
    new = ShardedTable(spark, str(folder)).revise(
        str(tmp_path / "next"), TREE.reweighted({0: 1, 1: 2.5})
    )
    assert (
        {0, 1} <= rows_written_per_shard(new, tmp_path / "next").keys() <= {0, 1, 2, 3}
    )
    assert row_counts(new.rows, "doc_id", "text") == Counter(ROWS) and row_counts(
        new.audit(), "intact"
    ) == {(True,): 8}


def test_revise_inserts_replaces_and_deletes_rows_and_keeps_earlier_versions_readable(
    spark, folder, tmp_path
):
    def make_added_df(rows):
        return add_edge_case_columns(
            make_documents_df(spark, rows), "match", "rows", "shard", "unknown"
        )

    v1 = ShardedTable(spark, str(folder))
    new_rows = [*((id, "new") for id in range(2000, 2040)), (None, "b")]
    v2 = v1.revise(str(tmp_path / "2"), added=make_added_df(new_rows))
    keys = make_df(spark, [(5,), (5,), (None,), (-1,)], "doc_id long")
    v3 = v2.revise(
        str(tmp_path / "3"), added=make_added_df([(5, "replaced")]), removed=keys
    )
    v4 = v3.revise(
        str(tmp_path / "4"), added=make_added_df([]), removed=keys.where("false")
    )

    assert sum(rows_written_per_shard(v2, tmp_path / "2").values()) == len(new_rows)
    assert len(
        rows_written_per_shard(v3, tmp_path / "3")
    ) <= 2 and not rows_written_per_shard(v4, tmp_path / "4")
    assert row_counts(v2.rows, "doc_id", "text") == Counter(ROWS + new_rows)
    retained_rows = [row for row in ROWS + new_rows if row[0] not in (5, None)]
    assert row_counts(v4.rows, "doc_id", "text") == Counter(
        [*retained_rows, (5, "replaced")]
    )
    assert (
        row_counts(v4.audit(), "intact") == {(True,): 8}
        and v4.rows.dtypes == v1.rows.dtypes
    )
    with pytest.raises(FileExistsError):
        v4.revise(str(folder))
