from datetime import date

import pytest

import trusswork
from tests.graphs import clique, make_df, make_records_df, rows
from trusswork.jobs.truss_versions import TrussVersions
from trusswork.sources.folders import Folder
from trusswork.sources.results import write_version
from trusswork.sources.versions import VersionLog


def stop(*_):
    raise RuntimeError("stopped")


def test_each_version_preserves_rows_format_and_schema(spark, tmp_path):
    path = f"{tmp_path}/out"
    csv_rows = {("a,b", None), ("", 2)}
    trusswork.write_result(
        make_df(spark, [(1, 2)]), path, "text", sep="|", mode="version"
    )
    v1_df = trusswork.read_result(spark, path)
    trusswork.write_result(
        make_df(spark, csv_rows, "id string, n int"), path, "csv", mode="overwrite"
    )
    assert rows(trusswork.read_result(spark, path)) == csv_rows
    trusswork.write_result(make_df(spark, []), path, mode="version")

    assert rows(trusswork.read_result(spark, path)) == set()
    assert (
        rows(v1_df) == rows(trusswork.read_result(spark, path, version=1)) == {(1, 2)}
    )
    assert VersionLog(spark, path).restore(2).number == 4
    assert rows(trusswork.read_result(spark, path)) == csv_rows
    with pytest.raises(FileNotFoundError, match="version 5"):
        trusswork.read_result(spark, path, version=5)


def test_write_failure_at_any_step_leaves_current_version_unchanged(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/out"
    failing_df = spark.range(0, 80, 1, 8).where(
        "assert_true(id < 79, 'stopped') IS NULL"
    )
    with pytest.raises(Exception, match="stopped"):
        trusswork.write_result(failing_df, path, mode="version")
    with pytest.raises(FileNotFoundError):
        trusswork.read_result(spark, path)

    trusswork.write_result(spark.range(2), path, mode="version")
    with pytest.raises(Exception, match="stopped"):
        trusswork.write_result(failing_df, path, mode="overwrite")
    for method_name in ("write_json", "rename_to"):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(Folder, method_name, stop)
            trusswork.write_result(spark.range(5), path, mode="version")
    assert rows(trusswork.read_result(spark, path)) == {(0,), (1,)}
    assert write_version(spark.range(3), path).number == 2


def test_numbered_versions_are_immutable_and_sequential(spark, tmp_path):
    first_version = write_version(
        spark.range(1), str(tmp_path), number=1, run="nightly"
    )
    assert (
        write_version(spark.range(9), str(tmp_path), number=1) == first_version
        and first_version.notes["run"] == "nightly"
    )
    with pytest.raises(ValueError, match="next version"):
        write_version(spark.range(9), str(tmp_path), number=3)
    with pytest.raises(ValueError, match="never change"):
        trusswork.write_result(spark.range(9), str(tmp_path), mode="append")


def test_write_conflict_retries_with_next_version_number(spark, tmp_path, monkeypatch):
    original_rename = Folder.rename_to

    def rename_after_concurrent_write(folder, target):
        monkeypatch.undo()
        write_version(spark.range(1), str(tmp_path))
        original_rename(folder, target)

    monkeypatch.setattr(Folder, "rename_to", rename_after_concurrent_write)
    assert write_version(spark.range(2), str(tmp_path)).number == 2
    assert [
        trusswork.read_result(spark, str(tmp_path), version=n).count() for n in (1, 2)
    ] == [1, 2]


def test_rejects_versioned_write_over_unversioned_result(spark, tmp_path):
    trusswork.write_result(spark.range(1), f"{tmp_path}/out")
    with pytest.raises(FileExistsError, match="without versions"):
        trusswork.write_result(spark.range(2), f"{tmp_path}/out", mode="version")


def test_truss_ids_are_stable_across_months_and_restarts(spark, tmp_path, monkeypatch):
    edges_by_day = {
        0: {(4, 4), (None, 1)},
        31: clique(20, 21, 22) | clique(30, 31, 32) | {(5, 6)},
        90: clique(1, 30, 31) | clique(5, 6, 7),
        120: clique(7, 22, 32),
    }
    records_df = make_records_df(
        spark,
        [(*pair, 24 * day) for day, pairs in edges_by_day.items() for pair in pairs],
    )
    job = TrussVersions(spark, str(tmp_path), k=3)
    assert rows(job.read_all()) == set()
    assert job.catch_up(records_df, complete_until=date(2025, 4, 30)) == 2
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Folder, "rename_to", stop)
        job.catch_up(records_df, most_versions=1)

    def make_membership_rows(version, created_version, anchor_vertex, *members):
        return {(version, vertex, created_version, anchor_vertex) for vertex in members}

    expected_v2 = make_membership_rows(2, 2, 20, 20, 21, 22) | make_membership_rows(
        2, 2, 30, 30, 31, 32
    )
    expected_v3 = (
        make_membership_rows(3, 2, 20, 20, 21, 22)
        | make_membership_rows(3, 2, 30, 1, 30, 31, 32)
        | make_membership_rows(3, 3, 5, 5, 6, 7)
    )
    expected_v4 = make_membership_rows(
        4, 2, 20, *(vertex for _, vertex, _, _ in expected_v3)
    )
    restarted_job = TrussVersions(spark, str(tmp_path), k=3)
    assert rows(restarted_job.read()) == expected_v2
    assert (restarted_job.catch_up(records_df), restarted_job.catch_up(records_df)) == (
        2,
        0,
    )
    restarted_job.publish(4, make_df(spark, [(9, 9)], "id bigint, truss_id bigint"))
    assert (rows(restarted_job.read(1)), rows(restarted_job.read())) == (
        set(),
        expected_v4,
    )
    assert rows(restarted_job.read_all()) == expected_v2 | expected_v3 | expected_v4
    with pytest.raises(trusswork.ProgressMismatch):
        TrussVersions(spark, str(tmp_path), k=4)
