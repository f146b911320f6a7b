import pytest

from tests.graphs import clique, make_change_feed_df, make_df, rows
from trusswork import cli, read_result, session
from trusswork.streaming.edges import EdgeCollector
from trusswork.streaming.trusses import TrussUpdater, TrussnessUpdater


@pytest.fixture(autouse=True)
def restore_settings(spark):
    yield
    for key in {**session.SQL_DEFAULTS, **session.STREAMING_DEFAULTS}:
        spark.conf.unset(key)


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "edges.txt").write_text("1 2\n2 3\n3 1\n3 4\n")
    return f"{tmp_path}/in"


def test_trusses_writes_output_and_fails_if_it_exists(inbox, tmp_path, capsys):
    command = ["trusses", inbox, f"{tmp_path}/out", "-k", "3"]
    assert cli.main(command) == 0
    lines = [
        line
        for part_file in (tmp_path / "out").glob("part-*")
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(lines) == ["1\t1\t2", "1\t1\t3", "1\t2\t3"]
    assert cli.main(command) == 1
    assert "exists" in capsys.readouterr().err


def test_audit_fails_after_graph_changes(inbox, tmp_path, capsys):
    (tmp_path / "trusses.txt").write_text("1\t1\t2\n1\t1\t3\n1\t2\t3\n")
    command = [
        "audit",
        inbox,
        f"{tmp_path}/trusses.txt",
        f"{tmp_path}/findings",
        "-k",
        "3",
        "--overwrite",
    ]
    assert cli.main(command) == 0
    (tmp_path / "in" / "more.txt").write_text("4 2\n")
    assert cli.main(command) == 1
    assert "wrong on 2 pairs" in capsys.readouterr().err


@pytest.mark.parametrize("k", ["1", "3.5", "four"])
def test_invalid_k_is_a_usage_error(k, capsys):
    with pytest.raises(SystemExit):
        cli.main(["trusses", "in", "out", "-k", k])
    assert "at least 2" in capsys.readouterr().err


def test_query_accepts_options_and_rejects_unknown_name(spark, data_root, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "prune_once",
                f"{data_root}/sf0.001",
                f"{tmp_path}/out",
                "--set",
                "k=9",
            ]
        )
        == 0
    )
    assert (
        min(support for *_, support in rows(spark.read.parquet(f"{tmp_path}/out"))) == 7
    )
    assert (
        cli.main(
            ["query", "no_such_query", f"{data_root}/sf0.001", f"{tmp_path}/other"]
        )
        == 1
    )


def test_query_that_writes_tables_requires_work_dir(data_root, tmp_path, capsys):
    command = ["query", "raw_edge_quality", f"{data_root}/sf0.001", f"{tmp_path}/out"]
    assert cli.main(command) == 1
    assert "--work-dir" in capsys.readouterr().err
    assert cli.main([*command, "--work-dir", f"{tmp_path}/quarantine"]) == 0
    assert any((tmp_path / "quarantine").glob("part-*"))


def test_builds_and_queries_index(spark, inbox, tmp_path):
    members_command = [
        "members",
        f"{tmp_path}/index",
        f"{tmp_path}/out",
        "-k",
        "3",
        "4",
    ]
    assert cli.main(members_command) == 1
    assert (
        cli.main(["index", inbox, f"{tmp_path}/index", "--output-format", "csv"])
        == cli.main(members_command)
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == {
        (3, 1, vertex, 2) for vertex in (1, 2, 3)
    }


def test_stream_processes_available_input_and_stops(spark, inbox, tmp_path):
    assert cli.main(["stream", "edges", inbox, f"{tmp_path}/state"]) == 0
    assert rows(EdgeCollector(spark, f"{tmp_path}/state").read()) == clique(1, 2, 3) | {
        (3, 4)
    }


def test_stream_applies_change_feed_to_trusses_and_trussness(spark, tmp_path):
    make_df(spark, clique(1, 2, 3, 4) - {(1, 2)}).write.parquet(f"{tmp_path}/graph")
    make_change_feed_df(spark, [(1, "add", 2, 1, 0)]).write.parquet(f"{tmp_path}/feed")
    for subcommand, *options in (["trusses", "-k", "4"], ["trussness"]):
        path_args = [
            f"{tmp_path}/feed",
            f"{tmp_path}/{subcommand}",
            "--graph",
            f"{tmp_path}/graph",
        ]
        assert cli.main(["stream", subcommand, *path_args, *options]) == 0
    edges = clique(1, 2, 3, 4)
    assert rows(TrussUpdater(spark, f"{tmp_path}/trusses", 4).read()) == {
        (1, *edge) for edge in edges
    }
    assert rows(TrussnessUpdater(spark, f"{tmp_path}/trussness").read()) == {
        (*edge, 4) for edge in edges
    }


def test_versions_are_added_listed_and_restored(spark, inbox, tmp_path, capsys):
    command = ["triangles", inbox, f"{tmp_path}/out", "--versioned"]
    assert cli.main(["versions", f"{tmp_path}/out"]) == 1 and cli.main(command) == 0
    (tmp_path / "in" / "more.txt").write_text("4 2\n")
    assert cli.main(command) == 0
    assert rows(read_result(spark, f"{tmp_path}/out")) == {(1, 2, 3), (2, 3, 4)}
    assert cli.main(["versions", f"{tmp_path}/out", "--restore", "1"]) == 0
    assert [line[:3] for line in capsys.readouterr().out.splitlines()] == [
        "  1",
        "  2",
        "* 3",
    ]
    assert rows(read_result(spark, f"{tmp_path}/out")) == {(1, 2, 3)}
