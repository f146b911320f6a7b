import pytest

from tests import brute_force
from tests.graphs import (
    clique,
    make_df,
    parse_edges,
    random_graph,
    make_records_df,
    rows,
)
from trusswork import ProgressMismatch, RoundLimitExceeded
from trusswork.jobs import quality, resumable, staged
from trusswork.jobs.audit import audit_trusses
from trusswork.jobs.encoding import encode_names
from trusswork.jobs.file_jobs import (
    export_all_formats,
    find_components,
    find_triangles,
    find_trusses,
)
from trusswork.jobs.request_queue import run_requests
from trusswork.jobs.truss_index import build_truss_index, read_indexed_members
from trusswork.sources.ledger import AtomicTableStore

GRAPH = random_graph(20)


@pytest.fixture
def edge_files(tmp_path) -> str:
    edges_dir = tmp_path / "edges"
    edges_dir.mkdir()
    (edges_dir / "good.txt").write_text(
        "".join(f"{dst} {src}\n{src}\t{dst} 0.5\n" for src, dst in GRAPH)
    )
    # Synthetic bad input: three lines without two valid endpoints, a self-loop and a comment.
    (edges_dir / "bad.txt").write_text("7\n7\nseven 8\n9 9\n# 1 2\n")
    return str(edges_dir)


def fail(*_, **__):
    raise RuntimeError("stopped")


def test_text_files_to_trusses_triangles_and_components(spark, edge_files, tmp_path):
    result = find_trusses(spark, edge_files, f"{tmp_path}/trusses", 4)
    assert (rows(result.rows), result.null_end_lines) == (
        brute_force.trusses(GRAPH, 4),
        3,
    )
    assert rows(
        find_triangles(spark, edge_files, f"{tmp_path}/out").rows
    ) == brute_force.triangles(GRAPH)
    labels_df = find_components(
        spark, edge_files, f"{tmp_path}/out", overwrite=True
    ).rows
    assert rows(labels_df) == set(brute_force.components(GRAPH).items())


def test_csv_input_preserves_special_characters_in_ids(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'from,to\n" a","b,""c"""\n"b,""c""",#d\\\n#d\\, a\nx,"open\n'
    )
    options = {"format": "csv", "src": "from", "dst": "to"}
    result = find_trusses(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", 3, **options)
    assert rows(result.rows) == {
        (" a", *pair) for pair in clique(" a", 'b,"c"', "#d\\")
    }
    assert result.null_end_lines == 1


def test_output_format_is_independent_of_input_format(spark, edge_files, tmp_path):
    find_trusses(spark, edge_files, f"{tmp_path}/table", 4, output_format="parquet")
    assert rows(spark.read.parquet(f"{tmp_path}/table")) == brute_force.trusses(
        GRAPH, 4
    )
    find_triangles(
        spark,
        f"{tmp_path}/table",
        f"{tmp_path}/out",
        format="parquet",
        output_format="csv",
        output_sep=";",
    )
    assert all(
        part.read_text().startswith("a;b;c\n")
        for part in (tmp_path / "out").glob("part-*")
    )


def test_index_supports_any_k_and_is_readable_only_when_complete(
    spark, edge_files, tmp_path, monkeypatch
):
    index_dir = f"{tmp_path}/index"
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(AtomicTableStore, "write", fail)
        build_truss_index(spark, edge_files, index_dir, output_format="text")
    for invalid_dir in (index_dir, f"{tmp_path}/absent"):
        with pytest.raises(FileNotFoundError, match="no complete truss index"):
            read_indexed_members(spark, invalid_dir, [3])
    with pytest.raises(FileExistsError):
        build_truss_index(spark, edge_files, index_dir)

    assert (
        build_truss_index(spark, edge_files, index_dir, overwrite=True).null_end_lines
        == 3
    )
    edges_by_k = {k: brute_force.k_truss(GRAPH, k) for k in range(2, 13)}
    labels = {k: brute_force.components(edges) for k, edges in edges_by_k.items()}
    expected_index = {
        (src, dst, k, labels[k][src])
        for (src, dst), k in brute_force.trussness(GRAPH).items()
    }
    assert rows(spark.read.parquet(index_dir)) == expected_index
    assert rows(read_indexed_members(spark.newSession(), index_dir, [2, 5, 5, 99])) == {
        (k, labels[k][vertex], vertex, len(neighbours))
        for k in (2, 5)
        for vertex, neighbours in brute_force.neighbours(edges_by_k[k]).items()
    }


def test_invalid_arguments_are_rejected_before_reading_input(
    spark, edge_files, tmp_path
):
    with pytest.raises(ValueError, match="k must be"):
        find_trusses(spark, f"{tmp_path}/absent", f"{tmp_path}/out", 1)
    with pytest.raises(FileExistsError):
        find_trusses(spark, f"{tmp_path}/absent", edge_files, 4)
    with pytest.raises(ValueError, match="apart from the input"):
        find_trusses(spark, edge_files, str(tmp_path), 4, overwrite=True)


def test_exceeding_round_limit_writes_no_output(spark, edge_files, tmp_path):
    with pytest.raises(RoundLimitExceeded):
        find_trusses(spark, edge_files, f"{tmp_path}/out", 5, max_rounds=1)
    assert not (tmp_path / "out").exists()


def test_export_validates_all_output_paths_before_writing(spark, tmp_path):
    (tmp_path / "parquet").mkdir()
    with pytest.raises(FileExistsError):
        export_all_formats(make_df(spark, GRAPH), str(tmp_path))
    assert not (tmp_path / "text").exists()
    exports = export_all_formats(make_df(spark, GRAPH), str(tmp_path), overwrite=True)
    assert [rows(df) for df in exports.values()] == [GRAPH] * 3


def test_run_resumes_after_interruptions_and_publishes_only_when_complete(
    spark, edge_files, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    progress_dir = tmp_path / "progress"

    def run(k=5, **options):
        return resumable.run_resumable(
            spark, edge_files, str(output_dir), str(progress_dir), k, **options
        )

    assert run(pause_after=1) is None
    # Simulate a partially written pass. Resuming from it would put the whole graph in the truss.
    null_columns = ("bigint(NULL) AS c", "bigint(NULL) AS home")
    partial_df = make_df(spark, GRAPH, "a bigint, b bigint").selectExpr(
        "*", *null_columns, "3L AS level"
    )
    partial_df.selectExpr("*", "boolean(NULL) AS open").write.parquet(
        f"{progress_dir}/pass_000002/attempt"
    )
    monkeypatch.setattr(resumable, "start_pruning", fail)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(resumable, "label_trusses", fail)
        run()
    assert not output_dir.exists()

    assert rows(run()) == brute_force.trusses(GRAPH, 5)
    files = set(tmp_path.rglob("*"))
    assert rows(run()) == brute_force.trusses(GRAPH, 5)
    assert set(tmp_path.rglob("*")) == files

    with pytest.raises(ProgressMismatch):
        run(k=4)
    (tmp_path / "edges" / "more.txt").write_text("1 2\n")
    with pytest.raises(ProgressMismatch):
        run()


@pytest.mark.parametrize("k", [2, 5])
def test_paused_run_completes_when_restarted_with_same_arguments(
    spark, edge_files, tmp_path, k
):
    paths = (edge_files, f"{tmp_path}/out", f"{tmp_path}/progress")
    results = [
        resumable.run_resumable(spark, *paths, k, pause_after=1) for _ in range(5)
    ]
    assert (results[0] is None) == (k > 2)
    assert rows(results[-1]) == brute_force.trusses(GRAPH, k)


def test_restart_reuses_completed_stages(spark, edge_files, tmp_path, monkeypatch):
    stages_dir = f"{tmp_path}/stages"
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(staged, "truss_from_triangles", fail)
        staged.run_stages(spark, edge_files, stages_dir, 4)
    completed_stages = AtomicTableStore(spark, stages_dir).completed()
    assert set(completed_stages) == {
        "simple_edges",
        "degrees",
        "triangles",
        "supported_edges",
    }

    labels = brute_force.components(brute_force.k_truss(GRAPH, 4))
    assert dict(rows(staged.run_stages(spark, edge_files, stages_dir, 4))) == {
        "simple_edges": len(GRAPH),
        "degrees": len(brute_force.neighbours(GRAPH)),
        "triangles": len(brute_force.triangles(GRAPH)),
        "supported_edges": sum(
            count >= 2 for count in brute_force.support(GRAPH).values()
        ),
        "truss_edges": len(brute_force.k_truss(GRAPH, 4)),
        "truss_members": len(labels),
        "trusses": len(set(labels.values())),
    }
    assert (
        completed_stages.items()
        <= AtomicTableStore(spark, stages_dir).completed().items()
    )


def test_queue_writes_output_only_for_successful_requests(spark, tmp_path):
    graph = clique(1, 2, 3, 4) | parse_edges("11-12 11-13 12-13 12-14 13-14")
    invalid_k_values = ["1", "+4", "4.0", "four", "", None, "\t4", "٤", str(2**31)]
    requests = [
        (1, " 04 ", 2),
        (2, "4", 1),
        (3, "3", 0),
        (4, str(2**31 - 1), None),
        (5, "2", -1),
    ]
    requests += [(10 + i, k_text, None) for i, k_text in enumerate(invalid_k_values)]
    queue_df = make_df(spark, requests, "run_id bigint, k_text string, max_rounds int")

    assert rows(run_requests(make_df(spark, graph), queue_df, f"{tmp_path}/out")) == {
        (1, 4, "ok", 6, 4, 1),
        (2, 4, "round_limit", None, None, None),
        (3, 3, "ok", 11, 8, 2),
        (4, 2**31 - 1, "ok", 0, 0, 0),
        (5, 2, "round_limit", None, None, None),
        *(
            (10 + i, None, "bad_k", None, None, None)
            for i in range(len(invalid_k_values))
        ),
    }
    assert rows(spark.read.parquet(f"{tmp_path}/out/trusses")) == {
        (*row, run_id)
        for run_id, k in {1: 4, 3: 3}.items()
        for row in brute_force.trusses(graph, k)
    }


def test_audit_reports_each_error_type(spark):
    graph = clique(1, 2, 3) | clique(5, 6, 7) | parse_edges("3-4 7-8")
    # Deliberately incorrect table: only the first two rows are valid, and edge 6-7 is missing.
    published_rows = [
        (1, 1, 2),
        (5, 5, 7),
        (1, 1, 3),
        (1, 1, 3),
        (2, 2, 3),
        (None, 5, 6),
        (1, 3, 4),
        (5, 7, 6),
    ]
    published_df = make_df(
        spark, published_rows, "truss_id bigint, src bigint, dst bigint"
    )
    assert rows(audit_trusses(published_df, make_df(spark, graph), 3)) == {
        (1, 3, "repeated", 1, 1),
        (2, 3, "wrong_truss", 2, 1),
        (5, 6, "wrong_truss", None, 5),
        (3, 4, "unsupported", 1, None),
        (7, 6, "not_an_edge", 5, None),
        (6, 7, "missing", None, 5),
    }


def test_malformed_lines_are_counted_and_quarantined(spark, tmp_path):
    # Synthetic input with one line per category.
    lines = [
        ("a", 1, "1 2"),
        ("a", 2, "07 +7"),
        ("a", 3, "1 x"),
        ("a", 4, " "),
        ("b", 5, "# 1 2"),
    ]
    lines_df = make_df(
        spark, lines, "file_name string, line_id bigint, line_text string"
    )
    report_df = quality.check_text_files(lines_df, f"{tmp_path}/bad")
    assert rows(report_df) == {("a", 4, 1, 1, 1, 1), ("b", 1, 1, 0, 0, 0)}
    assert rows(spark.read.parquet(f"{tmp_path}/bad")) == {("a", 3, "1 x")}


def test_every_record_has_one_outcome(spark, tmp_path):
    records_df = make_records_df(
        spark, [(None, 1, 0), (1, 1, 0), (1, 2, 0), (2, 1, 0), (2, 1, 0), (2, 3, 0)]
    )
    report_df = quality.check_records(
        records_df.union(records_df.where("record_id < 3")), f"{tmp_path}/bad"
    )
    expected = {
        "redelivered": 3,
        "null_end": 1,
        "loop": 1,
        "repeat": 1,
        "reverse": 1,
        "kept": 2,
    }
    assert dict(rows(report_df)) == expected
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad").select(
        "record_id", "outcome"
    )
    assert rows(quarantined_df) == {(0, "null_end"), (1, "loop")}


def test_names_are_dictionary_encoded_in_sort_order(spark, as_if_huge, tmp_path):
    names = ["", "10", "9", "Z", "a", "ｚ", "😀"]
    encoded_df = encode_names(
        make_df(spark, clique(*names), "src string, dst string"), f"{tmp_path}/out"
    )
    assert rows(encoded_df) == {
        (src, dst, names[src], names[dst]) for src, dst in clique(*range(7))
    }
    assert rows(spark.read.parquet(f"{tmp_path}/out/dictionary")) == set(
        zip(names, range(7))
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out/edges")) == clique(*range(7))
