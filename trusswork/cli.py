"""Find trusses, triangles and components in large graphs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trusswork.errors import RoundLimitExceeded
from trusswork.jobs import file_jobs
from trusswork.jobs.audit import audit_files
from trusswork.jobs.resumable import run_resumable
from trusswork.jobs.staged import run_stages
from trusswork.jobs.truss_index import build_truss_index, read_indexed_members
from trusswork.operators.edges import simplify
from trusswork.operators.truss import validate_k
from trusswork.queries.catalog import discover_queries
from trusswork.session import build_session
from trusswork.sources.edge_lists import FORMATS, read_edges
from trusswork.sources.results import validate_output_path, publish
from trusswork.sources.tables import (
    CHANGE_SCHEMA,
    ID_TYPES,
    RECORD_SCHEMA,
    id_fields_ddl,
    with_id_type,
)
from trusswork.sources.versions import VersionLog
from trusswork.streaming.components import ComponentTracker
from trusswork.streaming.edges import EdgeCollector
from trusswork.streaming.graphs import GraphUpdater
from trusswork.streaming.monitors import ActivityMonitor, DegreeMonitor
from trusswork.streaming.runner import read_text_stream, read_parquet_stream
from trusswork.streaming.triangles import TriangleReporter
from trusswork.streaming.trusses import TrussUpdater, TrussnessUpdater

_RECORD_STREAMS = {
    "degrees": DegreeMonitor,
    "activity": lambda spark, path, _: ActivityMonitor(spark, path),
    "triangles": TriangleReporter,
    "components": ComponentTracker,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    handler = options.pop("run")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trusswork").setLevel(logging.INFO)
    try:
        handler(
            build_session(f"trusswork {command}", dict(options.pop("conf"))), **options
        )
    except (
        ValueError,
        TypeError,
        FileExistsError,
        FileNotFoundError,
        RoundLimitExceeded,
    ) as error:
        print(f"trusswork: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trusswork", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }

    def add_command(
        name: str, handler: Callable, summary: str, *arg_names: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=handler)
        sub.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
        for arg_name in arg_names:
            sub.add_argument(arg_name)
        return sub

    io_args = ("input_path", "output_path")
    trusses = add_command(
        "trusses", file_jobs.find_trusses, "write the edges of every truss", *io_args
    )
    triangles = add_command(
        "triangles", file_jobs.find_triangles, "write every triangle", *io_args
    )
    components = add_command(
        "components", file_jobs.find_components, "label every vertex", *io_args
    )
    index = add_command(
        "index", build_truss_index, "decompose a graph once, for every k", *io_args
    )
    members = add_command(
        "members",
        _members,
        "read truss members from an index",
        "index_path",
        "output_path",
    )
    resumable = add_command(
        "resumable", run_resumable, "a restartable truss run", *io_args, "progress_path"
    )
    stages = add_command(
        "stages",
        _run_stages_command,
        "a truss run that keeps every stage",
        "input_path",
        "stages_path",
    )
    audit = add_command(
        "audit",
        _run_audit_command,
        "check written trusses",
        "input_path",
        "trusses_path",
        "output_path",
    )
    query = add_command(
        "query",
        _run_query_command,
        "run a ready-made query",
        "name",
        "data_dir",
        "output_path",
    )
    versions = add_command(
        "versions",
        _run_versions_command,
        "list the versions of a result, or go back to one",
        "path",
    )
    stream = add_command(
        "stream", _run_stream_command, "follow a folder of arriving files"
    )

    for sub in (trusses, triangles, components, index, resumable, stages, audit):
        sub.add_argument(
            "--format", choices=FORMATS, default="text", help="format of the edge lists"
        )
        sub.add_argument(
            "--sep", help="field separator (text: blanks in, tabs out; CSV: comma)"
        )
        sub.add_argument(
            "--src", default="src", help="first end column in CSV or Parquet"
        )
        sub.add_argument(
            "--dst", default="dst", help="second end column in CSV or Parquet"
        )
        sub.add_argument(
            "--id-type", choices=ID_TYPES, help="default: long in text, string in CSV"
        )
    for sub in (trusses, resumable, stages, audit, stream):
        sub.add_argument(
            "-k", type=_k, required=sub is not stream, help="edges need k - 2 triangles"
        )
    for sub in (trusses, components):
        sub.add_argument(
            "--max-rounds", type=int, help="fail if more rounds than this are needed"
        )
    for sub in (trusses, triangles, components, index):
        sub.add_argument(
            "--output-format",
            choices=FORMATS,
            help="default: as the input; Parquet for an index",
        )
        sub.add_argument("--output-sep", help="field separator of the output")
    for sub in (trusses, triangles, components, index, members, audit, query):
        sub.add_argument(
            "--overwrite", action="store_true", help="replace an existing output"
        )
    for sub in (trusses, triangles, components, query):
        sub.add_argument(
            "--versioned",
            action="store_true",
            help="add the output as the next version",
        )
    versions.add_argument(
        "--restore", type=int, metavar="N", help="make this version current again"
    )
    resumable.add_argument(
        "--pause-after", type=int, help="stop after this many pruning passes"
    )

    members.add_argument(
        "-k", type=_k, nargs="+", required=True, dest="ks", help="the levels to read"
    )
    for sub in (members, query):
        sub.add_argument(
            "--format", choices=FORMATS, default="parquet", help="format of the output"
        )
    query.add_argument(
        "--work-dir", help="lasting folder for what a query stores besides its result"
    )
    query.add_argument(
        "--set",
        **key_value_kwargs,
        dest="settings",
        help="an option of the query, such as k=5",
    )
    query.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query_fn)}"
        for name, query_fn in discover_queries().items()
    )

    stream.add_argument(
        "result", choices=["edges", *_RECORD_STREAMS, "trusses", "trussness", "graph"]
    )
    stream.add_argument("input_path")
    stream.add_argument("state_path")
    stream.add_argument(
        "--interval", help='such as "5 minutes"; without it, stop once caught up'
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument("--id-type", choices=ID_TYPES, default="long")
    stream.add_argument(
        "--graph",
        help="for trusses and trussness: the starting graph, as Parquet edges",
    )
    return parser


def _run_stages_command(spark: SparkSession, **options: Any) -> None:
    run_stages(spark, **options).show()


def _run_audit_command(spark: SparkSession, **options: Any) -> None:
    if finding_count := audit_files(spark, **options).count():
        raise ValueError(
            f"the trusses are wrong on {finding_count} pairs, listed in {options['output_path']}"
        )


def _members(
    spark: SparkSession,
    index_path: str,
    output_path: str,
    ks: Sequence[int],
    format: str,
    overwrite: bool,
) -> None:
    validate_output_path(spark, output_path, overwrite, index_path)
    publish(
        read_indexed_members(spark, index_path, ks),
        output_path,
        format,
        overwrite=overwrite,
    )


def _run_query_command(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_path: str,
    format: str,
    overwrite: bool,
    versioned: bool,
    work_dir: str | None,
    settings: Sequence[tuple[str, str]],
) -> None:
    if name not in discover_queries():
        raise ValueError(f"there is no query {name!r}; see 'trusswork query --help'")
    query = discover_queries()[name]
    options = {key: _parse_option_value(text) for key, text in settings}
    if "work_dir" in inspect.signature(query).parameters and not options.setdefault(
        "work_dir", work_dir
    ):
        raise ValueError(
            f"{name} stores tables that must outlast this run; name a folder with --work-dir"
        )
    validate_output_path(spark, output_path, overwrite, data_dir, versioned)
    publish(
        query(spark, data_dir, **options),
        output_path,
        format,
        overwrite=overwrite,
        versioned=versioned,
    )


def _run_versions_command(spark: SparkSession, path: str, restore: int | None) -> None:
    version_log = VersionLog(spark, path)
    current = version_log.get() if restore is None else version_log.restore(restore)
    for version in version_log.history():
        marker = "*" if version.number == current.number else " "
        print(
            f"{marker} {version.number}\t{version.published_at:%Y-%m-%d %H:%M:%S} UTC\t{version.path}"
        )


def _run_stream_command(
    spark: SparkSession,
    result: str,
    input_path: str,
    state_path: str,
    interval: str | None,
    files_per_batch: int | None,
    k: int | None,
    id_type: str,
    graph: str | None,
) -> None:
    def read_parquet_input(schema: str) -> DataFrame:
        return read_parquet_stream(
            spark, input_path, with_id_type(schema, id_type), files_per_batch
        )

    if result == "edges":
        job = EdgeCollector(spark, state_path, id_type)
        input_stream = read_text_stream(spark, input_path, files_per_batch)
    elif result == "graph":
        job = GraphUpdater(spark, state_path, k, id_type)
        input_stream = read_parquet_input(id_fields_ddl(id_type, "src", "dst"))
    elif result in ("trusses", "trussness"):
        updater_factory = (
            partial(TrussUpdater, k=k) if result == "trusses" else TrussnessUpdater
        )
        job = updater_factory(spark, state_path, id_type=id_type)
        input_stream = read_parquet_input(CHANGE_SCHEMA)
        if graph:
            job.store.create(simplify(read_edges(spark, graph, "parquet")))
    else:
        job = _RECORD_STREAMS[result](spark, state_path, id_type)
        input_stream = read_parquet_input(RECORD_SCHEMA)
    job.start(input_stream, interval).awaitTermination()


def _k(text: str) -> int:
    try:
        return validate_k(int(text))
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"must be an integer of at least 2, not {text!r}"
        ) from None


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _parse_option_value(text: str) -> bool | int | float | datetime | str:
    """Parse an option as a boolean, number or ISO timestamp (UTC by default), falling back to a string."""
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for parse in (int, float, datetime.fromisoformat):
        try:
            value = parse(text)
        except ValueError:
            continue
        is_naive = isinstance(value, datetime) and value.tzinfo is None
        return value.replace(tzinfo=timezone.utc) if is_naive else value
    return text
