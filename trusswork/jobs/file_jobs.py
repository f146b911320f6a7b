"""End-to-end jobs that read edge files and write trusses, triangles or connected components.

Each job validates its arguments before reading any data, and returns its result read back from the
output. ``options`` accepts the options of :func:`trusswork.read_edges`, plus:

``output_format``, ``output_sep``
    The output format and delimiter. They default to those of the input.
``overwrite``
    Whether an existing output may be replaced.
``versioned``
    Whether to publish the result atomically as the next version of the output.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.functions.measures import total
from trusswork.operators.components import connected_components
from trusswork.operators.triangles import triangles
from trusswork.operators.truss import validate_k, trusses
from trusswork.plans.snapshots import Snapshot, scratch_scope, snapshot
from trusswork.sources.edge_lists import FORMATS, read_edges
from trusswork.sources.results import validate_format, validate_output_path, publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and the number of input lines with a missing or invalid endpoint."""

    rows: DataFrame
    null_end_lines: int


def find_trusses(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int,
    *,
    max_rounds: int | None = None,
    **options: Any,
) -> JobResult:
    """Write ``(truss_id, src, dst)`` for every edge of the k-truss."""
    transform = functools.partial(trusses, k=validate_k(k), max_rounds=max_rounds)
    return _run_file_job(spark, input_path, output_path, transform, **options)


def find_triangles(
    spark: SparkSession, input_path: str, output_path: str, **options: Any
) -> JobResult:
    """Write every triangle once, as ``a < b < c``."""
    return _run_file_job(spark, input_path, output_path, triangles, **options)


def find_components(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    max_rounds: int | None = None,
    **options: Any,
) -> JobResult:
    """Write ``(id, component)`` for every vertex, only if the labels converge within ``max_rounds``."""
    transform = functools.partial(connected_components, max_rounds=max_rounds)
    return _run_file_job(spark, input_path, output_path, transform, **options)


def export_all_formats(
    result: DataFrame, output_path: str, overwrite: bool = False
) -> dict[str, DataFrame]:
    """Materialize a result once, write it to one subdirectory per format, and read each output back."""
    paths = {format: f"{output_path}/{format}" for format in FORMATS}
    for path in paths.values():
        validate_output_path(result.sparkSession, path, overwrite)
    with scratch_scope(result.sparkSession):
        rows = snapshot(result)
        return {
            format: publish(rows, path, format, overwrite=overwrite)
            for format, path in paths.items()
        }


def read_graph(
    spark: SparkSession, path: str, read_options: Mapping[str, Any]
) -> tuple[Snapshot, int]:
    """Return the simple graph and the null-endpoint line count in one scan, since parsing is expensive."""
    pair_expr = "CASE WHEN src <= dst THEN struct(src, dst) WHEN dst < src THEN struct(dst AS src, src AS dst) END"
    canonical_edges = (
        read_edges(spark, path, **read_options)
        .selectExpr(f"{pair_expr} AS pair")
        .select("pair.*")
    )
    pairs = snapshot(
        canonical_edges.groupBy("src", "dst").count(),
        bad=total(F.expr("if(src IS NULL, count, 0)")),
    )
    bad_lines = pairs.metrics["bad"]
    log.log(
        logging.WARNING if bad_lines else logging.INFO,
        "%d lines of %s have a null end",
        bad_lines,
        path,
    )
    return pairs.narrow("src < dst").project("src", "dst"), bad_lines


def _run_file_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    transform: Callable[[DataFrame], DataFrame],
    output_format: str | None = None,
    output_sep: str | None = None,
    overwrite: bool = False,
    versioned: bool = False,
    **read_options: Any,
) -> JobResult:
    input_format = read_options.get("format", "text")
    output_format = validate_format(output_format or input_format)
    if output_format == input_format:
        output_sep = output_sep or read_options.get("sep")
    validate_output_path(spark, output_path, overwrite, input_path, versioned)
    with scratch_scope(spark):
        edges, null_end_lines = read_graph(spark, input_path, read_options)
        rows = publish(
            transform(edges),
            output_path,
            output_format,
            output_sep,
            overwrite,
            versioned,
        )
    return JobResult(rows, null_end_lines)
