"""Validate a published truss table against its source graph."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.operators.edges import simplify
from trusswork.operators.truss import validate_k, trusses
from trusswork.plans.joins import union_all
from trusswork.plans.snapshots import scratch_scope, snapshot
from trusswork.sources.edge_lists import read_edges
from trusswork.sources.results import validate_output_path, publish, read_result


def audit_trusses(published: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Compare ``published (truss_id, src, dst)`` with the trusses recomputed from ``edges``.

    Returns ``(src, dst, problem, published_id, true_id)`` per mismatched pair, so a correct table yields
    no rows. ``problem`` is the first match among ``missing`` (from the table), ``not_an_edge`` (of the
    graph, with ``src < dst``), ``unsupported`` (outside the k-truss), ``repeated`` and ``wrong_truss``.
    """
    edges = snapshot(edges)
    sources = [
        published.selectExpr("src", "dst", "truss_id AS published_id", "1 AS listed"),
        trusses(edges, k).selectExpr("src", "dst", "truss_id AS true_id"),
        edges.selectExpr("src", "dst", "1 AS edge"),
    ]
    problem = """CASE WHEN count(listed) = 0 THEN if(count(true_id) > 0, 'missing', NULL)
                      WHEN count(edge) = 0 THEN 'not_an_edge'
                      WHEN count(true_id) = 0 THEN 'unsupported'
                      WHEN count(listed) > 1 THEN 'repeated'
                      WHEN min(published_id) IS DISTINCT FROM min(true_id) THEN 'wrong_truss' END"""
    labels = (F.min(name).alias(name) for name in ("published_id", "true_id"))
    pairs = (
        union_all(sources)
        .groupBy("src", "dst")
        .agg(F.expr(problem).alias("problem"), *labels)
    )
    return pairs.where("problem IS NOT NULL")


def audit_files(
    spark: SparkSession,
    input_path: str,
    trusses_path: str,
    output_path: str,
    k: int,
    *,
    overwrite: bool = False,
    **read_options: Any,
) -> DataFrame:
    """Audit the output of :func:`find_trusses` against an edge list and write the findings as Parquet."""
    k = validate_k(k)
    for source in (input_path, trusses_path):
        validate_output_path(spark, output_path, overwrite, source)
    edges = simplify(read_edges(spark, input_path, **read_options))
    schema = edges.selectExpr("src AS truss_id", "src", "dst").schema
    format = read_options.get("format", "text")
    sep = read_options.get("sep")
    with scratch_scope(spark):
        findings = audit_trusses(
            read_result(spark, trusses_path, schema, format, sep), edges, k
        )
        return publish(findings, output_path, overwrite=overwrite)
