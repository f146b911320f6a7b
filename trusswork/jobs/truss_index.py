"""Build a truss decomposition index once and query it for any k."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.analytics.hierarchy import TrussIndex
from trusswork.jobs.file_jobs import JobResult, read_graph
from trusswork.operators.decomposition import trussness
from trusswork.operators.truss import validate_k
from trusswork.plans.snapshots import scratch_scope, snapshot
from trusswork.sources.ledger import AtomicTableStore
from trusswork.sources.results import validate_format, validate_output_path, publish

# Readers of the edge table ignore this directory. It is written last and marks the index as complete.
_LEVELS, _MEMBERS = "_levels", "members"


def build_truss_index(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    output_format: str | None = None,
    output_sep: str | None = None,
    overwrite: bool = False,
    **read_options: Any,
) -> JobResult:
    """Write ``(src, dst, trussness, truss_id)``: each edge's maximum k and its truss at that level.

    ``output_format`` defaults to Parquet. Truss membership for every level is stored alongside the
    edge table and can be read with :func:`read_indexed_members`.
    """
    output_format = validate_format(output_format or "parquet")
    validate_output_path(spark, output_path, overwrite, input_path)
    with scratch_scope(spark):
        edges, null_endpoint_lines = read_graph(spark, input_path, read_options)
        index = TrussIndex.of(trussness(edges))
        # Sort by level so that predicate pushdown can skip entire row groups.
        members = snapshot(index.member_degrees).sortWithinPartitions("k")
        labelled_edges = index.labelled_edges.sortWithinPartitions("trussness")
        row_count = publish(
            labelled_edges, output_path, output_format, output_sep, overwrite
        )
        AtomicTableStore(spark, f"{output_path}/{_LEVELS}").write(_MEMBERS, members)
    return JobResult(row_count, null_endpoint_lines)


def read_indexed_members(
    spark: SparkSession, index_path: str, k_values: Iterable[int] | DataFrame
) -> DataFrame:
    """Return ``(k, truss_id, id, inner_degree)`` for ``k_values``, an iterable or a DataFrame with a ``k`` column.

    Only the index is read. Raises ``FileNotFoundError`` if it is missing or partially written.
    """
    store = AtomicTableStore(spark, f"{index_path}/{_LEVELS}")
    if _MEMBERS not in store:
        raise FileNotFoundError(f"{index_path} holds no complete truss index")
    members = store.read(_MEMBERS)
    if isinstance(k_values, DataFrame):
        return members.join(
            snapshot(k_values.select("k").distinct()).sized_for_join(), "k", "left_semi"
        )
    return members.where(F.col("k").isin([validate_k(k) for k in k_values]))
