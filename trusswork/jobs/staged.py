"""Staged pipeline from raw edges to trusses that persists each stage for reuse."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trusswork.operators.edges import degrees, simplify
from trusswork.operators.peeling import Subgraph
from trusswork.operators.triangles import triangles_with_locality
from trusswork.operators.truss import (
    validate_k,
    truss_from_triangles,
    truss_members,
    truss_sizes,
)
from trusswork.plans.joins import union_all
from trusswork.plans.snapshots import as_snapshot, scratch_scope
from trusswork.plans.tallies import tally
from trusswork.sources.edge_lists import read_edges
from trusswork.sources.folders import compute_fingerprint
from trusswork.sources.ledger import AtomicTableStore


def run_stages(
    spark: SparkSession, input_path: str, stages_path: str, k: int, **read_options: Any
) -> DataFrame:
    """Compute and write each incomplete stage, and return ``(stage, row_count)`` for all stages.

    Read a stage with ``AtomicTableStore(spark, stages_path).read(stage)``. Raises
    :class:`ProgressMismatch` if the stages were saved for a different k or different input files.
    """
    k = validate_k(k)
    store = AtomicTableStore(spark, stages_path)
    store.claim(k=k, input=compute_fingerprint(spark, input_path), **read_options)
    stages: dict[str, DataFrame] = {}

    def build_supported_edges() -> DataFrame:
        support = Subgraph(stages["triangles"], stages["simple_edges"]).support()
        return support.where(F.col("support") >= k - 2)

    def build_truss_edges() -> DataFrame:
        return truss_from_triangles(stages["simple_edges"], stages["triangles"], k)

    stage_builders = {
        "simple_edges": lambda: simplify(read_edges(spark, input_path, **read_options)),
        "degrees": lambda: degrees(stages["simple_edges"]),
        "triangles": lambda: triangles_with_locality(
            as_snapshot(stages["simple_edges"])
        ),
        "supported_edges": build_supported_edges,
        "truss_edges": build_truss_edges,
        "truss_members": lambda: truss_members(stages["truss_edges"]),
        "trusses": lambda: truss_sizes(stages["truss_edges"], stages["truss_members"]),
    }
    for name, build_stage in stage_builders.items():
        with scratch_scope(spark):
            stages[name] = store.ensure(name, build_stage)
    stage_rows = union_all(
        [df.select(F.lit(name).alias("stage")) for name, df in stages.items()]
    )
    return tally(
        stage_rows,
        {name: F.col("stage") == name for name in stages},
        "stage",
        "row_count",
    )
