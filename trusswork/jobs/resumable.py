"""A checkpointed k-truss job that can be interrupted at any point and resumed."""

from __future__ import annotations

import logging
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trusswork.operators.dense import start_pruning
from trusswork.operators.edges import simplify
from trusswork.operators.pruning import init_pruning, run_pruning_pass, surviving_edges
from trusswork.operators.truss import validate_k, label_trusses
from trusswork.plans.snapshots import as_snapshot, scratch_scope
from trusswork.sources.edge_lists import read_edges
from trusswork.sources.folders import Folder, compute_fingerprint
from trusswork.sources.ledger import AtomicTableStore
from trusswork.sources.results import validate_output_path

log = logging.getLogger(__name__)

_PASS = "pass_"


def run_resumable(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    progress_path: str,
    k: int,
    *,
    pause_after: int | None = None,
    **read_options: Any,
) -> DataFrame | None:
    """Find the trusses and publish them as Parquet, resuming from any checkpoints in ``progress_path``.

    The cleaned edges and the result of each pruning pass are checkpointed as they complete. The
    output is published atomically, and rerunning a completed job just returns it. Checkpoints
    written for a different k or different input files raise :class:`ProgressMismatch`.

    After ``pause_after`` pruning passes the call stops and returns ``None``, which lets a job be
    split across limited time slots. Repeat the same call to run the job to completion.
    """
    k = validate_k(k)
    if pause_after is not None and pause_after < 1:
        raise ValueError(f"pause_after must be at least 1, not {pause_after}")
    checkpoints = AtomicTableStore(spark, progress_path)
    run_id = checkpoints.claim(
        k=k, input=compute_fingerprint(spark, input_path), **read_options
    )
    marker = f"_RUN-{run_id}"
    if not Folder(spark, output_path).find(marker):
        validate_output_path(spark, output_path, overwrite=False, input_path=input_path)
        with scratch_scope(spark):
            edges = checkpoints.ensure(
                "edges", lambda: simplify(read_edges(spark, input_path, **read_options))
            )
            truss_edges = _prune(checkpoints, edges, k, pause_after)
            if truss_edges is None:
                return None
            result = checkpoints.ensure("trusses", lambda: label_trusses(truss_edges))
            _publish_atomically(result, output_path, marker)
    return spark.read.parquet(output_path)


def _prune(
    checkpoints: AtomicTableStore, edges: DataFrame, k: int, max_passes: int | None
) -> DataFrame | None:
    """Return the edges of the k-truss, or None if this call reaches ``max_passes``."""
    if k == 2:
        return edges
    saved_passes = [
        checkpoints.read(name)
        for name in checkpoints.completed()
        if name.startswith(_PASS)
    ]
    log.info("starting from %d saved pruning passes", len(saved_passes))
    pruning = init_pruning(k - 2).resume(saved_passes)
    while not pruning.is_exact:
        pruning = (
            run_pruning_pass(pruning)
            if pruning.passes
            else start_pruning(as_snapshot(edges), k)
        )
        checkpoints.write(f"{_PASS}{len(pruning.passes):06d}", pruning.passes[-1])
        if len(pruning.passes) - len(saved_passes) == max_passes:
            return None
    return surviving_edges(pruning)


def _publish_atomically(result: DataFrame, output_path: str, marker: str) -> None:
    """Write to a sibling staging directory that readers ignore, then rename it to the output path."""
    spark = result.sparkSession
    output_dir = Folder(spark, output_path)
    staging_dir = Folder(
        spark, f"{output_dir.uri.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    result.write.parquet(staging_dir.uri)
    staging_dir.touch(marker)
    staging_dir.rename_to(output_dir)
