"""Process a queue of k-truss requests against a single graph."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.functions.bounds import LevelScale
from trusswork.operators.decomposition import edge_trussness
from trusswork.operators.incidence import SIDES
from trusswork.operators.levels import Decomposition
from trusswork.operators.peeling import Subgraph
from trusswork.operators.rounds import peeled_edges
from trusswork.operators.triangles import triangles_with_locality
from trusswork.operators.truss import truss_members, truss_sizes
from trusswork.plans.joins import lookup_join, union_all
from trusswork.plans.snapshots import Snapshot, scratch_scope, snapshot
from trusswork.sources.results import validate_output_path, publish

# Count rounds for this many values of k at a time, which bounds how many times the graph is replicated.
_K_BATCH_SIZE = 8


def run_requests(
    edges: DataFrame, requests: DataFrame, output_path: str, overwrite: bool = False
) -> DataFrame:
    """Process requests ``(run_id, k_text, max_rounds)`` and return a report with one row per request.

    ``status`` is ``bad_k`` if ``k_text`` is not an integer >= 2, ``round_limit`` if more than ``max_rounds``
    rounds remove edges, and ``ok`` otherwise. Only ``ok`` runs have counts, and only their labelled
    edges are written, to ``trusses/run_id=<id>`` under ``output_path``; the report goes to ``report``.
    All runs share one decomposition, and rounds are counted only where a run sets a limit.
    """
    spark = edges.sparkSession
    validate_output_path(spark, output_path, overwrite)
    with scratch_scope(spark):
        runs = snapshot(
            requests.select("run_id", parse_k(F.col("k_text")).alias("k"), "max_rounds")
        )
        round_limits = dict(
            runs.dropna(subset="k").groupBy("k").agg(F.max("max_rounds")).collect()
        )
        truss, rounds = _prune_for_each_k(snapshot(edges), round_limits)
        status = (
            F.when(F.isnull("k"), "bad_k")
            .when(F.zeroifnull("rounds") > F.col("max_rounds"), "round_limit")
            .otherwise("ok")
        )
        outcomes = snapshot(
            runs.join(rounds, "k", "left").select("run_id", "k", status.alias("status"))
        )
        members = truss_members(truss, by=["k"])

        labelled = lookup_join(
            truss, members.project("k", "id AS src", "truss_id"), ["k", "src"]
        )
        results = lookup_join(labelled, outcomes.narrow("status = 'ok'"), ["k"])
        results.select("run_id", "truss_id", "src", "dst").write.partitionBy(
            "run_id"
        ).parquet(
            f"{output_path}/trusses", mode="overwrite" if overwrite else "errorifexists"
        )
        report = _build_report(outcomes, truss_sizes(truss, members, by=["k"]))
        return publish(report, f"{output_path}/report", overwrite=overwrite)


def parse_k(text: Column) -> Column:
    """Parse k from ASCII digits with optional surrounding spaces. Return null if invalid or below 2."""
    digits = F.trim(text)
    k = digits.try_cast("int")
    return F.when(digits.rlike(r"\A[0-9]++\z") & (k >= 2), k)


def _build_report(outcomes: DataFrame, sizes: DataFrame) -> DataFrame:
    totals = {
        "edges": F.sum("edges"),
        "vertices": F.sum("vertices"),
        "trusses": F.count("*"),
    }
    per_k = sizes.groupBy("k").agg(
        *(value.alias(name) for name, value in totals.items())
    )
    counts = (
        F.when(F.col("status") == "ok", F.zeroifnull(name)).alias(name)
        for name in totals
    )
    return outcomes.join(per_k, "k", "left").select("run_id", "k", "status", *counts)


def _prune_for_each_k(
    edges: Snapshot, round_limits: Mapping[int, int | None]
) -> tuple[Snapshot, DataFrame]:
    """Return truss edges ``(k, src, dst)``, and ``(k, rounds)`` counted only as needed to check ``round_limits``."""
    scale = LevelScale(highest=max([3, *round_limits]) - 2)
    levels = Decomposition(SIDES, scale=scale, keep_cells=True).run(
        triangles_with_locality(edges)
    )
    trussness_df = snapshot(edge_trussness(edges, levels))

    def build_non_truss_subgraph(k_values: Iterable[int]) -> Subgraph:
        """Return the subgraph outside each k-truss. Truss edges are never removed, so need no support count."""
        cells = (
            _explode_by_k(levels.cells, k_values)
            .where("level < k - 2")
            .select("k", "a", "b", "c")
        )
        return Subgraph(
            cells,
            _explode_by_k(trussness_df, k_values)
            .where("trussness < k")
            .drop("trussness"),
            ["k"],
        )

    limited_k_values = sorted(
        k for k, limit in round_limits.items() if limit is not None
    )
    removal_rounds = [
        _explode_by_k(edges.sparkSession.range(1), limited_k_values).selectExpr(
            "k", "0 AS rounds"
        )
    ]
    for offset in range(0, len(limited_k_values), _K_BATCH_SIZE):
        k_batch = limited_k_values[offset : offset + _K_BATCH_SIZE]
        removed = peeled_edges(
            build_non_truss_subgraph(k_batch),
            F.col("k") - 2,
            max_rounds=max(round_limits[k] for k in k_batch),
        )
        removal_rounds.append(removed.selectExpr("k", "round AS rounds"))
    truss_edges = snapshot(
        _explode_by_k(trussness_df, round_limits)
        .where("trussness >= k")
        .drop("trussness")
    )
    return truss_edges, union_all(removal_rounds).groupBy("k").agg(
        F.max("rounds").alias("rounds")
    )


def _explode_by_k(df: DataFrame, k_values: Iterable[int]) -> DataFrame:
    return df.withColumn("k", F.explode(F.lit(sorted(k_values)).cast("array<int>")))
