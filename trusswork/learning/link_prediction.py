"""Link prediction: predict triadic closure from a graph's history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trusswork.functions.dates import MICROS_PER_DAY
from trusswork.learning.classifier import LogisticModel
from trusswork.operators.edges import both_directions, degrees, canonicalize_edges
from trusswork.operators.incidence import ENDPOINTS, Incidence
from trusswork.operators.overlap import neighbourhoods, shared_groups
from trusswork.plans.concurrency import run_concurrently
from trusswork.plans.snapshots import snapshot

# The two edges that connect a vertex pair to a common neighbour.
_WEDGE_INCIDENCE = Incidence(
    ("id", "neighbour"), {"src": ("src", "group_id"), "dst": ("dst", "group_id")}
)

# Aggregates over a pair's common neighbours. An edge's age and idle time are in log days.
_PATH_FEATURES = {
    "log_common": "ln(count(1))",
    "resource_allocation": "ln(sum(1 / group_size))",
    "newest_leg": "min(least(src_age, dst_age))",
    "mean_path_age": "avg(least(src_age, dst_age))",
    "oldest_leg": "max(greatest(src_age, dst_age))",
    "mean_idle": "avg(src_idle + dst_idle)",
}
_ENDPOINT_FEATURES = {
    "overlap": "common / (src_degree + dst_degree - common)",
    "smaller_degree": "ln(least(src_degree, dst_degree))",
    "larger_degree": "ln(greatest(src_degree, dst_degree))",
}


def predict_new_edges(
    records: DataFrame,
    cutoff: datetime,
    min_common: int,
    horizon: timedelta = timedelta(days=30),
) -> DataFrame:
    """Score non-adjacent pairs that have at least ``min_common`` common neighbours at ``cutoff``.

    The model is trained on the graph as of ``cutoff - horizon``, labelled by the edges formed between
    then and ``cutoff``. Later records only populate ``formed``, the ground truth for evaluating ``score``.
    """
    seen_at = F.col("seen_at")
    train_cutoff = cutoff - horizon
    edge_history = snapshot(
        canonicalize_edges(records.where(seen_at.isNotNull()))
        .groupBy("src", "dst")
        .agg(
            F.min(seen_at).alias("first_seen"),
            F.max(F.when(seen_at < train_cutoff, seen_at)).alias("last_at_rehearsal"),
            F.max(F.when(seen_at < cutoff, seen_at)).alias("last_at_cutoff"),
        )
    )

    def train_model() -> LogisticModel:
        train_edges = edge_history.where(F.col("first_seen") < cutoff)
        train_df = _build_candidate_pairs(
            train_edges, train_cutoff, "last_at_rehearsal", min_common
        )
        return LogisticModel.fit(
            train_df, [*_PATH_FEATURES, *_ENDPOINT_FEATURES], "formed"
        )

    model, pairs = run_concurrently(
        records.sparkSession,
        train_model,
        lambda: _build_candidate_pairs(
            edge_history, cutoff, "last_at_cutoff", min_common
        ),
    )
    return pairs.select("src", "dst", "common", "formed", model.score.alias("score"))


def _build_candidate_pairs(
    edge_history: DataFrame, as_of: datetime, last_seen_col: str, min_common: int
) -> DataFrame:
    """Return candidate pairs with their features at ``as_of``, labelled by whether the edge forms later."""

    def log_days_since(column: str) -> Column:
        return F.log1p(
            (F.unix_micros(F.lit(as_of)) - F.unix_micros(column)) / MICROS_PER_DAY
        )

    edges = snapshot(
        edge_history.where(F.col("first_seen") < as_of).select(
            "src",
            "dst",
            log_days_since("first_seen").alias("age"),
            log_days_since(last_seen_col).alias("idle"),
        )
    )
    wedges = snapshot(shared_groups(neighbourhoods(edges), min_common, known=edges))
    future_edges = edge_history.where(F.col("first_seen") >= as_of).select(
        "src", "dst", "first_seen"
    )
    pairs = snapshot(
        _WEDGE_INCIDENCE.attach(wedges, both_directions(edges, "age", "idle"))
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("common"),
            *(F.expr(sql).alias(name) for name, sql in _PATH_FEATURES.items()),
        )
        .join(future_edges, ["src", "dst"], "left")
        .withColumn("formed", F.isnotnull("first_seen"))
    )
    endpoint_features = {name: F.expr(sql) for name, sql in _ENDPOINT_FEATURES.items()}
    return ENDPOINTS.attach(pairs, degrees(edges)).withColumns(endpoint_features)
