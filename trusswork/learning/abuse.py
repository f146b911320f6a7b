"""Detect abuse rings from structural and temporal graph features."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.functions.dates import MICROS_PER_DAY
from trusswork.functions.measures import pair_density
from trusswork.functions.parsing import normalise_keyword
from trusswork.learning.classifier import LogisticModel
from trusswork.operators.edges import canonicalize_edges
from trusswork.operators.incidence import CORNERS, ENDPOINTS, SIDES
from trusswork.operators.records import deduplicate_records
from trusswork.operators.triangles import triangles
from trusswork.plans.joins import union_all
from trusswork.plans.snapshots import snapshot

# A triangle is a burst if its three edges first appeared within this many days of each other.
_BURST_WINDOW_DAYS = (1, 7, 30)


def score_vertices(
    records: DataFrame, reviews: DataFrame, test_start: datetime
) -> DataFrame:
    """Score every vertex with a model trained on reviews from before ``test_start``.

    Returns ``(id, label, fold, score)``. Later reviews form the ``test`` fold and are held out from
    training; vertices without a label of 0 or 1 are ``unlabelled``.
    """
    features = vertex_features(records)
    fold = F.when(F.col("reviewed_at") < test_start, "train").otherwise("test")
    labels = reviews.where("abusive IN (0, 1)").select(
        F.col("vertex_id").alias("id"),
        F.col("abusive").alias("label"),
        fold.alias("fold"),
    )
    vertices = snapshot(
        features.join(labels, "id", "left").fillna({"fold": "unlabelled"})
    )
    model = LogisticModel.fit(
        vertices.where("fold = 'train'"), features.drop("id").columns, "label"
    )
    return vertices.select("id", "label", "fold", model.score.alias("score"))


def vertex_features(records: DataFrame) -> DataFrame:
    """Compute non-null neighbourhood density and temporal features for each vertex ``id``."""
    epoch_days = F.unix_micros("seen_at") / MICROS_PER_DAY
    edges = snapshot(
        canonicalize_edges(deduplicate_records(records, "seen_at", "channel"))
        .groupBy("src", "dst")
        .agg(
            F.count("*").alias("records"),
            F.min(epoch_days).alias("born"),
            (F.max(epoch_days) - F.min(epoch_days)).alias("lifetime"),
            F.avg(
                (normalise_keyword(F.col("channel")) == "transfer").cast("int")
            ).alias("transfers"),
        )
    )
    timed_triangles = SIDES.attach(
        snapshot(triangles(edges)), edges.project("src", "dst", "born")
    ).withColumn(
        "build_days",
        F.expr(
            "greatest(ab_born, ac_born, bc_born) - least(ab_born, ac_born, bc_born)"
        ),
    )
    incidence_dfs = [
        ENDPOINTS.explode(edges, "records", "born", "lifetime", "transfers"),
        CORNERS.explode(timed_triangles, "1 AS triangle", "build_days"),
    ]
    degree = F.count("records")
    triangle_count = F.count("triangle")
    features = {
        "log_degree": F.log(degree),
        "log_triangles": F.log1p(triangle_count),
        "clustering": pair_density(triangle_count, degree),
        "log_records": F.avg(F.log("records")),
        "log_lifetime": F.avg(F.log1p("lifetime")),
        "log_birth_spread": F.log1p(F.stddev_pop("born")),
        "transfer_share": F.avg("transfers"),
    }
    for days in _BURST_WINDOW_DAYS:
        burst_count = F.count_if(F.col("build_days") <= days)
        features[f"log_bursts_{days}"] = F.log1p(burst_count)
        features[f"burst_clustering_{days}"] = pair_density(burst_count, degree)
    feature_cols = (F.zeroifnull(expr).alias(name) for name, expr in features.items())
    return union_all(incidence_dfs).groupBy("id").agg(*feature_cols)
