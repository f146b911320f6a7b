"""Cluster vertices into structural roles, such as leaves, connectors and clique members."""

from __future__ import annotations

import functools

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trusswork.functions.measures import pair_density
from trusswork.operators.edges import both_directions
from trusswork.operators.triangles import vertex_triangles
from trusswork.plans.concurrency import run_concurrently
from trusswork.plans.joins import lookup_join
from trusswork.plans.snapshots import snapshot


def vertex_roles(edges: DataFrame, num_roles: int, num_restarts: int = 2) -> DataFrame:
    """Cluster vertices by degree, triangle count, clustering coefficient and mean neighbour degree.

    Returns ``(id, degree, triangles, role)`` from the lowest-cost of several k-means runs on standardised
    features. Roles are numbered from 0 in ascending order of centroid degree.
    """
    edges = snapshot(edges)
    vertex_stats = snapshot(vertex_triangles(edges))
    if not vertex_stats.row_count:
        return vertex_stats.withColumn("role", F.lit(0))
    neighbour_stats = (
        lookup_join(
            both_directions(edges),
            vertex_stats.project("id AS neighbour", "degree"),
            ["neighbour"],
        )
        .groupBy("id")
        .agg(F.sum("degree").alias("neighbour_degrees"))
    )
    features = {
        "log_degree": F.log("degree"),
        "log_triangles": F.log1p("triangles"),
        "clustering": pair_density("triangles", "degree"),
        "log_neighbour_degree": F.expr("ln(neighbour_degrees / degree)"),
    }
    features_df = snapshot(
        vertex_stats.join(neighbour_stats, "id").withColumns(features)
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="raw").transform(
        features_df
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled_df = scaler.transform(vectors)

    estimators = (
        KMeans(k=num_roles, seed=seed, maxIter=50, tol=0.01)
        for seed in range(num_restarts)
    )
    models = run_concurrently(
        edges.sparkSession,
        *(functools.partial(kmeans.fit, scaled_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    role_by_cluster = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    role = F.get(role_by_cluster, "prediction").alias("role")
    return best_model.transform(scaled_df).select("id", "degree", "triangles", role)
