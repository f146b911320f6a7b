"""Machine learning models trained on the contact graph."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from trusswork.learning import abuse, link_prediction, outliers, roles
from trusswork.queries import sql_parts as sql
from trusswork.queries.inputs import contact_graph, contact_records
from trusswork.sources.tables import read_table

LINK_CUTOFF = datetime(2025, 5, 1, tzinfo=timezone.utc)
TEST_FOLD_START = datetime(2025, 7, 22, tzinfo=timezone.utc)


def predict_new_edges(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = LINK_CUTOFF,
    min_common: int = 3,
) -> DataFrame:
    """Predict which open triangles will close, using structural and temporal features up to ``cutoff``."""
    return link_prediction.predict_new_edges(
        contact_records(spark, data_dir), cutoff, min_common
    )


def predict_abusive_vertices(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FOLD_START
) -> DataFrame:
    """Score all vertices for abuse with a model trained on earlier review verdicts."""
    reviews_df = read_table(spark, data_dir, "vertex_reviews")
    return abuse.score_vertices(contact_records(spark, data_dir), reviews_df, test_from)


def vertex_roles(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Assign structural roles to vertices by unsupervised clustering."""
    return roles.vertex_roles(contact_graph(spark, data_dir), count)


def neighbourhood_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cliques and stars by comparing each egonet's edge count with that expected for its degree."""
    return outliers.neighbourhood_outliers(contact_graph(spark, data_dir))


NEIGHBOURHOOD_OUTLIERS_SQL = sql.build_statement(
    sql.graph(),
    sql.vertex_counts_sql(),
    """egos AS (
       SELECT id, degree, degree + triangles AS ego_edges, ln(degree) AS x, ln(ego_edges) AS y
       FROM vertex_counts WHERE degree > 1)""",
    """fitted AS (
       SELECT *, if(min(x) OVER () < max(x) OVER (), regr_slope(y, x) OVER (), 0) AS slope,
              avg(x) OVER () AS mean_x, avg(y) OVER () AS mean_y
       FROM egos)""",
    """SELECT id, degree, ego_edges, exp(mean_y + slope * (x - mean_x)) AS expected,
              ego_edges / expected AS ratio
       FROM fitted""",
)
