import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.graphs import clique, make_df, timestamp_at_hour, path, make_records_df, rows
from trusswork.learning import abuse, link_prediction
from trusswork.learning.outliers import neighbourhood_outliers
from trusswork.learning.roles import vertex_roles
from trusswork.queries import models
from trusswork.queries.inputs import contact_graph, contact_records
from trusswork.sources.tables import read_table


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_pos = (labels == 1).sum()
    num_neg = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


def test_link_prediction_does_not_leak_future_records(spark, data_dir):
    scored = models.predict_new_edges(spark, data_dir).orderBy("src", "dst").toPandas()
    assert scored.score.between(0, 1).all()
    assert area_under_roc(scored.formed, scored.score) >= 0.7

    history_df = contact_records(spark, data_dir).where(
        F.col("seen_at") < models.LINK_CUTOFF
    )
    rescored = (
        link_prediction.predict_new_edges(history_df, models.LINK_CUTOFF, 3)
        .orderBy("src", "dst")
        .toPandas()
    )
    assert list(rescored.score) == pytest.approx(list(scored.score), abs=1e-6)


def test_candidate_pairs_are_scored_without_training_data(spark):
    contacts = [(src, dst, 0) for src in (1, 2, 3) for dst in (7, 8)]
    contacts += [(2, 1, 10), (2, 3, 9), (1, 3, None)]
    scored_df = link_prediction.predict_new_edges(
        make_records_df(spark, contacts), timestamp_at_hour(10), min_common=2
    )
    assert rows(scored_df) == {
        (1, 2, 2, True, 0.5),
        (1, 3, 2, False, 0.5),
        (7, 8, 3, False, 0.5),
    }


def test_abuse_prediction_does_not_leak_test_labels(spark, data_dir):
    scored = models.predict_abusive_vertices(spark, data_dir).orderBy("id").toPandas()
    held_out = scored[scored.fold == "test"]
    assert set(scored.id) == set(
        brute_force.neighbours(rows(contact_graph(spark, data_dir)))
    )
    assert scored.score.between(0, 1).all()
    assert (scored.label.isna() == (scored.fold == "unlabelled")).all()
    assert area_under_roc(held_out.label, held_out.score) >= 0.8

    is_held_out = F.col("reviewed_at") >= models.TEST_FOLD_START
    flipped_labels_df = read_table(spark, data_dir, "vertex_reviews").withColumn(
        "abusive", F.when(is_held_out, 1 - F.col("abusive")).otherwise(F.col("abusive"))
    )
    rescored_df = abuse.score_vertices(
        contact_records(spark, data_dir), flipped_labels_df, models.TEST_FOLD_START
    )
    assert list(rescored_df.orderBy("id").toPandas().score) == pytest.approx(
        list(scored.score), abs=1e-6
    )


def test_roles_form_compact_clusters_in_feature_space(spark, data_dir):
    adjacency = brute_force.neighbours(rows(contact_graph(spark, data_dir)))
    roles = models.vertex_roles(spark, data_dir).toPandas()
    assert sorted(roles.id) == sorted(adjacency) and set(roles.role) == set(range(5))

    neighbour_degree = [
        np.mean([len(adjacency[neighbour]) for neighbour in adjacency[vertex]])
        for vertex in roles.id
    ]
    clustering = (2 * roles.triangles / (roles.degree * (roles.degree - 1))).fillna(0)
    features = np.column_stack(
        [
            np.log(roles.degree),
            np.log1p(roles.triangles),
            clustering,
            np.log(neighbour_degree),
        ]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([points[roles.role == role].mean(axis=0) for role in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((points - centroids[roles.role]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert (nearest == roles.role).mean() >= 0.9


def test_identical_vertices_share_one_role_and_are_not_outliers(spark):
    cycle_df = make_df(spark, path([*range(12), 0]))
    assert rows(vertex_roles(cycle_df, 5)) == {
        (vertex, 2, 0, 0) for vertex in range(12)
    }
    assert [
        row.ratio for row in neighbourhood_outliers(cycle_df).collect()
    ] == pytest.approx([1] * 12)


def test_equal_degrees_give_a_constant_fit(spark):
    scored = neighbourhood_outliers(
        make_df(spark, clique(1, 2, 3) | path([4, 5, 6, 7, 4]))
    ).toPandas()
    assert list(scored.expected) == pytest.approx([(3**3 * 2**4) ** (1 / 7)] * 7)
