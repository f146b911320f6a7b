import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.costs import collect_plan_metric
from tests.graphs import make_df
from tests.llm.corpora import (
    row_counts,
    add_edge_case_columns,
    make_documents_df,
    get_executed_plan,
)
from tests.sql_check import assert_matches_sql
from trusswork.llm.kernels import annuli
from trusswork.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from trusswork.llm.vector_search import PivotIndex
from trusswork.llm.vectors import quantize

SCHEMA = "vec_id long, embedding array<long>"


def brute_force(rows, queries, k, skip_own_id):
    for query_id, query in queries:
        candidates = [row for row in rows if not skip_own_id or row[0] != query_id]
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        ranking = sorted((-score, vec_id) for score, vec_id in scores)
        for rank, (score, vec_id) in enumerate(ranking[:k], 1):
            yield query_id, rank, vec_id, -score


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 1, (12, 6))
    centroids *= 300 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(12, size=count)] + rng.normal(0, 6, (count, 6))
    ).astype(int)


def test_search_is_exact_with_heavily_duplicated_vector(spark, either_size):
    vectors = make_clustered_vectors(2400)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = PivotIndex.build(make_documents_df(spark, rows, SCHEMA), cell_vectors=40)
    result_df = index.search(
        make_documents_df(spark, rows[::40], SCHEMA), 7, skip_own_id=True
    )
    assert index.directory.lanes.max() > 1
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "Broadcast" not in get_executed_plan(result_df)
    assert row_counts(result_df, "*") == Counter(brute_force(rows, rows[::40], 7, True))


@pytest.mark.parametrize("scale", [1, 2**21])
def test_search_cell_matches_brute_force(scale):
    rng = np.random.default_rng(scale)
    vectors = rng.integers(-99, 99, (2000, 2)) * scale + rng.integers(2, size=(2000, 2))
    pivot = np.zeros(2)
    vectors = vectors[np.argsort(annuli.squared_norms(vectors))]
    ids = rng.permutation(2000)
    queries = np.r_[vectors[::100], [[0, 0]]]
    top_k = annuli.search_cell(
        pivot, ids, vectors, queries, None, np.full(21, annuli.NO_SCORE_THRESHOLD), 4
    )
    expected = brute_force(
        list(zip(ids.tolist(), vectors.tolist())), enumerate(queries.tolist()), 4, False
    )
    assert top_k.tolist() == [
        [query, vec_id, score] for query, _, vec_id, score in expected
    ]


def test_upper_bounds_hold_and_prune_most_pivots_on_clustered_data():
    vectors = make_clustered_vectors(3000)
    pivots = annuli.choose_pivots(vectors[:600], 40)
    queries = vectors[:50]
    radii = annuli.pairwise_distances(vectors, pivots)
    member_masks = [radii.argmin(axis=1) == pivot for pivot in range(len(pivots))]
    squared_norms = annuli.squared_norms(vectors)
    scores = queries @ vectors.T
    annulus_stats = np.array(
        [
            [radii[mask, n].min(), radii[mask, n].max(), squared_norms[mask].max()]
            for n, mask in enumerate(member_masks)
        ]
    )
    bounds = annuli.score_upper_bounds(queries, pivots, annulus_stats)
    assert (
        bounds >= np.array([scores[:, mask].max(axis=1) for mask in member_masks]).T
    ).all()
    assert (bounds >= np.sort(scores)[:, [-5]]).mean() < 0.25


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [2, 1]),
        (2, [2, 1]),
        (-3, []),
        (4, [5]),
        (5, [-1, -1, 9]),
        (6, [2**30, 1]),
    ]
    valid_rows += [(20, [2**32, 2**61]), (21, [-(2**32), 1])]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [1, None])]
    index = PivotIndex.build(
        add_edge_case_columns(
            make_documents_df(spark, valid_rows + invalid_rows, SCHEMA),
            "pivot",
            "vector",
        )
    )
    queries = [(1, [1, 2]), (10, [1, 1]), (11, []), (12, [2**30, 0, 0, 7])]
    result_df = index.search(
        add_edge_case_columns(
            make_documents_df(spark, queries * 2 + invalid_rows, SCHEMA), "floor"
        ),
        20,
    )
    assert row_counts(result_df, "*") == Counter(
        brute_force(valid_rows, queries, 20, False)
    )
    assert index.search(make_documents_df(spark, [], SCHEMA), 3).collect() == []


def test_search_raises_on_64_bit_score_overflow(spark):
    index = PivotIndex.build(
        make_documents_df(spark, [(20, [2**62, 0]), (21, [-(2**63), 1])], SCHEMA)
    )
    with pytest.raises(Exception, match="exceeds 64 bits"):
        index.search(make_documents_df(spark, [(1, [2, 2])], SCHEMA), 2).collect()


def test_handles_single_high_dimensional_vector(spark):
    rows = [(n, [n % 7, -n]) for n in range(30)] + [(30, [1] * 300_000)]
    result_df = PivotIndex.build(make_df(spark, rows, SCHEMA)).search(
        make_df(spark, rows[::10], SCHEMA), 3
    )
    assert row_counts(result_df, "*") == Counter(
        brute_force(rows, rows[::10], 3, False)
    )


def test_shuffle_size_scales_linearly_when_nothing_can_be_pruned(spark):
    def measure_shuffle_bytes(count):
        embedding_expr = (
            "transform(sequence(1, 32), n -> xxhash64(id, n) % 100) AS embedding"
        )
        vectors_df = spark.range(count).selectExpr("id AS vec_id", embedding_expr)
        result_df = PivotIndex.build(vectors_df, cell_vectors=64).search(
            vectors_df.where("vec_id % 5 = 0"), 3
        )
        return sum(collect_plan_metric(result_df, "dataSize"))

    assert measure_shuffle_bytes(6000) < 2.3 * measure_shuffle_bytes(3000)


def test_empty_index_returns_no_results(spark):
    index = PivotIndex.build(make_documents_df(spark, [], SCHEMA))
    assert (
        index.search(make_documents_df(spark, [(1, [1, 2])], SCHEMA), 3).collect() == []
    )


def test_build_requires_quantized_vectors(spark):
    values = [0.999, -0.001, None, math.nan, math.inf, -math.inf]
    float_df = make_documents_df(
        spark, [(1, values)], "vec_id long, embedding array<float>"
    )
    assert float_df.select(quantize(F.col("embedding"), 256)).first()[0] == [
        255,
        -1,
        *[None] * 4,
    ]
    with pytest.raises(TypeError, match="integers"):
        PivotIndex.build(float_df)


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_matches_sql(
        nearest_embeddings(spark, data_dir), NEAREST_EMBEDDINGS_SQL, data_dir
    )
