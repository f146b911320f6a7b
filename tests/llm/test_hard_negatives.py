import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.graphs import make_df
from tests.llm.corpora import (
    row_counts,
    add_edge_case_columns,
    make_documents_df,
    get_executed_plan,
)
from trusswork.llm import hard_negatives
from trusswork.llm.hard_negatives import mine_hard_negatives
from trusswork.llm.kernels import residues
from trusswork.llm.kernels.leaderboards import NO_SCORE, WindowedTopK
from trusswork.llm.vectors import TILE_BYTES, grid_shape, quantize

SCHEMA = "vec_id long, label string, embedding array<long>"


def dot(left, right):
    return sum(a * b for a, b in zip(left, right))


def brute_force(
    rows, anchor_ids, num_positives=5, num_negatives=10, min_pct=30, max_pct=90
):
    for anchor_id, anchor_label, anchor in (
        row for row in rows if row[0] in anchor_ids
    ):
        ranking = sorted(
            (-dot(anchor, vector), id, label)
            for id, label, vector in rows
            if id != anchor_id
        )
        positives = [
            (id, -score) for score, id, label in ranking if label == anchor_label
        ]
        negatives = [
            (id, -score) for score, id, label in ranking if label != anchor_label
        ]
        for positive_id, pos_score in positives[:num_positives]:
            in_window = [
                (id, score)
                for id, score in negatives
                if min_pct * pos_score <= 100 * score <= max_pct * pos_score
            ]
            for rank, (id, score) in enumerate(in_window[:num_negatives], 1):
                yield anchor_id, positive_id, rank, id, pos_score, score


def compute_inner_products(left, right, bound):
    primes = residues.select_primes(bound)
    slabs = (
        residues.to_residue_slabs(pa.array(side, pa.list_(pa.int64())), primes)
        for side in (left, right)
    )
    return residues.inner_products(*slabs, (len(left), len(right)), primes).tolist()


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([3, 300, 2**20, 2**30]))
def test_residues_give_exact_signed_products(data, limit):
    matrices = st.lists(
        st.lists(st.integers(-limit, limit), max_size=7), min_size=1, max_size=4
    )
    left = data.draw(matrices)
    right = data.draw(matrices)
    expected = [[dot(u, v) for v in right] for u in left]
    assert (
        compute_inner_products(
            left, right, max(abs(score) for row in expected for score in row)
        )
        == expected
    )


@pytest.mark.parametrize("count", range(1, 9))
def test_scores_are_exact_at_residue_range_boundaries(count):
    bound = (math.prod(residues.PRIMES[:count]) - 1) // 2
    assert (
        len(residues.select_primes(bound))
        == count
        == len(residues.select_primes(bound + 1)) - 1
    )
    assert compute_inner_products([[bound], [-bound]], [[1]], bound) == [
        [bound],
        [-bound],
    ]


def test_long_vectors_with_max_residues_have_no_rounding_error():
    rng = np.random.default_rng(0)
    vectors = [
        rng.integers(123, 126, size).tolist() for size in (5000, 4999, 257, 256, 1)
    ]
    expected = [[dot(u, v) for v in vectors] for u in vectors]
    assert compute_inner_products(vectors, vectors, expected[0][0]) == expected


def test_top_k_breaks_ties_by_insertion_order_across_batches():
    scores = np.random.default_rng(1).integers(-9, 9, (4, 300))
    low = np.array([-9, 0, 3, 5])
    high = np.array([9, 0, 2, 7])
    top_k = WindowedTopK(low, high, 25)
    for ids in np.array_split(np.arange(300), [1, 120, 130]):
        top_k.offer(np.arange(4), scores[:, ids], ids)
    for i, row in enumerate(scores):
        expected = sorted(
            (-score, id) for id, score in enumerate(row) if low[i] <= score <= high[i]
        )
        assert top_k.ids[i][top_k.scores[i] != NO_SCORE].tolist() == [
            id for _, id in expected[:25]
        ]


@pytest.mark.parametrize("tile_bytes", [2**27, 20_000])
def test_triples_match_brute_force_with_skewed_labels_and_vectors(
    spark, monkeypatch, tile_bytes
):
    monkeypatch.setattr("trusswork.llm.vectors.TILE_BYTES", tile_bytes)
    monkeypatch.setattr(hard_negatives, "_TILE_PAIRS", tile_bytes)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-40, 40, (2500, 4))
    labels = rng.choice(list("aaabcdefg"), 2500)
    vectors[::3] = vectors[0]
    rows = list(zip(range(-1000, 1500), labels.tolist(), vectors.tolist()))
    result_df = mine_hard_negatives(
        make_documents_df(spark, rows, SCHEMA), F.expr("vec_id % 17 = 0")
    )
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Cartesian", "Broadcast")
    )
    assert row_counts(result_df, "*") == Counter(
        brute_force(rows, range(-1020, 1500, 17))
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, "a", [10, 0]),
        (2, "a", [10, 5]),
        (3, "a", []),
        (4, "a", [-5]),
        (5, "", [9, 2**40]),
    ]
    valid_rows += [
        (6, "b", [3, 1]),
        (7, "b", [0]),
        (8, "b", [-2, 1]),
        (9, "alone", [5] * 1_000_000),
    ]
    ignored_rows = [
        (None, "b", [8]),
        (10, None, [8]),
        (11, "b", None),
        (12, "b", [8, None]),
        (6, "c", [8]),
    ]
    df = make_df(spark, valid_rows * 2 + ignored_rows, SCHEMA).toDF(
        "n", "the.class", "v"
    )
    df = add_edge_case_columns(df, "tile", "vector", "is_anchor")
    column_kwargs = {"id_col": "n", "vector_col": "v", "label_col": "the.class"}
    result_df = mine_hard_negatives(
        df, F.expr("nullif(n, 5) > 0"), 3, 2, **column_kwargs
    )
    assert row_counts(result_df, "*") == Counter(
        brute_force(valid_rows, {1, 2, 3, 4, 6, 7, 8, 9}, 3, 2)
    )
    assert {(1, 2, 1, 5, 100, 90), (1, 3, 1, 7, 0, 0)} <= set(
        row_counts(result_df, "*")
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", [1]), (3, "b", [1])], [(2, "a", [1]), (3, "a", [1])]]
)
def test_returns_no_triples_without_rows_anchors_or_negatives(spark, rows):
    result_df = mine_hard_negatives(
        make_documents_df(spark, rows, SCHEMA), F.expr("vec_id = 2")
    )
    assert result_df.collect() == [] and dict(result_df.dtypes)["rank"] == "int"


def test_score_windows_are_exact_near_int64_limit(spark):
    pos_score = 2**62 + 10
    rows = [(0, "a", [1]), (1, "a", [pos_score])]
    rows += [
        (n, "b", [pos_score * pct // 100 + n % 3 - 1])
        for n, pct in enumerate([30] * 3 + [90] * 3, 2)
    ]
    result_df = mine_hard_negatives(
        make_documents_df(spark, rows, SCHEMA), F.expr("vec_id = 0")
    )
    assert row_counts(result_df, "*") == Counter(brute_force(rows, {0}))


def test_rejects_overflowing_and_non_integer_vectors(spark):
    with pytest.raises(OverflowError, match="64 bits"):
        mine_hard_negatives(
            make_documents_df(spark, [(1, "a", [2**32])], SCHEMA), F.lit(True)
        )
    values = [0.999, -0.001, None, math.nan, -math.inf]
    float_df = make_documents_df(
        spark, [(1, "a", values)], SCHEMA.replace("<long", "<float")
    )
    with pytest.raises(TypeError, match="integers"):
        mine_hard_negatives(float_df, F.lit(True))
    assert float_df.select(quantize(F.col("embedding"), 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
    ]
    with pytest.raises(Exception, match="exceeds 64 bits"):
        float_df.select(quantize(F.col("embedding"), 1e20)).collect()


def test_shuffle_size_scales_linearly_and_tile_size_is_bounded():
    assert (
        grid_shape(10**8, 10**9, 1000)
        == grid_shape(2 * 10**8, 2 * 10**9, 1000)
        == (10, 100)
    )
    assert 10**12 / grid_shape(10**12, 10**13, 1000)[0] <= TILE_BYTES


def test_questions_are_mined_against_passages_only(spark):
    vectors = np.random.default_rng(5).integers(-40, 41, (150, 6)).tolist()
    rows = [(id, f"topic {id % 4}", vector) for id, vector in enumerate(vectors)]
    questions, passages = rows[:50], rows[45:140]
    is_passage = F.when(F.col("vec_id") < 140, F.col("vec_id") >= 45)
    df = make_df(spark, rows, SCHEMA).withColumn("is_candidate", F.lit("own value"))
    result_df = mine_hard_negatives(df, F.col("vec_id") < 50, is_candidate=is_passage)
    expected = Counter()
    for question in questions:
        candidates = [row for row in passages if row != question]
        expected.update(brute_force([question, *candidates], {question[0]}))
    assert expected and row_counts(result_df, "*") == expected
