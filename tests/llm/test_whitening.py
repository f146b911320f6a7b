import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.graphs import make_df
from tests.llm.corpora import (
    add_edge_case_columns,
    make_documents_df,
    get_executed_plan,
)
from trusswork.llm.kernels.spectrum import TridiagonalMatrix, leading_eigenpairs
from trusswork.llm.whitening import Whitening

SCHEMA = "vec_id long, embedding array<double>"

SPECTRA = {
    "spread": np.linspace(1, 50, 40),
    "crowded": 1 + 1e-9 * np.arange(40),
    "barely apart": 1 + 1e-14 * np.arange(40),
    "repeated": np.repeat([7.0, 3.0, 1.0, 0.5], 10),
    "all equal": np.full(40, 2.0),
    "steep": 10.0 ** -np.arange(11),
    "tiny": 1e-120 * np.arange(1, 9),
    "single": np.array([3.0]),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    )[0]
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def assert_eigenpairs(matrix, count):
    actual = leading_eigenpairs(matrix, len(matrix))
    expected = np.linalg.eigvalsh(matrix)[::-1][:count]
    assert np.abs(actual.values - expected).max() <= actual.margin < 1e-11 * expected[0]
    assert np.abs(actual.vectors.T @ actual.vectors - np.eye(count)).max() < 1e-13
    assert (
        np.abs(matrix @ actual.vectors - actual.vectors * actual.values).max()
        <= actual.margin
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_match_dense_solver(name):
    for matrix in (
        np.diag(SPECTRA[name]),
        *(make_matrix_with_spectrum(SPECTRA[name], seed) for seed in range(5)),
    ):
        assert_eigenpairs(matrix, len(matrix))


def test_nearly_degenerate_eigenvalues_have_orthogonal_eigenvectors():
    superdiagonal = np.diag(np.ones(40), 1)
    assert_eigenpairs(
        np.diag(np.abs(np.arange(-20.0, 21)) + 2) + superdiagonal + superdiagonal.T, 41
    )


def test_drops_zero_variance_components():
    assert_eigenpairs(make_matrix_with_spectrum(np.r_[5.0, 2.0, np.zeros(20)]), 2)
    assert leading_eigenpairs(np.zeros((3, 3)), 2).vectors.shape == (3, 0)


def test_counts_eigenvalues_above_shift():
    tridiagonal, _ = TridiagonalMatrix.of(
        make_matrix_with_spectrum(np.arange(-5, 6) / 10)
    )
    assert [
        tridiagonal.count_above(shift / 10 - 0.05) for shift in range(-5, 7)
    ] == list(range(11, -1, -1))
    assert TridiagonalMatrix(np.zeros(2), np.ones(1)).count_above(0.0) == 1


def test_isolated_eigenvalues_converge_in_few_iterations():
    assert (
        np.mean(
            leading_eigenpairs(
                make_matrix_with_spectrum(SPECTRA["spread"]), 16
            ).iterations
        )
        < 7
    )


@pytest.mark.parametrize("offset", [0, 10**12])
def test_whitening_matches_brute_force_on_distinct_vectors(spark, either_size, offset):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(900, 12)) @ rng.normal(0, 9, (12, 12))).astype(int)
    vectors[::3] = vectors[0]
    distinct = np.unique(vectors, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (vectors - distinct.mean(axis=0))
        @ eigenvectors[:, :-6:-1]
        / np.sqrt(eigenvalues[:-6:-1])
    )

    df = make_documents_df(
        spark, enumerate((vectors + offset).tolist()), SCHEMA.replace("double", "long")
    )
    model = Whitening.fit(df, 5)
    assert "Exchange" not in get_executed_plan(model.transform(df))
    result_df = (
        model.transform(df)
        .select("whitened", model.deviation(F.col("embedding")))
        .orderBy("vec_id")
    )
    whitened, deviations = map(np.array, zip(*result_df.collect()))
    assert (
        np.abs(whitened * np.sign(whitened[0] * expected[0]) - expected).max() < 1e-11
    )
    assert (
        deviations
        == ((len(distinct) * vectors - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (model.count, model.sums) == (
        len(distinct),
        tuple((distinct + offset).sum(axis=0)),
    )
    assert model.explained == pytest.approx(
        eigenvalues[:-6:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert 0 < model.identity_error < 1e-12


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 1, 5]),
        (None, [1, -1, 5]),
        (3, [-1, 1, 5]),
        (3, [-1, -1, 5]),
        (1, [1, 1, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [2.0] * 1_000_000,
        *([1.0, value, 1.0] for value in (None, math.nan, math.inf)),
    ]
    df = make_df(
        spark, valid_rows + [(9, vector) for vector in invalid_vectors], SCHEMA
    )
    df = add_edge_case_columns(df, "vector", "whitened")
    model = Whitening.fit(df, 16)
    assert model.count == 4 and model.explained == pytest.approx([0.5, 0.5])

    result_df = model.transform(df)
    assert result_df.columns == df.columns
    whitened = [row.whitened for row in result_df.select("whitened").collect()]
    assert whitened[5:] == [None] * len(invalid_vectors) and whitened[0] == whitened[4]
    assert np.cov(np.array(whitened[:4]).T, bias=True) == pytest.approx(np.eye(2))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, None)], [None]), ([(1, [2.0, 3.0])] * 2, [[], []])],
)
def test_zero_variance_input_has_no_components(spark, rows, expected):
    model = Whitening.fit(make_documents_df(spark, rows, SCHEMA), 4)
    assert len(model.variances) == 0 and model.identity_error == 0
    assert [
        row.whitened
        for row in model.transform(make_documents_df(spark, rows, SCHEMA)).collect()
    ] == expected


def test_fit_rejects_oversized_covariance_matrix(spark):
    with pytest.raises(ValueError, match="dimensions"):
        Whitening.fit(make_documents_df(spark, [(1, [1.0] * 5000)], SCHEMA), 4)


@pytest.mark.parametrize("count", [0, 1, 50])
def test_saved_model_transforms_new_vectors_identically(spark, tmp_path, count):
    vectors = np.random.default_rng(1).integers(10**6, 10**6 + 64, (60, 5)).tolist()
    df = make_df(spark, list(enumerate(vectors)), "vec_id long, embedding array<long>")
    model = Whitening.fit(df.where(f"vec_id < {count}"), components=3)
    model.save(spark, str(tmp_path))
    loaded = Whitening.load(spark, str(tmp_path))
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(model).items()
    )
    assert sorted(loaded.transform(df).collect()) == sorted(
        model.transform(df).collect()
    )
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))


def test_decimal_deviation_is_exact_for_ten_billion_vectors(spark):
    count, vector = 10**10, [1_000_050, 999_930]
    sums = (count * 10**6 + 12_345, count * 10**6 - 7)
    model = Whitening(count, sums, np.zeros(2), np.zeros(2), np.eye(2), np.ones(2), 2.0)
    df = make_df(spark, [(0, vector)], "vec_id long, embedding array<long>")
    (deviation,) = df.select(model.deviation(F.col("embedding"), "decimal(38)")).first()
    assert (
        deviation
        == sum((count * x - total) ** 2 for x, total in zip(vector, sums))
        > 2**63
    )


def test_reconstruction_error_equals_variance_of_dropped_components(spark):
    vectors = 1000 + np.random.default_rng(7).normal(size=(200, 5)) * [
        9,
        5,
        1,
        0.5,
        0.1,
    ]
    invalid_rows = [(-1, None), (-2, []), (-3, [math.nan] * 5)]
    df = add_edge_case_columns(
        make_df(spark, [*enumerate(vectors.tolist()), *invalid_rows], SCHEMA),
        "restored",
    )
    full_model = Whitening.fit(df, components=5)

    def round_trip(model):
        restored = dict(
            model.restore(model.transform(df)).select("vec_id", "restored").collect()
        )
        assert [restored[vec_id] for vec_id, _ in invalid_rows] == [None] * len(
            invalid_rows
        )
        return np.array([restored[vec_id] for vec_id in range(len(vectors))])

    assert np.abs(round_trip(full_model) - vectors).max() < 1e-10
    assert [
        len(full_model.explaining(variance_ratio).variances)
        for variance_ratio in (0.1, 0.95, 1)
    ] == [1, 2, 5]
    reconstruction_error = (
        ((round_trip(full_model.explaining(0.95)) - vectors) ** 2).sum(axis=1).mean()
    )
    assert reconstruction_error == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:3].sum()
    )
