import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acuity.errors import DataError
from acuity.llm.spectral import leading_eigenpairs, polar_factor
from acuity.llm.whitening import MAX_DIMENSIONS, fit_whitening
from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from tests.support import make_df, records

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def random_orthogonal_matrix(size, seed=0):
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size))).Q


def assert_eigenpairs(matrix, k):
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, k)
    tolerance = 1e-12 * np.abs(matrix).max()
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:k], abs=tolerance
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )


def test_polar_factors_of_ill_conditioned_matrix_are_orthogonal_and_positive_definite():
    matrix = (
        random_orthogonal_matrix(30, 1)
        * np.logspace(0, -13, 30)
        @ random_orthogonal_matrix(30, 2)
    )
    orthogonal_factor = polar_factor(matrix)
    symmetric_factor = orthogonal_factor.T @ matrix
    assert np.abs(orthogonal_factor.T @ orthogonal_factor - np.eye(30)).max() < 1e-14
    assert (
        np.abs(symmetric_factor - symmetric_factor.T).max() < 1e-13
        and np.linalg.eigvalsh(symmetric_factor).min() > 0
    )


@pytest.mark.parametrize(
    "spectrum",
    [
        np.arange(200.0),
        np.logspace(0, -20, 64),
        1 + 1e-14 * np.arange(64),
        [5] * 9 + [1] * 9 + [0] * 9,
        [1e200, 1, 0],
    ],
    ids=["even", "graded", "clustered", "repeated", "huge"],
)
def test_eigenpairs_of_numerically_difficult_spectra(spectrum):
    basis = random_orthogonal_matrix(len(spectrum))
    for k in (2, len(spectrum)):
        assert_eigenpairs(basis * spectrum @ basis.T, k)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 6),
    st.lists(st.integers(-2, 2), min_size=36, max_size=36),
    st.integers(1, 7),
)
def test_eigenpairs_of_small_integer_matrices_when_shifts_equal_eigenvalues(
    size, entries, k
):
    upper = np.triu(np.reshape(entries, (6, 6)))[:size, :size]
    assert_eigenpairs(upper + upper.T + 0.0, k)


def test_whitening_matches_numpy_with_large_offset_and_duplicate_vectors(spark):
    distinct = (
        np.random.default_rng(0).standard_normal((900, 12))
        * np.arange(20, 260, 20)
        @ random_orthogonal_matrix(12)
    ).astype(int)
    vectors = np.vstack([distinct, [distinct[0]] * 450])
    df = make_df(
        spark,
        "vec_id bigint, embedding array<bigint>",
        enumerate((vectors + 10**9).tolist()),
    )
    whitening = fit_whitening(df.repartition(3), 5)

    eigenvalues, components = (
        part[..., :-6:-1] for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = (vectors - distinct.mean(axis=0)) @ components / np.sqrt(eigenvalues)
    actual = np.array([row["whitened"] for row in records(whitening.apply(df))])
    assert actual == pytest.approx(
        expected * np.sign(expected[0] * actual[0]), abs=1e-8
    )
    assert (whitening.n, whitening.sums) == (
        900,
        (distinct.sum(axis=0) + 900 * 10**9).tolist(),
    )
    assert whitening.explained == pytest.approx(
        eigenvalues / distinct.var(axis=0).sum(), rel=1e-12
    )
    assert (actual[900:] == actual[0]).all() and whitening.identity_error() < 1e-12
    assert "Exchange" not in get_executed_plan(whitening.apply(df))


def test_handles_edge_case_rows_with_tied_and_zero_variances(spark):
    valid_rows = [
        (1, [1, 0, 7]),
        (1, [1, 0, 7]),
        (None, [-1, 0, 7]),
        (2, [0, 1, 7]),
        (2, [0, -1, 7]),
    ]
    invalid_vectors = [
        None,
        [],
        [1, None, 1],
        [math.nan, 1, 1],
        [1, -math.inf, 1],
        [1, 1],
        [1] * 100_000,
    ]
    df = with_conflicting_columns(
        make_df(spark, VECTORS_SCHEMA, [*valid_rows, *enumerate(invalid_vectors)])
    ).selectExpr("*", "0 AS vector")
    whitening = fit_whitening(df, 16)
    result = records(whitening.apply(df))
    assert (
        whitening.explained.tolist() == [0.5, 0.5]
        and whitening.identity_error() < 1e-14
    )
    assert [math.hypot(*row.pop("whitened")) for row in result] == pytest.approx(
        [math.sqrt(2)] * 5
    )
    assert result == records(df)[:5]


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, [0.1, 2]), (2, [0.1, 2])]],
    ids=["empty", "unusable", "single"],
)
def test_zero_variance_yields_no_components(spark, rows):
    df = make_df(spark, VECTORS_SCHEMA, rows)
    whitening = fit_whitening(df, 16)
    assert [row["whitened"] for row in records(whitening.apply(df))] == [
        [] for _, vector in rows if vector
    ]
    assert whitening.identity_error() == 0 and not len(whitening.explained)


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(DataError, match="too wide"):
        fit_whitening(
            make_df(spark, VECTORS_SCHEMA, [(1, [1.0] * (MAX_DIMENSIONS + 1))]), 2
        )
