"""Tests of the distributed solvers against dense NumPy solutions, including vocabularies too large to broadcast."""

import numpy as np
import pytest

from aftertaste.ml import log_loss, logistic, svd
from tests.optimum import optimal_probabilities
from tests.support import collect_column, create_df

SPARSE_SCHEMA = "doc_id bigint, keys array<bigint>, values array<double>"


def term_matrix(n_rows: int, n_terms: int) -> np.ndarray:
    """Generate term counts whose frequency decreases by column, with one empty row and one containing every term."""
    counts = (
        np.random.default_rng(0)
        .poisson(2 / np.arange(1, n_terms + 1), (n_rows, n_terms))
        .astype(float)
    )
    counts[0], counts[1] = 0, 1
    return counts


def to_sparse(row: np.ndarray) -> tuple[list, list]:
    return np.flatnonzero(row).tolist(), row[row != 0].tolist()


def fitted_probabilities(
    spark, dense_features: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    rows = (
        (i, *to_sparse(counts[i]), dense_features[i].tolist(), int(labels[i]))
        for i in range(len(labels))
    )
    df = create_df(
        spark, f"{SPARSE_SCHEMA}, numbers array<double>, target int", rows
    ).coalesce(2)
    model = logistic.fit_logistic(df, ["numbers"], "keys", "values")
    assert model.n_features == dense_features.shape[1] + counts.shape[1]
    return 1 / (
        1
        + np.exp(
            -np.array(
                collect_column(
                    model.with_margin(df, "keys", "values", "margin"), "margin"
                )
            )
        )
    )


@pytest.mark.parametrize("head_terms", [1000, 10])
def test_logistic_regression_converges_to_optimum(spark, monkeypatch, head_terms):
    monkeypatch.setattr(logistic, "HEAD_TERMS", head_terms)
    monkeypatch.setattr(log_loss, "COUPLED_TERMS", 40)
    rng = np.random.default_rng(1)
    counts = term_matrix(200, 60)
    dense_features = np.c_[rng.normal(size=(200, 2)), np.zeros(200)]
    labels = (
        dense_features[:, 0] + counts @ rng.normal(size=60) + rng.logistic(size=200) > 0
    ).astype(int)
    expected = optimal_probabilities(
        np.c_[dense_features, counts], labels, np.ones(200, bool)
    )
    assert (
        np.abs(
            fitted_probabilities(spark, dense_features, counts, labels) - expected
        ).max()
        < 0.005
    )


def test_logistic_regression_converges_with_extreme_outlier(spark, monkeypatch):
    monkeypatch.setattr(log_loss, "COUPLED_TERMS", 10)
    rng = np.random.default_rng(4)
    counts = term_matrix(400, 80)
    labels = (counts @ rng.normal(size=80) + rng.logistic(size=400) > 0).astype(int)
    counts[2], labels[2] = 100 * counts[labels == 1].sum(axis=0), 0
    dense_features = rng.normal(size=(400, 1))
    expected = optimal_probabilities(
        np.c_[dense_features, counts], labels, np.ones(400, bool)
    )
    assert (
        np.abs(
            fitted_probabilities(spark, dense_features, counts, labels) - expected
        ).max()
        < 0.005
    )


def test_logistic_regression_learns_rare_feature_in_large_dataset(spark):
    # The feature separates ten reviews of each class and is zero for the rest of the million rows.
    feature_expr = "array(double(if(id < 20, 10 * (id % 2) - 5, 0))) AS numbers"
    df = spark.range(1_000_000, numPartitions=2).selectExpr(
        "int(id % 2) AS target", feature_expr
    )
    (weight,) = logistic.fit_logistic(df, ["numbers"], "keys", None).dense["numbers"]
    # At the optimum, the L2 penalty gradient cancels the loss gradient of those twenty reviews.
    assert weight == pytest.approx(20 * 5 / (1 + np.exp(5 * weight)), abs=0.001)


def test_logistic_regression_handles_single_class(spark):
    assert (
        fitted_probabilities(spark, np.eye(4), term_matrix(4, 3), np.ones(4, int)).min()
        > 0.99
    )


def fit_loadings_and_factors(
    spark, matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    df = create_df(
        spark, SPARSE_SCHEMA, ((i, *to_sparse(row)) for i, row in enumerate(matrix))
    )
    components = svd.compute_top_singular_vectors(df, "keys", "values", k)
    loadings = collect_column(
        components.to_rows().withColumnRenamed("key", "doc_id"), "vector"
    )
    return np.array(loadings), np.array(
        collect_column(
            components.weighted_sum(df, "keys", "values", "factors"), "factors"
        )
    )


@pytest.mark.parametrize("head_terms", [1000, 150])
def test_svd_returns_orthonormal_vectors_and_approximates_top_singular_values(
    spark, monkeypatch, head_terms
):
    monkeypatch.setattr(svd, "HEAD_TERMS", head_terms)
    matrix = term_matrix(500, 400)
    # A group of duplicate rows creates a large singular value among the rare terms.
    matrix[-12:] = np.eye(400)[340]
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    loadings, factors = fit_loadings_and_factors(spark, matrix, 20)
    singular_values = np.linalg.norm(factors, axis=0)
    expected = np.linalg.svd(matrix, compute_uv=False)[:20]
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(20), atol=1e-6)
    np.testing.assert_allclose(factors, matrix @ loadings, atol=1e-9)
    np.testing.assert_allclose(singular_values, expected, rtol=0.05)


@pytest.mark.parametrize("head_terms", [1000, 50])
def test_svd_finds_duplicate_groups_with_disjoint_vocabulary(
    spark, monkeypatch, head_terms
):
    monkeypatch.setattr(svd, "HEAD_TERMS", head_terms)
    background = term_matrix(1500, 300)
    duplicates = np.repeat(np.repeat(np.eye(12), 3, axis=1), 15, axis=0)
    matrix = np.block(
        [[background, np.zeros((1500, 36))], [np.zeros((180, 300)), duplicates]]
    )
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    _, factors = fit_loadings_and_factors(spark, matrix, 20)
    np.testing.assert_allclose(
        np.linalg.norm(factors, axis=0),
        np.linalg.svd(matrix, compute_uv=False)[:20],
        rtol=0.05,
    )


def test_svd_handles_low_rank_matrix(spark):
    loadings, factors = fit_loadings_and_factors(spark, np.full((3, 4), 0.5), 100)
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-6)
    np.testing.assert_allclose(factors, [[1, 0, 0]] * 3, atol=1e-6)


def test_solvers_warn_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(svd, "MAX_PASSES", 1)
    monkeypatch.setattr(svd, "SPARE_DIRECTIONS", 0)
    with pytest.warns(RuntimeWarning, match="not settled"):
        fit_loadings_and_factors(spark, term_matrix(100, 80), 5)
    df = create_df(
        spark, "numbers array<double>, target int", [([5.0], 1), ([-5.0], 0)]
    )
    with pytest.warns(RuntimeWarning, match="not converged"):
        logistic.fit_logistic(df, ["numbers"], "keys", None, max_iterations=1)
