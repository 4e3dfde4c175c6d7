"""Tests for SVD on a matrix with many rare terms outside the broadcast vocabulary."""

import numpy as np
import pytest

from aftertaste.ml import svd
from tests.support import assert_same_rows, collect_column, create_df


@pytest.mark.parametrize("head_numbers", [1 << 25, 5 * 100])
def test_low_weight_rare_term_loadings_are_computed_in_one_pass(
    spark, monkeypatch, head_numbers
):
    monkeypatch.setattr(svd, "HEAD_TERMS", 30)
    monkeypatch.setattr(svd, "HEAD_NUMBERS", head_numbers, raising=False)
    shuffle_keys = []
    original_vector_sums = svd._vector_sums
    monkeypatch.setattr(
        svd,
        "_vector_sums",
        lambda df, key: shuffle_keys.append(key) or original_vector_sums(df, key),
    )
    matrix = np.c_[
        np.random.default_rng(0).poisson(2 / np.arange(1, 31), (1500, 30)),
        np.eye(1500, 200),
    ]
    sparse_rows = (
        (doc_id, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for doc_id, row in enumerate(matrix)
    )
    df = create_df(
        spark, "doc_id bigint, keys array<bigint>, values array<double>", sparse_rows
    )
    vector_table = svd.compute_top_singular_vectors(df, "keys", "values", 5)
    assert shuffle_keys == ["key"]
    loadings = np.array(
        collect_column(
            vector_table.to_rows().withColumnRenamed("key", "doc_id"), "vector"
        )
    )
    factors = np.array(
        collect_column(
            vector_table.weighted_sum(df, "keys", "values", "factors"), "factors"
        )
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(5), atol=1e-6)
    np.testing.assert_allclose(factors, matrix @ loadings, atol=1e-9)
    expected = np.linalg.svd(matrix, full_matrices=False)[2][:5].T
    np.testing.assert_allclose(np.abs(loadings), np.abs(expected), atol=2e-3)
    np.testing.assert_allclose(np.abs(loadings[30:]), np.abs(expected[30:]), atol=5e-5)


def test_sums_vectors_by_key_across_arrow_batches(spark):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    df = small_batch_session.range(20).selectExpr(
        "id div 8 AS key", "array(1F, float(id)) AS vector"
    )
    assert_same_rows(
        svd._vector_sums(df, "key"), [(0, [8, 28]), (1, [8, 92]), (2, [4, 70])]
    )
