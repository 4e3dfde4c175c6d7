"""Tests that large logistic fits read cached binary batches, with the threshold lowered so that a small fit does too."""

import numpy as np
import pytest

from aftertaste.ml import log_loss, logistic


def test_large_fit_serializes_rows_once_and_gives_same_coefficients(spark, monkeypatch):
    columns = (
        "int(id % 7 < 3 OR id % 11 = 0) AS target",
        "array(double(id % 7), double(id % 5)) AS numbers",
    )
    sparse_columns = "array(id % 3, 3 + id % 11) AS keys", "array(1D, 0.5D) AS values"
    train_df = (
        spark.range(600, numPartitions=3)
        .where("id >= 200")
        .selectExpr(*columns, *sparse_columns)
    )
    expected = logistic.fit_logistic(train_df, ["numbers"], "keys", "values")

    scanned_dfs, add_up = [], log_loss.add_up
    monkeypatch.setattr(logistic, "MANY_REVIEWS", 0)
    monkeypatch.setattr(
        log_loss,
        "add_up",
        lambda df, size, func: scanned_dfs.append(df) or add_up(df, size, func),
    )
    actual = logistic.fit_logistic(train_df, ["numbers"], "keys", "values")
    assert {dtype for df in scanned_dfs for _, dtype in df.dtypes} == {
        "binary"
    } and not scanned_dfs[-1].is_cached
    assert actual.dense["numbers"] == pytest.approx(expected.dense["numbers"], abs=1e-9)
    np.testing.assert_allclose(actual.terms.matrix, expected.terms.matrix, atol=1e-9)
