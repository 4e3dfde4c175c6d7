"""Tests for the peak driver memory usage of cross-validation and its solvers."""

import time

import numpy as np

from aftertaste.ml import svd
from aftertaste.plans import passes
from tests.support import create_df


def spy_on_collects(monkeypatch, df) -> list:
    """Patch `toArrow` and return a list that records every Arrow table collected afterwards."""
    tables, original_to_arrow = [], type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda self: tables.append(original_to_arrow(self)) or tables[-1],
    )
    return tables


def test_partial_sums_of_full_svd_block_are_merged_before_collect(spark, monkeypatch):
    def count_tasks(batch, acc) -> None:
        acc[:] = 1

    df = spark.range(3, numPartitions=3)
    size = svd.HEAD_TERMS * (100 + svd.SPARE_DIRECTIONS)
    collected = spy_on_collects(monkeypatch, df)
    assert (passes.add_up(df, size, count_tasks, np.float32) == 3).all()
    assert sum(table.nbytes for table in collected) < 2 * 4 * size


def test_rare_term_loadings_are_collected_in_bounded_chunks(spark, monkeypatch):
    monkeypatch.setattr(svd, "COLLECTED_NUMBERS", 8, raising=False)
    matrix = np.random.default_rng(0).random((30, 12))
    df = create_df(
        spark,
        "keys array<bigint>, values array<float>",
        ((range(12), row.tolist()) for row in matrix),
    )
    collected = spy_on_collects(monkeypatch, df)
    actual = svd._extend_to_all_terms(df.coalesce(2), np.eye(2))
    assert [len(table) for table in collected if "vector" in table.column_names] == [
        4,
        4,
        2,
    ]
    expected = np.linalg.svd(matrix.T @ matrix[:, :2], full_matrices=False).U
    np.testing.assert_allclose(np.abs(actual.matrix), np.abs(expected), atol=1e-4)
