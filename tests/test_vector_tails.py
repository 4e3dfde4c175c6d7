"""Tests for weighted vector sums over a partially broadcast vector table."""

import numpy as np

from aftertaste.ml.logistic import LinearModel
from aftertaste.plans import lookup
from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.vectors import VectorTable
from tests.support import collect_column, create_df


def test_model_scores_sums_with_joined_tail_without_checkpointing_sums(
    spark, monkeypatch
):
    checkpointed_columns = []
    monkeypatch.setattr(
        lookup,
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or checkpoint(df),
    )
    matrix = np.arange(40.0).reshape(4, 10)
    tail_df = create_df(
        spark,
        "key bigint, vector array<double>",
        [(key, matrix[key].tolist()) for key in (2, 3)],
    )
    sparse_rows = [
        (0, [3, 0, 9, 2], [0.5, 2.0, 7.0, 3.0]),
        (1, [1], [1.0]),
        (2, [], []),
    ]
    input_df = create_df(
        spark, "doc_id bigint, keys array<bigint>, values array<double>", sparse_rows
    )
    summed_df = VectorTable.from_matrix(spark, matrix[:2], tail_df).weighted_sum(
        input_df, "keys", "values", "factors"
    )
    scored_df = LinearModel(1.0, {"factors": [1.0] * 10}, None, 10).with_margin(
        summed_df, "keys", None, "margin"
    )
    expected = 1 + np.array([[2, 0, 3, 0.5], [0, 1, 0, 0], [0, 0, 0, 0]]) @ matrix.sum(
        axis=1
    )
    assert collect_column(scored_df, "margin") == expected.tolist()
    assert set(checkpointed_columns) == {*input_df.columns, "_values", "_open", "_row"}
