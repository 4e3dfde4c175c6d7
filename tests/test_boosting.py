"""Compare the large-input boosted trees implementation with MLlib, with the threshold lowered so small inputs use it."""

import numpy as np
import pytest

from aftertaste.ml import heads
from aftertaste.ml.classifiers import Classifier
from tests.support import collect_column, create_df

SCHEMA = "doc_id bigint, numbers array<double>, target int"


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    features = np.c_[rng.normal(size=(1501, 3)), rng.poisson(1, 1501), np.zeros(1501)]
    labels = (
        features[:, 0] + features[:, 1] * features[:, 3] + rng.logistic(size=1501) > 0.8
    ).astype(int)
    return create_df(
        spark, SCHEMA, zip(range(1501), features.tolist(), labels.tolist())
    ).coalesce(2)


def test_large_fit_matches_mllib_with_fewer_jobs_than_tree_levels(
    spark, rows, monkeypatch
):
    learner = heads.BoostedTreesLearner("chance", ["numbers"], n_trees=22)
    sc = spark.sparkContext
    expected = collect_column(learner.fit(rows).transform(rows), "chance")
    monkeypatch.setattr(heads, "MAX_VALUES_PER_TASK", 4000)
    sc.setLocalProperty("spark.jobGroup.id", "large trees")
    model = learner.fit(rows)
    sc.setLocalProperty("spark.jobGroup.id", None)
    np.testing.assert_allclose(
        collect_column(model.transform(rows), "chance"), expected, atol=1e-9
    )
    assert 22 <= len(sc.statusTracker().getJobIdsForGroup("large trees")) < 22 * 3
