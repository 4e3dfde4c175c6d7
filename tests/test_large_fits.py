"""Tests for the large-input training paths, with thresholds lowered so that small inputs trigger them."""

import time

import numpy as np

from aftertaste.ml import classifiers, heads, log_loss, logistic
from aftertaste.operators.resources import Resources
from aftertaste.plans.sizing import cores
from aftertaste.plans.together import map_concurrently
from aftertaste.sources.catalog import Catalog
from tests.optimum import optimal_probabilities
from tests.support import collect_column, create_df


def make_range_df(spark):
    columns = (
        "id AS doc_id",
        "int(id % 7 < 3) AS target",
        "array(double(id % 7), double(id % 5)) AS numbers",
    )
    return spark.range(100 * cores(spark), numPartitions=2).selectExpr(*columns)


def test_large_feature_extraction_uses_more_partitions_than_cores(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "REVIEWS_PER_TASK", 40, raising=False)
    features_df = classifiers.extract_features(make_range_df(spark), [])
    assert (features_df.rdd.getNumPartitions(), features_df.count()) == (
        3 * cores(spark),
        100 * cores(spark),
    )


def test_embedding_model_caches_token_ids_instead_of_vectors(
    spark, small_dir, monkeypatch
):
    cached_dtypes = {}
    for_passes = logistic.for_passes
    monkeypatch.setattr(
        logistic,
        "for_passes",
        lambda df, size: cached_dtypes.update(df.dtypes) or for_passes(df, size),
    )
    catalog = Catalog(spark, small_dir)
    recipes = classifiers.build_recipes(Resources(catalog), ["embedding_lr"])
    (model,) = classifiers.fit(
        classifiers.extract_features(catalog["reviews"], recipes), recipes
    )
    assert (cached_dtypes["light_embedding"], model.n_features) == (
        "array<bigint>",
        389,
    )


def test_large_boosted_trees_fit_skips_checkpoint_and_gives_same_scores(
    spark, monkeypatch
):
    df = make_range_df(spark)
    learner = heads.BoostedTreesLearner("chance", ["numbers"], n_trees=2)
    expected = collect_column(learner.fit(df).transform(df), "chance")
    monkeypatch.setattr(heads, "MAX_VALUES_PER_TASK", 100)
    monkeypatch.delattr(heads, "checkpoint")
    np.testing.assert_allclose(
        collect_column(learner.fit(df).transform(df), "chance"), expected
    )


def test_large_mllib_fits_run_sequentially(spark, monkeypatch):
    monkeypatch.setattr(heads, "MAX_VALUES_PER_TASK", 100)
    events = []

    class SpyLearner(heads.MlpLearner):
        def _train(self, *args):
            events.append("start")
            time.sleep(0.5)
            model = super()._train(*args)
            events.append("end")
            return model

    map_concurrently(
        spark,
        lambda name: SpyLearner(name, ["numbers"], max_iterations=1).fit(
            make_range_df(spark)
        ),
        "ab",
    )
    assert events == ["start", "end"] * 2


def test_large_logistic_fit_reuses_hessian_and_converges_to_optimum(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MANY_REVIEWS", 0, raising=False)
    monkeypatch.setattr(log_loss, "COUPLED_TERMS", 20)
    sizes, add_up = [], log_loss.add_up
    monkeypatch.setattr(
        log_loss,
        "add_up",
        lambda df, size, func: sizes.append(size) or add_up(df, size, func),
    )
    rng = np.random.default_rng(1)
    counts = rng.poisson(2 / np.arange(1, 61), (400, 60)).astype(float)
    labels = (counts @ rng.normal(size=60) + rng.logistic(size=400) > 0).astype(int)
    rows = (
        (i, np.flatnonzero(row).tolist(), row[row != 0].tolist(), labels[i])
        for i, row in enumerate(counts)
    )
    df = create_df(
        spark,
        "doc_id bigint, keys array<bigint>, values array<double>, target int",
        rows,
    )
    scored_df = logistic.fit_logistic(df, [], "keys", "values").with_margin(
        df, "keys", "values", "margin"
    )
    probabilities = 1 / (1 + np.exp(-np.array(collect_column(scored_df, "margin"))))
    assert (
        np.abs(
            probabilities - optimal_probabilities(counts, labels, np.ones(400, bool))
        ).max()
        < 0.005
    )
    assert sizes[-1] < sizes[0]


def test_small_dense_model_is_scored_without_python_worker(spark):
    model = logistic.LinearModel(1.0, {"numbers": [2.0, -1.0]}, None, 2)
    scored_df = model.with_margin(make_range_df(spark), "keys", None, "margin")
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()
    assert collect_column(scored_df, "margin")[:7] == [1, 2, 3, 4, 5, 11, 12]
