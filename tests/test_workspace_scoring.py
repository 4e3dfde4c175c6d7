"""Tests for scoring and training from artifacts saved to a workspace by a previous run."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from aftertaste.ml import classifiers
from aftertaste.operators import encoder
from aftertaste.operators.features import (
    NUMERIC_FEATURES,
    light_features,
    word_features,
)
from aftertaste.operators.labels import filter_labelled
from aftertaste.operators.resources import Resources
from aftertaste.plans.scratch import checkpoint
from aftertaste.queries import ingestion, models
from aftertaste.sources.catalog import Catalog
from tests.optimum import count_matrix, optimal_probabilities, scaled, tfidf_matrix
from tests.support import assert_same_rows, collect_rows, table, texts


@pytest.fixture(scope="module")
def optimum(spark, small_dir) -> dict[str, dict[str, float]]:
    """Return reference probabilities from each linear model's exact optimum, keyed by model name and review text."""
    catalog = Catalog(spark, small_dir)
    ingested_df = ingestion.ingest_review_files(spark, small_dir)
    combined_df = (
        filter_labelled(catalog["reviews"])
        .select("text", "target")
        .union(ingested_df.select("text", F.lit(None)).distinct())
    )
    reviews_df = checkpoint(
        combined_df.withColumn("doc_id", F.monotonically_increasing_id())
    )
    resources = Resources(catalog)
    light_df = light_features(reviews_df, resources)
    embedded_df = encoder.embed_text(
        light_df, resources.token_ids, resources.token_vectors, "processed_text"
    )
    feature_dfs = word_features(reviews_df, resources), light_df, embedded_df
    word_df, light_df, embedded_df = (
        df.toArrow().sort_by("doc_id").to_pandas() for df in feature_dfs
    )
    train_mask = word_df.target.notna().to_numpy()
    reduced_embeddings = sum(np.hsplit(np.stack(embedded_df.embedding), 4))
    model_inputs = {
        "bow_lr": (word_df, count_matrix(word_df.processed_text, train_mask)),
        "tfidf_lr": (word_df, tfidf_matrix(word_df.processed_text, train_mask)),
        "embedding_lr": (light_df, np.stack(embedded_df.embedding)),
        "supplied": (
            light_df,
            reduced_embeddings
            / np.maximum(
                np.linalg.norm(reduced_embeddings, axis=1, keepdims=True), 1e-300
            ),
        ),
    }

    def compute_probabilities(features_df, text_matrix) -> dict[str, float]:
        scaled_features = scaled(
            features_df[list(NUMERIC_FEATURES)].to_numpy(), train_mask
        )
        return dict(
            zip(
                word_df.text,
                optimal_probabilities(
                    np.c_[scaled_features, text_matrix], word_df.target, train_mask
                ),
            )
        )

    return {
        name: compute_probabilities(*inputs) for name, inputs in model_inputs.items()
    }


def test_saved_linear_models_match_exact_optimum_on_ingested_reviews(
    spark, small_dir, optimum
):
    scored_df = models.score_from_workspace(spark, small_dir)
    ingested_df = ingestion.ingest_review_files(spark, small_dir).select(
        "file_name", "doc_id", "text"
    )
    assert scored_df.columns == [*ingested_df.columns, *classifiers.MODEL_NAMES]
    assert_same_rows(scored_df.select(*ingested_df.columns), collect_rows(ingested_df))
    for name in ("bow_lr", "tfidf_lr", "embedding_lr"):
        predictions, reference_probs = np.array(
            [
                (prediction, optimum[name][text])
                for prediction, text in collect_rows(scored_df[name, "text"])
            ]
        ).T
        assert (
            np.mean(
                np.where(
                    predictions == 1, reference_probs > 0.48, reference_probs <= 0.52
                )
            )
            >= 0.99
        )


def test_models_trained_on_medium_dataset_mostly_agree_on_ingested_reviews(
    spark, medium_dir
):
    scored_df = models.score_from_workspace(spark, medium_dir).toArrow().to_pandas()
    baseline, *trained_models = classifiers.MODEL_NAMES
    assert set(scored_df[baseline]) == {1.0} and scored_df[trained_models].isin(
        [0.0, 1.0]
    ).all(axis=None)
    assert (
        min((scored_df[name] == scored_df.tfidf_lr).mean() for name in trained_models)
        >= 0.75
    )
    assert (
        scored_df[trained_models]
        .groupby(scored_df.text.fillna(""))
        .nunique()
        .max(axis=None)
        == 1
    )
