"""Tests that check each model against its exact optimum or on a holdout set."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from aftertaste.ml.heads import LogisticLearner
from aftertaste.ml.stages import Scaler, TermVectorizer
from aftertaste.operators import encoder
from aftertaste.operators.resources import Resources
from aftertaste.operators.term_weights import with_terms
from aftertaste.queries import models
from aftertaste.sources.catalog import Catalog
from tests.optimum import macro_f1, scaled
from tests.support import collect_column, create_df, texts


def to_sorted_pandas(df):
    return df.toArrow().sort_by("doc_id").to_pandas()


@pytest.mark.parametrize(
    "query", [models.lsa_lr, models.tfidf_svd_gbt, models.neural_classifier]
)
def test_holdout_macro_f1_meets_threshold(spark, medium_dir, query):
    scored_pdf = to_sorted_pandas(query(spark, medium_dir))
    holdout_pdf = scored_pdf[scored_pdf.side == "holdout"]
    assert scored_pdf.probability.between(0, 1).all() and (
        scored_pdf.side == "unlabelled"
    ).equals(scored_pdf.target.isna())
    assert macro_f1(holdout_pdf.target, holdout_pdf.prediction) >= 0.8


def test_word_model_scores_are_unchanged_after_save_and_load(spark, awkward_dir):
    result_pdf = to_sorted_pandas(models.model_roundtrip(spark, awkward_dir))
    assert (
        np.abs(result_pdf.probability_before - result_pdf.probability_after).max()
        < 1e-12
    )
    assert set(zip(result_pdf.prediction_before, result_pdf.prediction_after)) == {
        (0, 0),
        (1, 1),
    }


def test_stages_work_in_spark_ml_pipeline(spark):
    rows = [(0, "aa bb", [1.0, 0.1]), (1, "AA", [3.0, 0.1])]
    df = with_terms(
        create_df(spark, "doc_id bigint, text string, numbers array<double>", rows)
    )
    result_df = (
        Pipeline(stages=[Scaler("numbers", "scaled", width=2), TermVectorizer()])
        .fit(df)
        .transform(df)
    )
    assert collect_column(result_df, "scaled") == [[-1, 0], [1, 0]]
    assert collect_column(result_df, "term_weights") == [
        pytest.approx([0.579739, 0.814802], abs=1e-6),
        [1],
    ]


def test_batch_predict_respects_batch_size_for_custom_model(spark):
    def fake_model(ids, masks):
        assert len(ids) <= 3 and ids.shape == masks.shape == (len(ids), 128)
        return np.c_[np.full(len(ids), 3), masks.sum(axis=1)]

    reviews_df = texts(spark, *["", "a", "a b"] * 4).coalesce(1)
    encoded_df = encoder.encode_sequences(
        reviews_df, Resources(Catalog(spark)).token_ids
    )
    scored_df = encoder.batch_predict(encoded_df, lambda: fake_model, batch_size=3)
    assert collect_column(scored_df, "prediction") == [0, 0, 1] * 4


def test_logistic_regression_trains_on_custom_encoder_embeddings(spark):
    def count_letters(batch):
        assert len(batch) <= 2
        return np.array([[text.count("a"), text.count("b")] for text in batch])

    reviews_df = create_df(
        spark,
        "doc_id bigint, text string, target int",
        [(0, "aaa", 1), (1, "bbb", 0), (2, None, 0)],
    )
    embedded_df = encoder.embed_with_encoder(
        reviews_df.coalesce(1), lambda: count_letters, batch_size=2
    )
    probabilities = collect_column(
        LogisticLearner("chance", ["embedding"])
        .fit(embedded_df)
        .transform(embedded_df),
        "chance",
    )
    assert probabilities[0] > 0.5 > probabilities[2] > probabilities[1]


def test_vectorizer_drops_terms_below_min_document_frequency(spark):
    df = with_terms(texts(spark, "zz aa zz", "zz", None))
    assert collect_column(
        TermVectorizer(min_reviews=2).fit(df).transform(df), "term_counts"
    ) == [[2], [1], []]
