"""Queries that backfill the streaming jobs from stored tables in several batches, restarting after each batch."""

from pyspark.sql import DataFrame, SparkSession

from aftertaste.ml import classifiers
from aftertaste.ml.store import save_classifier
from aftertaste.operators.labels import filter_labelled
from aftertaste.operators.resources import Resources
from aftertaste.plans.scratch import create_scratch_dir
from aftertaste.sources.catalog import Catalog
from aftertaste.streaming.feed import backfill
from aftertaste.streaming.labelling import AnnotatorHealthJob, LabelJob, VoteJob
from aftertaste.streaming.reviews import (
    DailySentimentJob,
    PreprocessJob,
    ReviewIngestJob,
    ScoringJob,
    TermCountJob,
)


def stream_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming lines into the review table, quarantining invalid lines."""
    job = ReviewIngestJob(spark, create_scratch_dir(spark, "reviews"))
    return backfill(job, review_lines=Catalog(spark, data_dir)["review_lines"]).drop(
        "line_no"
    )


def stream_vote_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one vote per review and annotator, handling late, duplicate and out-of-order responses."""
    job = VoteJob(spark, create_scratch_dir(spark, "votes"))
    return backfill(job, annotator_calls=Catalog(spark, data_dir).calls()).drop(
        "called_at"
    )


def stream_final_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each review's label from two streams: annotator responses and manual overrides."""
    catalog = Catalog(spark, data_dir)
    job = LabelJob(spark, create_scratch_dir(spark, "labels"))
    return backfill(
        job, annotator_calls=catalog.calls(), label_overrides=catalog["label_overrides"]
    )


def stream_annotator_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each annotator's daily call volume, throttling and usable reply rate during labelling."""
    job = AnnotatorHealthJob(spark, create_scratch_dir(spark, "health"))
    return backfill(job, annotator_calls=Catalog(spark, data_dir).calls())


def stream_preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, spell-correct and lemmatise reviews as they arrive."""
    catalog = Catalog(spark, data_dir)
    job = PreprocessJob(
        spark, create_scratch_dir(spark, "preprocessed"), Resources(catalog)
    )
    return backfill(job, reviews=catalog.texts())


def stream_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the practical model, then use it to score each incoming review exactly once."""
    catalog = Catalog(spark, data_dir)
    model_folder = create_scratch_dir(spark, "model")
    recipes = classifiers.build_recipes(
        Resources(catalog), [classifiers.PRACTICAL_MODEL]
    )
    (model,) = classifiers.fit(
        classifiers.extract_features(
            filter_labelled(catalog.texts()).select("text", "target"), recipes
        ),
        recipes,
    )
    save_classifier(spark, model, model_folder)
    return backfill(
        ScoringJob(spark, create_scratch_dir(spark, "scores"), model_folder),
        reviews=catalog.texts(),
    )


def stream_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update term counts incrementally as reviews arrive, so that top words and IDF do not require a full rescan."""
    job = TermCountJob(spark, create_scratch_dir(spark, "terms"))
    return backfill(job, reviews=Catalog(spark, data_dir).texts())


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lexicon sentiment of incoming reviews by day, including late-arriving reviews."""
    catalog = Catalog(spark, data_dir)
    job = DailySentimentJob(
        spark, create_scratch_dir(spark, "mood"), Resources(catalog)
    )
    return backfill(job, reviews=catalog.texts())
