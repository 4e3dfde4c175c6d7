"""Queries that compare word frequencies and text metrics between the two classes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.functions.text import split_on_spaces, terms, words
from aftertaste.operators import distributions, ngrams, normalize, sketches
from aftertaste.operators.features import TEXT_METRICS, enrich, with_text_metrics
from aftertaste.operators.labels import filter_labelled
from aftertaste.operators.resources import Resources
from aftertaste.sources.catalog import Catalog


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per class, with their percentage of the class's word count."""
    catalog = Catalog(spark, data_dir)
    resources = Resources(catalog).prepare("emoji", "stopwords")
    cleaned_tokens = split_on_spaces(normalize.clean_text("text", resources.emoji))
    tokens_df = normalize.remove_stopwords(
        filter_labelled(catalog.texts()), cleaned_tokens, resources.stopwords, "tokens"
    )
    return ngrams.top_words(tokens_df, ["target"]).drop("n_words")


def word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words per class before and after phrase merging, to show the drop in generic words' share."""
    catalog = Catalog(spark, data_dir)
    resources = Resources(catalog).prepare("emoji", "phrase_rules")
    normalized_df = normalize.normalize(
        filter_labelled(catalog.texts()), resources, into="before"
    )
    merged_df = resources.phrase_rules.merge(normalized_df, "before", "after")
    stage_structs = (
        F.struct(F.lit(stage).alias("stage"), words(stage).alias("tokens"))
        for stage in ("before", "after")
    )
    return ngrams.top_words(
        merged_df.select("target", F.inline(F.array(*stage_structs))),
        ["stage", "target"],
    )


def describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise length, token count and sentiment per class: mean, standard deviation, min, max and exact quartiles."""
    return distributions.describe(
        _load_review_measures(Catalog(spark, data_dir)), TEXT_METRICS
    )


def describe_enriched_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the enriched training table per class, to check that processing preserves class separation."""
    catalog = Catalog(spark, data_dir)
    resources = Resources(catalog).prepare("emoji", "phrase_rules", "lexicon")
    enriched_df = enrich(
        normalize.normalize(filter_labelled(catalog.texts()), resources), resources
    )
    return distributions.describe(enriched_df, TEXT_METRICS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class box plot statistics for length, token count and sentiment."""
    return distributions.compute_box_plot_stats(
        _load_review_measures(Catalog(spark, data_dir)), TEXT_METRICS
    )


def approx_class_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class quartiles of length, token count and sentiment in a single pass."""
    return distributions.approximate_quartiles(
        _load_review_measures(Catalog(spark, data_dir)), TEXT_METRICS
    )


def venue_review_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's class balance and the most frequent word in its positive and its negative reviews."""
    catalog = Catalog(spark, data_dir)
    return ngrams.summarize_venues(
        ngrams.with_content_terms(catalog.texts(), Resources(catalog).stopwords)
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms, bigrams and trigrams, to size feature spaces before training."""
    return sketches.estimate_vocabulary_sizes(
        Catalog(spark, data_dir).texts().withColumn("tokens", terms("text"))
    )


def _load_review_measures(catalog: Catalog) -> DataFrame:
    return with_text_metrics(
        filter_labelled(catalog.texts()).where(F.col("text") != ""),
        Resources(catalog).lexicon,
    )
