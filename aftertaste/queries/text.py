"""Queries for the individual text normalisation steps and the preprocessed and enriched training tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.functions.text import lowered, words, tokenise_with_exclamations
from aftertaste.jobs import preparation
from aftertaste.jobs.workspace import Workspace
from aftertaste.operators import normalize
from aftertaste.operators.features import TEXT_METRICS, with_sentiment
from aftertaste.operators.labels import filter_labelled
from aftertaste.operators.resources import Resources
from aftertaste.plans.together import map_concurrently
from aftertaste.sources.catalog import Catalog


def text_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each review contains an emoji, a digit or a numeric rating."""
    catalog = Catalog(spark, data_dir)
    has_emoji = Resources(catalog).emoji.present("text").alias("has_emoji")
    return normalize.with_number_flags(catalog.texts()).select(
        "doc_id", has_emoji, "has_number", "has_rating_number"
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews for word-based models: lowercase, replace emoji with names, strip digits and most punctuation."""
    catalog = Catalog(spark, data_dir)
    return normalize.with_cleaned_text(
        catalog.texts(), Resources(catalog).emoji
    ).select("doc_id", "cleaned")


def light_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews for an encoder: replace emoji with names and normalise whitespace, leaving the rest unchanged."""
    catalog = Catalog(spark, data_dir)
    emoji = Resources(catalog).emoji
    light_text = normalize.light_clean("text", emoji).alias("light_text")
    return catalog.texts().select(
        "doc_id", light_text, emoji.count("text").alias("n_emoji")
    )


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and lemmatise each review, and count the tokens changed by lemmatisation."""
    catalog = Catalog(spark, data_dir)
    tokens_df = catalog.texts().withColumn(
        "tokens", tokenise_with_exclamations(lowered("text"))
    )
    lemmas_df = normalize.lemmatize(
        tokens_df, F.col("tokens"), Resources(catalog).lemmas, "lemmas"
    )
    changed_lemmas = F.filter("lemmas", lambda lemma, i: lemma != F.col("tokens")[i])
    return lemmas_df.select(
        "doc_id",
        F.array_join("lemmas", " ").alias("lemma_text"),
        F.size(changed_lemmas).alias("n_changed"),
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with standard stopwords removed, and with both standard and user-defined ones removed."""
    catalog = Catalog(spark, data_dir)
    standard_stopwords, extra_stopwords = map_concurrently(
        spark, Resources(catalog).word_set, ("stopword", "extra_stopword")
    )
    tokens_df = catalog.texts().withColumn("tokens", words("text"))
    filtered_df = normalize.remove_stopwords(
        tokens_df, F.col("tokens"), standard_stopwords, "kept"
    )
    return normalize.remove_stopwords(
        filtered_df, F.col("kept"), extra_stopwords, "kept_extra"
    ).select(
        "doc_id",
        F.array_join("kept", " ").alias("kept_text"),
        (F.size("tokens") - F.size("kept")).alias("n_removed"),
        F.array_join("kept_extra", " ").alias("kept_text_extra"),
    )


def merge_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge known phrases in each lowercased review into single tokens, by substring and by whole-word matching."""
    catalog = Catalog(spark, data_dir)
    rules = Resources(catalog).phrase_rules
    merged_df = rules.merge(
        catalog.texts().select("doc_id", lowered("text").alias("text")),
        "text",
        "merged_text",
    )
    return rules.merge(merged_df, "text", "whole_word_text", whole_words=True).drop(
        "text"
    )


def phrase_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each phrase rule's matches in rule order and in isolation, where earlier rules cannot shadow it."""
    catalog = Catalog(spark, data_dir)
    return Resources(catalog).phrase_rules.hits(catalog.texts(), lowered("text"))


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's sentiment from -1 to 1 using a lexicon and rules for emphasis, negation and contrast."""
    catalog = Catalog(spark, data_dir)
    return with_sentiment(catalog.texts(), Resources(catalog).lexicon).select(
        "doc_id", "sentiment"
    )


def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the preprocessed training table: number flags, fully normalised text and lightly cleaned text."""
    catalog = Catalog(spark, data_dir)
    return preparation.preprocess_reviews(
        filter_labelled(catalog.texts()), Resources(catalog), Workspace.scratch(spark)
    )


def enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess, then write the enriched training table: phrases merged, plus length, token count and sentiment."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.scratch(spark)
    resources = Resources(catalog).prepare("emoji", "phrase_rules", "lexicon")
    preparation.preprocess_reviews(
        filter_labelled(catalog.texts()), resources, workspace
    )
    return preparation.enrich_reviews(resources, workspace).drop("text", "light_text")


def adapt_to_corpus(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the whitelist, preprocess with it, mine phrase rules from the result, and enrich using those rules."""
    workspace = Workspace(spark, folder) if folder else Workspace.scratch(spark)
    enriched_df = preparation.adapt_to_corpus(Catalog(spark, data_dir), workspace)
    flag_cols = ["has_number", "has_rating_number"]
    text_cols = ["final_text", "final_text_enriched"]
    return enriched_df.select("doc_id", "target", *flag_cols, *text_cols, *TEXT_METRICS)
