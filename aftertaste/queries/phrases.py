"""Phrase mining queries that find n-grams to merge into single tokens."""

from pyspark.sql import DataFrame, SparkSession

from aftertaste.functions.text import terms
from aftertaste.jobs import preparation
from aftertaste.jobs.workspace import Workspace
from aftertaste.operators import judge, ngrams, phrase_mining, sketches
from aftertaste.operators.labels import filter_labelled
from aftertaste.operators.normalize import normalize
from aftertaste.operators.resources import Resources
from aftertaste.plans.scratch import checkpoint
from aftertaste.sources.catalog import Catalog


def top_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent bigrams and trigrams, overall and per class."""
    return ngrams.top_ngrams(_terms(Catalog(spark, data_dir)))


def top_normalized_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top n-grams of the normalised training texts, counting spelling variants and inflections together."""
    catalog = Catalog(spark, data_dir)
    normalized_df = normalize(filter_labelled(catalog.texts()), Resources(catalog))
    return ngrams.top_ngrams(normalized_df.withColumn("tokens", terms("final_text")))


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which bigrams account for at least 0.1% of occurrences, without counting every bigram exactly."""
    return sketches.estimate_frequent_bigrams(_terms(Catalog(spark, data_dir)))


def pmi_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 bigrams by pointwise mutual information (PMI), overall and per class."""
    return ngrams.BigramCounts(
        _terms(Catalog(spark, data_dir)), list(ngrams.SCOPES)
    ).by_pmi(20)


def phrase_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the trigrams containing 'go back' by frequency, to show the contexts it is used in."""
    return phrase_mining.rank_phrase_contexts(_terms(Catalog(spark, data_dir)))


def compare_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top bigrams of the negative and positive classes, ranked by frequency and by PMI."""
    return ngrams.compare_rankings(filter_labelled(_terms(Catalog(spark, data_dir))))


def phrase_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the top 50 bigrams by frequency and the top 50 by PMI."""
    bigram_counts = ngrams.BigramCounts(_terms(Catalog(spark, data_dir)))
    return phrase_mining.phrase_candidates(bigram_counts, bigram_counts)


def judge_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the judge's verdict on whether each candidate bigram should be merged into a single token."""
    candidates_df = phrase_mining.format_for_judge(phrase_candidates(spark, data_dir))
    return judge.judge_phrases(candidates_df, Catalog(spark, data_dir)["judge_replies"])


def curate_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual removals and additions to the judge-approved phrases, and return ordered merge rules."""
    return phrase_mining.curate_phrases(
        judge_phrases(spark, data_dir), Catalog(spark, data_dir)["word_lists"]
    )


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams containing each keyword, for drafting synonym groups."""
    catalog = Catalog(spark, data_dir)
    return phrase_mining.search_phrases(_terms(catalog), catalog["phrase_rules"])


def mine_phrase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine phrases from the normalised training texts, apply verdicts and manual edits, and write a new rule table."""
    catalog = Catalog(spark, data_dir)
    resources = Resources(catalog)
    corpus_df = checkpoint(
        normalize(filter_labelled(catalog.texts()), resources).select("final_text")
    )
    return preparation.mine_phrase_rules(
        corpus_df, catalog["judge_replies"], resources, Workspace.scratch(spark)
    )


def _terms(catalog: Catalog) -> DataFrame:
    return ngrams.with_content_terms(catalog.texts(), Resources(catalog).stopwords)
