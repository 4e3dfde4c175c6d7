"""Spelling correction queries, with judge review to prevent overcorrection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.jobs import judging, preparation
from aftertaste.jobs.workspace import Workspace
from aftertaste.operators import judge, spelling
from aftertaste.operators.clients import Pacing
from aftertaste.operators.normalize import clean_and_count_words, correct_spelling
from aftertaste.operators.offline_annotators import build_offline_judges
from aftertaste.operators.resources import Resources, get_listed_words
from aftertaste.sources.catalog import Catalog


def spell_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest dictionary term within edit distance 2 for each out-of-vocabulary word in the corpus."""
    catalog = Catalog(spark, data_dir)
    resources = Resources(catalog)
    _, word_counts_df = clean_and_count_words(catalog.texts(), resources)
    return spelling.suggest_spellings(word_counts_df, resources.dictionary)


def correct_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspellings in each cleaned review, skipping protected words, and list the words replaced."""
    catalog = Catalog(spark, data_dir)
    corrections = F.when(F.size("replaced") > 0, F.array_join("replaced", "; ")).alias(
        "corrections"
    )
    corrected_df = correct_spelling(
        catalog.texts().select("doc_id", "text"), Resources(catalog), keep_text=False
    )
    return corrected_df.select("doc_id", "corrected_text", corrections)


def correction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each correction is applied, to help identify frequent false positives."""
    catalog = Catalog(spark, data_dir)
    resources = Resources(catalog)
    _, word_counts_df = clean_and_count_words(
        catalog.texts(), resources, count_reviews=True
    )
    corrections_df = spelling.find_corrections(
        word_counts_df, resources.dictionary, resources.protected
    ).dropna(subset="suggestion")
    return corrections_df.select("word", "suggestion", "n_occurrences", "n_reviews")


def judge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the judge's verdict on whether the original word was correct, for each first-pass correction."""
    catalog = Catalog(spark, data_dir)
    resources = Resources(catalog)
    cleaned_df, word_counts_df = clean_and_count_words(catalog.texts(), resources)
    corrections_df = spelling.find_corrections(
        word_counts_df,
        resources.dictionary,
        get_listed_words(catalog["word_lists"], "blocklist"),
    )
    occurrences_df = spelling.Corrector(corrections_df).occurrences(
        cleaned_df.select("doc_id", "cleaned")
    )
    return judge.judge_corrections(occurrences_df, catalog["judge_replies"])


def judge_with_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send all corrections and candidate phrases to a flaky judge client, then retry the unanswered questions."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.scratch(spark)
    questions_df = judging.build_judge_questions(catalog.texts(), Resources(catalog))
    judges = build_offline_judges(catalog["encoder_vocab"])
    for judge_name in ("flaky", "steady"):
        verdicts_df = judging.run_judge(
            questions_df, judges, judge_name, workspace, Pacing(attempts=1)
        )
    return verdicts_df.select(
        "kind", "doc_id", "subject", "reply", "verdict", "answered_in"
    )


def build_whitelist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the whitelist with the words the judge approved at least once, and return them with reply counts."""
    whitelist_df = judge.build_whitelist(Catalog(spark, data_dir)["judge_replies"])
    Workspace.scratch(spark)["whitelist"].replace(whitelist_df)
    return whitelist_df


def two_pass_correction(
    spark: SparkSession, data_dir: str, use_judge: bool = True
) -> DataFrame:
    """Correct spelling, build a whitelist from the judge's verdicts, and rerun the correction with that whitelist."""
    catalog = Catalog(spark, data_dir)
    reviews_df = catalog.texts().select("doc_id", "text")
    workspace = Workspace.scratch(spark)
    corrected_df = preparation.two_pass_correction(
        reviews_df, catalog["judge_replies"], Resources(catalog), workspace, use_judge
    )
    return corrected_df.select("doc_id", "corrected_text", "n_first", "n_second")
