"""Build phrase rules from bigram rankings, judge verdicts and manual edits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aftertaste.functions.text import spaces_to_underscores
from aftertaste.operators.ngrams import BigramCounts, count_ngrams_containing
from aftertaste.operators.resources import get_listed_words
from aftertaste.plans.ranking import with_row_number

# A phrase whose meaning depends on its context, and the topic keywords for which synonym groups are drafted.
AMBIGUOUS_PHRASE = "go back"
KEYWORDS = ("good", "food", "service", "restaurant", "price")


def phrase_candidates(
    frequency_counts: BigramCounts, pmi_counts: BigramCounts, n: int = 50
) -> DataFrame:
    """Combine the top `n` bigrams by frequency (`frequency_x`) and the top `n` by PMI (`frequency_y`, `pmi_score`)."""
    by_frequency = frequency_counts.by_frequency(n).select(
        "bigram", F.col("frequency").alias("frequency_x")
    )
    by_pmi = pmi_counts.by_pmi(n).select(
        "bigram", F.col("frequency").alias("frequency_y"), "pmi_score"
    )
    # The unpartitioned window is safe: it covers at most 2n rows.
    window = Window.orderBy(
        F.desc_nulls_last("pmi_score"), F.desc_nulls_last("frequency_x"), "bigram"
    )
    ranked = by_frequency.join(by_pmi, "bigram", "full").withColumn(
        "place", F.row_number().over(window)
    )
    return ranked.select("bigram", "place", "frequency_x", "frequency_y", "pmi_score")


def format_for_judge(candidates: DataFrame) -> DataFrame:
    """Project candidates to the judge's input schema: (bigram, frequency, pmi_score)."""
    return candidates.select(
        "bigram",
        F.coalesce("frequency_x", "frequency_y").alias("frequency"),
        "pmi_score",
    )


def build_phrase_rules(phrases: DataFrame) -> DataFrame:
    """Give distinct phrases a one-based `ord` in code point order and a `replacement` with underscores for spaces."""
    numbered = with_row_number(phrases, ["phrase"], "ord")
    return numbered.withColumns(
        {
            "ord": F.col("ord").cast("int"),
            "replacement": spaces_to_underscores("phrase"),
        }
    )


def curate_phrases(verdicts: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Build rules, with their `origin`, from the approved bigrams minus manual removals plus manual additions."""
    approved = verdicts.where(F.col("verdict") == 1).select(
        F.col("bigram").alias("word")
    )
    approved = approved.join(
        get_listed_words(word_lists, "phrase_remove"), "word", "left_anti"
    ).withColumn("by_hand", F.lit(False))
    combined = approved.union(
        get_listed_words(word_lists, "phrase_add").withColumn("by_hand", F.lit(True))
    )
    origin = F.when(F.bool_or("by_hand"), "added").otherwise("judged").alias("origin")
    phrases = combined.groupBy(F.col("word").alias("phrase")).agg(origin)
    return build_phrase_rules(phrases).select("phrase", "ord", "replacement", "origin")


def count_trigrams_containing(
    rows: DataFrame, phrase: str = AMBIGUOUS_PHRASE, tokens: str = "tokens"
) -> DataFrame:
    """Return (trigram, frequency) for every trigram that contains `phrase`."""
    return count_ngrams_containing(rows, 3, [phrase], tokens).select(
        F.col("ngram").alias("trigram"), "frequency"
    )


def rank_phrase_contexts(rows: DataFrame, phrase: str = AMBIGUOUS_PHRASE) -> DataFrame:
    """Return the result of `count_trigrams_containing` with `place`, the rank by descending frequency."""
    return with_row_number(
        count_trigrams_containing(rows, phrase),
        [F.desc("frequency"), "trigram"],
        "place",
    )


def search_phrases(
    rows: DataFrame, rules: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return the bigrams that contain each keyword, flagging those already covered by a rule."""
    matches = count_ngrams_containing(rows, 2, keywords).withColumnRenamed(
        "ngram", "bigram"
    )
    rule_bigrams = rules.select(
        F.col("phrase").alias("bigram"), F.lit(True).alias("has_rule")
    ).distinct()
    flagged = matches.join(rule_bigrams, "bigram", "left").fillna(False, "has_rule")
    return flagged.select("keyword", "bigram", "frequency", "has_rule")
