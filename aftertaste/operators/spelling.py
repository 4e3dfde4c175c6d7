"""Corpus-wide spelling correction. Each distinct word is looked up once, regardless of its frequency."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.functions.text import split_on_spaces
from aftertaste.operators.nearest_terms import SpellingDictionary
from aftertaste.operators.tallies import explode_token_counts
from aftertaste.plans.lookup import Lookup
from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.sizing import should_use_arrow_batches
from aftertaste.plans.tokens import Tokens


def word_counts(
    df: DataFrame, text: str = "cleaned", count_reviews: bool = False
) -> DataFrame:
    """Return checkpointed (word, n_occurrences) counts for a cleaned text column, optionally with `n_reviews`."""
    if count_reviews:
        grouped = explode_token_counts(df, split_on_spaces(text), "word").groupBy(
            "word"
        )
        return checkpoint(
            grouped.agg(
                F.sum("n").alias("n_occurrences"), F.count("*").alias("n_reviews")
            )
        )
    if should_use_arrow_batches(df):
        grouped = (
            df.select(text)
            .mapInArrow(_count_words_per_batch, "word string, n bigint")
            .groupBy("word")
        )
        return checkpoint(grouped.agg(F.sum("n").alias("n_occurrences")))
    grouped = df.select(F.explode(split_on_spaces(text)).alias("word")).groupBy("word")
    return checkpoint(grouped.agg(F.count("*").alias("n_occurrences")))


def suggest_spellings(words_df: DataFrame, dictionary: SpellingDictionary) -> DataFrame:
    """Given distinct words, return the unknown ones with a suggestion and distance, both null if no term is close."""
    unknown_df = dictionary.unknown(words_df)
    return unknown_df.join(dictionary.nearest(unknown_df), "word", "left")


def find_corrections(
    words_df: DataFrame, dictionary: SpellingDictionary, protected_df: DataFrame
) -> DataFrame:
    """Given distinct words, add the `suggestion` that replaces each one, or null if the word is left unchanged."""
    candidates_df = dictionary.unknown(words_df).join(protected_df, "word", "left_anti")
    return words_df.join(
        dictionary.nearest(candidates_df).drop("distance"), "word", "left"
    )


class Corrector:
    """Applies the output of `find_corrections` to the texts its word counts were computed from."""

    def __init__(self, corrections_df: DataFrame, text: str = "cleaned"):
        self._lookup = Lookup(
            checkpoint(corrections_df), "word", "suggestion", frequency="n_occurrences"
        )
        self._text = text

    def correct(self, df: DataFrame, exclusions: Lookup | None = None) -> DataFrame:
        """Add `corrected_text` and `replaced`, the original words that were replaced, in order and with duplicates.

        Words in `exclusions` are left unchanged. `n_suggested` counts all words with a suggestion, even excluded ones.
        """
        annotated_df = self._mark(df)
        annotated_df = annotated_df.withColumn(
            "n_suggested", F.size(F.array_compact("_suggestions"))
        )
        if exclusions:
            annotated_df = exclusions.apply(
                annotated_df, _misspelled_words(), "_spared"
            )
            accepted_suggestions = F.zip_with(
                "_suggestions",
                "_spared",
                lambda suggestion, exclusion: F.when(exclusion.isNull(), suggestion),
            )
            annotated_df = annotated_df.withColumn(
                "_suggestions", accepted_suggestions
            ).drop("_spared")
        corrected_words = F.zip_with(
            "_words",
            "_suggestions",
            lambda word, suggestion: F.coalesce(suggestion, word),
        )
        output_cols = {
            "corrected_text": F.array_join(corrected_words, " "),
            "replaced": F.array_compact(_misspelled_words()),
        }
        return annotated_df.withColumns(output_cols).drop("_words", "_suggestions")

    def occurrences(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return one row per replaced word in a review: doc_id, word_no (1-based), word, suggestion and `keep_cols`."""
        entries = F.transform(
            F.arrays_zip("_words", "_suggestions"),
            lambda pair, i: F.struct(
                (i + 1).alias("word_no"),
                pair["_words"].alias("word"),
                pair["_suggestions"].alias("suggestion"),
            ),
        )
        corrections = F.filter(entries, lambda entry: entry["suggestion"].isNotNull())
        return self._mark(df).select("doc_id", F.inline(corrections), *keep_cols)

    def _mark(self, df: DataFrame) -> DataFrame:
        words = split_on_spaces(self._text)
        return self._lookup.apply(df, words, "_suggestions").withColumn("_words", words)


def _count_words_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Tokens.of(batch.column(0))
        counts = np.bincount(words.codes, minlength=len(words.strings))
        yield pa.record_batch({"word": words.strings, "n": counts}).filter(counts > 0)


def _misspelled_words() -> Column:
    """Return the `_words` array with null in place of each word that has no suggestion."""
    return F.zip_with(
        "_words",
        "_suggestions",
        lambda word, suggestion: F.when(suggestion.isNotNull(), word),
    )
