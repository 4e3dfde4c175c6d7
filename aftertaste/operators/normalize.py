"""Normalize raw text for model input: cleaning, spelling correction, lemmatization and stopword removal."""

import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.functions.emoji import EmojiNames
from aftertaste.functions.text import (
    Text,
    collapse_spaces,
    remove_digits_and_punctuation,
    has_number,
    has_rating_number,
    is_ascii,
    lowered,
    or_empty,
    split_on_spaces,
    clean_non_ascii,
    tokenise_with_exclamations,
)
from aftertaste.operators.resources import Resources
from aftertaste.operators.spelling import Corrector, find_corrections, word_counts
from aftertaste.plans.lookup import Lookup
from aftertaste.plans.once import pin_columns
from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.sizing import measure_size_bytes, should_use_arrow_batches
from aftertaste.plans.term_index import find_sorted_indices
from aftertaste.plans.together import run_concurrently
from aftertaste.plans.tokens import SEPARATOR, Tokens

# For a small corpus, word replacements are inlined in the query plan up to INLINE_BYTES. Otherwise they are broadcast
# up to BROADCAST_BYTES; above that, rare words are resolved with a join.
INLINE_BYTES, BROADCAST_BYTES = 2 << 20, 128 << 20

_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_DIGITS_AND_PUNCTUATION = bytes(range(128)).translate(
    None, f"{string.ascii_letters}{string.whitespace}_!".encode()
)


def clean_text(text: Text, emoji: EmojiNames) -> Column:
    """Clean text for word-based models.

    Lowercase it, replace emoji with names, remove digits and punctuation except '!' and '_', and collapse whitespace.
    """
    return collapse_spaces(
        remove_digits_and_punctuation(emoji.spell_out(lowered(text)))
    )


def light_clean(text: Text, emoji: EmojiNames) -> Column:
    """Replace emoji with names and collapse whitespace for encoder input, preserving case, digits and punctuation."""
    return collapse_spaces(emoji.spell_out(text))


def with_cleaned_text(
    rows: DataFrame, emoji: EmojiNames, text: str = "text"
) -> DataFrame:
    """Add `cleaned`, the result of `clean_text`.

    On a large corpus, ASCII characters are handled by a byte translation table and the rest by regular expressions.
    """
    if not should_use_arrow_batches(rows):
        return rows.withColumn("cleaned", clean_text(text, emoji))

    @F.arrow_udf("string")
    def clean_ascii(texts: pa.Array) -> pa.Array:
        joined = SEPARATOR.join(texts.to_numpy(zero_copy_only=False)).translate(
            _WHITESPACE_TO_SPACE, _DIGITS_AND_PUNCTUATION
        )
        while b"  " in joined:
            joined = joined.replace(b"  ", b" ")
        return pc.ascii_trim_whitespace(
            pa.array(joined.split(SEPARATOR), pa.string(), size=len(texts))
        )

    is_plain_ascii = is_ascii(text) & ~emoji.possible(or_empty(text))
    precleaned = F.when(is_plain_ascii, lowered(text)).otherwise(
        clean_non_ascii(emoji.spell_out(lowered(text)))
    )
    return pin_columns(
        rows.withColumn("cleaned", precleaned.cast("binary")), "cleaned"
    ).withColumn("cleaned", clean_ascii("cleaned"))


def with_number_flags(rows: DataFrame, text: str = "text") -> DataFrame:
    return rows.withColumns(
        {"has_number": has_number(text), "has_rating_number": has_rating_number(text)}
    )


def clean_and_count_words(
    rows: DataFrame,
    resources: Resources,
    text: str = "text",
    count_reviews: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with `cleaned` added, and that column's `word_counts`. Prepare the dictionary concurrently."""

    def clean_and_count() -> tuple[DataFrame, DataFrame]:
        cleaned = with_cleaned_text(rows, resources.emoji, text)
        return cleaned, word_counts(cleaned, count_reviews=count_reviews)

    return run_concurrently(
        rows.sparkSession, clean_and_count, lambda: resources.dictionary
    )[0]


def correct_spelling(
    rows: DataFrame, resources: Resources, text: str = "text", keep_text: bool = True
) -> DataFrame:
    """Clean and spell-correct the text, skipping protected words. Add the columns of `Corrector.correct`."""
    cleaned, words = clean_and_count_words(rows, resources, text)
    corrector = Corrector(
        find_corrections(words, resources.dictionary, resources.protected)
    )
    return corrector.correct(cleaned if keep_text else cleaned.drop(text))


def lemmatize(rows: DataFrame, tokens: Column, lemmas: Lookup, into: str) -> DataFrame:
    """Add `into`: the tokens with each form in `lemmas` replaced by its lemma, in one pass and ignoring context."""
    return lemmas.apply(rows, tokens, into, lambda form, lemma: F.coalesce(lemma, form))


def remove_stopwords(
    rows: DataFrame, tokens: Column, stopwords: Lookup, into: str
) -> DataFrame:
    """Add `into`: the tokens that do not exactly match a stopword, preserving order and duplicates."""
    masked = stopwords.apply(
        rows, tokens, into, lambda token, match: F.when(match.isNull(), token)
    )
    return masked.withColumn(into, F.array_compact(into))


def normalize(
    rows: DataFrame, resources: Resources, text: str = "text", into: str = "final_text"
) -> DataFrame:
    """Add `into`: the text after cleaning, spelling correction, lemmatization and stopword removal.

    The last three steps are context-independent, so they run on the distinct words of the corpus. Each token in
    the texts then needs only a single lookup.
    """
    (cleaned, words), _ = run_concurrently(
        rows.sparkSession,
        lambda: clean_and_count_words(rows, resources, text),
        lambda: resources.prepare("lemmas", "stopwords"),
    )
    forms = checkpoint(_build_normalized_forms(words, resources))
    replacements = forms.select("word", "form").dropna()
    size_bytes = measure_size_bytes(replacements)
    use_arrow = should_use_arrow_batches(rows)
    if size_bytes <= BROADCAST_BYTES and (use_arrow or size_bytes > INLINE_BYTES):
        # With no `pin_columns` between the two UDFs, a single Python worker both cleans and rewrites each batch.
        source = cleaned if use_arrow else pin_columns(cleaned, "cleaned")
        return pin_columns(
            source.withColumn(
                into, _apply_normalized_forms("cleaned", replacements)
            ).drop("cleaned"),
            into,
        )
    lookup = Lookup(forms, "word", "form", frequency="n_occurrences")
    rewritten = lookup.apply(
        cleaned,
        split_on_spaces("cleaned"),
        into,
        lambda word, form: F.coalesce(form, word),
    )
    return rewritten.withColumn(into, F.array_join(F.array_remove(into, ""), " ")).drop(
        "cleaned"
    )


def _apply_normalized_forms(cleaned: str, replacements: DataFrame) -> Column:
    """Apply the word `replacements` to the cleaned text row by row, without materializing or shuffling reviews."""
    sorted_table = replacements.toArrow().sort_by("word")
    broadcast = replacements.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in sorted_table.columns]
    )

    @F.arrow_udf("string")
    def replace_words(texts: pa.Array) -> pa.Array:
        (sorted_words, forms), tokens = broadcast.value, Tokens.of(texts)
        indices = find_sorted_indices(sorted_words, tokens.strings)
        replaced = pc.coalesce(
            forms.take(pa.array(indices, mask=indices < 0)), tokens.strings
        )
        return pc.binary_join(
            tokens.rewritten(replaced).at_least(1).lists(),
            pa.scalar(" ", replaced.type),
        )

    return replace_words(cleaned)


def _build_normalized_forms(words: DataFrame, resources: Resources) -> DataFrame:
    """Map each word to its normalized `form` of zero or more tokens, or to null if the word is unchanged."""
    forms = find_corrections(words, resources.dictionary, resources.protected)
    forms = lemmatize(
        forms,
        tokenise_with_exclamations(F.coalesce("suggestion", "word")),
        resources.lemmas,
        "tokens",
    )
    forms = remove_stopwords(forms, F.col("tokens"), resources.stopwords, "tokens")
    forms = forms.withColumn("form", F.array_join("tokens", " "))
    return forms.select(
        "word",
        "n_occurrences",
        F.when(F.col("form") != F.col("word"), F.col("form")).alias("form"),
    )
