"""Build the training tables and the model inputs: processed text and five numeric features. No fitting is required."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.functions.sentiment import (
    batched_compound_score,
    compound_score,
    sentiment_tokens,
)
from aftertaste.functions.text import (
    batched_n_words,
    batched_number_flags,
    has_number,
    has_rating_number,
    lowered,
    n_words,
    or_empty,
)
from aftertaste.operators.normalize import light_clean, normalize, with_number_flags
from aftertaste.operators.resources import Resources
from aftertaste.plans.lookup import Lookup
from aftertaste.plans.once import pin_columns
from aftertaste.plans.sizing import should_use_arrow_batches
from aftertaste.plans.together import run_concurrently

NUMERIC_FEATURES = (
    "has_number",
    "has_rating_number",
    "text_length",
    "n_tokens",
    "sentiment",
)
TEXT_METRICS = ("text_length", "n_tokens", "sentiment")


def with_sentiment(df: DataFrame, lexicon: Lookup, text: str = "text") -> DataFrame:
    """Add a `sentiment` score from -1 to 1, with rules for capitals, boosters, negation, contrast and punctuation."""
    if lexicon.is_inline and should_use_arrow_batches(df):
        return _with_arrow_columns(
            df, [text], {"sentiment": batched_compound_score(text, lexicon.as_dict())}
        )
    tokenized = df.withColumn("_tokens", sentiment_tokens(text))
    tokenized = tokenized.withColumn("_lowered", F.transform("_tokens", lowered))
    score = compound_score(text, "_tokens", "_lowered", "_entries")
    scored = lexicon.apply(tokenized, F.col("_lowered"), "_entries").withColumn(
        "sentiment", score
    )
    return scored.drop("_tokens", "_lowered", "_entries")


def with_text_metrics(df: DataFrame, lexicon: Lookup, text: str = "text") -> DataFrame:
    """Add the `TEXT_METRICS` for a text column: length in code points, token count and sentiment."""
    if lexicon.is_inline and should_use_arrow_batches(df):
        return _with_arrow_columns(df, [text], _batched_text_metrics(text, lexicon))
    with_lengths = df.withColumns(
        {"text_length": F.length(or_empty(text)), "n_tokens": n_words(text)}
    )
    return with_sentiment(with_lengths, lexicon, text)


def preprocess(reviews: DataFrame, resources: Resources) -> DataFrame:
    """Add the number flags, `final_text` for word-based models and `light_text` for encoders."""
    normalized = normalize(with_number_flags(reviews), resources)
    return normalized.withColumn("light_text", light_clean("text", resources.emoji))


def enrich(preprocessed: DataFrame, resources: Resources) -> DataFrame:
    """Merge phrases, replacing `final_text` with `final_text_enriched`, and add the `TEXT_METRICS`.

    Length and sentiment are computed before merging, and the token count after.
    """
    resources.prepare("phrase_rules", "lexicon")
    merged = resources.phrase_rules.merge(
        preprocessed, "final_text", "final_text_enriched"
    )
    with_metrics = with_text_metrics(merged, resources.lexicon, "final_text")
    return with_metrics.withColumn("n_tokens", n_words("final_text_enriched")).drop(
        "final_text"
    )


def word_features(
    reviews: DataFrame, resources: Resources, text: str = "text"
) -> DataFrame:
    """Add `processed_text`, normalised and with phrases merged, and the `NUMERIC_FEATURES`.

    Sentiment is computed on the processed text, so negators removed as stopwords do not affect it.
    """
    normalized, _ = run_concurrently(
        reviews.sparkSession,
        lambda: normalize(reviews, resources, text, "processed_text"),
        lambda: resources.prepare("phrase_rules", "lexicon"),
    )
    return _with_numeric_features(
        resources.phrase_rules.merge(normalized, "processed_text", "processed_text"),
        resources,
        text,
    )


def light_features(
    reviews: DataFrame, resources: Resources, text: str = "text"
) -> DataFrame:
    """Add a lightly cleaned `processed_text` and the `NUMERIC_FEATURES`."""
    resources.prepare("emoji", "lexicon")
    return _with_numeric_features(
        reviews.withColumn("processed_text", light_clean(text, resources.emoji)),
        resources,
        text,
    )


def _with_numeric_features(df: DataFrame, resources: Resources, text: str) -> DataFrame:
    if resources.lexicon.is_inline and should_use_arrow_batches(df):
        flags = {
            name: flag.cast("int") for name, flag in batched_number_flags(text).items()
        }
        feature_cols = flags | _batched_text_metrics(
            "processed_text", resources.lexicon
        )
        return _with_arrow_columns(df, sorted({text, "processed_text"}), feature_cols)
    flags = {
        "has_number": has_number(text).cast("int"),
        "has_rating_number": has_rating_number(text).cast("int"),
    }
    return with_text_metrics(df.withColumns(flags), resources.lexicon, "processed_text")


def _batched_text_metrics(text: str, lexicon: Lookup) -> dict[str, Column]:
    sentiment = batched_compound_score(text, lexicon.as_dict())
    return {
        "text_length": F.length(or_empty(text)),
        "n_tokens": batched_n_words(text),
        "sentiment": sentiment,
    }


def _with_arrow_columns(
    df: DataFrame, text_cols: list[str], columns: dict[str, Column]
) -> DataFrame:
    """Add `columns` computed from `text_cols` by Arrow UDFs, which share a Python worker and are evaluated once."""
    return pin_columns(pin_columns(df, *text_cols).withColumns(columns), *columns)
