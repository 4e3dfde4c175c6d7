"""Data profiling and data quality checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftertaste.functions.text import is_blank, split_on_spaces
from aftertaste.operators.normalize import remove_stopwords, with_cleaned_text
from aftertaste.operators.resources import Resources
from aftertaste.plans.once import with_pinned_column
from aftertaste.plans.ranking import with_row_number, top
from aftertaste.plans.scratch import checkpoint


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and non-null count, computed in a single pass."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(df[name]).alias("n_filled"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def value_counts(
    df: DataFrame, attributes: Mapping[str, Column], within: Sequence[str] = ()
) -> DataFrame:
    """Return the count and share of each non-null value of low-cardinality attributes, such as flags and classes."""
    values = F.array(*(value.cast("string") for value in attributes.values())).alias(
        "attribute_value"
    )
    combinations = df.groupBy(*within, values).count()
    names = F.array(*map(F.lit, attributes)).alias("attribute")
    unpivoted = combinations.select(
        *within, "count", F.inline(F.arrays_zip(names, "attribute_value"))
    )
    grouped = unpivoted.dropna(subset="attribute_value").groupBy(
        *within, "attribute", "attribute_value"
    )
    counts = grouped.agg(F.sum("count").alias("n_reviews"))
    total = F.sum("n_reviews").over(Window.partitionBy(*within, "attribute"))
    return counts.withColumn("share", F.col("n_reviews") / total)


def find_missing_text(reviews: DataFrame, resources: Resources) -> DataFrame:
    """Return reviews with no usable text, with a `reason` for the preprocessing step at which it became empty."""
    resources.prepare("emoji", "stopwords")
    cleaned = with_cleaned_text(reviews, resources.emoji)
    without_stopwords = remove_stopwords(
        cleaned, split_on_spaces("cleaned"), resources.stopwords, "_remaining"
    )
    reason = (
        F.when(F.col("text").isNull(), "null_text")
        .when(is_blank("text"), "blank")
        .when(F.col("cleaned") == "", "no_words")
        .when(F.size("_remaining") == 0, "only_stopwords")
    )
    return (
        with_pinned_column(without_stopwords, "reason", reason)
        .dropna(subset="reason")
        .select(*reviews.columns, "reason")
    )


def select_spot_check_rows(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Return all rows, or the first `limit`, for manual review, with their row number by `doc_id` in `place`."""
    if limit is None:
        return with_row_number(checkpoint(df), ["doc_id"], "place")
    return top(df, limit, ["doc_id"]).withColumn("place", F.col("place").cast("bigint"))
