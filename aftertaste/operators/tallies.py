"""Count each review's tokens within its row to avoid shuffling all tokens by review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.functions.arrays import count_occurrences


def with_token_counts(
    df: DataFrame, tokens: Column, distinct_col: str, counts_col: str
) -> DataFrame:
    """Add the distinct tokens in ascending order as `distinct_col`, and their counts as `counts_col`."""
    sorted_tokens_df = df.withColumn("_ordered", F.sort_array(tokens)).withColumn(
        distinct_col, F.array_distinct("_ordered")
    )
    return sorted_tokens_df.withColumn(
        counts_col, count_occurrences(F.col("_ordered"), F.col(distinct_col))
    ).drop("_ordered")


def explode_token_counts(
    df: DataFrame, tokens: Column, token_col: str, *keep_cols: str
) -> DataFrame:
    """Return one row per review and distinct token, with the token in `token_col` and its count in `n`."""
    return with_token_counts(df, tokens, token_col, "n").select(
        *keep_cols, F.inline(F.arrays_zip(token_col, "n"))
    )
