"""Derive votes from the annotator call log. A vote is the earliest non-null rating for a (review, annotator) pair.

All aggregations reduce map-side first, so a heavily requested review contributes only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.functions.replies import parse_rating, extract_reply, is_successful
from aftertaste.plans.joins import join_preserving_partitioning, salted_join
from aftertaste.plans.once import with_pinned_column
from aftertaste.plans.ranking import top
from aftertaste.plans.scratch import checkpoint

VOTE_KEY_COLUMNS = ["doc_id", "annotator"]
CALL_ORDER = ["called_at", "call_id"]


def rating_column(annotator: str) -> str:
    return f"rating_{annotator}"


def parse_calls(calls_df: DataFrame) -> DataFrame:
    """Replace each call's body with its `reply`, its `rating`, and an `outcome` that explains any missing rating."""
    outcome = (
        F.when(~is_successful(F.col("status")), "failed")
        .when(F.col("reply").isNull(), "malformed")
        .when(F.col("rating").isNull(), "unreadable")
        .otherwise("rated")
    )
    replies_df = with_pinned_column(
        calls_df, "reply", extract_reply(F.col("status"), F.col("body"))
    ).drop("body")
    return replies_df.withColumn("rating", parse_rating(F.col("reply"))).withColumn(
        "outcome", outcome
    )


def parse_annotator_calls(calls_df: DataFrame, annotators: Sequence[str]) -> DataFrame:
    """Filter the calls to the given annotators and parse them."""
    return parse_calls(calls_df.where(F.col("annotator").isin(*annotators)))


def timed_vote(annotator: str | None = None) -> Column:
    """Return a parsed call as a struct whose minimum is the vote, or null if unrated or from another annotator."""
    is_eligible = F.col("rating").isNotNull()
    if annotator is not None:
        is_eligible &= F.col("annotator") == annotator
    return F.when(is_eligible, F.struct(*CALL_ORDER, "rating"))


def get_first_votes(parsed_df: DataFrame) -> DataFrame:
    """Return the earliest rated call per review and annotator. Safe to reapply to its own output."""
    earliest_df = (
        parsed_df.dropna(subset="rating")
        .groupBy(*VOTE_KEY_COLUMNS)
        .agg(F.min(timed_vote()).alias("vote"))
    )
    return earliest_df.select(*VOTE_KEY_COLUMNS, "vote.*")


def build_vote_matrix(
    reviews_df: DataFrame, calls_df: DataFrame, annotators: Sequence[str]
) -> DataFrame:
    """Add a rating column per annotator to the reviews, null where there is no vote."""
    ratings = (
        F.min(timed_vote(name))["rating"].alias(rating_column(name))
        for name in annotators
    )
    return reviews_df.join(
        parse_annotator_calls(calls_df, annotators).groupBy("doc_id").agg(*ratings),
        "doc_id",
        "left",
    )


def unpivot_ratings(rated_df: DataFrame, annotators: Sequence[str]) -> DataFrame:
    """Unpivot the rating columns into (doc_id, annotator, rating) rows, including null ratings."""
    columns = [F.col(rating_column(name)).alias(name) for name in annotators]
    return rated_df.unpivot("doc_id", columns, "annotator", "rating")


def with_rating_columns(reviews_df: DataFrame, annotators: Sequence[str]) -> DataFrame:
    """Add a null rating column for each annotator that does not have one yet."""
    missing_cols = [
        column
        for column in map(rating_column, annotators)
        if column not in reviews_df.columns
    ]
    return reviews_df.withColumns(
        {column: F.lit(None).cast("int") for column in missing_cols}
    )


def fill_ratings(
    reviews_df: DataFrame,
    votes_df: DataFrame,
    annotators: Sequence[str],
    join_keys: list[str],
) -> DataFrame:
    """Fill nulls in the reviews' rating columns from the (annotator, rating) rows that match on `join_keys`."""
    by_annotator = (
        F.min(F.when(F.col("annotator") == name, F.col("rating")))
        for name in annotators
    )
    pivoted_df = (
        votes_df.repartition(join_keys[0])
        .groupBy(*join_keys)
        .agg(F.array(*by_annotator).alias("_votes"))
    )
    columns = map(rating_column, annotators)
    filled_cols = {
        column: F.coalesce(column, F.col("_votes")[i])
        for i, column in enumerate(columns)
    }
    joined_df = join_preserving_partitioning(
        with_rating_columns(reviews_df, annotators),
        pivoted_df,
        join_keys[0],
        join_keys[1:],
    )
    return joined_df.withColumns(filled_cols).drop("_votes")


def get_first_attempts(parsed_df: DataFrame, n: int) -> DataFrame:
    """Return each pair's first `n` distinct calls, enough to replay `n` attempts, with a 1-based `attempt` number."""
    return top(parsed_df.distinct(), n, CALL_ORDER, VOTE_KEY_COLUMNS).withColumnRenamed(
        "place", "attempt"
    )


def replay_until_rated(parsed_df: DataFrame) -> DataFrame:
    """Return each pair's first `rating` and `n_calls`, the distinct calls up to and including it (all if unrated)."""
    calls_df = checkpoint(parsed_df.select(*VOTE_KEY_COLUMNS, *CALL_ORDER, "rating"))
    votes_df = (
        calls_df.dropna(subset="rating")
        .groupBy(*VOTE_KEY_COLUMNS)
        .agg(F.min(timed_vote()).alias("vote"))
    )
    failures_df = salted_join(
        calls_df.where(F.col("rating").isNull()).distinct(),
        votes_df,
        VOTE_KEY_COLUMNS,
        ["call_id"],
        how="left",
    )
    prior_failures_df = failures_df.where(
        F.col("vote").isNull() | (F.struct(*CALL_ORDER, "rating") < F.col("vote"))
    )
    replayed_df = votes_df.unionByName(prior_failures_df.select(*votes_df.columns))
    return replayed_df.groupBy(*VOTE_KEY_COLUMNS).agg(
        F.max("vote.rating").alias("rating"), F.count("*").alias("n_calls")
    )
