"""Derive training labels from annotator votes and human decisions. The first annotator is the primary one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftertaste.functions.replies import RATING_SCALE
from aftertaste.functions.text import strip_semicolons
from aftertaste.operators.votes import rating_column
from aftertaste.plans.ranking import with_row_number, top

ANNOTATORS = ("alpha", "beta")
NEGATIVE, NEUTRAL, POSITIVE = RATING_SCALE


def is_labelled(target_col: str = "target") -> Column:
    return F.col(target_col).isNotNull() & F.col(target_col).isin(0, 1)


def filter_labelled(reviews: DataFrame, target_col: str = "target") -> DataFrame:
    """Return the reviews that have a binary target."""
    return reviews.where(is_labelled(target_col))


def filter_train_split(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("split") == "train")


def select_for_annotation(reviews: DataFrame) -> DataFrame:
    """Return (doc_id, text) of the training reviews for annotation, with trailing semicolons stripped."""
    return filter_train_split(reviews).select(
        "doc_id", strip_semicolons("text").alias("text")
    )


def with_consensus(
    vote_matrix: DataFrame, annotators: Sequence[str] = ANNOTATORS
) -> DataFrame:
    """Add `agreement_score` (the number of distinct votes) and `consensus` (the primary vote if that score is 1)."""
    ratings = [F.col(rating_column(name)) for name in annotators]
    scored = vote_matrix.withColumn(
        "agreement_score", F.size(F.array_distinct(F.array_compact(F.array(*ratings))))
    )
    return scored.withColumn(
        "consensus", F.when(F.col("agreement_score") == 1, ratings[0])
    )


def is_disputed() -> Column:
    return F.col("agreement_score") > 1


def top_vote_combinations(
    vote_matrix: DataFrame, annotators: Sequence[str] = ANNOTATORS, n: int = 10
) -> DataFrame:
    """Return the `n` most frequent vote combinations, treating a missing vote as a distinct value."""
    rating_cols = [rating_column(name) for name in annotators]
    counts = vote_matrix.groupBy(*rating_cols).agg(F.count("*").alias("n_reviews"))
    order_by = [F.desc("n_reviews"), *map(F.asc_nulls_last, rating_cols)]
    return top(counts, n, order_by).select("place", *rating_cols, "n_reviews")


def batch_disputes(
    vote_matrix: DataFrame, annotators: Sequence[str] = ANNOTATORS, batch_size: int = 10
) -> DataFrame:
    """Return the disputed reviews with a zero-based `batch_no` and `slot`, assigned in doc_id order."""
    disputed = (
        with_consensus(vote_matrix, annotators)
        .where(is_disputed())
        .select(*vote_matrix.columns)
    )
    numbered = with_row_number(disputed, ["doc_id"], "_turn", start=0)
    batch_cols = {
        "batch_no": F.expr(f"_turn div {batch_size:d}"),
        "slot": (F.col("_turn") % batch_size).cast("int"),
    }
    return numbered.withColumns(batch_cols).drop("_turn")


def decision_sort_key(target_col: str = "target") -> Column:
    """Build a struct sort key whose maximum is the latest decision, with ties going to the lowest label.

    The key is null if the target is outside the rating scale or `decided_at` is null.
    """
    label = F.col(target_col)
    sort_key = F.struct(
        "decided_at", (-label).alias("lowness"), label.alias("decision")
    )
    return F.when(label.isin(*RATING_SCALE) & F.col("decided_at").isNotNull(), sort_key)


def get_latest_decisions(overrides: DataFrame) -> DataFrame:
    """Return the latest valid decision for each review as (doc_id, decision, decided_at)."""
    valid = overrides.where(F.col("target").isin(*RATING_SCALE))
    latest = valid.groupBy("doc_id").agg(F.max(decision_sort_key()).alias("winner"))
    return latest.select("doc_id", "winner.decision", "winner.decided_at")


def with_vote_labels(
    vote_matrix: DataFrame, annotators: Sequence[str] = ANNOTATORS
) -> DataFrame:
    """Add the three-class `label` derived from votes alone, and its `origin`: votes, undecided or unrated."""
    origin = (
        F.when(is_disputed(), "undecided")
        .when(F.col("consensus").isNotNull(), "votes")
        .otherwise("unrated")
    )
    return with_consensus(vote_matrix, annotators).withColumns(
        {"label": F.col("consensus"), "origin": origin}
    )


def resolve_labels(
    vote_matrix: DataFrame, overrides: DataFrame, annotators: Sequence[str] = ANNOTATORS
) -> DataFrame:
    """Apply `with_vote_labels` and resolve disputes with human decisions. Decisions on other reviews are ignored."""
    joined = with_vote_labels(vote_matrix, annotators).join(
        get_latest_decisions(overrides), "doc_id", "left"
    )
    is_resolved = is_disputed() & F.col("decision").isNotNull()
    resolved_cols = {
        "label": F.when(is_resolved, F.col("decision")).otherwise(F.col("label")),
        "origin": F.when(is_resolved, "human").otherwise(F.col("origin")),
    }
    return joined.withColumns(resolved_cols).drop("decision", "decided_at")


def get_changed_labels(stored_labels: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return the updates that a batch of decisions makes to a stored (doc_id, label, origin, decided_at) table."""
    overridable = stored_labels.where(F.col("origin").isin("undecided", "human"))
    current = overridable.select("doc_id", decision_sort_key("label").alias("standing"))
    supersedes_current = F.col("standing").isNull() | (
        decision_sort_key("decision") > F.col("standing")
    )
    updates = (
        get_latest_decisions(overrides)
        .join(current, "doc_id")
        .where(supersedes_current)
    )
    return updates.select(
        "doc_id",
        F.col("decision").alias("label"),
        F.lit("human").alias("origin"),
        "decided_at",
    )


def binarize(labels: DataFrame, keep_unlabelled: bool = False) -> DataFrame:
    """Add `target` (1 for positive, 0 for negative) and drop other reviews, optionally keeping unlabelled ones."""
    label = F.col("label")
    is_polar = label.isin(NEGATIVE, POSITIVE)
    filtered = labels.where(is_polar | label.isNull() if keep_unlabelled else is_polar)
    return filtered.withColumn("target", (label == POSITIVE).cast("int"))


def compute_label_funnel(labels: DataFrame) -> DataFrame:
    """Count resolved labels by agreement score and outcome, with each group's share of the total."""
    label = F.col("label")
    outcome = (
        F.when(label.isNull(), "unlabelled")
        .when(label == POSITIVE, "positive")
        .when(label == NEUTRAL, "neutral")
        .when(label == NEGATIVE, "negative")
        .otherwise("out_of_range")
    )
    counts = labels.groupBy("agreement_score", outcome.alias("outcome")).agg(
        F.count("*").alias("n_reviews")
    )
    # The unpartitioned window is safe: it covers at most five aggregated rows per score.
    return counts.withColumn(
        "share", F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy())
    )


def count_classes(reviews: DataFrame, target_col: str = "target") -> tuple[int, int]:
    """Return the number of reviews with target 0 and with target 1."""
    return tuple(
        reviews.agg(
            *(F.count_if(F.col(target_col) == label) for label in (0, 1))
        ).first()
    )


def majority_class(class_counts: tuple[int, int]) -> int:
    """Return the more frequent class, or 0 on a tie."""
    return int(class_counts[1] > class_counts[0])


def compute_balanced_weights(class_counts: tuple[int, int]) -> tuple[float, float]:
    """Return per-class sample weights that balance the classes while preserving the total weight."""
    n_classes = sum(count > 0 for count in class_counts)
    return tuple(
        sum(class_counts) / (n_classes * count) if count else 0.0
        for count in class_counts
    )


def weight_column(weights: tuple[float, float], target_col: str = "target") -> Column:
    return F.when(F.col(target_col) == 0, weights[0]).when(
        F.col(target_col) == 1, weights[1]
    )
