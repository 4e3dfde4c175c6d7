"""Queries that build training labels from annotator responses and manual overrides."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.jobs import drill, ingestion, labelling
from aftertaste.jobs.workspace import Workspace
from aftertaste.operators import labels, votes
from aftertaste.operators.annotate import (
    ClientPanel,
    LogPanel,
    Panel,
    replay_with_retry,
)
from aftertaste.operators.clients import CALLS_PER_SAVE, Annotator, Pacing
from aftertaste.operators.labels import ANNOTATORS
from aftertaste.operators.offline_annotators import build_offline_annotators
from aftertaste.plans.shares import split_by_hash
from aftertaste.sources.catalog import Catalog

CALLED_ANNOTATORS = (*ANNOTATORS, "gamma")
REGISTERED_ANNOTATORS = (*CALLED_ANNOTATORS, "delta")


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the reply and rating from each annotator response, with the failure reason if there is no rating."""
    parsed = votes.parse_calls(Catalog(spark, data_dir).calls())
    return parsed.select(
        "call_id", "doc_id", "annotator", "reply", "rating", "outcome"
    ).distinct()


def vote_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per training review, with a rating column for each registered annotator."""
    return _build_train_vote_matrix(
        Catalog(spark, data_dir), REGISTERED_ANNOTATORS
    ).drop("text")


def annotate_with_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call both offline annotators once per review and store each reply or error."""
    inputs = Catalog(spark, data_dir)
    vote_store = Workspace.scratch(spark)["votes"]
    labelling.annotate_until_done(
        inputs.texts(), _build_offline_panel(inputs), vote_store, max_passes=1
    )
    return vote_store.read().select(
        "doc_id",
        "annotator",
        "reply",
        "rating",
        F.col("error").isNotNull().alias("failed"),
    )


def annotate_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the call log with up to three attempts per review and annotator, and report the attempt counts."""
    inputs = Catalog(spark, data_dir)
    responses = replay_with_retry(
        labels.select_for_annotation(inputs.texts()), inputs.calls(), CALLED_ANNOTATORS
    )
    return responses.select("doc_id", "annotator", "attempts", "rating", "last_status")


def annotate_resume(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 4, 1)
) -> DataFrame:
    """Replay the call log up to `cutoff_date`, then resume from the vote store, requesting only missing ratings."""
    inputs = Catalog(spark, data_dir)
    vote_store = Workspace.scratch(spark)["votes"]
    reviews = labels.select_for_annotation(inputs["reviews"])
    before_cutoff = F.col("called_at") < F.lit(cutoff_date.isoformat()).cast(
        "timestamp_ntz"
    )
    first_run = labelling.resume_from_log(
        reviews, inputs.calls().where(before_cutoff), ANNOTATORS, vote_store
    )
    second_run = labelling.resume_from_log(
        reviews, inputs.calls().where(~before_cutoff), ANNOTATORS, vote_store
    )
    origin = F.when(F.col("rating").isNull(), "missing").otherwise("resumed")
    saved = first_run.dropna(subset="rating").select(
        *votes.VOTE_KEY_COLUMNS, "rating", F.lit("saved"), F.lit(0)
    )
    resumed = second_run.select(*votes.VOTE_KEY_COLUMNS, "rating", origin, "attempts")
    return saved.union(resumed).toDF(
        "doc_id", "annotator", "rating", "origin", "n_new_calls"
    )


def annotate_until_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run up to ten labelling passes until no rating is missing, and report the remaining count after each pass."""
    inputs = Catalog(spark, data_dir)
    vote_store = Workspace.scratch(spark)["votes"]
    labelling.annotate_until_done(
        labels.select_for_annotation(inputs["reviews"]),
        _build_log_panel(inputs),
        vote_store,
    )
    return labelling.pass_report(vote_store, ANNOTATORS)


def label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every training review with two annotators, checkpointing progress, and write the labelled table."""
    inputs = Catalog(spark, data_dir)
    return labelling.label_reviews(
        inputs["reviews"], _build_log_panel(inputs), Workspace.scratch(spark)
    )


def label_with_crash_recovery(
    spark: SparkSession,
    data_dir: str,
    registry: Mapping[str, Annotator] | None = None,
    calls_per_save: int = CALLS_PER_SAVE,
) -> DataFrame:
    """Label the training reviews with a simulated crash and recovery, and count the duplicate billed calls."""
    inputs = Catalog(spark, data_dir)
    registry = registry or build_offline_annotators(inputs["sentiment_lexicon"])
    return drill.simulate_crash_recovery(
        inputs["reviews"], registry, Workspace.scratch(spark), calls_per_save
    )


def relabel_after_delivery(
    spark: SparkSession, data_dir: str, panel: Panel | None = None
) -> DataFrame:
    """Rate the stored reviews, upsert the delivered files, and annotate again only where the current text is unrated."""
    inputs = Catalog(spark, data_dir)
    workspace = Workspace.scratch(spark)
    panel = panel or _build_offline_panel(inputs)
    ingestion.init_review_table(inputs.texts(), workspace)
    labelling.label_stored_reviews(panel, workspace, passes_per_run=1)
    merge_actions = ingestion.merge_delivery(inputs["review_lines"], workspace).select(
        "doc_id", "merge_action"
    )
    rated = labelling.label_stored_reviews(panel, workspace, passes_per_run=1)

    call_counts = (
        workspace["votes"]
        .read()
        .groupBy(*votes.VOTE_KEY_COLUMNS)
        .agg(F.count("*").cast("int").alias("n_calls"))
    )
    origin = (
        F.when(F.col("merge_action") == "inserted", "new")
        .when(F.col("merge_action") == "updated", "edited")
        .when(F.col("n_calls") > 1, "retried")
        .otherwise("saved")
    )
    ratings = (
        votes.unpivot_ratings(rated, panel.names)
        .join(merge_actions, "doc_id")
        .join(call_counts, votes.VOTE_KEY_COLUMNS)
    )
    return ratings.select(
        *votes.VOTE_KEY_COLUMNS, "rating", origin.alias("origin"), "n_calls"
    )


def vote_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent combinations of the two annotators' votes."""
    return labels.top_vote_combinations(
        _build_train_vote_matrix(Catalog(spark, data_dir))
    )


def consensus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training review's agreement score, and the primary annotator's vote where there is no conflict."""
    return labels.with_consensus(
        _build_train_vote_matrix(Catalog(spark, data_dir))
    ).select("doc_id", "agreement_score", "consensus")


def dispute_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the reviews with conflicting votes for manual adjudication, in batches of ten."""
    queue = labels.batch_disputes(_build_train_vote_matrix(Catalog(spark, data_dir)))
    return queue.select(
        "doc_id", "batch_no", "slot", "text", *map(votes.rating_column, ANNOTATORS)
    )


def merge_overrides(
    spark: SparkSession, data_dir: str, n_batches: int = 2
) -> DataFrame:
    """Upsert the manual overrides into the three-class label table in several out-of-order batches."""
    inputs = Catalog(spark, data_dir)
    workspace = Workspace.scratch(spark)
    labelling.start_label_table(_build_train_vote_matrix(inputs), workspace)
    for batch in split_by_hash(
        inputs["label_overrides"], n_batches, "doc_id", "decided_at"
    ):
        labelling.merge_decisions(batch, workspace)
    return (
        workspace["labels"]
        .read()
        .select(
            "doc_id", "label", "origin", F.to_date("decided_at").alias("decided_on")
        )
    )


def reconcile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final binary training labels from the votes, resolving disputes with the manual overrides."""
    inputs = Catalog(spark, data_dir)
    return labelling.reconcile_labels(
        _build_train_vote_matrix(inputs),
        inputs["label_overrides"],
        Workspace.scratch(spark),
    )


def label_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training reviews by annotator agreement and final label outcome, including neutral and unlabelled."""
    inputs = Catalog(spark, data_dir)
    return labels.compute_label_funnel(
        labels.resolve_labels(
            _build_train_vote_matrix(inputs), inputs["label_overrides"]
        )
    )


def _build_train_vote_matrix(
    inputs: Catalog, annotators: tuple[str, ...] = ANNOTATORS
) -> DataFrame:
    return votes.build_vote_matrix(
        labels.select_for_annotation(inputs["reviews"]), inputs.calls(), annotators
    )


def _build_offline_panel(inputs: Catalog) -> ClientPanel:
    registry = build_offline_annotators(inputs["sentiment_lexicon"])
    return ClientPanel(registry, list(registry), Pacing(attempts=1))


def _build_log_panel(inputs: Catalog) -> LogPanel:
    return LogPanel(inputs.calls(), ANNOTATORS, labelling.MAX_PASSES)
