"""Simulate a labelling job crash to measure the cost of recovery on a given cluster and storage system."""

from collections.abc import Mapping
from dataclasses import replace
from itertools import count
from typing import Any

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.jobs.labelling import label_reviews
from aftertaste.jobs.workspace import Workspace
from aftertaste.operators.annotate import ClientPanel
from aftertaste.operators.clients import (
    CALLS_PER_SAVE,
    REQUESTS_PER_TASK,
    Annotator,
    Client,
    Pacing,
)
from aftertaste.operators.labels import filter_train_split
from aftertaste.operators.votes import VOTE_KEY_COLUMNS, unpivot_ratings
from aftertaste.plans.scratch import create_scratch_dir
from aftertaste.plans.sizing import compute_num_partitions
from aftertaste.sources import storage
from aftertaste.sources.journal import (
    JournalWriter,
    is_pyarrow_accessible,
    read_journal_entries,
)

# Partitions are sized so that each task saves about this many times before the crash, given enough reviews.
_SAVES_BEFORE_CRASH = 10


class SimulatedCrash(BaseException):
    """Fails a task immediately. Not an `Exception`, so it is not handled as a client error and triggers no save."""


def simulate_crash_recovery(
    reviews: DataFrame,
    registry: Mapping[str, Annotator],
    workspace: Workspace,
    calls_per_save: int = CALLS_PER_SAVE,
) -> DataFrame:
    """Label the training reviews in an empty workspace, crashing halfway through and resuming in a second run.

    Returns the `rating` per review and `annotator`, with its `origin`: 'saved' by the first run, 'resumed' by the
    second, or 'missing'. `n_calls` is counted at the clients, independently of the vote store. `n_interrupted` is the
    number of tasks running at the time of the crash, each of which wasted at most `calls_per_save` calls.
    """
    spark = workspace.spark
    store = workspace["votes"]
    names = list(registry)
    call_log_dir = create_scratch_dir(spark, "meter")
    n_reviews = filter_train_split(reviews).count()
    if not is_pyarrow_accessible(
        call_log_uri := storage.qualify_path(spark, call_log_dir)
    ):
        raise ValueError(
            f"Calls cannot be counted in {call_log_uri}, which PyArrow cannot open"
        )
    n_tasks = compute_num_partitions(
        spark, n_reviews, _SAVES_BEFORE_CRASH * calls_per_save, REQUESTS_PER_TASK
    )
    pacing = Pacing(attempts=1, max_tasks=n_tasks, calls_per_save=calls_per_save)

    def run_labelling(crash_on_call: int | None) -> DataFrame:
        clients = {
            name: with_call_logging(registry[name], call_log_uri, crash_on_call)
            for name in names
        }
        return label_reviews(
            reviews, ClientPanel(clients, names, pacing), workspace, passes_per_run=1
        )

    def read_call_log() -> DataFrame:
        return read_journal_entries(
            spark, call_log_dir, "doc_id bigint, annotator string"
        )

    try:
        run_labelling(crash_on_call=n_reviews // (2 * n_tasks) + 1)
    except Exception:
        # Spark reports task failures in many ways, so check the call log to confirm that the crash was simulated.
        if read_call_log().where("last").isEmpty():
            raise
    n_interrupted = store.recover()
    saved_votes = (
        store.read()
        .dropna(subset="rating")
        .select(*VOTE_KEY_COLUMNS, F.lit("saved").alias("origin"))
    )
    votes = unpivot_ratings(run_labelling(crash_on_call=None), names)

    call_counts = (
        read_call_log()
        .select(F.inline("rows"))
        .groupBy(*VOTE_KEY_COLUMNS)
        .agg(F.count("*").cast("int").alias("n_calls"))
    )
    origin = F.coalesce(
        "origin", F.when(F.col("rating").isNull(), "missing").otherwise("resumed")
    ).alias("origin")
    joined = (
        votes.join(saved_votes, VOTE_KEY_COLUMNS, "left")
        .join(call_counts, VOTE_KEY_COLUMNS, "left")
        .fillna(0, "n_calls")
    )
    return joined.select(
        *VOTE_KEY_COLUMNS,
        "rating",
        origin,
        "n_calls",
        F.lit(n_interrupted).alias("n_interrupted"),
    )


def with_call_logging(
    annotator: Annotator, uri: str, crash_on_call: int | None = None
) -> Annotator:
    """Wrap the annotator so that every call is immediately logged under `uri`.

    If `crash_on_call` is set, each task fails on that call to this annotator (1-based), and on every Spark retry.
    """

    def connect() -> Client:
        if crash_on_call and TaskContext.get().attemptNumber():
            raise SimulatedCrash
        client = annotator.connect()
        call_log = JournalWriter(uri)
        call_counter = count(1)

        def call(request: Mapping[str, Any]):
            should_crash = next(call_counter) == crash_on_call
            call_log.save(
                [{name: request[name] for name in VOTE_KEY_COLUMNS}], last=should_crash
            )
            if should_crash:
                raise SimulatedCrash
            return client(request)

        return call

    return replace(annotator, connect=connect)
