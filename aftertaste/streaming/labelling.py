"""Streaming jobs that compute votes, labels and annotator health from annotator calls and manual label overrides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aftertaste.functions.replies import THROTTLED_STATUS
from aftertaste.operators.labels import ANNOTATORS, decision_sort_key
from aftertaste.operators.votes import (
    VOTE_KEY_COLUMNS,
    parse_annotator_calls,
    get_first_votes,
    parse_calls,
    timed_vote,
)
from aftertaste.streaming.feed import StreamingJob

_VOTE_SCHEMA = "struct<called_at: timestamp_ntz, call_id: bigint, rating: int>"
_DECISION_SCHEMA = "struct<decided_at: timestamp_ntz, lowness: int, decision: int>"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class VoteJob(StreamingJob):
    """Keeps the earliest vote per review and annotator from a stream of calls, even if that call arrives late."""

    schema = "doc_id bigint, annotator string, rating int, call_id bigint, called_at timestamp_ntz"
    key = VOTE_KEY_COLUMNS

    def digest(self, batch_df: DataFrame) -> DataFrame:
        return get_first_votes(parse_calls(batch_df))

    def merge(self, df: DataFrame) -> DataFrame:
        return get_first_votes(df)


class LabelJob(StreamingJob):
    """Resolves each review's label from a stream of calls and a stream of manual overrides.

    The votes and the override are stored alongside the label, so an override applies even if it arrives first.
    """

    schema = f"doc_id bigint, label_status string, label int, first {_VOTE_SCHEMA}, second {_VOTE_SCHEMA}, ruling {_DECISION_SCHEMA}"
    key = ["doc_id"]

    def prepare(self, calls_df: DataFrame, overrides_df: DataFrame) -> DataFrame:
        first_vote, second_vote = map(timed_vote, ANNOTATORS)
        rated_df = parse_annotator_calls(calls_df, ANNOTATORS).dropna(subset="rating")
        votes_df = rated_df.select(
            "doc_id", first_vote.alias("first"), second_vote.alias("second")
        )
        decisions_df = overrides_df.select(
            "doc_id", decision_sort_key().alias("ruling")
        ).dropna(subset="ruling")
        return votes_df.unionByName(decisions_df, allowMissingColumns=True)

    def digest(self, batch_df: DataFrame) -> DataFrame:
        return self.merge(batch_df)

    def merge(self, df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy("doc_id").agg(
            F.min("first").alias("first"),
            F.min("second").alias("second"),
            F.max("ruling").alias("ruling"),
        )
        first_rating = F.col("first.rating")
        second_rating = F.col("second.rating")
        decision = F.col("ruling.decision")
        status = (
            F.when(first_rating == second_rating, "agreed")
            .when(
                first_rating != second_rating,
                F.when(decision.isNull(), "disputed").otherwise("decided"),
            )
            .when(first_rating.isNotNull() | second_rating.isNotNull(), "single")
        )
        label = F.when(first_rating != second_rating, decision).otherwise(first_rating)
        return aggregated_df.withColumns({"label_status": status, "label": label})

    def read(self) -> DataFrame:
        """Return the label and label status of each review with at least one vote."""
        return (
            self.table.read()
            .dropna(subset="label_status")
            .select("doc_id", "label_status", "label")
        )


class AnnotatorHealthJob(StreamingJob):
    """Counts each annotator's daily calls by outcome, deduplicating by call ID however late a duplicate arrives.

    Deduplication keeps one state store key per call. Unless the session configures a state store provider, state is
    kept on disk in RocksDB with changelog checkpointing.
    """

    counts = ("n_calls", "n_throttled", "n_failed", "n_unusable", "n_rated")
    schema = "annotator string, call_day date" + "".join(
        f", {name} bigint" for name in counts
    )
    key = ["annotator", "call_day"]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        conf = streams[0].sparkSession.conf
        unset_keys = [
            name for name in _ROCKSDB_STATE_CONF if conf.get(name, None) is None
        ]
        # A query copies the session config when it starts, so these keys can be unset right afterwards.
        try:
            for name in unset_keys:
                conf.set(name, _ROCKSDB_STATE_CONF[name])
            return super().start(*streams, every=every)
        finally:
            for name in unset_keys:
                conf.unset(name)

    def prepare(self, calls_df: DataFrame) -> DataFrame:
        outcome = F.col("outcome")
        counter_name = (
            F.when(F.col("status") == THROTTLED_STATUS, "n_throttled")
            .when(outcome == "failed", "n_failed")
            .when(outcome == "rated", "n_rated")
            .otherwise("n_unusable")
        )
        call_day = F.to_date("called_at").alias("call_day")
        classified_df = parse_calls(calls_df).select(
            "call_id", "annotator", call_day, counter_name.alias("counted_as")
        )
        return classified_df.dropDuplicates(["call_id"])

    def digest(self, batch_df: DataFrame) -> DataFrame:
        outcome_counts = (
            F.count_if(F.col("counted_as") == name).alias(name)
            for name in self.counts[1:]
        )
        return batch_df.groupBy(*self.key).agg(
            F.count("*").alias("n_calls"), *outcome_counts
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in self.counts)
        )

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "rated_share", F.col("n_rated") / F.col("n_calls")
        )
