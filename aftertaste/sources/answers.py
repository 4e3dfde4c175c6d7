"""Durable storage for paid API responses. However a run ends, at most the last few calls of each task are lost.

Each batch of requests, regardless of size, runs as one Spark job that ends in a single table write. While it runs,
its tasks write responses to a journal. If the job succeeds, the journal is never read. If it fails, reads include
the journal until the next run commits it to the table.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.sources import storage
from aftertaste.sources.journal import (
    SEAL_MARKER,
    Journal,
    is_pyarrow_accessible,
    read_journal_entries,
)
from aftertaste.sources.table import Table

log = logging.getLogger(__name__)

# Writes up to this size are always eligible for compaction.
SMALL_WRITE_BYTES = 64 << 20


class AnswerStore(Table):
    """An append-only table of responses, where the `request_key` columns identify the request.

    Journals store only requests and replies. `derived_columns` are computed from those when a journal is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        request_key: Sequence[str],
        derived_columns: Mapping[str, Column],
    ):
        super().__init__(spark, path, schema)
        self._question = list(request_key)
        self._derived = dict(derived_columns)

    def exists(self) -> bool:
        return super().exists() or self._versions.open_journal() is not None

    def read(self) -> DataFrame:
        """Return all saved responses, including those journaled by a running or failed job."""
        committed_df = super().read()
        journal_path = self._versions.open_journal()
        return (
            committed_df.unionByName(self._answers_in(journal_path))
            if journal_path
            else committed_df
        )

    def record(
        self, send_requests: Callable[[Journal | None], DataFrame], n_requests: int
    ) -> DataFrame:
        """Call `send_requests` with a new journal for its tasks, then append the responses and return them as stored."""
        self.recover()
        uri = storage.qualify_path(self.spark, self._versions.start_journal())
        if not is_pyarrow_accessible(uri):
            log.warning(
                "PyArrow cannot open %s, so these answers are saved only once all have come",
                uri,
            )
            return super().add(send_requests(None))
        return super().add(send_requests(Journal(uri, self._question, n_requests)))

    def add(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        self.recover()
        return super().add(rows, tag)

    def recover(self) -> int:
        """Commit the journal of an unfinished job to the table and return the number of interrupted partitions.

        The journal is sealed first, so zombie tasks from that job stop at their next write.
        """
        journal_path = self._versions.open_journal()
        if journal_path is None:
            return 0
        storage.touch(self.spark, f"{journal_path}/{SEAL_MARKER}")
        partitions_df = (
            read_journal_entries(self.spark, journal_path, self._schema)
            .groupBy("share")
            .agg(F.bool_or("last").alias("done"))
        )
        n_interrupted = partitions_df.where(~F.col("done")).count()
        super().add(self._answers_in(journal_path).hint("rebalance"))
        log.info(
            "Recovered the answers in %s, where %d callers were interrupted",
            journal_path,
            n_interrupted,
        )
        return n_interrupted

    def compact(self) -> None:
        """Compact the most recent writes into one version with few files. An interruption leaves the table unchanged.

        A large write is only merged with at least as much newer data, so each row is rewritten O(log n) times.
        """
        self.recover()
        _, change_paths = self._versions.current()
        sizes = [storage.get_size_bytes(self.spark, path) for path in change_paths]
        eligible_indices = [
            i
            for i in range(1, len(sizes))
            if sizes[i] <= max(sum(sizes[:i]), SMALL_WRITE_BYTES)
        ]
        if eligible_indices:
            self._write_merged(change_paths[: eligible_indices[-1] + 1])

    def _answers_in(self, journal_path: str) -> DataFrame:
        """Read a journal's responses, deduplicated by request key and preferring rows with a non-null reply.

        Duplicates can occur when two attempts of the same task run concurrently.
        """
        responses_df = read_journal_entries(
            self.spark, journal_path, self._schema
        ).select(F.explode("rows").alias("row"))
        by_request = responses_df.groupBy(
            *(F.col("row")[name] for name in self._question)
        )
        deduplicated_df = by_request.agg(
            F.max(F.struct("row.reply", "row")).alias("best")
        )
        return deduplicated_df.select("best.row.*").withColumns(self._derived)
