"""Base class and helpers for checkpointed streaming jobs that write each micro-batch to a table exactly once.

These jobs accept arbitrarily late data, so a watermark cannot bound their state. Instead, each micro-batch is
aggregated independently and added to a table that merges rows by key. The cost of a batch depends on its own size
rather than the table's, and because the merges are commutative, arrival order does not affect the result.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aftertaste.plans.shares import split_by_hash
from aftertaste.sources.catalog import SCHEMAS
from aftertaste.sources.table import Table


class StreamingJob(ABC):
    """Incrementally updates `table`. The table and the checkpoint are stored in `folder` and must be kept together."""

    schema: ClassVar[str]
    key: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = Table(spark, f"{folder}/table", self.schema, self.key, self.merge)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def digest(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch into the rows to add to the table, with at most one row per key."""

    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce the output of multiple micro-batches to one row per key. Tables without a key are append-only."""
        return df

    def read(self) -> DataFrame:
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        By default it processes the available data and stops. Set `every` (e.g. '1 minute') to keep it running with
        that trigger interval.
        """
        writer = self.prepare(*streams).writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return writer.trigger(**trigger).foreachBatch(self.store).start()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, since Spark may replay an already written batch after a restart."""
        if self.table.has(batch_tag(batch_id)):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.add(self.digest(batch_df), batch_tag(batch_id))
        self.table.compact_if_due()


def batch_tag(batch_id: int) -> str:
    return f"batch{batch_id}"


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_bytes_per_batch: int = 256 << 30,
) -> DataFrame:
    """Stream the Parquet files that land in `input_dir`, using the declared schema of the input table `table_name`."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_bytes_per_batch)
        .parquet(input_dir)
    )


def backfill(job: StreamingJob, n_chunks: int = 3, **tables: DataFrame) -> DataFrame:
    """Replay full tables through the job's input directories in `n_chunks` chunks and return the job's result.

    The query stops after each chunk and resumes from its checkpoint, like a scheduled job.
    """
    input_dirs = {name: f"{job.folder}/inbox/{name}" for name in tables}
    for chunk_dfs in zip(
        *(split_by_hash(df, n_chunks, *df.columns[:2]) for df in tables.values())
    ):
        for chunk_df, input_dir in zip(chunk_dfs, input_dirs.values()):
            chunk_df.write.mode("append").parquet(input_dir)
        job.start(
            *(
                read_input_stream(job.spark, input_dir, name)
                for name, input_dir in input_dirs.items()
            )
        ).awaitTermination()
    return job.read()
