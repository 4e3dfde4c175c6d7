"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.llm.arrays import run_starts
from aftertaste.plans.joins import SideTable
from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.sizing import compute_num_partitions
from aftertaste.sources import storage

# Spark config defaults for `materialise`. Values already set on the session take precedence.
STEP_SETTINGS = {
    # The JVM and Python each hold several copies of a batch, which takes hundreds of MB off-heap at Spark's default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    # Delete shuffle files when a step finishes, so that only one step's files are on disk at a time.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Target bytes per task when reading a checkpoint. Smaller files are coalesced.
TASK_BYTES = 4 << 20

# Number of hot keys that `skew_aware_join` broadcasts. Any other key accounts for at most 1 / HOT_KEYS of the rows.
HOT_KEYS = 16_384

# Small results are buffered up to this many rows before being sent back to the JVM.
_OUTPUT_BATCH_ROWS = 4096


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def text_hash(text: Column | str) -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64(text_or_empty(text))


def materialise(df: DataFrame) -> DataFrame:
    """Compute and checkpoint `df` using `STEP_SETTINGS`, then restore the session config."""
    spark = df.sparkSession
    with _with_default_conf(spark, STEP_SETTINGS):
        # The shuffle cleanup mode is fixed when a DataFrame is created, so create a new one to pick up the setting.
        checkpointed = checkpoint(df.select("*"))
    n_bytes = storage.get_size_bytes(
        spark,
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    return checkpointed.coalesce(compute_num_partitions(spark, n_bytes, 1, TASK_BYTES))


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, count: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left-join `rows` to `lookup`, using broadcasting and salting to handle skewed keys.

    `lookup` must be materialised and have one row per `key`, with the key's frequency in `rows` in column `count`.
    The `HOT_KEYS` most frequent keys are broadcast. Rows with a hot or null key are then salted by the `spread_by`
    columns, so that they are evenly distributed in the shuffle join for the remaining keys.
    """
    value_cols = [name for name in lookup.columns if name != key]
    hot_df = (
        lookup.orderBy(F.desc(count), key)
        .limit(HOT_KEYS)
        .select(key, F.struct(*value_cols).alias("_hot"))
    )
    # This salt is always 0. A literal would be folded into a filter, leaving the shuffle partitioned by the key alone.
    other_df = lookup.select(
        key,
        F.least(count, F.lit(0)).alias("_lane"),
        F.struct(*value_cols).alias("_other"),
    )
    salt = F.when(
        F.col("_hot").isNotNull() | F.col(key).isNull(), F.xxhash64(*spread_by)
    ).otherwise(0)
    joined = (
        rows.join(F.broadcast(hot_df), key, "left")
        .withColumn("_lane", salt)
        .join(other_df, [key, "_lane"], "left")
    )
    return joined.select(
        *rows.columns,
        *(F.coalesce("_hot", "_other")[name].alias(name) for name in value_cols),
    )


def filter_by_keys(
    rows: DataFrame, keys: SideTable, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """Semi- or anti-join `rows` with `keys`. A small key table is broadcast to avoid a shuffle."""
    return rows.join(
        F.broadcast(keys.rows) if keys.small else keys.rows, keys.rows.columns, how
    )


def drop_rows(
    documents: DataFrame, to_drop: DataFrame, doc_id: str, text: str
) -> DataFrame:
    """Remove the documents whose (`doc_id`, `text_hash`) is in `to_drop`, and deduplicate the rest on that key.

    Ids are compared null-safely. Only rows with duplicate ids are shuffled for deduplication.
    """
    id_key = F.struct(F.col(doc_id).cast("long").alias("doc_id"))
    keyed = documents.select(
        id_key.alias("owner"),
        text_hash(text).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    result = filter_by_keys(
        keyed,
        SideTable(to_drop.select(F.struct("doc_id").alias("owner"), "text_hash")),
        "left_anti",
    )
    duplicate_ids = SideTable(
        keyed.groupBy("owner").count().where("count > 1").select("owner")
    )
    if not duplicate_ids.rows.isEmpty():
        deduplicated = filter_by_keys(
            result, duplicate_ids, "left_semi"
        ).dropDuplicates(["owner", "text_hash"])
        result = filter_by_keys(result, duplicate_ids, "left_anti").unionByName(
            deduplicated
        )
    return result.select("row.*")


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group, like `applyInArrow`, but transfer many small groups per Arrow batch.

    `keys` must be integer columns, and groups must be bounded in size.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for result in filter(len, map(func, _iter_groups(batches, keys))):
            results.append(result)
            n_rows += len(result)
            if n_rows >= _OUTPUT_BATCH_ROWS:
                yield pa.concat_batches(results)
                results, n_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = run_starts(*(np.asarray(batch[key]) for key in keys)).tolist()
        yield from (batch[start:stop] for start, stop in zip(starts, starts[1:]))
        pending = [batch[starts[-1] :]]
    yield from pending
