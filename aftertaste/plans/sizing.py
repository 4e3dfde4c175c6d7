"""Size checks for deciding what is safe to collect or broadcast and how many partitions a stage should use."""

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

# In compressed bytes: the minimum input per task, and the input per core at which a scan saturates the cluster.
MIN_TASK_BYTES = 96 << 10
LARGE_SCAN_BYTES_PER_CORE = 16 << 20

# Compressed input size at which Arrow batch processing outweighs the startup cost of Python workers.
BATCHED_BYTES = 8 << 20

FIELD_BYTES = 8
PARTIALS_PER_CORE = 2

# Executor cap to assume when dynamic allocation is unbounded.
MAX_EXECUTORS = 2000


def cores(spark: SparkSession) -> int:
    """Return the number of cores available to a stage, including those that dynamic allocation can still add."""
    current_cores = spark.sparkContext.defaultParallelism
    get_conf = spark.conf.get
    if get_conf("spark.dynamicAllocation.enabled", "false").lower() != "true":
        return current_cores
    max_executors = min(
        int(get_conf("spark.dynamicAllocation.maxExecutors", str(MAX_EXECUTORS))),
        MAX_EXECUTORS,
    )
    return max(
        current_cores, max_executors * int(get_conf("spark.executor.cores", "1"))
    )


def compute_num_partitions(
    spark: SparkSession, units: int, least: int, most: int
) -> int:
    """Return the partition count for `units` of work: one per core, adjusted to `least` to `most` units each."""
    return max(1, min(cores(spark), math.ceil(units / least)), math.ceil(units / most))


def round_up_to_core_multiple(spark: SparkSession, tasks: int) -> int:
    """If `tasks` exceeds the core count, round it up to a multiple of that count so no core idles in the last wave."""
    n_cores = cores(spark)
    return tasks if tasks <= n_cores else math.ceil(tasks / n_cores) * n_cores


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a file scan, this is based on the file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def should_use_arrow_batches(df: DataFrame) -> bool:
    """Return whether to process the text in `df` in Arrow batches.

    Spark's higher-order functions have a lower startup cost but process one token at a time.
    """
    return not df.isStreaming and estimate_size_bytes(df) >= BATCHED_BYTES


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with few splits across the cores before expensive per-row work. Large scans are unchanged."""
    size_bytes = estimate_size_bytes(df)
    n_cores = cores(df.sparkSession)
    n_partitions = min(n_cores, size_bytes // MIN_TASK_BYTES)
    if n_partitions < 2 or size_bytes >= n_cores * LARGE_SCAN_BYTES_PER_CORE:
        return df
    return df.repartition(n_partitions, *keys)


def repartition_by_row_count(
    df: DataFrame, rows_per_task: int, *keys: str
) -> DataFrame:
    """Repartition to at most about `rows_per_task` rows each, for rows that will grow far beyond their stored size.

    Triggers a count. A DataFrame with at most `rows_per_task` rows per core is returned unchanged.
    """
    n_partitions = round_up_to_core_multiple(
        df.sparkSession, math.ceil(df.count() / rows_per_task)
    )
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > cores(df.sparkSession)
        else df
    )


def max_partials(spark: SparkSession) -> int:
    return PARTIALS_PER_CORE * cores(spark)


def limit_partial_aggregates(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size, for aggregations that merge one large partial result per task."""
    return df.coalesce(max_partials(df.sparkSession))


def measure_size_bytes(df: DataFrame) -> int:
    """Sum the uncompressed row sizes. This triggers a job, so `df` should be stored or checkpointed."""
    row_bytes = F.lit(FIELD_BYTES * (len(df.columns) + 1))
    for field in df.schema:
        column, data_type = df[field.name], field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            row_bytes += F.coalesce(FIELD_BYTES * F.array_size(column), F.lit(0))
        elif not isinstance(data_type, NumericType):
            row_bytes += F.coalesce(F.octet_length(column.cast("string")), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def collect_up_to(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows of `df`, or return None if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None
