"""Caching and fixed-size vector aggregation for iterative solvers that make repeated passes over a DataFrame."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from aftertaste.plans.batches import as_matrix
from aftertaste.plans.sizing import (
    cores,
    round_up_to_core_multiple,
    compute_num_partitions,
)

# Maximum bytes of partial sums merged in one task or on the driver, which holds several copies of what it collects.
MERGE_BYTES = 48 << 20
MIN_NUMBERS_PER_TASK = 2_000_000
MAX_NUMBERS_PER_TASK = 100_000_000

# Each solver holds a cache on the executors and vectors on the driver. Two large solvers saturate the cluster.
_large_solver_semaphore = threading.Semaphore(2)

_CHUNK_SCHEMA = "piece int, data binary"
_PACKED_COLUMN = "_packed_batch"

# Adds a batch's contribution to the accumulator vector in place.
AccumulateFn = Callable[[pa.RecordBatch, np.ndarray], None]
MapBatchesFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@contextmanager
def for_passes(rows: DataFrame, n_numbers: int) -> Iterator[DataFrame]:
    """Cache `rows` with a partition count sized for `n_numbers` values. Lost blocks are recomputed from lineage.

    If a pass would use every core, block until a slot for a large solver is available.
    """
    spark = rows.sparkSession
    n_partitions = round_up_to_core_multiple(
        spark,
        compute_num_partitions(
            spark, n_numbers, MIN_NUMBERS_PER_TASK, MAX_NUMBERS_PER_TASK
        ),
    )
    with _large_solver_semaphore if n_partitions >= cores(spark) else nullcontext():
        cached_df = rows.coalesce(n_partitions).persist()
        try:
            yield cached_df
        finally:
            cached_df.unpersist()


@contextmanager
def packed(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` as serialized Arrow batches, replacing any existing cache of `rows`.

    Each pass then only copies bytes instead of converting every array element again.
    """
    cached_df = pack_batches(rows.unpersist()).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def pack_batches(rows: DataFrame) -> DataFrame:
    """Serialize each Arrow batch of `rows` into one row. Only `map_batches` and `add_up` can read the result."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), batch.schema
            ) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({_PACKED_COLUMN: [sink.getvalue().to_pybytes()]})

    return rows.mapInArrow(serialize_batches, f"{_PACKED_COLUMN} binary")


def map_batches(
    rows: DataFrame, func: MapBatchesFn, schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, first deserializing the batches if `rows` is packed."""
    if rows.columns != [_PACKED_COLUMN]:
        return rows.mapInArrow(func, schema)

    def unpack_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch
            for packed_batch in batches
            for data in packed_batch[0]
            for batch in pa.ipc.open_stream(data.as_buffer())
        )

    return rows.mapInArrow(unpack_and_apply, schema)


def gram(rows: DataFrame, vector: Column | str, width: int) -> np.ndarray:
    """Compute the Gram matrix X^T X, where each row of X is a `vector` array of length `width`."""

    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        matrix = as_matrix(batch.column(0))
        acc += (matrix.T @ matrix).ravel()

    return add_up(
        rows.select(vector).toDF("vector"), width * width, accumulate
    ).reshape(width, width)


def add_up(
    rows: DataFrame, size: int, accumulate: AccumulateFn, dtype: type = np.float64
) -> np.ndarray:
    """Sum a vector of length `size` over all batches of `rows`.

    Each task computes one partial sum. If these are too large to collect together, they are split into chunks and
    merged on the executors first.
    """
    n_chunks = max(
        1,
        math.ceil(
            rows.rdd.getNumPartitions() * size * np.dtype(dtype).itemsize / MERGE_BYTES
        ),
    )

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(size, dtype)
        for batch in batches:
            accumulate(batch, acc)
        data = [chunk.tobytes() for chunk in np.array_split(acc, n_chunks)]
        yield pa.record_batch(
            {"piece": np.arange(n_chunks, dtype=np.int32), "data": data}
        )

    def sum_chunks(group: pa.Table) -> pa.Table:
        merged = sum(np.frombuffer(data.as_buffer(), dtype) for data in group["data"])
        return pa.table({"piece": group["piece"][:1], "data": [merged.tobytes()]})

    partial_sums_df = map_batches(rows, sum_batches, _CHUNK_SCHEMA)
    if n_chunks > 1:
        partial_sums_df = partial_sums_df.groupBy("piece").applyInArrow(
            sum_chunks, _CHUNK_SCHEMA
        )
    result = np.zeros(size)
    chunks = np.array_split(result, n_chunks)
    collected = partial_sums_df.toArrow()
    for chunk_id, data in zip(collected["piece"].to_pylist(), collected["data"]):
        chunks[chunk_id] += np.frombuffer(data.as_buffer(), dtype)
    return result
