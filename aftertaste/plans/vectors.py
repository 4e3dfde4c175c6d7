"""Multiply sparse rows by a table of vectors, such as token embeddings, latent components or coefficients."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.plans.batches import SparseRows, to_list_array, as_matrix
from aftertaste.plans.lookup import Lookup
from aftertaste.plans.once import pin_columns

# Maximum number of matrix elements to broadcast: 256 MB in double precision.
HEAD_NUMBERS = 1 << 25

_NUMPY_TYPES = {"float": np.float32, "double": np.float64}


@dataclass
class VectorTable:
    """Fixed-length vectors indexed by unique integer keys, where the most frequently used have the lowest keys.

    The head is a size-limited, broadcast `matrix` with one row for each of the ascending `keys`. The optional `tail`
    holds the remaining vectors as a (key, vector) DataFrame and is joined.
    """

    spark: SparkSession
    keys: np.ndarray
    matrix: np.ndarray
    tail: DataFrame | None = None

    @classmethod
    def from_rows(cls, rows: DataFrame, width_if_empty: int = 0) -> "VectorTable":
        """Build a table from a stored or checkpointed (key, vector) DataFrame."""
        width, n_rows = rows.agg(F.max(F.size("vector")), F.count("*")).first()
        if not width:
            return cls.from_matrix(rows.sparkSession, np.zeros((0, width_if_empty)))
        head_fraction = max(HEAD_NUMBERS // width, 1) / n_rows
        tail = None
        if head_fraction < 1:
            # The percentile error is at most a tenth of `head_fraction`, so the head stays within its size limit.
            (max_head_key,) = rows.agg(
                F.percentile_approx(
                    "key", 0.9 * head_fraction, math.ceil(10 / head_fraction)
                )
            ).first()
            rows, tail = rows.where(F.col("key") <= max_head_key), rows.where(
                F.col("key") > max_head_key
            )
        head = rows.toArrow().sort_by("key")
        return cls(
            rows.sparkSession,
            head["key"].to_numpy(),
            as_matrix(head["vector"].combine_chunks()),
            tail,
        )

    @classmethod
    def from_matrix(
        cls, spark: SparkSession, matrix: np.ndarray, tail: DataFrame | None = None
    ) -> "VectorTable":
        """Build a table from `matrix`, keyed by zero-based row index."""
        return cls(spark, np.arange(len(matrix)), matrix, tail)

    def to_rows(self) -> DataFrame:
        """Return the full table as a (key, vector) DataFrame."""
        head_df = self.spark.createDataFrame(
            pa.table({"key": self.keys, "vector": to_list_array(self.matrix)})
        )
        return head_df if self.tail is None else head_df.unionByName(self.tail)

    def weighted_sum(
        self, rows: DataFrame, keys: str, weights: str, into: str, kind: str = "double"
    ) -> DataFrame:
        """Add column `into` with the sum of the vectors for the `keys` array, weighted by the `weights` array."""
        head_broadcast = self._shared
        dtype = _NUMPY_TYPES[kind]

        @F.arrow_udf(f"array<{kind}>")
        def head_sum(key_lists: pa.Array, weight_lists: pa.Array) -> pa.Array:
            return to_list_array(
                _multiply_by_head(
                    SparseRows.of(key_lists, weight_lists), *head_broadcast.value, dtype
                )
            )

        return self._with_sum(
            rows, [keys, weights], head_sum(keys, weights), F.col(weights), into
        )

    def mean(
        self, rows: DataFrame, keys: str, into: str, kind: str = "double"
    ) -> DataFrame:
        """Add column `into` with the mean of the vectors for the `keys` array. An empty array yields a zero vector."""
        compute_means = self.head_means(kind)

        @F.arrow_udf(f"array<{kind}>")
        def head_mean(key_lists: pa.Array) -> pa.Array:
            return to_list_array(compute_means(key_lists))

        return self._with_sum(
            rows,
            [keys],
            head_mean(keys),
            F.transform(keys, lambda _: 1 / F.size(keys)),
            into,
        )

    def head_means(self, kind: str) -> Callable[[pa.Array], np.ndarray]:
        """Return an executor-side function for the head's contribution to each `mean` (the full mean if no tail)."""
        head_broadcast = self._shared
        dtype = _NUMPY_TYPES[kind]

        def compute_means(key_lists: pa.Array) -> np.ndarray:
            sums = _multiply_by_head(
                SparseRows.of(key_lists), *head_broadcast.value, dtype
            )
            sums /= np.maximum(key_lists.value_lengths().to_numpy(), 1)[:, None]
            return sums

        return compute_means

    @cached_property
    def _shared(self) -> Broadcast:
        return self.spark.sparkContext.broadcast((self.keys, self.matrix))

    @cached_property
    def _tail_lookup(self) -> Lookup:
        return Lookup(self.tail, "key", "vector", join_only=True)

    def _with_sum(
        self,
        rows: DataFrame,
        input_cols: list[str],
        head_sum: Column,
        weights: Column,
        into: str,
    ) -> DataFrame:
        """Add the tail's contribution to `head_sum`, which is computed from `input_cols` (key column first).

        The tail is joined first so that rows are checkpointed and shuffled without their dense vectors.
        """
        if self.tail is None:
            return pin_columns(rows, *input_cols).withColumn(into, head_sum)
        keys = input_cols[0]
        max_head_key = int(self.keys[-1])
        joined_df = self._tail_lookup.apply(
            rows, F.filter(keys, lambda key: key > max_head_key), "_vectors"
        )
        tail_weights = F.array_compact(
            F.zip_with(
                keys, weights, lambda key, weight: F.when(key > max_head_key, weight)
            )
        )

        def add_weighted_vector(acc: Column, term: Column) -> Column:
            updated = F.zip_with(
                acc, term["vector"], lambda total, x: total + term["weight"] * x
            )
            return F.coalesce(updated, acc)

        head_sum_df = pin_columns(joined_df, *input_cols).withColumn("_head", head_sum)
        terms = F.arrays_zip(
            F.col("_vectors").alias("vector"), tail_weights.alias("weight")
        )
        total_sum = F.aggregate(
            terms, F.col("_head").cast("array<double>"), add_weighted_vector
        ).cast(head_sum_df.schema["_head"].dataType)
        result_df = head_sum_df.withColumn(
            into, F.when(F.size("_vectors") > 0, total_sum).otherwise(F.col("_head"))
        )
        return pin_columns(result_df.drop("_vectors", "_head"), into)


def _multiply_by_head(
    sparse_rows: SparseRows, keys: np.ndarray, matrix: np.ndarray, dtype: type
) -> np.ndarray:
    """Multiply `sparse_rows` by the head matrix, ignoring entries whose keys are not in the head."""
    indices = np.searchsorted(keys, sparse_rows.columns)
    in_head = indices < len(keys)
    in_head[in_head] = keys[indices[in_head]] == sparse_rows.columns[in_head]
    return replace(sparse_rows, columns=indices).where(in_head).times(matrix, dtype)
