"""Truncated, uncentred SVD of a sparse matrix by subspace iteration (Halko, Martinsson and Tropp, 2011).

Each pass multiplies a block of vectors by the matrix and its transpose, so it converges in a few passes where a
single-vector solver needs hundreds. The loadings of the `HEAD_TERMS` most frequent terms (the head) are broadcast to
avoid a skewed join. The loadings of the remaining, rare terms (the tail) stay in a DataFrame, from which only Gram
matrices of the block's width are collected.

Rare terms are numerous, and each pass over them shuffles and stores one dense vector per term. If an upper bound shows
that together they cannot change any singular value by more than the tolerance, they are included only in the final
pass, which computes their loadings. Otherwise they are included in every pass.
"""

import threading
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.functions.arrays import nested_literal
from aftertaste.plans.batches import SparseRows, to_list_array, as_matrix
from aftertaste.plans.passes import add_up, for_passes, gram
from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.vectors import HEAD_NUMBERS, VectorTable

HEAD_TERMS = 1 << 15
SPARE_DIRECTIONS = 60
MAX_PASSES = 30

# Collect loadings in chunks of this many values, because the driver holds several copies of them during transfer.
COLLECTED_NUMBERS = 1 << 22

# Stop when another half step would not increase any singular value by more than this fraction.
TOLERANCE = 0.01

# An iteration holds several copies of the head on the driver (hundreds of MB), so only one may run at a time.
_iteration_lock = threading.Lock()


def compute_top_singular_vectors(
    rows: DataFrame, keys: str, values: str, n_components: int = 100, seed: int = 42
) -> VectorTable:
    """Return the top right singular vectors, by descending singular value, as one vector of loadings per term.

    `keys` holds term indices assigned by descending frequency. The number of components is capped at the number of
    rows and of terms. Warns if the iteration has not converged after `MAX_PASSES`.
    """
    spark = rows.sparkSession
    matrix = rows.select(keys, F.col(values).cast("array<float>")).toDF(
        "keys", "values"
    )
    n_rows, n_terms = matrix.agg(
        F.count("*"), F.coalesce(F.max(F.array_max("keys")) + 1, F.lit(0))
    ).first()
    k = min(n_components, n_rows, n_terms)
    if k == 0:
        return VectorTable.from_matrix(spark, np.zeros((0, 0)))
    with _iteration_lock, for_passes(matrix, n_rows * k) as data:
        if k <= HEAD_TERMS < n_terms:
            head_components, eigenvalues = _run_subspace_iteration(
                _TermMatrix(data, HEAD_TERMS), k, seed
            )
            if _compute_rare_eigenvalue_bound(data) <= eigenvalues[-1] * (
                (1 + TOLERANCE) ** 2 - 1
            ):
                return _extend_to_all_terms(data, head_components.head)
        components, _ = _run_subspace_iteration(_TermMatrix(data, n_terms), k, seed)
    return VectorTable.from_matrix(spark, components.head, components.tail)


@dataclass(frozen=True)
class _Block:
    """A dense matrix with one row per term: head terms in memory, any tail terms in a (key, vector) DataFrame."""

    head: np.ndarray
    tail: DataFrame | None = None

    def gram(self) -> np.ndarray:
        vector = F.col("vector").cast("array<double>")
        return self.head.T @ self.head + (
            0 if self.tail is None else gram(self.tail, vector, self.head.shape[1])
        )

    def times(self, matrix: np.ndarray) -> "_Block":
        if self.tail is None:
            return _Block(self.head @ matrix)
        multiply_udf = F.arrow_udf(
            lambda vectors: to_list_array(as_matrix(vectors) @ matrix), "array<double>"
        )
        return _Block(
            self.head @ matrix,
            checkpoint(self.tail.withColumn("vector", multiply_udf("vector"))),
        )


class _TermMatrix:
    """The sparse document-term matrix. Only rows that contain a rare term are shuffled.

    No rare term is more frequent than any head term, so joins on rare terms cannot be skewed.
    """

    def __init__(self, data: DataFrame, n_terms: int):
        self.n_terms = n_terms
        self._n_head = min(n_terms, HEAD_TERMS)
        self._data = data
        if n_terms > HEAD_TERMS:
            has_rare = F.exists("keys", lambda key: key >= HEAD_TERMS)
            self._plain = data.where(~has_rare)
            self._affected = checkpoint(
                data.where(has_rare).withColumn("row", F.monotonically_increasing_id())
            )
            entries = self._affected.select(
                "row", F.inline(F.arrays_zip("keys", "values"))
            ).toDF("row", "key", "value")
            self._rare = checkpoint(entries.where(F.col("key") >= HEAD_TERMS))

    def first_guess(self, width: int, seed: int) -> _Block:
        """Build the initial basis from unit vectors for the highest-weight terms and random noise for the rest.

        The highest-weight terms dominate the top singular vectors; the noise lets the iteration find the others.
        """
        n_head = self._n_head
        noise_std = 1 / np.sqrt(self.n_terms)

        def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
            head, _ = _split_head_and_tail(batch, n_head)
            np.add.at(acc, head.columns, np.square(head.values, dtype=acc.dtype))

        weights = dict(enumerate(add_up(self._data, n_head, accumulate)))
        if self.n_terms > n_head:
            rare_weights = checkpoint(
                self._rare.groupBy("key").agg(F.expr("sum(value * value) AS weight"))
            )
            weights |= dict(
                rare_weights.orderBy(F.desc("weight"), "key").limit(width).collect()
            )
        top_terms = np.array(sorted(weights, key=weights.get, reverse=True)[:width])
        head = np.random.default_rng(seed).normal(0, noise_std, (n_head, width))
        head[top_terms[top_terms < n_head]] = np.eye(width)[top_terms < n_head]
        if self.n_terms == n_head:
            return _Block(head)
        top_terms_col = nested_literal(top_terms.tolist(), "array<bigint>")
        scale = float(np.sqrt(3) * noise_std / 2.0**63)
        one_hot = F.transform(
            top_terms_col, lambda term: (term == F.col("key")).cast("double")
        )
        noise = F.transform(
            top_terms_col, lambda term: F.xxhash64(F.lit(seed), "key", term) * scale
        )
        vector = F.when(
            F.array_contains(top_terms_col, F.col("key")), one_hot
        ).otherwise(noise)
        return _Block(
            head, checkpoint(rare_weights.select("key", vector.alias("vector")))
        )

    def with_images(self, basis: _Block) -> _Block:
        """Return `basis` concatenated column-wise with `A.T @ A @ basis`, where `A` is this matrix."""
        head = basis.head.astype(np.float32)
        rows, tail = self._data, None
        if basis.tail is not None:
            scaled = F.transform("vector", lambda loading: loading * F.col("value"))
            rare_projections = _vector_sums(
                self._rare.join(basis.tail, "key").withColumn("vector", scaled), "row"
            )
            rows_with_rare = checkpoint(
                self._affected.join(rare_projections, "row").drop("row")
            )
            rows = self._plain.unionByName(rows_with_rare, allowMissingColumns=True)
            gram_product = _compute_rare_gram_product(rows_with_rare, head)
            tail = checkpoint(
                basis.tail.join(gram_product.toDF("key", "image"), "key").selectExpr(
                    "key", "concat(vector, image) AS vector"
                )
            )
        return _Block(
            np.hstack([basis.head, _compute_head_gram_product(rows, head)]), tail
        )


def _project_batch(
    batch: pa.RecordBatch, head_entries: SparseRows, head: np.ndarray
) -> np.ndarray:
    """Multiply the rows by the basis, adding the rare terms' contribution from the `vector` column if present."""
    projected = head_entries.times(head)
    if "vector" in batch.schema.names and len(
        rare_projections := batch["vector"].drop_null()
    ):
        projected[np.asarray(batch["vector"].is_valid())] += as_matrix(rare_projections)
    return projected


def _compute_head_gram_product(rows: DataFrame, head: np.ndarray) -> np.ndarray:
    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        basis = broadcast_head.value
        head_entries, _ = _split_head_and_tail(batch, len(basis))
        term_ids, by_term = head_entries.transposed()
        acc.reshape(basis.shape)[term_ids] += by_term.times(
            _project_batch(batch, head_entries, basis)
        )

    # Broadcast explicitly: if captured in the closure, each pass's basis would stay on the driver until a later GC.
    broadcast_head = rows.sparkSession.sparkContext.broadcast(head)
    try:
        return add_up(rows, head.size, accumulate, np.float32).reshape(head.shape)
    finally:
        broadcast_head.destroy()


def _compute_rare_gram_product(rows: DataFrame, head: np.ndarray) -> DataFrame:
    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head_entries, rare_entries = _split_head_and_tail(batch, len(head))
            term_ids, by_term = rare_entries.transposed()
            yield pa.record_batch(
                {
                    "key": term_ids,
                    "vector": to_list_array(
                        by_term.times(_project_batch(batch, head_entries, head))
                    ),
                }
            )

    return _vector_sums(
        rows.mapInArrow(compute_partial_products, "key bigint, vector array<float>"),
        "key",
    )


def _compute_rare_eigenvalue_bound(data: DataFrame) -> float:
    """Return an upper bound on how much the rare terms can add to any squared singular value.

    By Weyl's inequality, the increase is at most the largest eigenvalue of their Gram matrix, which in turn is at most
    its largest absolute row sum.
    """

    def compute_partial_row_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rare_entries = _split_head_and_tail(batch, n_head)
            abs_values = np.abs(rare_entries.values, dtype=np.float64)
            yield pa.record_batch(
                {
                    "key": rare_entries.columns,
                    "share": abs_values
                    * np.bincount(rare_entries.rows, abs_values)[rare_entries.rows],
                }
            )

    n_head = HEAD_TERMS
    row_sums = (
        data.mapInArrow(compute_partial_row_sums, "key bigint, share double")
        .groupBy("key")
        .agg(F.sum("share").alias("total"))
    )
    return row_sums.agg(F.max("total")).first()[0]


def _extend_to_all_terms(data: DataFrame, head_components: np.ndarray) -> VectorTable:
    """Run one more iteration over the full matrix, starting from the head components, and orthonormalise the result.

    Loadings stay in single precision, in which they were summed. Those within the broadcast limit form the head.
    """
    head = head_components.astype(np.float32)
    k = head_components.shape[1]
    gram_product = _Block(
        _compute_head_gram_product(data, head),
        checkpoint(_compute_rare_gram_product(data, head)),
    )
    eigenvalues, rotation = _top_eigenpairs(gram_product.gram(), k)
    scaling = (
        rotation
        * _compute_sign_flips(gram_product.head @ rotation)
        / np.sqrt(eigenvalues)
    )
    scale_udf = F.arrow_udf(
        lambda vectors: to_list_array(
            (as_matrix(vectors) @ scaling).astype(np.float32)
        ),
        "array<float>",
    )
    rare_df = gram_product.tail.withColumn("vector", scale_udf("vector"))
    fits_in_head = F.col("key") < HEAD_NUMBERS // k
    keys = np.append(
        np.arange(len(head)),
        np.sort(rare_df.where(fits_in_head).select("key").toArrow()["key"].to_numpy()),
    )
    loadings = np.empty((len(keys), k), np.float32)
    loadings[: len(head)] = gram_product.head @ scaling
    chunk_size = max(1, COLLECTED_NUMBERS // k)
    for chunk in (
        keys[start : start + chunk_size]
        for start in range(len(head), len(keys), chunk_size)
    ):
        for batch in filter(
            len,
            rare_df.where(F.col("key").between(int(chunk[0]), int(chunk[-1])))
            .toArrow()
            .to_batches(),
        ):
            loadings[np.searchsorted(keys, batch["key"].to_numpy())] = as_matrix(
                batch["vector"]
            )
    tail = (
        None
        if rare_df.where(~fits_in_head).isEmpty()
        else checkpoint(rare_df.where(~fits_in_head))
    )
    return VectorTable(data.sparkSession, keys, loadings, tail)


def _run_subspace_iteration(
    matrix: _TermMatrix, k: int, seed: int
) -> tuple[_Block, np.ndarray]:
    """Return the top `k` right singular vectors and their squared singular values."""
    width = min(k + SPARE_DIRECTIONS, matrix.n_terms)
    block = matrix.first_guess(width, seed)
    coeffs = np.eye(width)
    gram_matrix = block.gram()
    for _ in range(MAX_PASSES):
        block = block.times(
            coeffs
            @ np.linalg.inv(np.linalg.cholesky(coeffs.T @ gram_matrix @ coeffs)).T
        )
        block = matrix.with_images(block)
        gram_matrix = block.gram()
        eigenvalues, rotation = _top_eigenpairs(gram_matrix[:width, width:], k)
        next_eigenvalues_sq, _ = _top_eigenpairs(gram_matrix[width:, width:], k)
        if np.all(
            np.sqrt(next_eigenvalues_sq)
            <= eigenvalues * (1 + TOLERANCE) ** 2 + 1e-6 * eigenvalues[0]
        ):
            break
        # Add a small multiple of the old basis to keep the columns independent if the matrix rank is below `width`.
        coeffs = np.vstack([1e-4 * eigenvalues[0] * np.eye(width), np.eye(width)])
    else:
        warnings.warn(
            f"The singular directions had not settled after {MAX_PASSES} passes",
            RuntimeWarning,
        )
    rotation *= _compute_sign_flips(block.head[:, :width] @ rotation)
    return block.times(np.vstack([rotation, np.zeros_like(rotation)])), eigenvalues


def _split_head_and_tail(
    batch: pa.RecordBatch, n_head: int
) -> tuple[SparseRows, SparseRows]:
    entries = SparseRows.of(batch["keys"], batch["values"])
    return entries.where(entries.columns < n_head), entries.where(
        entries.columns >= n_head
    )


def _vector_sums(rows: DataFrame, key: str) -> DataFrame:
    """Sum the `vector` column by the integer `key`. The rows for one key may span any number of Arrow batches."""

    def to_record_batch(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {key: keys, "vector": to_list_array(sums.astype(np.float32))}
        )

    def sum_sorted_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carry_over = None
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            vectors = as_matrix(batch["vector"]).astype(np.float64)
            if carry_over:
                keys = np.append(carry_over[0], keys)
                vectors = np.vstack([carry_over[1], vectors])
            keys, starts = np.unique(keys, return_index=True)
            sums = np.add.reduceat(vectors, starts)
            yield to_record_batch(keys[:-1], sums[:-1])
            carry_over = keys[-1:], sums[-1:]
        if carry_over:
            yield to_record_batch(*carry_over)

    sorted_df = rows.select(key, "vector").repartition(key).sortWithinPartitions(key)
    return sorted_df.mapInArrow(sum_sorted_groups, f"{key} bigint, vector array<float>")


def _top_eigenpairs(
    symmetric_matrix: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(symmetric_matrix)
    return np.maximum(values[::-1][:k], 0), np.ascontiguousarray(
        vectors[:, ::-1][:, :k]
    )


def _compute_sign_flips(components: np.ndarray) -> np.ndarray:
    """Return the signs that make each component's largest-magnitude loading positive."""
    return np.where(components.max(axis=0) >= -components.min(axis=0), 1.0, -1.0)
