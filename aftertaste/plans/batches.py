"""Convert Arrow batches to dense matrices, sparse matrices or records for processing within a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Number of elements gathered per chunk, small enough to fit in the CPU cache.
_GATHER_CHUNK_SIZE = 1 << 17


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_records(batch: pa.RecordBatch) -> list[dict]:
    """Convert rows to dictionaries. Columns are converted via NumPy where lossless, which is several times faster."""

    def to_list(column: pa.Array) -> list:
        is_lossless = pa.types.is_string(column.type) or (
            pa.types.is_integer(column.type) and not column.null_count
        )
        return (
            column.to_numpy(zero_copy_only=False).tolist()
            if is_lossless
            else column.to_pylist()
        )

    names = batch.column_names
    return [dict(zip(names, row)) for row in zip(*map(to_list, batch.columns))]


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `height` rows in coordinate (COO) format, with entries sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, columns: pa.Array, values: pa.Array | None = None) -> "SparseRows":
        """Build a matrix from parallel list arrays. If `values` is omitted, every entry is 1."""
        rows = np.repeat(np.arange(len(columns)), columns.value_lengths().to_numpy())
        data = np.ones(len(rows)) if values is None else values.flatten().to_numpy()
        return cls(len(columns), rows, columns.flatten().to_numpy(), data)

    def where(self, mask: np.ndarray) -> "SparseRows":
        if mask.all():
            return self
        return SparseRows(
            self.height, self.rows[mask], self.columns[mask], self.values[mask]
        )

    def transposed(self) -> tuple[np.ndarray, "SparseRows"]:
        """Return the indices of the non-empty columns, and the transpose with one row for each of them."""
        order = np.argsort(self.columns, kind="stable")
        nonempty_columns, row_indices = np.unique(
            self.columns[order], return_inverse=True
        )
        return nonempty_columns, SparseRows(
            len(nonempty_columns), row_indices, self.rows[order], self.values[order]
        )

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * vector[self.columns], minlength=self.height
        )

    def squared_lengths(self) -> np.ndarray:
        return np.bincount(self.rows, self.values**2, minlength=self.height).astype(
            float, copy=False
        )

    def times(self, matrix: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Multiply by a dense matrix. Each row's result is bitwise identical regardless of the other rows."""
        values = self.values.astype(dtype or matrix.dtype, copy=False)
        product = np.zeros((self.height, matrix.shape[1]), values.dtype)
        for rows, entry_indices in self._rectangles(
            lambda length: length * matrix.shape[1]
        ):
            gathered = matrix[self.columns[entry_indices]].astype(
                values.dtype, copy=False
            )
            product[rows] = (values[entry_indices][:, None, :] @ gathered)[:, 0]
        return product

    def gram(self, n_columns: int, accumulator: np.ndarray | None = None) -> np.ndarray:
        """Compute the Gram matrix `X.T @ X`, adding it in place to the flat `accumulator` if one is given."""
        product = (
            np.zeros(n_columns * n_columns) if accumulator is None else accumulator
        )
        for _, entry_indices in self._rectangles(lambda length: length * length):
            columns = self.columns[entry_indices][:, None, :]
            values = self.values[entry_indices][:, None, :]
            np.add.at(
                product,
                (columns.mT * n_columns + columns).ravel(),
                (values.mT * values).ravel(),
            )
        return product.reshape(n_columns, n_columns)

    def _rectangles(
        self, elements_per_row: Callable[[int], int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield small chunks of rows with the same number of entries, each with a matrix of its entry indices."""
        lengths = np.bincount(self.rows, minlength=self.height)
        row_offsets = np.cumsum(lengths) - lengths
        for length in np.unique(lengths[lengths > 0]):
            same_length_rows = np.flatnonzero(lengths == length)
            chunk_size = max(1, _GATHER_CHUNK_SIZE // max(1, elements_per_row(length)))
            for start in range(0, len(same_length_rows), chunk_size):
                rows = same_length_rows[start : start + chunk_size]
                yield rows, row_offsets[rows, None] + np.arange(length)
