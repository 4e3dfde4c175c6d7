"""The logistic regression objective, its gradient and its Hessian (curvature), computed in one pass over the data.

The objective is the weighted log loss plus half the sum of squared coefficients; the intercept is unregularised. Loss
and gradient are exact. The Hessian only preconditions the steps, so it is approximated in three parts:

- a full block for the dense features and the most frequent terms,
- a diagonal for the remaining terms,
- a rank-one update for each of the few longest reviews, which would otherwise dominate the diagonal of all their terms.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.plans.batches import SparseRows, as_matrix
from aftertaste.plans.passes import add_up

# Co-occurring terms slow convergence once their curvature far exceeds the L2 penalty, which affects more terms as the
# corpus grows. The number of terms in the full Hessian block therefore scales with the corpus, between these bounds.
COUPLED_TERMS, MAX_COUPLED_TERMS = 512, 1536
REVIEWS_PER_COUPLED_TERM = 500

# Limits on the longest reviews collected to the driver: the number of rows, and their total values once densified.
LONG_REVIEWS, LONG_REVIEW_NUMBERS = 64, 1 << 23

# Expands a compactly stored column into the feature matrix for a batch.
Expand = Callable[[pa.Array], np.ndarray]


def squared_norm() -> Column:
    return F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x)


@dataclass(frozen=True)
class CoefficientLayout:
    """Layout of the coefficient vector: the intercept, dense columns of the given `widths`, then `n_terms` terms.

    A review contributes at most `curvature_cap` to the curvature of its terms; any excess becomes a rank-one update.
    """

    widths: dict[str, int]
    n_terms: int
    class_weights: tuple[float, float]
    curvature_cap: float
    expand: Mapping[str, Expand] = field(default_factory=dict)
    n_reviews: int = 0

    @property
    def n_dense(self) -> int:
        return 1 + sum(self.widths.values())

    @property
    def size(self) -> int:
        return self.n_dense + self.n_terms

    @property
    def n_coupled(self) -> int:
        target_terms = max(COUPLED_TERMS, self.n_reviews // REVIEWS_PER_COUPLED_TERM)
        return self.n_dense + min(self.n_terms, target_terms, MAX_COUPLED_TERMS)

    def parts(self, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split a flat vector of sums into views of the loss, gradient, diagonal and (possibly empty) Hessian block."""
        loss, gradient, diagonal, hessian = np.split(
            sums, np.cumsum([1, self.size, self.size])
        )
        return loss, gradient, diagonal, hessian.reshape(-1, self.n_coupled)


@dataclass(frozen=True)
class ObjectiveState:
    """The loss, gradient and approximate Hessian at one point."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray
    diagonal: np.ndarray
    directions: np.ndarray

    def flatten(self, vector: np.ndarray) -> np.ndarray:
        """Multiply a vector by the inverse Hessian, using the Woodbury identity for the rank-one updates."""
        block_rhs, diagonal_rhs = np.split(
            np.vstack([vector, self.directions]).T, [len(self.curvature)]
        )
        solved = np.vstack(
            [
                np.linalg.solve(self.curvature, block_rhs),
                diagonal_rhs / self.diagonal[:, None],
            ]
        )
        products = self.directions @ solved
        return solved[:, 0] - solved[:, 1:] @ np.linalg.solve(
            np.eye(len(products)) + products[:, 1:], products[:, 0]
        )


class LogLoss:
    """The objective over rows of `target`, the dense columns, `keys`, `values` and an optional margin `offset`.

    If `packed_df` holds the same rows as packed batches, each pass reads it instead. Rows with terms outside the layout
    are ignored unless they have an offset.
    """

    def __init__(
        self,
        data: DataFrame,
        layout: CoefficientLayout,
        packed_df: DataFrame | None = None,
    ):
        self._data = data if packed_df is None else packed_df
        self._layout = layout
        self._longest = []
        if np.isfinite(layout.curvature_cap):
            head_entries = F.filter(
                F.arrays_zip("keys", "values"),
                lambda entry: entry["keys"] < layout.n_terms,
            )
            long_df = data.where(squared_norm() > 4 * layout.curvature_cap)
            long_df = long_df.withColumns(
                {"keys": head_entries["keys"], "values": head_entries["values"]}
            ).orderBy(squared_norm().desc())
            self._longest = (
                long_df.limit(min(LONG_REVIEWS, LONG_REVIEW_NUMBERS // layout.size))
                .toArrow()
                .to_batches()
            )

    def at(
        self,
        point: np.ndarray,
        offset_penalty: float = 0.0,
        known: np.ndarray | None = None,
    ) -> ObjectiveState:
        """Evaluate the objective at `point`. `offset_penalty` is the L2 penalty of the coefficients in the offsets.

        The full Hessian block dominates the cost of a pass. Pass a previous one as `known` to avoid recomputing it.
        """
        layout = self._layout
        length = 1 + 2 * layout.size + (layout.n_coupled**2 if known is None else 0)
        sums = add_up(
            self._data,
            length,
            lambda batch, acc: _ScoredBatch(batch, layout, point).add_to(acc),
        )
        loss, gradient, diagonal, hessian = layout.parts(sums)
        directions = [
            _ScoredBatch(batch, layout, point).excess()
            for batch in self._longest
            if batch.num_rows
        ]
        # A tiny penalty on the intercept keeps the Hessian invertible when only one class is present.
        penalty = np.concatenate([[1e-9], np.ones(layout.size - 1)])
        return ObjectiveState(
            loss[0] + penalty @ point**2 / 2 + offset_penalty,
            gradient + penalty * point,
            hessian + np.diag(penalty[: layout.n_coupled]) if known is None else known,
            (diagonal + penalty)[layout.n_coupled :],
            np.vstack([np.zeros((0, layout.size)), *directions]),
        )


def inactive_term_gradients(
    data: DataFrame, layout: CoefficientLayout, point: np.ndarray
) -> DataFrame:
    """Return the log loss gradient (`pull`) and Hessian diagonal (`bend`) for each term `key` outside the layout."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = _ScoredBatch(batch, layout, point)
            terms = SparseRows.of(batch["keys"], batch["values"])
            term_keys, by_term = terms.where(
                terms.columns >= layout.n_terms
            ).transposed()
            diagonal = replace(by_term, values=by_term.values**2).dot(
                scored.capped_bend
            )
            yield pa.record_batch(
                {
                    "key": term_keys,
                    "pull": by_term.dot(scored.residual),
                    "bend": diagonal,
                }
            )

    grouped = data.mapInArrow(
        compute_partial_sums, "key bigint, pull double, bend double"
    ).groupBy("key")
    return grouped.agg(F.sum("pull").alias("pull"), F.sum("bend").alias("bend"))


class _ScoredBatch:
    """The loss of a batch at one point, with each review's first (`residual`) and second (`bend`) derivative."""

    def __init__(
        self, batch: pa.RecordBatch, layout: CoefficientLayout, point: np.ndarray
    ):
        label = batch["target"].to_numpy()
        terms = SparseRows.of(batch["keys"], batch["values"])
        self.layout = layout
        self.terms = terms.where(in_layout := terms.columns < layout.n_terms)
        blocks = (
            layout.expand.get(column, as_matrix)(batch[column])
            for column in layout.widths
        )
        self.dense = np.hstack([np.ones((len(label), 1)), *blocks])

        dense_coefficients, term_coefficients = np.split(point, [layout.n_dense])
        offset = batch["offset"].to_numpy() if "offset" in batch.schema.names else 0.0
        margin = (
            self.dense @ dense_coefficients + self.terms.dot(term_coefficients) + offset
        )
        weight = np.array(layout.class_weights)[label]
        probability = np.exp(-np.logaddexp(0, -margin))
        if "offset" not in batch.schema.names:
            weight[terms.rows[~in_layout]] = 0
        squared_norms = self.terms.squared_lengths()
        self.loss = weight @ (np.logaddexp(0, margin) - label * margin)
        self.residual = weight * (probability - label)
        self.bend = weight * (probability * (1 - probability))
        self.capped_bend = np.minimum(
            self.bend, weight * layout.curvature_cap / np.maximum(squared_norms, 1e-12)
        )

    def add_to(self, sums: np.ndarray) -> None:
        loss, gradient, diagonal, hessian = self.layout.parts(sums)
        n_dense = self.layout.n_dense
        n_common = self.layout.n_coupled - self.layout.n_dense
        loss += self.loss
        gradient[:n_dense] += self.residual @ self.dense
        np.add.at(
            gradient[n_dense:],
            self.terms.columns,
            self.residual[self.terms.rows] * self.terms.values,
        )

        dense, terms = self._scaled(self.capped_bend)
        np.add.at(diagonal[n_dense:], terms.columns, terms.values**2)
        if not hessian.size:
            return
        common_terms = terms.where(terms.columns < n_common)
        hessian[:n_dense, :n_dense] += dense.T @ dense
        for hessian_row, feature in zip(hessian[:n_dense, n_dense:], dense.T):
            hessian_row += np.bincount(
                common_terms.columns,
                common_terms.values * feature[common_terms.rows],
                minlength=n_common,
            )
        hessian[n_dense:, :n_dense] = hessian[:n_dense, n_dense:].T
        replace(common_terms, columns=n_dense + common_terms.columns).gram(
            len(hessian), hessian.ravel()
        )

    def excess(self) -> np.ndarray:
        """Return a matrix with one row per review, whose Gram matrix is the part of the Hessian removed by the cap."""
        dense, terms = self._scaled(self.bend - self.capped_bend)
        term_matrix = np.zeros((terms.height, self.layout.n_terms))
        term_matrix[terms.rows, terms.columns] = terms.values
        return np.hstack([dense, term_matrix])

    def _scaled(self, bend: np.ndarray) -> tuple[np.ndarray, SparseRows]:
        scale = np.sqrt(bend)
        return self.dense * scale[:, None], replace(
            self.terms, values=self.terms.values * scale[self.terms.rows]
        )
