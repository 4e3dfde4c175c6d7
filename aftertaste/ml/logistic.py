"""Class-balanced logistic regression that converges in few passes over the data.

Word counts make the objective so ill-conditioned that plain L-BFGS, as in MLlib, reads the data hundreds of times.
Here each pass also approximates the Hessian (see `log_loss`). Dense models use it for Newton steps, and sparse models
use it to precondition L-BFGS.

Coefficients of up to `HEAD_TERMS` terms (the head) are broadcast. Those of any rarer terms (the tail) stay in a
DataFrame (see `rare_terms`). Every step updates both, so the vocabulary is unbounded and one iteration limit applies.
"""

import warnings
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from aftertaste.ml.log_loss import Expand, CoefficientLayout, ObjectiveState
from aftertaste.ml.rare_terms import BroadcastObjective, RareTermObjective
from aftertaste.operators.labels import compute_balanced_weights, count_classes
from aftertaste.plans.batches import SparseRows, as_matrix
from aftertaste.plans.passes import for_passes, map_batches, packed
from aftertaste.plans.vectors import VectorTable

HEAD_TERMS = 1 << 20
LBFGS_HISTORY_SIZE = 32

# Estimated cost of processing one review's terms, as an equivalent number of dense features.
FEATURES_PER_TEXT = 100

# A fit has converged when the next step's expected decrease in the objective is below this. The tolerance is absolute:
# a relative one would leave reviews with rare terms further from their optimum as the corpus grows.
TOLERANCE = 1e-4
# Smaller relative changes in the objective would be lost to floating-point rounding in its sum.
NUMERICAL_EPSILON = 1e-12

# From MANY_REVIEWS rows up, computing the full Hessian block costs more than launching a pass. L-BFGS then reuses it
# for steps whose expected relative decrease is below SMALL_STEP, since those barely change it.
MANY_REVIEWS, SMALL_STEP = 200_000, 0.01

# Dot products up to this width use native Spark expressions, which avoids a Python worker per task.
MAX_NATIVE_WIDTH = 7


@dataclass
class LinearModel:
    """Coefficients for each dense array column, and for the terms if there are any."""

    intercept: float
    dense: dict[str, list[float]]
    terms: VectorTable | None
    n_features: int

    def with_margin(
        self, rows: DataFrame, keys: str, values: str | None, into: str
    ) -> DataFrame:
        """Add the log odds of class 1. `keys` and `values` name the array columns of term indices and term values."""
        margin = sum(
            (_dot(column, weights) for column, weights in self.dense.items()),
            F.lit(self.intercept),
        )
        if self.terms is None:
            return rows.withColumn(into, margin)
        return self.terms.weighted_sum(rows, keys, values, into).withColumn(
            into, margin + F.col(into)[0]
        )


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def fit_logistic(
    rows: DataFrame,
    dense_cols: Sequence[str],
    keys: str,
    values: str | None,
    max_iterations: int = 1000,
    expanders: Mapping[str, Expand] | None = None,
) -> LinearModel:
    """Fit `target` on the `dense_cols` arrays and, if `values` is given, on terms indexed by descending frequency.

    Dense columns named in `expanders` are stored in a compact form and expanded again on every pass.
    """
    term_keys, term_values = (
        (F.col(keys), F.col(values)) if values else (F.array(), F.array())
    )
    term_cols = [
        term_keys.cast("array<bigint>").alias("keys"),
        term_values.cast("array<double>").alias("values"),
    ]
    train_df = rows.select("target", *dense_cols, *term_cols)
    class_counts = count_classes(train_df)
    if not sum(class_counts):
        raise ValueError("There are no labelled reviews to fit on")
    expanders, sample_row = expanders or {}, train_df.select(*dense_cols).first()
    arrow_schema = to_arrow_schema(train_df.schema)
    sample_arrays = {
        name: pa.array([sample_row[name]], arrow_schema.field(name).type)
        for name in dense_cols
    }
    widths = {
        name: expanders.get(name, as_matrix)(array).shape[1]
        for name, array in sample_arrays.items()
    }
    with (
        for_passes(
            train_df, sum(class_counts) * (1 + sum(widths.values()) + FEATURES_PER_TEXT)
        ) as cached_df,
        (
            packed(cached_df) if sum(class_counts) >= MANY_REVIEWS else nullcontext()
        ) as packed_df,
    ):
        n_terms, curvature_cap = (
            _compute_term_stats(cached_df if packed_df is None else packed_df)
            if values
            else (0, np.inf)
        )
        layout = CoefficientLayout(
            widths,
            min(n_terms, HEAD_TERMS),
            compute_balanced_weights(class_counts),
            curvature_cap,
            expanders,
            sum(class_counts),
        )
        objective = (RareTermObjective if n_terms > HEAD_TERMS else BroadcastObjective)(
            cached_df, layout, packed_df
        )
        # The L-BFGS history adds nothing when the full Hessian block covers every coefficient.
        history_size = (
            LBFGS_HISTORY_SIZE if layout.n_dense + n_terms > layout.n_coupled else 0
        )
        reuse_threshold = (
            SMALL_STEP if history_size and sum(class_counts) >= MANY_REVIEWS else 0.0
        )
        head, tail = _minimise_lbfgs(
            objective,
            np.zeros(layout.size),
            history_size,
            max_iterations,
            reuse_threshold,
        )
    return _build_model(rows.sparkSession, layout, head, n_terms, tail)


def _compute_term_stats(cached_df: DataFrame) -> tuple[int, float]:
    """Return the term count and curvature cap. This also materialises the cache, so features are computed only once."""

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = SparseRows.of(batch["keys"], batch["values"])
            if len(terms.columns):
                squared_norms = terms.squared_lengths()
                min_nonzero = squared_norms.min(where=squared_norms > 0, initial=np.inf)
                yield pa.record_batch(
                    {
                        "last": [terms.columns.max()],
                        "least": [min_nonzero],
                        "most": [squared_norms.max()],
                    }
                )

    stats_df = map_batches(
        cached_df, compute_batch_stats, "last bigint, least double, most double"
    )
    max_key, min_sq_norm, max_sq_norm = stats_df.agg(
        F.max("last"), F.min("least"), F.max("most")
    ).first()
    if max_key is None:
        return 0, np.inf
    if max_sq_norm <= 4 * min_sq_norm:
        return max_key + 1, np.inf

    def compute_squared_norms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "squares": SparseRows.of(
                        batch["keys"], batch["values"]
                    ).squared_lengths()
                }
            )

    stats_df = map_batches(cached_df, compute_squared_norms, "squares double")
    (p90_sq_norm,) = stats_df.agg(
        F.percentile_approx(F.nullif("squares", F.lit(0.0)), 0.9, 100)
    ).first()
    # A review's curvature is at most a quarter of its squared norm, so this cap only affects very long reviews.
    return max_key + 1, p90_sq_norm if max_sq_norm > 4 * p90_sq_norm else np.inf


def _build_model(
    spark: SparkSession,
    layout: CoefficientLayout,
    point: np.ndarray,
    n_terms: int,
    tail: DataFrame | None,
) -> LinearModel:
    intercept, *blocks, term_coefficients = np.split(
        point, np.cumsum([1, *layout.widths.values()])
    )
    dense_coefficients = {
        column: block.tolist() for column, block in zip(layout.widths, blocks)
    }
    term_table = (
        VectorTable.from_matrix(spark, term_coefficients[:, None], tail)
        if n_terms
        else None
    )
    return LinearModel(
        float(intercept[0]),
        dense_coefficients,
        term_table,
        sum(layout.widths.values()) + n_terms,
    )


def _minimise_lbfgs(
    objective: BroadcastObjective | RareTermObjective,
    point: np.ndarray,
    history_size: int,
    max_iterations: int,
    reuse_threshold: float,
) -> tuple[np.ndarray, DataFrame | None]:
    state = objective.attempt(point, np.zeros(1))
    if not np.isfinite(state.gradient).all():
        raise ValueError("The features hold numbers that are not finite")
    objective.remember(True, 0)
    history = deque(maxlen=history_size)
    max_decrease = np.inf
    for _ in range(max_iterations):
        direction, expected_decrease = _compute_search_direction(
            state,
            history,
            objective.overlaps(len(history)),
            rescale=reuse_threshold > 0,
        )
        if expected_decrease > max_decrease:
            direction = direction * max_decrease / expected_decrease
            expected_decrease = max_decrease
        step, basis_weights = np.split(direction, [len(point)])
        if expected_decrease < max(TOLERANCE, NUMERICAL_EPSILON * state.loss):
            return point + step, objective.coefficients(basis_weights)
        trial = objective.attempt(
            point + step,
            basis_weights,
            (
                state.curvature
                if expected_decrease < reuse_threshold * state.loss
                else None
            ),
        )
        accepted = trial.loss <= state.loss - 1e-4 * expected_decrease
        # A step that overshoots is rejected, but it still provides curvature information along its direction.
        history.append((step, trial.gradient - state.gradient))
        objective.remember(accepted, len(history))
        point, state, max_decrease = (
            (point + step, trial, np.inf)
            if accepted
            else (point, state, expected_decrease / 2)
        )
    warnings.warn(
        f"The logistic regression had not converged after {max_iterations} steps",
        RuntimeWarning,
    )
    return point, objective.coefficients(np.zeros(2 * len(history) + 1))


def _compute_search_direction(
    state: ObjectiveState,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    gram_matrix: np.ndarray,
    rescale: bool,
) -> tuple[np.ndarray, float]:
    """Return the direction and its expected decrease, using the preconditioned L-BFGS two-loop recursion (Nocedal, 1980).

    Each vector holds its head components, then its weights in the rare-term basis, whose Gram matrix is `gram_matrix`.
    In large fits the diagonal underestimates the curvature, so steps overshoot unless `rescale` calibrates it against
    the previous step.
    """
    n_head = len(state.gradient)
    identity = np.eye(len(gram_matrix))

    def dot(left: np.ndarray, right: np.ndarray) -> float:
        return (
            left[:n_head] @ right[:n_head]
            + left[n_head:] @ gram_matrix @ right[n_head:]
        )

    def get_correction_pair(index: int) -> tuple[np.ndarray, np.ndarray]:
        step, grad_diff = history[index]
        return np.append(step, identity[1 + index]), np.append(
            grad_diff, identity[1 + len(history) + index]
        )

    gradient = np.append(state.gradient, identity[0])
    direction, alphas = -gradient, []
    for step, grad_diff in map(get_correction_pair, reversed(range(len(history)))):
        alphas.append(dot(step, direction) / dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    direction[:n_head] = state.flatten(direction[:n_head])
    if rescale and history:
        step, grad_diff = get_correction_pair(len(history) - 1)
        direction *= dot(step, grad_diff) / dot(
            grad_diff, np.append(state.flatten(grad_diff[:n_head]), grad_diff[n_head:])
        )
    for step, grad_diff in map(get_correction_pair, range(len(history))):
        direction += (
            alphas.pop() - dot(grad_diff, direction) / dot(step, grad_diff)
        ) * step
    return direction, -dot(gradient, direction)


def _dot(column: str, weights: list[float]) -> Column:
    if len(weights) <= MAX_NATIVE_WIDTH:
        return sum(
            (F.col(column)[i] * weight for i, weight in enumerate(weights)), F.lit(0.0)
        )
    coefficients = np.array(weights)

    @F.arrow_udf("double")
    def dot(vectors: pa.Array) -> pa.Array:
        # Unlike a BLAS product, this sums every row in the same order, so identical texts get identical scores.
        return pa.array((as_matrix(vectors) * coefficients).sum(axis=1))

    return dot(column)
