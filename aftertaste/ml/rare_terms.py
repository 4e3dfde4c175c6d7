"""Distributed optimisation of the rare-term coefficients of a logistic regression, which do not fit on one machine.

Each term's coefficient, gradient, curvature and step history form one DataFrame row. An L-BFGS step is a linear
combination of those few basis vectors, so the solver needs only their Gram matrix and returns one weight per vector
(Chen, Wang and Zhou, 2014). Terms are indexed by descending frequency, so no rare term is frequent enough to skew a join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.functions.arrays import nested_literal, total
from aftertaste.ml.log_loss import (
    CoefficientLayout,
    LogLoss,
    ObjectiveState,
    inactive_term_gradients,
)
from aftertaste.plans.batches import SparseRows
from aftertaste.plans.passes import gram, map_batches, pack_batches
from aftertaste.plans.scratch import checkpoint


class BroadcastObjective:
    """The objective of a fit in which every coefficient is broadcast."""

    def __init__(
        self,
        data: DataFrame,
        layout: CoefficientLayout,
        packed_df: DataFrame | None = None,
    ):
        self._log_loss = LogLoss(
            (
                data
                if packed_df is None
                else _filter_long_or_rare_rows(data, layout, packed_df)
            ),
            layout,
            packed_df,
        )

    def overlaps(self, history_size: int) -> np.ndarray:
        return np.zeros((2 * history_size + 1,) * 2)

    def attempt(
        self,
        head: np.ndarray,
        basis_weights: np.ndarray,
        curvature: np.ndarray | None = None,
    ) -> ObjectiveState:
        return self._log_loss.at(head, known=curvature)

    def remember(self, accepted: bool, history_size: int) -> None:
        pass

    def coefficients(self, basis_weights: np.ndarray) -> None:
        return None


class RareTermObjective:
    """The objective of a fit that stores the coefficients of terms with `key >= layout.n_terms` in a DataFrame.

    If `packed_df` holds the same rows as packed batches, each pass converts only the reviews that contain a rare term.
    """

    def __init__(
        self,
        data: DataFrame,
        layout: CoefficientLayout,
        packed_df: DataFrame | None = None,
    ):
        has_rare_term = F.exists("keys", lambda key: key >= layout.n_terms)
        self._layout, self._packed = layout, packed_df
        if packed_df is not None:
            data = checkpoint(_filter_long_or_rare_rows(data, layout, packed_df))
        self._plain = data.where(~has_rare_term).withColumn("offset", F.lit(0.0))
        self._affected = checkpoint(
            data.where(has_rare_term).withColumn("row", F.monotonically_increasing_id())
        )
        entries_df = self._affected.select(
            "row", F.inline(F.arrays_zip("keys", "values"))
        ).toDF("row", "key", "value")
        self._entries = checkpoint(entries_df.where(F.col("key") >= layout.n_terms))
        initial_state = {
            "coefficient": F.lit(0.0),
            "gradient": F.lit(0.0),
            "curvature": F.lit(1.0),
        }
        empty_history = dict.fromkeys(
            ["steps", "changes"], F.array().cast("array<double>")
        )
        self._terms = self._attempted = (
            self._entries.select("key")
            .distinct()
            .withColumns(initial_state | empty_history)
        )

    def overlaps(self, history_size: int) -> np.ndarray:
        """Return the Gram matrix of the gradient, past steps and gradient differences, scaled by the curvature."""
        return gram(self._terms, _basis_components(), 2 * history_size + 1)

    def attempt(
        self,
        head: np.ndarray,
        basis_weights: np.ndarray,
        curvature: np.ndarray | None = None,
    ) -> ObjectiveState:
        """Evaluate the objective and its gradient at `head`, after the rare-term step given by `basis_weights`."""
        trial_df = self._terms.withColumn(
            "step", _compute_step(basis_weights)
        ).withColumn("moved", F.expr("coefficient + step"))
        offsets_df = (
            self._entries.join(trial_df, "key")
            .groupBy("row")
            .agg(F.expr("sum(value * moved) AS offset"))
        )
        with_offsets_df = checkpoint(self._affected.join(offsets_df, "row").drop("row"))
        self._attempted = checkpoint(
            trial_df.join(
                inactive_term_gradients(with_offsets_df, self._layout, head), "key"
            )
        )
        (penalty,) = self._attempted.agg(F.expr("sum(moved * moved) / 2")).first()
        packed_df = (
            None
            if self._packed is None
            else self._packed.union(pack_batches(with_offsets_df))
        )
        return LogLoss(
            self._plain.unionByName(with_offsets_df), self._layout, packed_df
        ).at(head, penalty, curvature)

    def remember(self, accepted: bool, history_size: int) -> None:
        """Append the last trial step to the history, and apply it if it was `accepted`."""

        def append_to_history(history_col: str, latest_expr: str) -> Column:
            return F.slice(
                F.array_append(history_col, F.expr(latest_expr)),
                -max(history_size, 1),
                history_size,
            )

        updates = {
            "steps": append_to_history("steps", "step"),
            "changes": append_to_history("changes", "pull + moved - gradient"),
        }
        if accepted:
            updates.update(
                coefficient=F.col("moved"),
                gradient=F.expr("pull + moved"),
                curvature=F.expr("1 + bend"),
            )
        self._terms = self._attempted.withColumns(updates).select(*self._terms.columns)

    def coefficients(self, basis_weights: np.ndarray) -> DataFrame:
        """Return the rare-term coefficients as (key, vector) rows after applying a final step."""
        return checkpoint(
            self._terms.select(
                "key",
                F.array(F.col("coefficient") + _compute_step(basis_weights)).alias(
                    "vector"
                ),
            )
        )


def _filter_long_or_rare_rows(
    data: DataFrame, layout: CoefficientLayout, packed_df: DataFrame
) -> DataFrame:
    """Return the rows of `data` that are very long or contain a rare term, reading them from `packed_df`."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = SparseRows.of(batch["keys"], batch["values"])
            mask = terms.squared_lengths() > 4 * layout.curvature_cap
            mask[terms.rows[terms.columns >= layout.n_terms]] = True
            yield batch.filter(mask)

    return map_batches(packed_df, filter_batches, data.schema)


def _basis_components() -> Column:
    scale = F.sqrt("curvature")
    steps = F.transform("steps", lambda step: step * scale)
    grad_diffs = F.transform("changes", lambda grad_diff: grad_diff / scale)
    return F.concat(F.array(F.col("gradient") / scale), steps, grad_diffs)


def _compute_step(basis_weights: np.ndarray) -> Column:
    weights = nested_literal(basis_weights.tolist(), "array<double>")
    return total(
        F.zip_with(_basis_components(), weights, lambda value, weight: value * weight)
    ) / F.sqrt("curvature")
