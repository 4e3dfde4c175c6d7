"""Gradient-boosted trees with log loss for large datasets, following the algorithm of MLlib's `GBTClassifier`.

MLlib iterates over one object per row at every level of every tree, and re-caches the predictions for each tree. This
implementation caches rows in blocks with one byte per feature, and picks each split from histograms over all rows.
The driver collects only those histograms and, as in MLlib, a bounded sample used to compute the bin edges.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aftertaste.plans.batches import as_matrix

# MLlib's defaults.
BINS, BORDER_SAMPLE = 32, 10_000

BATCHES_PER_BLOCK = 5
SPECULATIVE_LEVELS = 2

# Above this many partitions, histograms are combined on the executors with treeReduce instead of being collected.
MAX_COLLECT_PARTITIONS = 200

# Margins are re-cached after this many trees. Each pass applies the trees added since the last refresh.
TREES_PER_CACHE = 10

# Split features and thresholds for the upper levels of a tree.
_UpperSplits = tuple[tuple[int, ...], tuple[int, ...]]


class Tree(NamedTuple):
    """A complete binary tree in level order. A row goes right if its feature value exceeds the threshold in `cuts`."""

    features: list[int]
    cuts: list[float]
    leaves: list[float]


class _Block(NamedTuple):
    """A block of rows: feature-major bin indices, labels as -1 or 1, and current margins (half the log odds)."""

    bins: np.ndarray
    signs: np.ndarray
    margins: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "_Block":
        return cls(
            matrix[:-1], 2 * matrix[-1].astype(np.int8) - 1, np.zeros(matrix.shape[1])
        )

    def after(self, trees: Sequence[Tree]) -> "_Block":
        return self._replace(margins=_add_trees(self.margins.copy(), self.bins, trees))

    def histograms(
        self, splits: _UpperSplits, is_first: bool, class_weights: Sequence[float]
    ) -> np.ndarray:
        """Sum the weights and weighted residuals by node, feature and bin for the level below `splits`.

        The first tree fits the labels, and later trees fit the negative gradient of the loss.
        """
        bins, signs, margins = self
        weights = np.take(class_weights, signs > 0)
        weighted_residuals = weights * (
            signs if is_first else 4 * signs / (1 + np.exp(2 * signs * margins))
        )
        n_nodes = len(splits[0]) + 1
        n_features = len(bins)
        offsets = _node_indices(bins, *splits).astype(np.intp) * BINS**2
        flat_indices = np.empty(len(signs), np.intp)
        result = np.zeros((2, n_nodes, n_features, BINS))
        # Building a joint histogram for two features at a time halves the work.
        for first in range(0, n_features, 2):
            second = min(first + 1, n_features - 1)
            np.add(
                offsets, bins[first] * np.uint16(BINS) + bins[second], out=flat_indices
            )
            for sums, values in zip(result, (weights, weighted_residuals)):
                joint = np.bincount(flat_indices, values, n_nodes * BINS**2).reshape(
                    n_nodes, BINS, BINS
                )
                sums[:, first], sums[:, second] = joint.sum(axis=2), joint.sum(axis=1)
        return result


def fit_trees(
    df: DataFrame,
    n_rows: int,
    class_weights: Sequence[float],
    n_trees: int,
    max_depth: int,
    learning_rate: float,
    seed: int,
) -> list[Tree]:
    """Fit trees that predict `target` from the `features` array. A row's leaf values sum to half its log odds."""
    sample = df.sample(min(1.0, BORDER_SAMPLE / n_rows), seed).toArrow()
    columns = as_matrix(sample["features"].combine_chunks()).T
    labels = sample["target"].to_numpy()
    bin_edges = [
        _bin_edges(values, np.take(class_weights, labels)) for values in columns
    ]
    builder = _TreeBuilder(
        _Block.of(_to_bins(columns, labels, bin_edges)),
        n_rows,
        class_weights,
        max_depth,
    )
    blocks = _to_binned_rdd(df, bin_edges).persist(StorageLevel.MEMORY_AND_DISK)
    trees = []
    try:
        for i in range(n_trees):
            n_pending = i % TREES_PER_CACHE
            if i and not n_pending:
                blocks = _update_cached_margins(blocks, trees[-TREES_PER_CACHE:])
            trees.append(
                builder.grow(
                    blocks, trees[i - n_pending :], not i, learning_rate if i else 1.0
                )
            )
    finally:
        blocks.unpersist()
    thresholds = [
        [*edges.tolist(), *[np.inf] * (BINS - len(edges))] for edges in bin_edges
    ]
    return [
        tree._replace(
            cuts=[
                thresholds[feature][cut]
                for feature, cut in zip(tree.features, tree.cuts)
            ]
        )
        for tree in trees
    ]


def log_odds(features: Column, trees: Sequence[Tree]) -> Column:
    """Return the log odds of class 1. Leaves are summed in a fixed order, so identical rows get identical scores."""

    @F.arrow_udf("double")
    def predict_log_odds(batch: pa.Array) -> pa.Array:
        columns = np.ascontiguousarray(as_matrix(batch).T, np.float64)
        return pa.array(2 * _add_trees(np.zeros(len(batch)), columns, trees))

    return predict_log_odds(features)


def _bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values that split the data into bins of roughly equal weight."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= BINS:
        return midpoints
    cum_weights = np.cumsum(np.bincount(inverse, weights))
    ranks = np.arange(1, BINS)
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2,
        ranks * cum_weights[-1] / BINS,
        "right",
    )
    edge_indices = np.maximum.accumulate(nearest - ranks) + ranks
    return midpoints[edge_indices[edge_indices < len(midpoints)]]


def _to_bins(
    columns: np.ndarray, labels: np.ndarray, bin_edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a matrix with one row of bin indices per feature and the labels in the last row."""
    pairs = zip(bin_edges, np.ascontiguousarray(columns))
    binned = [
        (values > edges[:, None]).sum(axis=0, dtype=np.uint8) for edges, values in pairs
    ]
    return np.vstack([*binned, labels.astype(np.uint8)])


def _to_binned_rdd(df: DataFrame, bin_edges: Sequence[np.ndarray]) -> RDD:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty = filter(len, batches)
        binned = (
            _to_bins(
                as_matrix(batch["features"]).T, batch["target"].to_numpy(), bin_edges
            )
            for batch in non_empty
        )
        for chunk in batched(binned, BATCHES_PER_BLOCK):
            yield pa.record_batch({"block": [np.hstack(chunk).tobytes()]})

    def unpack(row: Row) -> _Block:
        return _Block.of(np.frombuffer(row.block, np.uint8).reshape(n_matrix_rows, -1))

    n_matrix_rows = len(bin_edges) + 1
    return df.mapInArrow(pack, "block binary").rdd.map(unpack)


def _update_cached_margins(blocks: RDD, trees: Sequence[Tree]) -> RDD:
    """Add the predictions of `trees` to the margins, cache the result and unpersist the old blocks."""
    updated = blocks.map(lambda block: block.after(trees)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    updated.count()
    blocks.unpersist()
    return updated


class _TreeBuilder:
    """Build regression trees sequentially, using bin indices as split thresholds.

    Summing a level's histograms gives those of the levels above it. Each pass therefore speculates on the upper splits,
    computes the histograms below them, and verifies the splits afterwards. Speculation uses the last exact histograms
    plus the change seen in the sample since then. A wrong guess only costs an extra pass.
    """

    def __init__(
        self,
        sample: _Block,
        n_rows: int,
        class_weights: Sequence[float],
        max_depth: int,
    ):
        self._sample = sample
        self._scale = n_rows / len(sample.signs)
        self._class_weights = class_weights
        self._max_depth = max_depth
        self._sample_errors: dict[_UpperSplits, np.ndarray] = {}

    def grow(
        self, blocks: RDD, pending: Sequence[Tree], is_first: bool, learning_rate: float
    ) -> Tree:
        """Build the next tree. `pending` holds the trees not yet included in the cached margins of `blocks`."""
        estimate = cache(
            lambda splits: self._scale
            * self._sample.histograms(splits, is_first, self._class_weights)
        )
        exact = {}
        while (splits := self._deepest(exact, estimate)) not in exact:
            sums = _histograms(blocks, pending, splits, is_first, self._class_weights)
            for depth in range(len(splits[0]).bit_length() + 1):
                upper_splits = splits[0][: 2**depth - 1], splits[1][: 2**depth - 1]
                exact.setdefault(
                    upper_splits,
                    sums.reshape(2, 2**depth, -1, *sums.shape[2:]).sum(axis=2),
                )
                if depth < SPECULATIVE_LEVELS:
                    self._sample_errors[upper_splits] = exact[upper_splits] - estimate(
                        upper_splits
                    )
        if self._max_depth:
            (features, cuts), means = _split_level(splits, exact[splits])
        else:
            features, cuts, means = (
                (),
                (),
                [exact[splits][1].sum() / exact[splits][0].sum()],
            )
        tree = Tree(
            list(features), list(cuts), [float(learning_rate * mean) for mean in means]
        )
        self._sample = self._sample.after([tree])
        return tree

    def _deepest(
        self,
        exact: dict[_UpperSplits, np.ndarray],
        estimate: Callable[[_UpperSplits], np.ndarray],
    ) -> _UpperSplits:
        """Return splits for as many levels as are known exactly or can be estimated, excluding the last level."""
        splits = (), ()
        for _ in range(self._max_depth - 1):
            if splits in exact:
                splits, _ = _split_level(splits, exact[splits])
            elif splits in self._sample_errors:
                splits, _ = _split_level(
                    splits, estimate(splits) + self._sample_errors[splits]
                )
        return splits


def _histograms(
    blocks: RDD,
    pending: Sequence[Tree],
    splits: _UpperSplits,
    is_first: bool,
    class_weights: Sequence[float],
) -> np.ndarray:
    def sum_partition(partition: Iterator[_Block]) -> Iterator[np.ndarray]:
        yield sum(
            block.after(pending).histograms(splits, is_first, class_weights)
            for block in partition
        )

    partials = blocks.mapPartitions(sum_partition)
    return (
        partials.treeReduce(np.add)
        if blocks.getNumPartitions() > MAX_COLLECT_PARTITIONS
        else sum(partials.collect())
    )


def _split_level(
    splits: _UpperSplits, histograms: np.ndarray
) -> tuple[_UpperSplits, np.ndarray]:
    """Return `splits` extended by one level, and the mean residuals of the resulting child nodes."""
    features, cuts, means = zip(*map(_best_split, *histograms))
    return (splits[0] + features, splits[1] + cuts), np.ravel(means)


def _best_split(
    weights: np.ndarray, sums: np.ndarray
) -> tuple[int, int, tuple[float, float]]:
    """Return the feature and bin with the largest variance reduction, and the left and right child means.

    If no split reduces the variance, all rows go left.
    """
    stats = np.stack([weights, sums])
    left = stats.cumsum(axis=2)[..., :-1]
    right = stats[..., ::-1].cumsum(axis=2)[..., -2::-1]
    valid = (left[0] > 0) & (right[0] > 0)
    left_mean, right_mean = (
        np.divide(total, weight, out=np.zeros_like(total), where=valid)
        for weight, total in (left, right)
    )
    gains = left[0] * right[0] * (left_mean - right_mean) ** 2
    if not gains.max() > 0:
        mean = sums[0].sum() / (weights[0].sum() or 1)
        return 0, BINS - 1, (mean, mean)
    # Treat gains that differ only by rounding error as ties, and take the first.
    best = np.unravel_index(np.argmax(gains >= gains.max() * (1 - 1e-12)), gains.shape)
    return int(best[0]), int(best[1]), (left_mean[best], right_mean[best])


def _node_indices(
    columns: np.ndarray, features: Sequence[int], cuts: Sequence[float]
) -> np.ndarray:
    """Return each row's zero-based node index in the level below the given splits."""
    nodes = np.zeros(columns.shape[1], np.min_scalar_type(len(features)))
    level_start = 0
    while level_start < len(features):
        goes_right = np.zeros(len(nodes), bool)
        for node in range(level_start + 1):
            goes_right |= (nodes == node) & (
                columns[features[level_start + node]] > cuts[level_start + node]
            )
        nodes = 2 * nodes + goes_right
        level_start = 2 * level_start + 1
    return nodes


def _add_trees(
    margins: np.ndarray, columns: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    for features, cuts, leaves in trees:
        margins += np.take(leaves, _node_indices(columns, features, cuts))
    return margins
