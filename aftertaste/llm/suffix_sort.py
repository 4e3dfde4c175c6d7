"""Merge sort for suffixes, using polynomial hashes to compare them in logarithmic time."""

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from aftertaste.llm.arrays import to_binary_array, concat_ranges, run_starts

# Odd bases for the polynomial hash modulo 2**64. On a collision, the sort is retried with the next base.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def prefix_hashes(data: np.ndarray, base: int) -> np.ndarray:
    """Return the hash of every prefix, such that `data[i:j]` hashes to `h[j] - h[i] * base ** (j - i)`."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers(pow(base, -1, 1 << 64), len(data)) * data, out=hashes[1:])
    hashes *= powers(base, len(hashes))
    return hashes


def powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)


def padded_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return one row per substring, zero-padded to `width` bytes."""
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    if (lengths < width).any():
        rows *= np.tri(width + 1, width, -1, np.uint8)[lengths]
    return rows


def min_owner_ids(
    data: np.ndarray,
    starts: np.ndarray,
    depths: np.ndarray,
    groups: np.ndarray,
    owner_ids: np.ndarray,
) -> np.ndarray:
    """For each suffix, return the smallest owner id among suffixes in its group that match up to the group's depth."""
    group_order = np.argsort(groups)
    group_sizes = np.diff(run_starts(groups[group_order]), append=len(groups))
    candidates = group_order[np.repeat(group_sizes > 1, group_sizes)]
    min_ids = owner_ids.copy()
    if len(candidates):
        order, run_offsets = sort_suffixes(
            data, starts[candidates], depths[candidates], group_sizes[group_sizes > 1]
        )
        ranked = candidates[order]
        min_ids[ranked] = np.repeat(
            np.minimum.reduceat(owner_ids[ranked], run_offsets),
            np.diff(run_offsets, append=len(ranked)),
        )
    return min_ids


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depths: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group of `group_sizes` consecutive suffixes by their first `depths` bytes, with one depth per group.

    Returns the sort order and the index in it where each run of equal suffixes starts. Both are verified against the
    raw bytes, so a hash collision triggers another sort and never produces a wrong result.
    """
    width = int(depths.max())
    positions = concat_ranges(0, group_sizes)
    same_group = positions[1:] > 0
    for base in BASES:
        order = _merge_sort(
            _SuffixComparator(data, starts, depths, base),
            positions,
            np.repeat(group_sizes, group_sizes),
        )
        prefixes = to_binary_array(
            padded_substrings(data, starts[order], depths, width).ravel(),
            np.arange(len(order) + 1) * width,
        )
        if not (np.asarray(pc.greater(prefixes[:-1], prefixes[1:])) & same_group).any():
            is_duplicate = (
                np.asarray(pc.equal(prefixes[:-1], prefixes[1:])) & same_group
            )
            return order, np.flatnonzero(np.append(True, ~is_duplicate))
    raise ArithmeticError("Suffix hashes collided under every base")


class _SuffixComparator:
    def __init__(
        self, data: np.ndarray, starts: np.ndarray, depths: np.ndarray, base: int
    ):
        max_depth = int(depths.max())
        self._data = np.append(data, np.zeros(2 * max_depth, np.uint8))
        self._hashes = prefix_hashes(self._data, base)
        self._powers = powers(base, max_depth + 1)
        self._starts, self._depths = starts, depths
        self._steps = [
            1 << bit for bit in reversed(range((max_depth - 1).bit_length()))
        ]

    def after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `left` suffix sorts after its `right` suffix, by the byte after their common prefix."""
        hashes = self._hashes
        depths = self._depths[left]
        a = self._starts[left]
        b = self._starts[right]
        hash_diffs = hashes[a] - hashes[b]
        mismatches = np.flatnonzero(
            hashes[a + depths] - hashes[b + depths] != hash_diffs * self._powers[depths]
        )
        a = a[mismatches]
        b = b[mismatches]
        hash_diffs = hash_diffs[mismatches]
        for step in self._steps if len(mismatches) else ():
            next_diffs = hashes[step:][a] - hashes[step:][b]
            is_match = next_diffs == hash_diffs * self._powers[step]
            advance = is_match * step
            a = a + advance
            b = b + advance
            hash_diffs = np.where(is_match, next_diffs, hash_diffs)
        result = np.zeros(len(left), bool)
        result[mismatches] = self._data[a] > self._data[b]
        return result


def _merge_sort(
    comparator: _SuffixComparator, positions: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Merge sort all groups at once, bottom-up. Each right-run suffix is placed by binary search in its left run."""
    order = np.arange(len(positions))
    slots = np.arange(len(positions))
    width = 1
    while len(slots := slots[group_sizes[slots] > width]):
        offsets = positions[slots] & (2 * width - 1)
        is_right = offsets >= width
        left = order[slots[~is_right]]
        right = order[slots[is_right]]
        left_starts = (slots - offsets)[is_right]
        out_of_order = np.flatnonzero(
            comparator.after(order[left_starts + width - 1], right)
        )
        low, step = left_starts[out_of_order], width
        while step := step // 2:
            low += step * ~comparator.after(order[low + step - 1], right[out_of_order])
        insertion_points = left_starts + width
        insertion_points[out_of_order] = low
        # The running maximum is a no-op unless hashes collide, in which case it keeps `order` a valid permutation.
        targets = np.maximum.accumulate(insertion_points) + offsets[is_right] - width
        is_free = np.ones(len(order), bool)
        is_free[targets] = False
        order[targets], order[slots[is_free[slots]]] = right, left
        width *= 2
    return order
