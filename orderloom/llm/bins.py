"""Per-partition bin packing with best-fit decreasing, plus lower bounds for evaluating the result."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

ROUNDING_STEPS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, assigning items longest first to the fullest bin they fit in."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = bin_count = (
        0  # Bit r of the mask is set while some bin has exactly r units of free space.
    )
    order = np.argsort(-lengths, kind="stable")
    assignments = []
    for length in lengths[order].tolist():
        if candidate_mask := free_space_mask >> length:
            free_space = length + (candidate_mask & -candidate_mask).bit_length() - 1
            assignments.append(bins_by_free_space[free_space].pop())
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            assignments.append(bin_count)
            free_space, bin_count = capacity, bin_count + 1
        bins_by_free_space[free_space - length].append(assignments[-1])
        free_space_mask |= 1 << (free_space - length)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms the lengths so that any items that fit in a bin still fit. The transformed
    total, measured in bins and rounded up, is therefore a lower bound. The tightest of several such bounds is used.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    return max(
        -(-int(values @ counts) // bin_size)
        for values, bin_size in _dual_feasible_values(sizes, capacity)
    )


def _dual_feasible_values(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the transformed sizes and bin capacity, as integers, for each dual-feasible function."""
    yield sizes, capacity
    # Fekete and Schepers: round down to a multiple of 1/k, except at the multiples of 1/(k + 1).
    for k in range(1, ROUNDING_STEPS + 1):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        yield np.where(remainder == 0, steps * k, steps * (k + 1)), k * (k + 1)
    thresholds = np.union1d(sizes, capacity - sizes + 1)
    for threshold in thresholds[
        (thresholds > 0) & (2 * thresholds <= capacity)
    ].tolist():
        # Martello and Toth: ignore items below `threshold`; items leaving less free space than that count as a full bin.
        yield np.where(
            sizes > capacity - threshold,
            capacity,
            np.where(sizes < threshold, 0, sizes),
        ), capacity
        # Carlier, Clautiaux and Moukrim: count how many items of length `threshold` an item displaces.
        max_items = capacity // threshold
        large_values = np.where(
            2 * sizes == capacity,
            max_items,
            2 * (max_items - (capacity - sizes) // threshold),
        )
        yield np.where(
            2 * sizes < capacity, 2 * (sizes // threshold), large_values
        ), 2 * max_items
