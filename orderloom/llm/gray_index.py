"""A hierarchical index of 64-bit codes in Gray order, for Hamming-distance joins (Tang et al., EDBT 2015).

Codes that are close in Gray order share most of their leading bits. Each index node covers a contiguous range of
that order and stores the bits common to the whole range, excluding those already stored by an ancestor. A join
traverses node pairs from the root, accumulates the Hamming distance over the bits fixed in both nodes, and prunes
a pair and its subtrees once that distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ALL_BITS = np.uint64(2**64 - 1)
PAIR_BATCH_SIZE = 1 << 15


class IndexLevel(NamedTuple):
    """Per-node arrays: the bits fixed at the node or an ancestor, the bits first fixed at it, and their values."""

    fixed: np.ndarray
    own: np.ndarray
    pattern: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's position in the reflected Gray code sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> shift
    return rank


class GrayIndex:
    """An index of distinct codes. The `prefix_mask` bits sort first and must match for two codes to be paired."""

    def __init__(self, codes: np.ndarray, prefix_mask: int = 0):
        self._leading = np.uint64(prefix_mask)
        self.codes = codes[
            np.lexsort(
                (gray_rank(codes & ~self._leading), gray_rank(codes & self._leading))
            )
        ]
        fixed = np.full(len(codes), ALL_BITS)
        pattern = self.codes
        self._levels: list[IndexLevel] = []
        while len(fixed) > 1:
            left = np.arange(0, len(fixed), 2)
            right = np.minimum(left + 1, len(fixed) - 1)
            common_mask = fixed[left] & fixed[right] & ~(pattern[left] ^ pattern[right])
            self._levels.append(
                IndexLevel(
                    fixed, fixed & ~np.repeat(common_mask, 2)[: len(fixed)], pattern
                )
            )
            fixed = common_mask
            pattern = pattern[left] & common_mask

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield indices into `codes` for all pairs within Hamming distance `max_distance`, in bounded batches."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels), root, root, np.zeros(1, np.uint8))]
        while stack:
            height, left, right, distance = stack.pop()
            if height == 0:
                yield left[left != right], right[left != right]
                continue
            left, right, distance = self._descend(
                self._levels[height - 1], left, right, distance, max_distance
            )
            for start in range(0, len(left), PAIR_BATCH_SIZE):
                batch = slice(start, start + PAIR_BATCH_SIZE)
                stack.append((height - 1, left[batch], right[batch], distance[batch]))

    def _descend(
        self,
        level: IndexLevel,
        left: np.ndarray,
        right: np.ndarray,
        distance: np.ndarray,
        max_distance: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the child pairs that may still contain matches, with their accumulated Hamming distances."""
        left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
        right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
        is_valid = (left <= right) & (right < len(level.fixed))
        left = left[is_valid]
        right = right[is_valid]
        distance = np.repeat(distance, 4)[is_valid]
        newly_fixed = (
            level.fixed[left]
            & level.fixed[right]
            & (level.own[left] | level.own[right])
        )
        diff_bits = (level.pattern[left] ^ level.pattern[right]) & newly_fixed
        distance += np.bitwise_count(diff_bits)
        is_candidate = (distance <= max_distance) & (diff_bits & self._leading == 0)
        return left[is_candidate], right[is_candidate], distance[is_candidate]

    def group_roots(self, max_distance: int) -> np.ndarray:
        """Return the first code in each code's connected component, linking codes within `max_distance` bits."""
        parent = np.arange(len(self.codes))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := parent[left] != parent[right]).any():
                left = parent[left[unmerged]]
                right = parent[right[unmerged]]
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
        return self.codes[parent]
