"""Gray-order index levels within a single page of fingerprints.

Each node covers a contiguous range of fingerprints in Gray order and stores their common bits as
two masks: ``ones`` (set in all) and ``zeros`` (clear in all). A child's masks include its
parent's, so the distance between two nodes never decreases down the tree (Tang et al., 2015) and
equals the Hamming distance at the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PAIR_BATCH_SIZE = 1 << 16

Level = tuple[np.ndarray, np.ndarray]


def build_levels(fingerprints: np.ndarray, height: int) -> list[Level]:
    """Build a binary tree of (ones, zeros) masks over unsigned fingerprints, leaf level first."""
    levels = [(fingerprints, ~fingerprints)]
    for _ in range(height):
        pair_starts = np.arange(0, len(levels[-1][0]), 2)
        ones, zeros = (
            np.bitwise_and.reduceat(masks, pair_starts) for masks in levels[-1]
        )
        levels.append((ones, zeros))
    return levels


def near_pairs(
    left: np.ndarray, right: np.ndarray | None, max_distance: int, equal_bits: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all matching fingerprint pairs, in bounded batches.

    Compares two pages, or ``left`` with itself if ``right`` is None. A pair matches if it agrees
    on the ``equal_bits`` mask and its Hamming distance is at most ``max_distance``.
    """
    is_self_join = right is None
    height = (max(len(left), 0 if is_self_join else len(right)) - 1).bit_length()
    left_tree = build_levels(left, height)
    right_tree = left_tree if is_self_join else build_levels(right, height)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left_idx, right_idx = stack.pop()
        (left_ones, left_zeros), (right_ones, right_zeros) = (
            left_tree[level],
            right_tree[level],
        )
        is_valid = (left_idx < len(left_ones)) & (right_idx < len(right_ones))
        if is_self_join:
            is_valid &= left_idx <= right_idx if level else left_idx < right_idx
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        diff_bits = (
            left_ones[left_idx] & right_zeros[right_idx]
            | left_zeros[left_idx] & right_ones[right_idx]
        )
        is_near = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & equal_bits == 0
        )
        left_idx = left_idx[is_near]
        right_idx = right_idx[is_near]
        if not level:
            yield left_idx, right_idx
            continue
        for start in range(0, len(left_idx), PAIR_BATCH_SIZE):
            batch = slice(start, start + PAIR_BATCH_SIZE)
            left_children = 2 * left_idx[batch, None] + [0, 0, 1, 1]
            right_children = 2 * right_idx[batch, None] + [0, 1, 0, 1]
            stack.append((level - 1, left_children.ravel(), right_children.ravel()))


def spanning_edges(
    left: np.ndarray, right: np.ndarray | None, max_distance: int, equal_bits: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce ``near_pairs`` to at most one edge per fingerprint, preserving connected components."""
    fingerprints = left if right is None else np.concatenate([left, right])
    roots = np.arange(len(fingerprints))
    for src, dst in near_pairs(left, right, max_distance, equal_bits):
        dst = dst if right is None else dst + len(left)
        while (needs_union := roots[src] != roots[dst]).any():
            src = roots[src[needs_union]]
            dst = roots[dst[needs_union]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    is_non_root = roots != np.arange(len(fingerprints))
    return fingerprints[is_non_root], fingerprints[roots[is_non_root]]
