"""Longest common subsequence (LCS) of two sequences in linear space (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def aligned_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending indices in `left` of one longest common subsequence with `right`."""
    return _align(left, range(len(left)), right)


def _align(
    left: Sequence[int], indices: Sequence[int], right: Sequence[int]
) -> list[int]:
    """Recursively find the subset of `indices` whose values in `left` form an LCS with `right`.

    Pages with the same template usually match once values unique to either side are removed, so
    the recursion exits early.
    """
    common = set(right).intersection(left[i] for i in indices)
    if not common:
        return []
    indices = [i for i in indices if left[i] in common]
    right = [value for value in right if value in common]
    left_values = [left[i] for i in indices]
    if left_values == right or len(indices) == 1:
        return indices
    mid = len(indices) // 2
    prefix_lengths = _prefix_lengths(left_values[:mid], right)
    suffix_lengths = _prefix_lengths(left_values[: mid - 1 : -1], right[::-1])[::-1]
    split = int(np.argmax(prefix_lengths + suffix_lengths))
    return _align(left, indices[:mid], right[:split]) + _align(
        left, indices[mid:], right[split:]
    )


def _prefix_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    right, lengths = np.array(right), np.zeros(len(right) + 1, np.int32)
    for value in left:
        best = np.maximum(lengths[1:], lengths[:-1] + (right == value))
        np.maximum.accumulate(best, out=lengths[1:])
    return lengths
