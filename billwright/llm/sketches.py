"""Parity sketches of shingle sets, computed locally within a task.

Each shingle flips the sketch bit selected by its hash. Shingles common to two sets cancel out, so
the Hamming distance between their sketches is a lower bound on their symmetric difference size.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from billwright.llm.words import (
    LOWER_CASE,
    Words,
    run_starts,
    splitmix64_finalize,
    shingle_hashes,
)

_MAX_SET_SIZE = 2**31
_BITS_PER_SHINGLE = 4

# Use more blocks than the pigeonhole principle requires, so a set can skip its most frequent ones.
_BLOCK_SURPLUS = 1.25
_EXTRA_BLOCKS = 8


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one word but fewer than `width` forms a single shingle.
    """
    words = Words(texts, LOWER_CASE)
    hashes = words.hashes()
    shingles = shingle_hashes(hashes, width)
    sets = []
    for start, n_words in zip(words.first.tolist(), words.counts.tolist()):
        if n_words < width:
            sets.append(
                shingle_hashes(hashes[start : start + n_words], max(n_words, 1))
            )
        else:
            sorted_shingles = np.sort(shingles[start : start + n_words - width + 1])
            sets.append(sorted_shingles[run_starts(sorted_shingles)])
    return sets


class Similarity:
    """A Jaccard similarity threshold, with the size bands and sketch blocks derived from it."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("the similarity threshold must be above 0 and at most 1")
        self.shared, self.whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        growth_factor = max(1 / threshold**2, 1.1)
        self.band_starts = [1]
        while self.band_starts[-1] < _MAX_SET_SIZE:
            self.band_starts.append(
                math.floor(self.band_starts[-1] * growth_factor) + 1
            )

    def max_distance(self, smaller_size: int) -> int:
        """Return the maximum symmetric difference of two similar sets, given the smaller size."""
        return smaller_size * (self.whole - self.shared) // self.shared

    def allows(self, distance, total_size):
        """Check whether sets with this symmetric difference and total size meet the threshold."""
        return self.whole * (total_size - distance) >= self.shared * (
            total_size + distance
        )

    def blocks(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield a set's block tokens and how many of them can be skipped, for each of its bands.

        A pair is compared in the smaller set's size band, so a set is assigned to its own band and
        possibly the one below; a token's lowest bit identifies which. This sketch has one bit per
        hash value, and each block is represented by the XOR of the positions of its set bits.

        A similar set differs in at most `max_distance` of this set's non-empty blocks. If the set
        has no more blocks than that, it gets a fallback token shared by all such sets in the band.
        """
        size = len(shingles)
        size_bounds = (-(-size * self.shared // self.whole), size) if size else ()
        for band in {bisect_right(self.band_starts, bound) for bound in size_bounds}:
            max_size = self.band_starts[band] - 1
            n_blocks = int(_BLOCK_SURPLUS * self.max_distance(max_size)) + _EXTRA_BLOCKS
            block_ids = (shingles >> 32) * n_blocks >> 32
            parities = np.bitwise_xor.reduceat(shingles, run_starts(block_ids))
            n_required = self.max_distance(min(size, max_size)) + 1
            if len(parities) < n_required:
                parities = np.append(parities, np.uint64(0))
            yield splitmix64_finalize(parities + band) << 1 | band % 2, max(
                len(parities) - n_required, 0
            )

    def spanning_links(
        self, sets: Sequence[np.ndarray], n_left: int, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs that form a spanning forest of the similarity graph.

        Compares the first `n_left` sets with the remaining sets, or all sets with each other if
        none remain. Sets with the same label are treated as already connected.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = _folded_sketches(sets, sizes)
        for i in range(n_left):
            candidates = np.flatnonzero(labels != labels[i])
            candidates = candidates[candidates >= (n_left if n_left < len(sets) else i)]
            lower_bounds = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
                1, dtype=np.int64
            )
            for j in candidates[
                self.allows(lower_bounds, sizes[candidates] + sizes[i])
            ].tolist():
                if labels[j] != labels[i] and self._holds(sets[i], sets[j]):
                    labels = np.where(labels == labels[j], labels[i], labels)
                    yield i, j

    def _holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        total_size = len(left) + len(right)
        return self.allows(total_size - 2 * intersection_size, total_size)


def _folded_sketches(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build sketches XOR-folded to a few bits per shingle, as one row of 64-bit words per set."""
    width = math.ceil(_BITS_PER_SHINGLE * sizes.max() / 64)
    shingles = np.concatenate(sets)
    word_idx = np.repeat(np.arange(len(sets)) * width, sizes) + (
        (shingles >> 6) % width
    ).view(np.int64)
    sketches = np.zeros(len(sets) * width, np.uint64)
    np.bitwise_xor.at(sketches, word_idx, np.uint64(1) << (shingles & 63))
    return sketches.reshape(len(sets), width)
