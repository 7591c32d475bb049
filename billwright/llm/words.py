"""Finding and hashing the words of a few hundred texts at once, inside a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
WHITE_SPACE = " \t\n\v\f\r"

_CHUNK_BYTES = 500_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# A word rule is a byte translation that turns every separator into a space.
PRESERVE_CASE = bytes.maketrans(WHITE_SPACE.encode(), b" " * len(WHITE_SPACE))
LOWER_CASE = PRESERVE_CASE.lower()
NO_PUNCTUATION = bytes(b if b > 127 or chr(b).isalnum() else SPACE for b in LOWER_CASE)


class Words:
    """The words of some UTF-8 texts, numbered through all of them.

    Word n is `data[starts[n]:ends[n]]`. Text t begins at byte `text_starts[t]` of `data`, and has
    `counts[t]` words from number `first[t]` on.
    """

    def __init__(self, texts: Sequence[bytes], rule: bytes = PRESERVE_CASE):
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(rule)
        self.text_starts = offsets([len(text) + 1 for text in texts]) + 1
        inside = np.frombuffer(self.data, np.uint8) != SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word."""
        octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64_finalize(
            octets[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        owner, step = enumerate_groups(further)
        word, skip = long[owner], 8 * (step + 1)
        rest = (
            octets[self.starts[word] + skip]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skip, 8)]
        )
        rest = splitmix64_finalize(splitmix64_finalize(rest) + skip.view(np.uint64))
        hashes[long] += np.add.reduceat(rest, offsets(further)[:-1])
        return splitmix64_finalize(hashes + lengths.view(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the first word of every `width` consecutive words within one text."""
        text, position = enumerate_groups(np.maximum(self.counts - width + 1, 0))
        return text, self.first[text] + position

    def phrases(self, first: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Each range of one or more words, joined by single spaces."""
        spans = zip(self.starts[first].tolist(), self.ends[end - 1].tolist())
        pieces = (self.data[start:stop] for start, stop in spans)
        return [
            b" ".join(piece.split()) if b"  " in piece else piece for piece in pieces
        ]


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """At position n, a hash of the `width` words from n on."""
    count = max(len(word_hashes) - width + 1, 0)
    combined = word_hashes[:count].copy()
    for step in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += word_hashes[step : step + count]
    return splitmix64_finalize(combined)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a permutation of 64-bit values that mixes all their bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def offsets(sizes: Sequence[int]) -> np.ndarray:
    """Where groups of the given sizes begin when laid end to end, and then where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of groups of the given sizes, its group and its place in the group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - offsets(sizes)[group]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(begins)


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    ordered = values[order]
    pairs = np.flatnonzero(ordered[1:] == ordered[:-1])
    repeated = np.zeros(len(values), bool)
    repeated[order[pairs]] = repeated[order[pairs + 1]] = True
    return repeated


def text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Rows and whole texts, null as empty, in chunks whose working arrays fit the CPU's cache."""
    encoded = texts.cast(pa.large_binary())
    chunk, size = [], 0
    for row, text in enumerate(encoded, start=1):
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1])
        if size >= _CHUNK_BYTES or row == len(encoded):
            yield slice(row - len(chunk), row), chunk
            chunk, size = [], 0
