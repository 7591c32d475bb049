"""A text classifier on hashed subword embeddings, after Joulin et al., "Bag of Tricks" (2017).

A text is the average of the vectors of its words, word pairs and character n-grams. A linear layer
and a softmax turn that average into the probabilities of the labels 0 and 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from billwright.llm.words import (
    PRESERVE_CASE,
    SPACE,
    Words,
    is_repeated,
    offsets,
    shingle_hashes,
)

_MAX_CHAR_NGRAM = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# An average forgets length and repetition. So a text also has a mark for its end, and one for each
# word pair that recurs in it. A mark weighs about as much as all the features of a word.
_END_MARK, _REPEAT_MARK = 0, 1
_MARK_WEIGHT = 16

# Where AdaGrad's sums start, and the share of the learning rate that the output layer gets.
_MIN_SQUARED_GRADIENT_SUM = 0.01
_OUTPUT_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """A model of 2^`hash_bits` vectors, and its descent; few examples get further epochs."""

    hash_bits: int = 18
    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 5_000
    learning_rate: float = 8.0
    seed: int = 0


@dataclass(frozen=True, eq=False)
class SubwordModel:
    """An `embeddings` row per hash value, and an `output` row and a `bias` per label."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[bytes], labels: Sequence[int], training: TrainingConfig
    ) -> SubwordModel:
        """Minimise cross-entropy by stochastic gradient descent, with a rate that falls to zero.

        Each vector's step is scaled by its own past gradients (AdaGrad), as its share of a text may
        be a half or a millionth. Without examples, both labels stay equally likely.
        """
        random = np.random.default_rng(training.seed)
        shape = (1 << training.hash_bits, training.dimensions)
        embeddings = np.zeros(shape, np.float32)
        output = random.normal(0, shape[1] ** -0.5, (2, shape[1])).astype(np.float32)
        bias = np.zeros(2, np.float32)

        bags = [_bag_of_features(text, training.hash_bits) for text in texts]
        epochs = max(training.epochs, math.ceil(training.min_steps / max(len(bags), 1)))
        schedule = [n for _ in range(epochs) for n in random.permutation(len(bags))]
        squares = np.full(shape[0], _MIN_SQUARED_GRADIENT_SUM, np.float32)
        # numpy scatters whole vectors several times faster as opaque items than as rows.
        as_item = np.dtype((np.void, embeddings[0].nbytes))
        for step, example in enumerate(schedule):
            features, shares = bags[example]
            vectors = embeddings.take(features, axis=0)
            average = shares @ vectors
            error = -_softmax(output @ average + bias)
            error[labels[example]] += 1
            descent = error @ output
            rate = training.learning_rate * (1 - step / len(schedule))
            seen = squares.take(features) + shares**2 * (descent @ descent)
            vectors += np.dot((shares / np.sqrt(seen))[:, None], rate * descent[None])
            squares.put(features, seen)
            embeddings.view(as_item).put(features, vectors.view(as_item))
            output += _OUTPUT_LEARNING_RATE * rate * np.outer(error, average)
            bias += _OUTPUT_LEARNING_RATE * rate * error
        return cls(embeddings, output, bias)

    def folded(self) -> SubwordModel:
        """The same function in one dimension, as the output layer commutes with the average."""
        margins = self.embeddings @ (self.output[1] - self.output[0])
        return SubwordModel(margins[:, None], np.array([[0.0], [1.0]]), self.bias)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """The probability of label 1 for each text."""
        totals = np.zeros((len(texts), self.embeddings.shape[1]))
        sizes = np.zeros(len(texts))
        for features, counts in _features(texts, len(self.embeddings).bit_length() - 1):
            present = counts > 0
            starts = offsets(counts)[:-1][present]
            for dimension, values in enumerate(self.embeddings.T):
                sums = np.add.reduceat(values.take(features), starts, dtype=np.float64)
                totals[present, dimension] += sums
            sizes += counts
        return _softmax(totals / sizes[:, None] @ self.output.T + self.bias)[:, 1]


def _features(
    texts: Sequence[bytes], hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, its hash values in text order and how many each text has.

    A character n-gram has three or more code points of one word and the spaces around it.
    """
    words = Words(texts)
    hashes = words.hashes()
    yield (hashes >> 64 - hash_bits).astype(np.uint32), words.counts

    text, start = words.windows(2)
    pairs = shingle_hashes(hashes, 2)[start]
    yield (pairs >> 64 - hash_bits).astype(np.uint32), np.maximum(words.counts - 1, 0)

    repeats = np.bincount(
        text[is_repeated(pairs + text.view(np.uint64))], minlength=len(texts)
    )
    for mark, count in ((_END_MARK, np.ones_like(repeats)), (_REPEAT_MARK, repeats)):
        yield np.full(_MARK_WEIGHT * count.sum(), mark, np.uint32), _MARK_WEIGHT * count

    decoded = [text.translate(PRESERVE_CASE).decode(errors="replace") for text in texts]
    starts = offsets([len(text) + 1 for text in decoded])
    padded = " ".join(["", *decoded, " " * _MAX_CHAR_NGRAM])
    characters = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    size = starts[-1]
    grams = np.ones(size, np.uint32)
    in_word = np.ones(size, bool)
    for last in range(_MAX_CHAR_NGRAM):
        grams += characters[last : last + size]
        grams *= _HASH_MULTIPLIER
        if last >= 2:
            in_word &= characters[last - 1 : last - 1 + size] != SPACE
            places = np.flatnonzero(in_word)
            yield grams.take(places) >> 32 - hash_bits, np.diff(
                np.searchsorted(places, starts)
            )


def _bag_of_features(text: bytes, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct features and the share of each."""
    every = np.concatenate([features for features, _ in _features([text], hash_bits)])
    features, counts = np.unique(every, return_counts=True)
    return features, (counts / len(every)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)
