"""A hashed maximum-entropy language model with a class-factored softmax (Mikolov et al., 2011).

Words map to symbols, which are grouped into classes (by default, 1,024 symbols in 32 classes). The
most frequent words have dedicated symbols; the rest share 256 symbols based on prefix and suffix:

    P(word | history) = P(class | history) · P(symbol | class, history) · P(word | symbol)

The first two factors are softmaxes. Each active history feature is hashed to a row of weights, and
the rows are summed to give the logits. Features are built both from words, however rare, and from
symbols, which generalize to unseen words. The last factor is the word's fraction of its symbol's
count.
"""

from collections.abc import Iterator
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from caseload.llm.hashing import MULTIPLIER, Words, mix

N_SYMBOLS = 1024
N_SHAPES = 256
N_DEDICATED_SYMBOLS = N_SYMBOLS - N_SHAPES

# Lookback distances for each feature: bigram, trigram and skip bigram.
FEATURES = ((1,), (1, 2), (2,))

# Each feature has one weight table for symbols and one for words.
_N_TABLES = 2 * len(FEATURES)
_EOS_KEY = np.uint64(0)
_SPACE = np.uint8(ord(" "))
_TOKENS_PER_BATCH = 4096
# Updates to a weight are damped until it has accumulated roughly this many events.
_DAMPING = 16.0


def tokenize_to_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a key for each lowercased word and end-of-text token, plus per-text offsets.

    The lowest byte of a key is the word's shape: a hash of its first two bytes and its last byte.
    """
    words = Words(texts, lower_case=True)
    data = np.frombuffer(words.data, np.uint8)
    # Pad single-byte words with a space so the key does not depend on the trailing whitespace.
    second_bytes = np.where(
        words.ends - words.starts > 1, data[words.starts + 1], _SPACE
    )
    shapes = data[words.starts] * 101 + second_bytes * 37 + data[words.ends - 1]
    keys = np.insert(words.hashes << 8 | shapes, words.offsets[1:], _EOS_KEY)
    return keys, words.offsets + np.arange(len(words.offsets))


class _Softmax(NamedTuple):
    """One factor for a token batch: active weight rows, distributions and observed outcomes."""

    tokens: slice
    rows: list[np.ndarray]
    probabilities: np.ndarray
    outcomes: np.ndarray


class MaxEnt:
    """The two softmax factors, initialized to symbol probabilities proportional to `masses`.

    Texts are passed as `symbols` and `word_keys`. If keys are omitted, symbols are used as words.
    """

    def __init__(self, masses: np.ndarray, table_bits: int):
        # An even width lets `expectations` accumulate a row's elements in pairs.
        self._width = width = 2 * ceil(sqrt(len(masses)) / 2)
        masses = np.pad(masses, (0, width * width - len(masses)))
        by_class = np.maximum(masses, 1e-12).reshape(width, width)
        # One row of symbol priors per class, followed by a row of class priors.
        priors = np.vstack([by_class, by_class.sum(axis=1)])
        self._biases = np.log(priors / priors.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        self._table_bits = table_bits
        self.weights = np.zeros((_N_TABLES << table_bits, width), np.float32)

    def log10_probabilities(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        word_keys: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log10 probability of each symbol given the preceding tokens in its text."""
        result = np.zeros(len(symbols))
        for softmax in self._softmaxes(symbols, offsets, word_keys):
            likelihoods = softmax.probabilities[
                np.arange(len(softmax.outcomes)), softmax.outcomes
            ]
            result[softmax.tokens] += np.log10(likelihoods, dtype=np.float64)
        return result

    def expectations(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        word_keys: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the observed and expected feature counts for every weight.

        Their difference is the gradient of the log likelihood.
        """
        counts = np.zeros((2, self.weights.size), np.float32)
        # View pairs of floats as complex numbers to add two elements per operation.
        expected = counts[1].view(np.complex64)
        n_pairs = self._width // 2
        for softmax in self._softmaxes(symbols, offsets, word_keys):
            # `add.at` is much slower on an array whose dtype object has been unpickled.
            probabilities = softmax.probabilities.view(np.complex64).ravel()
            for rows in softmax.rows:
                np.add.at(
                    counts[0], rows * self._width + softmax.outcomes, np.float32(1)
                )
                pair_indices = (rows * n_pairs)[:, None] + np.arange(n_pairs)
                np.add.at(expected, pair_indices.ravel(), probabilities)
        return counts

    def _softmaxes(
        self, symbols: np.ndarray, offsets: np.ndarray, word_keys: np.ndarray | None
    ) -> Iterator[_Softmax]:
        histories = symbols, symbols if word_keys is None else word_keys
        contexts = [
            _hash_contexts(seq, offsets, lags) for seq in histories for lags in FEATURES
        ]
        for start in range(0, len(symbols), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            classes, members = np.divmod(symbols[batch], self._width)
            no_class = np.full_like(classes, self._width)
            for given_class, outcomes in ((no_class, classes), (classes, members)):
                rows = [
                    self._rows(i, ctx[batch], given_class)
                    for i, ctx in enumerate(contexts)
                ]
                scores = self._biases.take(given_class, axis=0)
                for feature_rows in rows:
                    scores += self.weights.take(feature_rows, axis=0)
                np.exp(scores, out=scores)
                scores /= np.einsum("ij->i", scores)[:, None]
                yield _Softmax(batch, rows, scores, outcomes)

    def _rows(
        self, feature: int, contexts: np.ndarray, given_class: np.ndarray
    ) -> np.ndarray:
        """Hash contexts to weight rows.

        Each feature has its own table, so sparse features do not collide with dense ones.
        """
        hashes = (contexts * (self._width + 1) + given_class).view(
            np.uint64
        ) * MULTIPLIER
        return (hashes >> 64 - self._table_bits).view(np.int64) + (
            feature << self._table_bits
        )


class GradientAscent:
    """Gradient ascent with a per-weight step size scaled by accumulated event counts."""

    def __init__(self, model: MaxEnt):
        self._model = model
        self._curvature = np.full(model.weights.size, _DAMPING)

    def step(self, observed: np.ndarray, expected: np.ndarray) -> None:
        """Update the model from the `expectations` of one batch."""
        events = (observed + expected) / 2
        # All of a token's features update at once, so split the step among them to avoid overshoot.
        delta = (observed - expected) / (self._curvature + _N_TABLES * events)
        self._curvature += events / 2
        self._model.weights += delta.reshape(self._model.weights.shape).astype(
            np.float32
        )


def _hash_contexts(
    tokens: np.ndarray, offsets: np.ndarray, lags: tuple[int, ...]
) -> np.ndarray:
    """Hash the tokens at the given lags before each token, padding text starts with a sentinel."""
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = tokens.astype(np.uint64) + 1
    contexts = np.zeros(len(tokens), np.uint64)
    for lag in lags:
        lagged_keys = np.where(positions >= lag, np.roll(keys, lag), 0)
        contexts = mix(contexts * MULTIPLIER + lagged_keys)
    return contexts.view(np.int64)
