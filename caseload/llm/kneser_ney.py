"""Interpolated Kneser-Ney models of character 4-grams (Chen and Goodman, 1998).

An n-gram is packed into a 64-bit integer, 16 bits per character, with the predicted character in
the highest bits. Dropping the oldest character is thus a shift, and extracting the context a mask.
"""

import unicodedata

import numpy as np
import pyarrow as pa

from caseload.llm import arrays
from caseload.llm.batches import as_strings
from caseload.llm.characters import CharacterTable, code_points
from caseload.llm.hashing import SortedHashIndex, mix

ORDER = 4
SYMBOL_BITS = 16

_START, _GAP = 0, 1


def _encode_character(character: str) -> int:
    """Encode letters and marks in lowercase, mapping those beyond 16 bits to the surrogate range."""
    if unicodedata.category(character)[0] not in "LM":
        return _GAP
    code_point = ord(character.lower()[0])
    return code_point if code_point < 0xFFFF else 0xD800 + code_point % 0x800


_SYMBOLS = CharacterTable(_encode_character)


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and word separator, and the per-text offsets.

    Digits, punctuation and whitespace are all separators. A text without letters has no n-grams.
    """
    padding = " " * (ORDER - 1)
    cleaned_texts = (
        text if any(map(str.isalpha, text)) else "" for text in as_strings(texts)
    )
    padded_texts = [f"{padding}{text} " for text in cleaned_texts]
    starts = arrays.lengths_to_offsets([len(text) for text in padded_texts])
    symbols = _SYMBOLS[code_points("".join(padded_texts) + padding)]
    symbols[starts[:, None] + np.arange(ORDER - 1)] = _START
    keep_mask = (symbols != _GAP) | (np.roll(symbols, 1) > _GAP)
    symbols = symbols[keep_mask]
    ngrams = np.ndarray(
        len(symbols) - ORDER + 1, "<u8", symbols, strides=symbols.strides
    )
    lengths = arrays.segment_sums(keep_mask[: starts[-1]], starts) - (ORDER - 1)
    return ngrams[symbols[ORDER - 1 :] != _START], arrays.lengths_to_offsets(lengths)


class KneserNey:
    """A model of one language, built from n-gram counts and stored in sorted hash arrays.

    For each order it stores every n-gram's discounted conditional probability and every context's
    backoff weight: the probability mass that discounting reserves for the next lower order.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, alphabet_size: int):
        self._uniform = 1 / alphabet_size
        self._orders = []
        for order in range(ORDER, 0, -1):
            n1, n2 = (np.count_nonzero(counts == n) for n in (1, 2))
            discount = estimate_discount(n1, n2)
            contexts, context_ids = np.unique(
                _context(ngrams, order), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            probs = np.append((counts - discount) / totals[context_ids], 0.0)
            backoffs = np.append(discount * np.bincount(context_ids) / totals, 1.0)
            tables = (
                SortedHashIndex(mix(ngrams)),
                probs,
                SortedHashIndex(mix(contexts)),
                backoffs,
            )
            self._orders.insert(0, tables)
            # Lower orders use continuation counts: the number of distinct preceding characters.
            ngrams, counts = np.unique(ngrams >> SYMBOL_BITS, return_counts=True)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        interpolated = np.full(len(ngrams), self._uniform)
        for order, (ngram_index, probs, context_index, backoffs) in enumerate(
            self._orders, 1
        ):
            suffixes = ngrams >> SYMBOL_BITS * (ORDER - order)
            interpolated *= backoffs[context_index.find(mix(_context(suffixes, order)))]
            interpolated += probs[ngram_index.find(mix(suffixes))]
        return interpolated


def alphabet_size(ngrams: np.ndarray) -> int:
    """Return the number of distinct predicted characters, plus one for unseen characters."""
    return len(arrays.distinct(ngrams >> SYMBOL_BITS * (ORDER - 1))) + 1


def estimate_discount(n1: int, n2: int) -> float:
    """Estimate an order's discount from how many n-grams occur once (`n1`) and twice (`n2`)."""
    return (n1 + 1) / (n1 + 2 * n2 + 2)


def context_mask(order: int) -> int:
    """Return the bitmask that selects the context of an n-gram of the given order."""
    return (1 << SYMBOL_BITS * (order - 1)) - 1


def _context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & context_mask(order)
