"""Recompression (Jeż, 2013): parse text so that identical spans share interior symbols.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the
alphabet into left and right sets and replaces every adjacent left-right pair. A symbol's name is
the hash of what it replaces, and one bit of that hash determines its side, so all tasks in a job
agree on names and sides without sharing a dictionary.

Each symbol also records its context: the range of words that fully determines it. Every occurrence
of a text window therefore yields the same symbols among those whose context lies within it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from caseload.llm.arrays import lengths_to_offsets, run_starts
from caseload.llm.hashing import MULTIPLIER, mix


class Symbols(NamedTuple):
    """Symbols spanning words `start` to `end`, with context spanning words `low` to `high`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(field[indices] for field in self))


def _replace_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge each run into one symbol; return the sequence and the new symbols' indices."""
    first = np.flatnonzero(run_starts(symbols.name))
    last = np.append(first[1:], len(symbols.name)) - 1
    name = symbols.name[first]
    start = symbols.start[first]
    end = symbols.end[last]
    merged = np.flatnonzero(last > first)
    name[merged] = mix(name[merged] + (last - first)[merged].view(np.uint64))

    # One extra word of context on each side determines the run boundary, unless that word also
    # matches another repetition. In that case the context must cover the whole neighbouring symbol.
    low = np.minimum(symbols.low[first], start - 1)
    high = np.maximum(symbols.high[last], end + 1)
    ambiguous = np.flatnonzero(~run_starts(words[end - 1]))
    low[ambiguous] = symbols.low[first[ambiguous] - 1]
    ambiguous = np.flatnonzero(~run_starts(words[start])) - 1
    high[ambiguous] = symbols.high[last[ambiguous] + 1]
    return Symbols(name, start, end, low, high), merged


def _replace_pairs(symbols: Symbols, round_no: int) -> tuple[Symbols, np.ndarray]:
    """Merge each left-right pair; return the sequence and the new symbols' indices."""
    is_left = symbols.name & (1 << round_no) != 0
    starts_pair = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(~np.roll(starts_pair, 1))
    is_left = is_left[first]
    starts_pair = starts_pair[first]
    name = symbols.name[first]
    merged = np.flatnonzero(starts_pair)
    name[merged] = mix(name[merged] * MULTIPLIER + symbols.name[first[merged] + 1])

    # Paired or not, a left symbol depends on its successor and a right symbol on its predecessor.
    low = symbols.low.take(first - ~is_left, mode="clip")
    high = symbols.high.take(first + is_left, mode="clip")
    return (
        Symbols(
            name, symbols.start[first], symbols.end[first + starts_pair], low, high
        ),
        merged,
    )


def recompress(words: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the words as initial symbols, then the symbols created by each step of each round."""
    positions = np.arange(len(words))
    sequence = Symbols(words, positions, positions + 1, positions, positions + 1)
    yield sequence
    for round_no in range(rounds):
        sequence, merged = _replace_runs(sequence, words)
        yield sequence.take(merged)
        sequence, merged = _replace_pairs(sequence, round_no)
        yield sequence.take(merged)


def window_symbols(words: np.ndarray, word_bytes: np.ndarray, width: int) -> np.ndarray:
    """Return the name of the longest symbol fully determined by each window of `width` words.

    Identical windows get the same name regardless of the surrounding text, and adjacent windows
    usually share a name. Length is measured in bytes because longer words are rarer.
    """
    if len(words) < width:
        return words[:0]
    steps = recompress(words, rounds=width.bit_length() + 1)
    candidates = (
        step.take(np.flatnonzero(_fits_in_window(step, width, len(words))))
        for step in steps
    )
    symbols = Symbols(*map(np.concatenate, zip(*candidates, strict=True)))
    byte_offsets = lengths_to_offsets(word_bytes)
    byte_lengths = byte_offsets[symbols.end] - byte_offsets[symbols.start]
    priorities = byte_lengths << 32 | np.arange(len(byte_lengths))

    # Track the best symbol in the window at each position, growing the window one word at a time.
    context_sizes = (symbols.high - symbols.low).astype(np.min_scalar_type(width))
    best = np.zeros(len(words) + 1, np.int64)
    for window_size in range(1, width + 1):
        best = np.maximum(best[:-1], best[1:])
        exact_fits = np.flatnonzero(context_sizes == window_size)
        np.maximum.at(best, symbols.low[exact_fits], priorities[exact_fits])
    return symbols.name[best & 0xFFFFFFFF]


def _fits_in_window(symbols: Symbols, width: int, n_words: int) -> np.ndarray:
    return (
        (symbols.high - symbols.low <= width)
        & (symbols.low >= 0)
        & (symbols.high <= n_words)
    )
