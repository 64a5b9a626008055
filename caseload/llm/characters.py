"""Conversion of text to code point arrays, and vectorized lookup of character properties."""

import sys
from collections.abc import Callable

import numpy as np

_UNCACHED = 0xFFFF


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class CharacterTable:
    """A lazy lookup table that memoizes a function from characters to integers below 65,535."""

    def __init__(self, property_fn: Callable[[str], int]):
        self._describe = property_fn
        self._values = np.full(sys.maxunicode + 1, _UNCACHED, "<u2")

    def __reduce__(self):
        return CharacterTable, (self._describe,)

    def __getitem__(self, codepoints: np.ndarray) -> np.ndarray:
        values = self._values.take(codepoints)
        if values.max(initial=0) < _UNCACHED:
            return values
        for codepoint in np.unique(codepoints[values == _UNCACHED]):
            self._values[codepoint] = self._describe(chr(codepoint))
        return self._values.take(codepoints)
