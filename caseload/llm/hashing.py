"""64-bit hashes of words and word sequences, deterministic across processes."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from caseload.llm.arrays import lengths_to_offsets
from caseload.llm.batches import as_bytes

MULTIPLIER = 0x9E3779B97F4A7C15

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def window_hashes(
    hashes: np.ndarray, width: int, multiplier: int = MULTIPLIER
) -> np.ndarray:
    """Return the hash of every full sliding window of `width` values."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= multiplier
        combined += hashes[offset : offset + n_windows]
    return mix(combined)


class Words:
    """A batch of texts split into words on ASCII whitespace.

    Word `w` is `data[starts[w]:ends[w]]`, and text `t` contains the words from `offsets[t]` to
    `offsets[t + 1]`, exclusive. A null text has no words.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower_case: bool = False):
        raw = as_bytes(texts)
        # Pad the buffer so that an 8-byte read from any position in a word stays in bounds.
        data = b" ".join([b"", *raw, b" " * 8])
        self.data = data.lower() if lower_case else data
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in raw])
        codes = np.frombuffer(self.data, np.uint8)
        is_space = (codes == 32) | (codes - 9 < 5)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        first_lanes = lanes[self.starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
        hashes = mix(lengths.view(np.uint64) * MULTIPLIER ^ first_lanes)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            lane = lanes[self.starts[pending] + offset] & _BYTE_PREFIX_MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = mix(hashes[pending] ^ lane)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


class SortedHashIndex:
    """A sorted array of distinct, uniformly distributed 64-bit keys for vectorized lookups.

    A directory indexed by the leading bits starts each probe close to its key, avoiding the cache
    miss that a binary search would incur at every step.
    """

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys)
        prefix_bits = len(keys).bit_length() + 1
        self._shift = 64 - prefix_bits
        self._keys = np.append(keys[order], np.uint64(2**64 - 1))
        self._places = np.append(order, -1).astype(np.int32)
        bucket_sizes = np.bincount(
            (keys >> self._shift).view(np.int64), minlength=1 << prefix_bits
        )
        self._directory = lengths_to_offsets(bucket_sizes).astype(np.int32)

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the index of each query key in the original key array, or -1 if it is absent."""
        slots = self._directory[(query_keys >> self._shift).view(np.int64)].astype(
            np.intp
        )
        pending = np.flatnonzero(self._keys[slots] < query_keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys[slots[pending]] < query_keys[pending]]
        return np.where(
            self._keys[slots] == query_keys, self._places[slots], np.intp(-1)
        )
