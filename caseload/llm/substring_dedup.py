"""Substring deduplication: use recompression to remove passages seen in an earlier document.

1. Recompress each partition of the corpus to assign every word window a high-level symbol.
   One shuffle finds the symbols that occur more than once; only their windows can be duplicates.
2. Verify those candidate windows with a fingerprint of all their words. A second shuffle finds
   the first document containing each fingerprint.
3. Remove the words of every window that first occurs in an earlier document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm import arrays
from caseload.llm.batches import Columns, to_list_array
from caseload.llm.hashing import SortedHashIndex, Words, mix, window_hashes
from caseload.llm.parts import (
    PART_BYTES,
    MessageSchema,
    TextPartitions,
    answer,
    restore_short_keys,
    to_short_keys,
)
from caseload.llm.recompression import window_symbols

WINDOW_WORDS = 13

_NO_ID = np.iinfo(np.int64).max
_ROUTING_MULTIPLIER = 0xD6E8FEB86659FD93

_SYMBOL_MESSAGE = MessageSchema(symbol=np.uint32)
_WINDOW_MESSAGE = MessageSchema(
    fingerprint=np.uint64, first_id=np.int64, has_later=np.bool_
)
_FIRST_DOCUMENT_MESSAGE = MessageSchema(fingerprint=np.uint64, first_id=np.int64)
_RESULT_SCHEMA = (
    "id long, text binary, n_words long, n_removed long, "
    "removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove every word covered by a word window that also occurs in an earlier document.

    Words are split on ASCII whitespace and compared exactly. Documents are ordered by id, and
    windows are matched against the original input, so a passage's first occurrence is always kept.

    Returns one row per input row: the id, the remaining text, `n_words`, `n_removed`, and
    `removed_spans` as zero-based, half-open word ranges. A word is removed with its trailing
    whitespace. Null, empty and short texts are returned unchanged. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    total_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = TextPartitions(rows, ["id", "text"], total_bytes, part_bytes)
    common_kwargs = {"width": window_words, "n_buckets": partitions.n_buckets}

    symbols = partitions.ask(
        partial(_emit_symbols, **common_kwargs), _SYMBOL_MESSAGE.schema
    )
    shared_symbols = answer(symbols, _shared_symbols, _SYMBOL_MESSAGE.schema)
    windows = partitions.with_answers(
        shared_symbols,
        partial(_emit_candidate_windows, **common_kwargs),
        _WINDOW_MESSAGE.schema,
    )
    first_docs = answer(windows, _find_first_documents, _FIRST_DOCUMENT_MESSAGE.schema)
    cleaned = partitions.with_answers(
        first_docs, partial(_remove_duplicate_spans, width=window_words), _RESULT_SCHEMA
    )
    return cleaned.select(
        F.col("id").alias(id_column),
        F.col("text").cast("string").alias(text_column),
        *cleaned.columns[2:],
    )


class _Windows:
    """Start indices and document ids of a partition's word windows. No window spans two texts."""

    def __init__(self, rows: pa.Table, width: int):
        self._width = width
        self.words = Words(rows["text"])
        counts = np.maximum(np.diff(self.words.offsets) - width + 1, 0)
        self.starts = arrays.concat_ranges(self.words.offsets[:-1], counts)
        self.ids = np.repeat(rows["id"].fill_null(_NO_ID).to_numpy(), counts)

    def symbols(self, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Run-length encode each document's window symbols, returning symbols and run lengths."""
        words = self.words
        symbols = window_symbols(words.hashes, words.ends - words.starts, self._width)[
            self.starts
        ]
        run_starts = np.flatnonzero(
            arrays.run_starts(symbols) | arrays.run_starts(self.ids)
        )
        return to_short_keys(symbols[run_starts], n_buckets), np.diff(
            run_starts, append=len(symbols)
        )

    def fingerprints(self, *multiplier: int) -> np.ndarray:
        """Return a hash of all the words in each window."""
        return window_hashes(self.words.hashes, self._width, *multiplier)[self.starts]


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    _, group_ids = arrays.factorize(keys)
    return np.bincount(group_ids)[group_ids] > 1


def _min_id_by_group(
    ids: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    min_ids = np.full(n_groups, _NO_ID)
    np.minimum.at(min_ids, group_ids, ids)
    return min_ids


def _emit_symbols(part: int, rows: pa.Table, width: int, n_buckets: int) -> Columns:
    symbols = arrays.distinct(_Windows(rows, width).symbols(n_buckets)[0])
    return _SYMBOL_MESSAGE.pack(part, symbols >> 32, symbols)


def _shared_symbols(bucket: int, received: pa.Table) -> Columns:
    partition_ids, symbols = _SYMBOL_MESSAGE.unpack(received)
    is_shared = _is_duplicated(symbols)
    return _SYMBOL_MESSAGE.pack(bucket, partition_ids[is_shared], symbols[is_shared])


def _emit_candidate_windows(
    part: int, rows: pa.Table, received: pa.Table, width: int, n_buckets: int
) -> Columns:
    windows = _Windows(rows, width)
    symbols, n_windows = windows.symbols(n_buckets)
    cross_partition_index = SortedHashIndex(
        mix(restore_short_keys(*_SYMBOL_MESSAGE.unpack(received)))
    )
    is_shared = (cross_partition_index.find(mix(symbols)) >= 0) | _is_duplicated(
        symbols
    )
    candidates = np.flatnonzero(np.repeat(is_shared, n_windows))

    fingerprints, group_ids = arrays.factorize(windows.fingerprints()[candidates])
    ids = windows.ids[candidates]
    first_ids = _min_id_by_group(ids, group_ids, len(fingerprints))
    has_later = (
        np.bincount(group_ids[ids > first_ids[group_ids]], minlength=len(fingerprints))
        > 0
    )
    # Bucket by a second hash, so that windows are compared on more bits as the corpus grows.
    buckets = np.zeros_like(fingerprints)
    buckets[group_ids] = (
        windows.fingerprints(_ROUTING_MULTIPLIER)[candidates] % n_buckets
    )
    return _WINDOW_MESSAGE.pack(part, buckets, fingerprints, first_ids, has_later)


def _find_first_documents(bucket: int, received: pa.Table) -> Columns:
    partition_ids, fingerprints, local_first_ids, has_later = _WINDOW_MESSAGE.unpack(
        received
    )
    unique_fingerprints, group_ids = arrays.factorize(fingerprints)
    first_ids = _min_id_by_group(local_first_ids, group_ids, len(unique_fingerprints))[
        group_ids
    ]
    needs_dedup = has_later | (first_ids < local_first_ids)
    return _FIRST_DOCUMENT_MESSAGE.pack(
        bucket,
        partition_ids[needs_dedup],
        fingerprints[needs_dedup],
        first_ids[needs_dedup],
    )


def _remove_duplicate_spans(
    part: int, rows: pa.Table, received: pa.Table, width: int
) -> Columns:
    windows = _Windows(rows, width)
    words = windows.words
    _, fingerprints, first_ids = _FIRST_DOCUMENT_MESSAGE.unpack(received)
    match_indices = SortedHashIndex(fingerprints).find(windows.fingerprints())
    duplicate_starts = windows.starts[
        np.append(first_ids, _NO_ID)[match_indices] < windows.ids
    ]

    word_to_row = arrays.offsets_to_segment_ids(words.offsets)
    is_span_start = arrays.run_starts(word_to_row[duplicate_starts])
    is_span_start[1:] |= np.diff(duplicate_starts) > width
    starts = duplicate_starts[is_span_start]
    ends = duplicate_starts[np.roll(is_span_start, -1)] + width
    span_offsets = np.searchsorted(starts, words.offsets)
    row_offsets = words.offsets[word_to_row[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - row_offsets, ends - row_offsets], ["start", "end"]
    )

    # Start and end byte offsets of each removed span.
    byte_ends = np.append(words.starts, len(words.data))[ends]
    span_bounds = np.column_stack([words.starts[starts], byte_ends]).ravel().tolist()
    texts = []
    for row, is_valid in enumerate(rows["text"].is_valid().to_pylist()):
        row_span_bounds = span_bounds[2 * span_offsets[row] : 2 * span_offsets[row + 1]]
        bounds = [
            words.text_starts[row],
            *row_span_bounds,
            words.text_starts[row + 1] - 1,
        ]
        segments = (
            words.data[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        )
        texts.append(b"".join(segments) if is_valid else None)

    n_removed = arrays.segment_sums(ends - starts, span_offsets)
    return (
        rows["id"],
        texts,
        np.diff(words.offsets),
        n_removed,
        to_list_array(spans, span_offsets),
    )
