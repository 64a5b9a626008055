"""Prefix filtering to find near-duplicate candidates and the shingles to join them on.

Each text's shingles are sorted by ascending document frequency. Two similar sets must then share
a shingle in their prefixes, and for the smaller set it falls within a shorter indexing prefix
(Xiao, Wang, Lin and Yu, WWW 2008). Most prefixes contain only shingles unique to their text, and
boilerplate sorts last, so it generates no candidate pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caseload.llm import arrays
from caseload.llm.batches import Columns, to_list_array
from caseload.llm.count_tree import ShingleSets
from caseload.llm.hashing import SortedHashIndex, mix
from caseload.llm.parts import (
    MessageSchema,
    TextPartitions,
    answer,
    restore_short_keys,
    to_short_keys,
)

_FREQUENCY_MESSAGE = MessageSchema(shingle=np.uint32, n_texts=np.uint32)
_PROFILES_SCHEMA = "digest binary, n_shingles long, text string, anchor long, prefix array<long>, n_indexed int"


def profile_texts(
    texts: DataFrame, width: int, percent: int, total_bytes: int, part_bytes: int
) -> DataFrame:
    """Return one profile per `digest` in the (`digest`, `text`) input, including `n_shingles`.

    Only near-duplicate candidates retain their `text`. For these, `prefix` holds the prefix's
    shared shingles, of which the first `n_indexed` are indexed. `anchor` is the minimum shared
    shingle hash, which is likely to be the same across near duplicates.
    """
    partitions = TextPartitions(
        texts.select("digest", "text"), ["digest"], total_bytes, part_bytes
    )
    common_kwargs = {"width": width, "n_buckets": partitions.n_buckets}
    counts = partitions.ask(
        partial(_count_shingles, **common_kwargs), _FREQUENCY_MESSAGE.schema
    )
    shared_shingles = answer(counts, _find_shared_shingles, _FREQUENCY_MESSAGE.schema)
    return partitions.with_answers(
        shared_shingles,
        partial(_build_prefixes, percent=percent, **common_kwargs),
        _PROFILES_SCHEMA,
    )


def _deduplicate_by_digest(rows: pa.Table) -> pa.Table:
    return rows.take(
        pc.index_in(rows["digest"].unique(), rows["digest"].combine_chunks())
    )


def _count_shingles(part: int, rows: pa.Table, width: int, n_buckets: int) -> Columns:
    shingle_sets = ShingleSets(_deduplicate_by_digest(rows)["text"], width)
    keys = to_short_keys(shingle_sets.vocabulary, n_buckets)
    return _FREQUENCY_MESSAGE.pack(
        part, keys >> 32, keys, np.bincount(shingle_sets.members)
    )


def _find_shared_shingles(bucket: int, received: pa.Table) -> Columns:
    partition_ids, keys, counts = _FREQUENCY_MESSAGE.unpack(received)
    _, group_ids = arrays.factorize(keys)
    totals = np.minimum(np.bincount(group_ids, counts), np.iinfo(np.uint32).max)[
        group_ids
    ]
    is_shared = totals > 1
    return _FREQUENCY_MESSAGE.pack(
        bucket, partition_ids[is_shared], keys[is_shared], totals[is_shared]
    )


def _build_prefixes(
    part: int,
    rows: pa.Table,
    received: pa.Table,
    width: int,
    n_buckets: int,
    percent: int,
) -> Columns:
    rows = _deduplicate_by_digest(rows)
    shingle_sets = ShingleSets(rows["text"], width)
    buckets, keys, totals = _FREQUENCY_MESSAGE.unpack(received)
    shared_index = SortedHashIndex(mix(restore_short_keys(buckets, keys)))
    match_indices = shared_index.find(
        mix(to_short_keys(shingle_sets.vocabulary, n_buckets))
    )
    doc_freq = np.append(totals, 1)[match_indices][shingle_sets.members]

    n_shared = arrays.segment_sums(doc_freq > 1, shingle_sets.offsets)
    n_in_prefix = n_shared + 1 - _ceil_div(percent * shingle_sets.sizes, 100)
    n_indexed = (
        n_shared + 1 - _ceil_div(2 * percent * shingle_sets.sizes, 100 + percent)
    )
    is_candidate = (n_in_prefix > 0) & (shingle_sets.sizes > 0)

    entries = np.flatnonzero((doc_freq > 1) & is_candidate[shingle_sets.rows])
    shingles = shingle_sets.vocabulary.view(np.int64)[shingle_sets.members[entries]]
    shingles = shingles[
        np.lexsort((shingles, doc_freq[entries], shingle_sets.rows[entries]))
    ]
    starts = arrays.lengths_to_offsets(n_shared * is_candidate)[:-1]
    lengths = n_in_prefix * is_candidate
    anchors = np.zeros(len(rows), np.int64)
    anchors[is_candidate] = np.minimum.reduceat(shingles, starts[is_candidate])
    prefixes = to_list_array(
        shingles[arrays.concat_ranges(starts, lengths)],
        arrays.lengths_to_offsets(lengths),
    )
    texts = rows["text"].take(pa.array(np.arange(len(rows)), mask=~is_candidate))
    return (
        rows["digest"],
        shingle_sets.sizes,
        texts,
        anchors,
        prefixes,
        np.clip(n_indexed, 0, lengths),
    )


def _ceil_div(dividend: np.ndarray, divisor: int) -> np.ndarray:
    return -(-dividend // divisor)
