"""Corpus-wide lookups for each n-gram of a text, without creating a row per n-gram.

Texts are hash-partitioned into partitions of a few megabytes. Each partition sends its distinct
keys to the buckets that own them, each bucket computes responses from all the requests it received,
and the responses are cogrouped with the original partition. Keys are shuffled as packed arrays, one
row per sender and recipient pair.

A partition requests each key only once, however frequent it is, so hot keys do not skew buckets.
The texts are shuffled only once: every step reuses the same exchange.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.llm.arrays import run_starts
from caseload.llm.batches import (
    Columns,
    arrow_schema,
    to_binary_array,
    map_groups,
    release_memory,
    to_arrow_table,
)
from caseload.shipping import ship_package

PART_BYTES = 2 << 20

_PARTS_PER_BUCKET = 3


class MessageSchema:
    """Schema of the messages between partitions and buckets, with one NumPy dtype per array."""

    def __init__(self, **dtypes: type):
        self._types = {name: np.dtype(dtype) for name, dtype in dtypes.items()}
        self.schema = ", ".join(
            ["recipient long", "sender long", *(f"{n} binary" for n in dtypes)]
        )

    def pack(self, sender: int, recipients: np.ndarray, *arrays: np.ndarray) -> Columns:
        """Serialize the array entries into rows of `schema`, one row per recipient."""
        compact_ids = recipients.astype(
            np.min_scalar_type(int(recipients.max(initial=0)))
        )
        order = np.argsort(compact_ids, kind="stable")
        starts = np.flatnonzero(run_starts(compact_ids[order]))
        bounds = np.append(starts, len(order))
        columns = [
            compact_ids[order[starts]].astype(np.int64),
            np.full(len(starts), sender),
        ]
        for dtype, values in zip(self._types.values(), arrays, strict=True):
            columns.append(
                to_binary_array(values[order].astype(dtype, copy=False), bounds)
            )
        return columns

    def unpack(self, rows: pa.Table) -> list[np.ndarray]:
        """Deserialize message rows into the sender of each entry, followed by the arrays."""
        name, dtype = next(iter(self._types.items()))
        lengths = pc.binary_length(rows[name]).to_numpy() // dtype.itemsize
        arrays = (
            np.frombuffer(b"".join(rows[name].to_pylist()), dtype)
            for name, dtype in self._types.items()
        )
        return [np.repeat(rows["sender"].to_numpy(), lengths), *arrays]


class TextPartitions:
    """Rows containing `total_bytes` of text, hash-partitioned on the `partition_by` columns."""

    def __init__(
        self,
        rows: DataFrame,
        partition_by: list[str],
        total_bytes: int,
        part_bytes: int = PART_BYTES,
    ):
        ship_package(rows.sparkSession)
        n_partitions = max(ceil(total_bytes / part_bytes), 1)
        self.n_buckets = ceil(n_partitions / _PARTS_PER_BUCKET)
        self._rows = rows.withColumn(
            "part", F.pmod(F.xxhash64(*partition_by), F.lit(n_partitions))
        )

    def ask(self, func: Callable[[int, pa.Table], Columns], schema: str) -> DataFrame:
        """Apply `func` to each partition's id and rows."""
        return _apply_per_group(self._rows, "part", func, schema)

    def with_answers(
        self,
        responses: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each partition's id, its rows and the responses addressed to it."""
        result_schema = arrow_schema(schema)

        def process_partition(key, rows, messages):
            result = to_arrow_table(func(key[0].as_py(), rows, messages), result_schema)
            release_memory()
            return result

        cogrouped = self._rows.groupBy("part").cogroup(responses.groupBy("recipient"))
        return cogrouped.applyInArrow(process_partition, schema)


def answer(
    requests: DataFrame, func: Callable[[int, pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each bucket's id and the requests addressed to it."""
    return _apply_per_group(requests, "recipient", func, schema)


def _apply_per_group(
    rows: DataFrame,
    group_column: str,
    func: Callable[[int, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    return map_groups(
        rows, [group_column], lambda key, group: [func(*key, group)], schema
    )


def to_short_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Shorten hashes to a bucket id followed by the low 32 bits; only those bits need shuffling.

    The bucket count grows with the corpus, so a key's collision probability stays near 1 in 5,000
    at any scale. This is acceptable for filters whose positives are verified afterwards.
    """
    return (hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF


def restore_short_keys(buckets: np.ndarray, low_bits: np.ndarray) -> np.ndarray:
    """Rebuild the output of `to_short_keys` from bucket ids and the low bits they returned."""
    return buckets.astype(np.uint64) << 32 | low_bits
