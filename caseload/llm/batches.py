"""Run vectorized code on the executors over size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseload.llm.arrays import lengths_to_offsets, run_starts
from caseload.shipping import ship_package

SLICE_SIZE = 1 << 20

Columns = Sequence[Any]


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode texts to strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def to_list_array(values: Any, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from flat data and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from column lists or arrays, cast to `schema`."""
    return pa.Table.from_arrays(list(columns), schema=schema)


def slice_by_size(values: pa.Array, size: int = SLICE_SIZE) -> list[slice]:
    """Split a string or list array into slices of about `size` bytes or items, at row boundaries."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    boundaries = [*np.flatnonzero(run_starts(starts // size)).tolist(), len(values)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def release_memory() -> None:
    """Release unused Arrow pool memory, which an idle worker would otherwise retain."""
    pa.default_memory_pool().release_unused()


def with_computed_columns(
    df: DataFrame,
    column: Column | str,
    compute: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema`, computed from `column`, replacing any with the same name."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Yield results per slice to avoid holding a whole batch's output in memory.
        for values in batches:
            for row_slice in slice_by_size(values):
                yield from to_arrow_table(
                    compute(values[row_slice]), output_schema
                ).to_struct_array().chunks
        release_memory()

    result = compute_columns(column)
    return df.withColumns({name: result[name] for name in output_schema.names})


def map_slices(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each partition, sliced by `text` size, to produce rows of `schema`."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_size(batch["text"])
        )
        for columns in compute(slices):
            yield from to_arrow_table(columns, output_schema).to_batches()
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    compute: Callable[[tuple, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each group's key and rows to rows of `schema`. Each group must fit in memory."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(
            tuple(scalar.as_py() for scalar in key), pa.Table.from_batches(batches)
        ):
            yield from to_arrow_table(columns, output_schema).to_batches()
        release_memory()

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)


class KeyCounter:
    """Pre-aggregates counts of 64-bit keys within a task to reduce shuffle size."""

    def __init__(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)

    def add(self, keys: np.ndarray) -> None:
        """Increment each key's count once per occurrence in `keys`."""
        new_keys, new_counts = np.unique(keys, return_counts=True)
        keys = np.concatenate([self.keys, new_keys])
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(run_starts(keys[order]))
        self.keys = keys[order[group_starts]]
        self.counts = np.add.reduceat(
            np.concatenate([self.counts, new_counts])[order], group_starts
        )
