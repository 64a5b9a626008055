"""DataFrame helpers used throughout the library."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown, so that expensive columns are evaluated only once.

    Catalyst pushes a regular filter below projections and inlines a column's expression at every
    reference, so a timestamp can be parsed many times. It cannot push past a generator.
    """
    marker = F.expr(f"explode(CASE WHEN {condition} THEN array(true) END)")
    return rows.withColumn("_kept", marker).drop("_kept")


def with_scalars(rows: DataFrame, *scalar_dfs: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to every row using scalar subqueries.

    An empty DataFrame produces nulls.
    """
    subqueries = {
        f"_scalars{index}": scalar_df.selectExpr("struct(*)").scalar()
        for index, scalar_df in enumerate(scalar_dfs)
    }
    fields = (f"{alias}.*" for alias in subqueries)
    return rows.withColumns(subqueries).selectExpr("*", *fields).drop(*subqueries)


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def aggregate(rows: DataFrame, groups: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by `groups` and compute named SQL aggregates; empty `groups` gives exactly one row."""
    return rows.groupBy(*groups).agg(*named(agg_exprs))


def observe_metrics(
    rows: DataFrame, observation: Observation, /, **agg_exprs: str
) -> DataFrame:
    """Attach named SQL aggregates to `rows` as metrics reported to `observation`."""
    return rows.observe(observation, *named(agg_exprs))


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python records, ignoring fields that are not in `schema`.

    Converting through Arrow produces a local relation, which needs no Spark job or Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def collect_single_row(df: DataFrame) -> dict[str, Any] | None:
    """Collect a DataFrame with at most one row as a dict, or return None if it is empty."""
    records = df.collect()
    return records[0].asDict(recursive=True) if records else None


@contextmanager
def arrow_batches_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python to about `n_bytes` each."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES)
    spark.conf.set(_ARROW_BATCH_BYTES, n_bytes)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES, previous_limit)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]
