"""Working folders inside the shared folder that the cluster names in `spark.checkpoint.dir`.

A folder goes when the application ends, or earlier through `discard`. That is the library's only
way to delete, and it works only inside folders that this process created here.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from caseload.operators.frames import observe_metrics
from caseload.storage.files import Location

_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

_created_folders: set[str] = set()


def _scratch_root(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = Path(tempfile.gettempdir()).resolve().as_uri()
    return Location(spark, folder)


def create_temp_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty, uniquely named temporary directory accessible to all executors."""
    folder = (_scratch_root(spark) / f"caseload-{purpose}-{uuid4().hex}").qualified()
    folder.make_folder()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    _created_folders.add(folder.path)
    return folder


def delete_if_temporary(location: Location) -> bool:
    """Delete `location` if it is within a `create_temp_folder` directory; return True if deleted."""
    path = f"{location.qualified()}/"
    if not any(path.startswith(f"{folder}/") for folder in tuple(_created_folders)):
        return False
    return location.file_system.delete(location.hadoop_path, True)


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a temporary directory that is deleted when the context exits."""
    folder = create_temp_folder(spark, purpose)
    try:
        yield folder
    finally:
        delete_if_temporary(folder)


def materialize(
    df: DataFrame, parent_folder: Location | None = None, large_rows: bool = False
) -> DataFrame:
    """Compute `df` once by writing it to Parquet and reading it back.

    Unlike a cache, the result survives executor loss. It also truncates the lineage, allows column
    pruning, and gives the optimizer accurate size statistics for join planning. Set `large_rows`
    to use small row groups for rows of megabytes each, since a reader loads thousands of rows from
    a row group at once.
    """
    output = (
        parent_folder or create_temp_folder(df.sparkSession, "table")
    ) / uuid4().hex
    df.write.options(**(_SMALL_ROW_GROUPS if large_rows else {})).parquet(output.path)
    return output.spark.read.schema(df.schema).parquet(output.path)


def materialize_with_metrics(
    df: DataFrame, parent_folder: Location | None = None, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute named SQL aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        observe_metrics(df, observation, **metric_exprs), parent_folder
    )
    return materialized_df, observation.get


def materialize_with_count(
    df: DataFrame, parent_folder: Location | None = None, counting: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `df` and count the rows matching the `counting` predicate in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        df, parent_folder, n=f"count_if({counting})"
    )
    return materialized_df, metrics["n"]
