"""Broadcast join hints based on the measured size of a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.storage.files import Location
from caseload.storage.scratch import materialize_with_metrics

BROADCAST_THRESHOLD_BYTES = 64 << 20


def broadcast_if_small(
    df: DataFrame,
    row_bytes: str = "64",
    scratch_dir: Location | None = None,
    limit: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it takes at most `limit` bytes in memory.

    `row_bytes` is a SQL expression for the size of one row. Larger tables fall back to a
    shuffle join.
    """
    materialized, metrics = materialize_with_metrics(
        df, scratch_dir, total=f"coalesce(sum({row_bytes}), 0)"
    )
    return F.broadcast(materialized) if metrics["total"] <= limit else materialized
