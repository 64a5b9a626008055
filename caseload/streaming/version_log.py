"""An append-only log of request versions, deduplicated across repeated deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseload.operators.ordering import first_per_group
from caseload.schemas import KEY, PAGE_KEY, PAGE_SCHEMA, UPDATED_AT
from caseload.storage.daily_table import DayPartitionedTable
from caseload.storage.files import Location
from caseload.storage.warehouse import Snapshot, Warehouse
from caseload.streaming.runner import start_stream

_UPDATED_DAY = rf"regexp_substr({UPDATED_AT}, r'^\d{{4}}-\d\d-\d\d')"
_VERSIONS = DayPartitionedTable("request_versions", PAGE_SCHEMA, _UPDATED_DAY)


def read_versions(snapshot: Snapshot) -> DataFrame:
    """Read all logged versions, each with the values from the first page that contained it."""
    return _VERSIONS.read(snapshot)


def log_versions(snapshot: Snapshot, batch: DataFrame, _work: Location) -> None:
    """Append new versions to the log, identified by key and (possibly null) update timestamp.

    Replays can arrive at any time, so `dropDuplicates` would need unbounded state, and it would
    not pick the first page. Instead, anti-join against those two columns of the log, reading only
    the day partitions that match the batch's timestamps.
    """
    deduplicated_df = first_per_group(
        batch.filter(f"{KEY} IS NOT NULL"), [KEY, UPDATED_AT], [*PAGE_KEY, "row_no"]
    )
    join_condition = F.expr(
        f"new.{KEY} = old.{KEY} AND new.{UPDATED_AT} <=> old.{UPDATED_AT}"
    )
    existing_df = _VERSIONS.read(snapshot, _VERSIONS.days_of(batch))
    new_versions_df = deduplicated_df.alias("new").join(
        existing_df.alias("old"), join_condition, "left_anti"
    )
    _VERSIONS.append(snapshot, new_versions_df.drop("row_no"))


def start_version_log(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Start a stream that logs request versions from pages in the warehouse's landing zone."""
    return start_stream(
        warehouse, "version_log", warehouse.landing.stream(), log_versions, every
    )
