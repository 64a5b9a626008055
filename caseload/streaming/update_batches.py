"""A running profile of the source's update batches, from pages that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caseload.functions.times import hours_between, readable_stamp
from caseload.operators.frames import aggregate
from caseload.schemas import UPDATED_AT
from caseload.storage.files import Location
from caseload.storage.page_lists import page_manifest, claim_unprocessed_pages
from caseload.storage.warehouse import Snapshot, Warehouse
from caseload.streaming.runner import start_stream

_PROFILED_PAGES = page_manifest("profiled_pages")
_PROFILE = "update_batches"
_PROFILE_SCHEMA = (
    "updated_at string, n_rows bigint, first_loaded_at timestamp_ntz, "
    "last_loaded_at timestamp_ntz, pickup_hours double"
)


def read_profile(snapshot: Snapshot) -> DataFrame:
    """Read the row count, first and last load time, and ingestion lag per update timestamp."""
    return snapshot.read(_PROFILE, _PROFILE_SCHEMA)


def profile_batch(snapshot: Snapshot, batch: DataFrame, work: Location) -> None:
    """Aggregate a micro-batch's unprocessed pages into the profile."""
    pages = claim_unprocessed_pages(snapshot, _PROFILED_PAGES, batch, work)
    if pages is None:
        return
    existing_df = read_profile(snapshot).drop("pickup_hours")
    totals_df = aggregate(
        existing_df.union(pages.selectExpr(UPDATED_AT, "1L", "loaded_at", "loaded_at")),
        ["updated_at"],
        n_rows="sum(n_rows)",
        first_loaded_at="min(first_loaded_at)",
        last_loaded_at="max(last_loaded_at)",
    )
    lag_expr = hours_between(readable_stamp("updated_at"), "first_loaded_at")
    snapshot.replace(_PROFILE, totals_df.selectExpr("*", f"{lag_expr} AS pickup_hours"))


def start_profiling(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Start a stream that profiles each page in the warehouse's landing zone exactly once."""
    stream_df = warehouse.landing.stream()
    return start_stream(warehouse, "update_profile", stream_df, profile_batch, every)
