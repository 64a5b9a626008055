"""Streaming upsert of landed pages into the request table, with updates to derived tables."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from caseload.operators.frames import run_concurrently
from caseload.operators.merge import (
    deduplicate_pages,
    count_loads_per_key,
    build_upserted_rows,
)
from caseload.schemas import KEY, LOAD_METADATA_COLUMNS, UPDATED_AT, VALUE_COLUMNS
from caseload.storage import request_table, scratch
from caseload.storage.files import Location
from caseload.storage.page_lists import MERGED_PAGES, claim_unprocessed_pages
from caseload.storage.warehouse import Snapshot, Warehouse
from caseload.streaming.runner import start_stream

# Columns of a replaced row that are exposed to merge handlers. Long text columns are never read.
_TRACKED_COLUMNS = (
    UPDATED_AT,
    "created_date",
    "agency",
    "complaint_type",
    "status",
    "borough",
    *LOAD_METADATA_COLUMNS,
)


class MergeBatch(NamedTuple):
    """The change set of one micro-batch, as passed to merge handlers.

    Holds the pre-merge request table, the names of the tables in sync with it (`in_step`), the
    batch's pages, and the old and new row for each key in those pages.
    """

    table: DataFrame
    in_step: Sequence[str]
    pages: DataFrame
    old_rows: DataFrame
    new_rows: DataFrame


# Applies a merge to the snapshot's derived tables and returns the names of those it keeps in sync.
MergeHandler = Callable[[Snapshot, MergeBatch], Sequence[str]]


def plan_merge(
    snapshot: Snapshot, pages: DataFrame, work: Location | None = None
) -> MergeBatch:
    """Compute the old and new rows for upserting `pages`, in one scan of the request table.

    Only a narrow projection is joined to the table. The full new rows are not evaluated until
    `apply_merge` persists them, so they are written only once.
    """
    untracked_columns = [
        column for column in VALUE_COLUMNS if column not in _TRACKED_COLUMNS
    ]
    load_counts_df = scratch.materialize(count_loads_per_key(pages), work)
    joined_df = request_table.join_existing_rows(snapshot, load_counts_df, thinned=True)
    joined_df = scratch.materialize(
        joined_df.drop(*(f"old_{column}" for column in untracked_columns)), work
    )
    loads_df = joined_df.select(
        *load_counts_df.columns, "old__first_loaded_at", "old__load_count"
    )
    return MergeBatch(
        table=request_table.read_requests(snapshot),
        in_step=tuple(snapshot.in_step),
        pages=pages,
        old_rows=joined_df.filter("old__load_count IS NOT NULL").selectExpr(
            KEY,
            *(f"old_{column} AS {column}" for column in _TRACKED_COLUMNS),
            *(f"string(NULL) AS {column}" for column in untracked_columns),
        ),
        new_rows=build_upserted_rows(deduplicate_pages(pages, loads_df)),
    )


def apply_merge(snapshot: Snapshot, merge: MergeBatch) -> MergeBatch:
    """Persist a planned merge's new rows and return a merge that reads them back from storage."""
    return merge._replace(new_rows=request_table.overwrite(snapshot, merge.new_rows))


def merge_batch(
    snapshot: Snapshot,
    batch: DataFrame,
    work: Location,
    followers: Sequence[MergeHandler] = (),
) -> None:
    """Upsert a micro-batch's unmerged pages, then run the merge handlers in `followers`.

    Runs recorded in the run log are skipped, as the batch jobs that landed them handle the merge.
    """
    pages = claim_unprocessed_pages(
        snapshot, MERGED_PAGES, batch, work, snapshot.warehouse.runs.read()
    )
    if pages is None:
        return
    merge = apply_merge(
        snapshot, plan_merge(snapshot, pages.filter(f"{KEY} IS NOT NULL"), work)
    )
    synced_tables = run_concurrently(
        snapshot.warehouse.spark,
        *(partial(handler, snapshot, merge) for handler in followers),
    )
    snapshot.in_step = [name for names in synced_tables for name in names]


def start_merging(
    warehouse: Warehouse,
    followers: Sequence[MergeHandler] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that merges each page in the warehouse's landing zone exactly once.

    A micro-batch contains all pages landed since the previous one and is merged in load order,
    regardless of file timestamps. Late-arriving pages are applied on arrival rather than dropped.
    """
    batch_handler = partial(merge_batch, followers=followers)
    return start_stream(
        warehouse, "merge", warehouse.landing.stream(), batch_handler, every
    )
