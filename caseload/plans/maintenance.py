"""Warehouse maintenance jobs that do not require access to the source."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from caseload.operators.merge import deduplicate_pages
from caseload.positions import WINDOW_DAYS, midnight_before, utc_now
from caseload.schemas import KEY
from caseload.storage import request_table, scratch
from caseload.storage.files import Location
from caseload.storage.page_lists import MERGED_PAGES, claim_unprocessed_pages
from caseload.storage.request_table import MergeCounts, PruneCounts
from caseload.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def replay(warehouse: Warehouse, pages: DataFrame) -> MergeCounts | None:
    """Replay landed pages into a restored warehouse in a single commit.

    Equivalent to merging the pages one at a time in load order. The watermark is not advanced,
    because the landed pages may not cover a contiguous range of the feed. Previously merged pages
    are skipped. Returns None if there are no new pages.
    """
    snapshot = warehouse.snapshot()
    with scratch.working_folder(warehouse.spark, "replay") as work_dir:
        new_pages = claim_unprocessed_pages(snapshot, MERGED_PAGES, pages, work_dir)
        if new_pages is None:
            return None
        counts = request_table.merge(
            snapshot, deduplicate_pages(new_pages.filter(f"{KEY} IS NOT NULL"))
        )
    snapshot.commit()
    return counts


def prune(
    warehouse: Warehouse, window_days: int = WINDOW_DAYS, now: datetime | None = None
) -> PruneCounts:
    """Delete requests older than the rolling window and commit the new `covered_from`."""
    snapshot = warehouse.snapshot()
    window_start = midnight_before(now or utc_now(), window_days)
    counts = request_table.prune(snapshot, window_start)
    snapshot.commit()
    log.info("deleted %d requests created before %s", counts.rows_pruned, window_start)
    return counts


def vacuum_warehouse(
    warehouse: Warehouse, now: datetime | None = None, keep_commits: int = 1
) -> list[Location]:
    """Reclaim storage from replaced and pruned requests, old table copies and expired landed runs.

    The table is compacted and committed first, so an interruption leaves it consistent. Folders
    are deleted only if this process created the warehouse; otherwise they are returned for manual
    cleanup.
    """
    snapshot = warehouse.snapshot()
    request_table.compact(snapshot)
    snapshot.commit()
    warehouse.expire_landing(now or utc_now())
    return [
        folder
        for folder in warehouse.reclaimable(keep_commits)
        if not scratch.delete_if_temporary(folder)
    ]
