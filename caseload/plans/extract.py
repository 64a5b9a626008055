"""Incremental load: fetch changes, land them, upsert by key and prune rows outside the window.

Rows and the watermark are committed atomically, so a failed run loses only uncommitted work. The
next run resumes from the stored state without skipping or duplicating rows.
"""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import datetime, timedelta
from time import monotonic
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.frames import aggregate, run_concurrently
from caseload.operators.merge import deduplicate_feed_run, is_before_window
from caseload.positions import (
    WINDOW_DAYS,
    ExtractState,
    Watermark,
    make_run_id,
    midnight_before,
    get_resume_watermark,
    utc_now,
    format_watermark,
)
from caseload.schemas import KEY, UPDATED_AT
from caseload.sources.feed import (
    PAGE_SIZE,
    PagedChanges,
    Source,
    SourceError,
    with_run_metadata,
)
from caseload.storage import request_table, scratch
from caseload.storage.files import Location
from caseload.storage.landing import RETENTION_DAYS
from caseload.storage.run_log import Run
from caseload.storage.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)


class ExtractResult(NamedTuple):
    """A finished run's log entry and the resulting row count of the request table."""

    run: Run
    rows_stored: int

    def write(self, file: Location) -> None:
        """Save the run's counters as JSON."""
        seconds = round((self.run.finished_at - self.run.started_at).total_seconds(), 1)
        file.write_json(
            {**asdict(self.run), "rows_stored": self.rows_stored, "seconds": seconds}
        )


def _get_load_mode(resume_from: Watermark | None) -> str:
    return "backfill" if resume_from is None else "incremental"


class ExtractRun:
    """The individual steps of an extract run; `run_extract` calls them in the standard order.

    As a context manager, it logs the run as running on entry. On exit, it logs the final status
    along with the committed counters and watermark.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: Source,
        *,
        window_days: int = WINDOW_DAYS,
        page_size: int = PAGE_SIZE,
        now: datetime | None = None,
        run_id: str | None = None,
    ):
        now = now or utc_now()
        window_start = midnight_before(now, window_days)
        self._warehouse = warehouse
        self._source = source
        self._page_size = page_size
        self._snapshot = warehouse.snapshot()
        self._watermark = get_resume_watermark(self._snapshot.state, window_start)
        self._pages: PagedChanges | None = None
        self._pages_before = 0
        self._feed_status = "success"
        self._began = monotonic()
        self._scratch = scratch.create_temp_folder(warehouse.spark, "extract")
        self.run = Run(
            run_id=run_id or make_run_id(now, "api"),
            source="api",
            mode=_get_load_mode(self._watermark),
            started_at=now,
            source_as_of=now,
            window_start=window_start,
            watermark_before=format_watermark(self._watermark),
        )

    def __enter__(self) -> ExtractRun:
        log.info(
            "run %s: %s from %s", self.run.run_id, self.run.mode, self.run.window_start
        )
        self._warehouse.runs.record(self.run)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is not None or self.run.status == "running":
            self.run.status = "failed"
        self.run.watermark_after = format_watermark(self._watermark)
        self.run.finished_at = self.run.started_at + timedelta(
            seconds=monotonic() - self._began
        )
        self._warehouse.runs.record(self.run)
        scratch.delete_if_temporary(self._scratch)

    @property
    def paused(self) -> bool:
        """Whether the source has more data to fetch after the current batch is committed."""
        return self._feed_status == "paused"

    def fetch(self, approx_rows: int | None = None) -> int:
        """Fetch and paginate changes after the committed watermark; return the last page number."""
        changes = self._source.changes(
            self.run.window_start, self._watermark, approx_rows
        )
        self._pages = PagedChanges(changes.rows, self._page_size, self._scratch)
        self._pages_before, self._feed_status = self.run.pages, changes.status
        return self._pages_before + self._pages.count

    def land_through(self, page_no: int) -> None:
        """Write the uncommitted pages through `page_no` to the landing zone."""
        if page_no > self.run.pages:
            self._warehouse.landing.land_run(
                self._uncommitted(page_no), self.run.run_id
            )

    def commit_through(self, page_no: int) -> None:
        """Land and merge the pages through `page_no`, and commit them with their watermark."""
        if page_no > self.run.pages:
            self._commit_pages(page_no)

    def finish(self, landing_retention_days: int = RETENTION_DAYS) -> int:
        """Merge the remaining pages and prune in one commit; return the table's row count.

        If the source failed, commit only the delivered pages, skip pruning and raise `SourceError`.
        """
        last_page = self._pages_before + self._pages.count
        if self._feed_status == "failed":
            self.commit_through(last_page)
            raise SourceError(
                f"{self._source.name} failed after {self.run.rows_fetched} rows"
            )
        if last_page > self.run.pages:
            counts = self._commit_pages(last_page, prune_to=self.run.window_start)
        else:
            counts = request_table.prune(self._snapshot, self.run.window_start)
            # A backfill that received no response has not started, so the stored state stays valid.
            if self._feed_status == "success":
                self._snapshot.state = ExtractState(
                    self._watermark, self.run.window_start
                )
            self._snapshot.commit()
        self.run.rows_pruned = counts.rows_pruned
        self._warehouse.expire_landing(self.run.started_at, landing_retention_days)
        self.run.status = self._feed_status
        return counts.rows_stored

    def _uncommitted(self, through_page: int) -> DataFrame:
        page_offset = self._pages_before
        pages = self._pages.read(
            self.run.pages + 1 - page_offset, through_page - page_offset
        )
        pages = pages.withColumn("page_no", F.col("page_no") + page_offset)
        return with_run_metadata(pages, self.run.run_id, self.run.started_at)

    def _commit_pages(
        self, page_no: int, prune_to: str | None = None
    ) -> request_table.MergeCounts:
        """Land and merge pages concurrently, then commit and update the run's counters."""
        run = self.run
        changes = deduplicate_feed_run(self._uncommitted(page_no))
        last_committed_page = run.pages - self._pages_before
        last_page = page_no - self._pages_before
        _, watermark, merge_counts = run_concurrently(
            self._warehouse.spark,
            lambda: self.land_through(page_no),
            lambda: self._pages.watermark(last_page),
            lambda: request_table.merge(self._snapshot, changes, prune_to),
        )
        self._snapshot.state = ExtractState(watermark, run.window_start)
        self._snapshot.commit()
        self._watermark = watermark

        row_count = self._pages.rows_through(last_page) - self._pages.rows_through(
            last_committed_page
        )
        run.pages = page_no
        run.rows_fetched += row_count
        run.rows_duplicate_in_run += row_count - merge_counts.run_keys
        run.rows_inserted += merge_counts.inserted
        run.rows_updated += merge_counts.page_keys - merge_counts.inserted
        log.info(
            "run %s: %d rows committed through page %d",
            run.run_id,
            run.rows_fetched,
            page_no,
        )
        return merge_counts


def preview_extract(
    snapshot: Snapshot,
    source: Source,
    window_days: int = WINDOW_DAYS,
    now: datetime | None = None,
) -> DataFrame:
    """Return a one-row dry-run summary of `run_extract`, computed from keys and dates only.

    If `status` is not `success`, the source stopped early and the counts cover only rows received.
    """
    window_start = midnight_before(now or utc_now(), window_days)
    watermark = get_resume_watermark(snapshot.state, window_start)
    is_expired = is_before_window(window_start)
    stored = request_table.read_requests(snapshot).select(
        KEY, is_expired.alias("stored_leaves")
    )
    source_rows, status = source.changes(window_start, watermark)
    changes = source_rows.withColumn("leaves", is_expired)
    fetched = aggregate(changes, [KEY], fetched_leaves=f"max_by(leaves, {UPDATED_AT})")
    counts = aggregate(
        stored.join(fetched, KEY, "full"),
        [],
        rows_to_insert="count_if(stored_leaves IS NULL)",
        rows_to_update="count(stored_leaves, fetched_leaves)",
        rows_to_prune="count_if(coalesce(fetched_leaves, stored_leaves))",
        rows_after="count_if(NOT coalesce(fetched_leaves, stored_leaves))",
    )
    return counts.select(
        F.lit(_get_load_mode(watermark)).alias("mode"),
        F.lit(status).alias("status"),
        F.lit(window_start).alias("window_start"),
        F.lit(format_watermark(watermark)).cast("string").alias("watermark_before"),
        "*",
    )


def run_extract(
    warehouse: Warehouse,
    source: Source,
    *,
    window_days: int = WINDOW_DAYS,
    page_size: int = PAGE_SIZE,
    pages_per_commit: int | None = None,
    now: datetime | None = None,
    run_id: str | None = None,
) -> ExtractResult:
    """Sync the warehouse's rolling window with the source.

    The run resumes from the stored watermark if possible, and otherwise backfills the window. All
    pages are merged in one commit unless `pages_per_commit` enables intermediate checkpoints, in
    which case a remote source is also read in batches of roughly that size.
    """
    extract = ExtractRun(
        warehouse,
        source,
        window_days=window_days,
        page_size=page_size,
        now=now,
        run_id=run_id,
    )
    with extract:
        while True:
            last_page = extract.fetch(
                pages_per_commit * page_size if pages_per_commit else None
            )
            while pages_per_commit and extract.run.pages + pages_per_commit < last_page:
                extract.commit_through(extract.run.pages + pages_per_commit)
            if not extract.paused:
                break
            extract.commit_through(last_page)
        rows_stored = extract.finish()
    return ExtractResult(extract.run, rows_stored)
