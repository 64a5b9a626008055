"""Manifests of the pages a job has processed, committed atomically with the job's output.

This gives exactly-once processing per page, even if a batch is retried after a crash, the page is
landed again, or a streaming checkpoint is lost.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from caseload.operators.frames import aggregate
from caseload.operators.skew import SALT_SET_AGGREGATE, join_salted, with_salt
from caseload.schemas import KEY, PAGE_KEY
from caseload.storage.daily_table import DayPartitionedTable
from caseload.storage.files import Location
from caseload.storage.scratch import materialize_with_count, materialize_with_metrics

if TYPE_CHECKING:
    from caseload.storage.warehouse import Snapshot

RUN_DAY = "coalesce(regexp_substr(run_id, '^[0-9]{8}'), 'undated')"


def page_manifest(name: str) -> DayPartitionedTable:
    """Define a page manifest table partitioned by run day."""
    return DayPartitionedTable(name, "run_id string, page_no int", RUN_DAY)


MERGED_PAGES = page_manifest("merged_pages")


def claim_unprocessed_pages(
    snapshot: Snapshot,
    manifest: DayPartitionedTable,
    df: DataFrame,
    temp_folder: Location,
    excluded_runs_df: DataFrame | None = None,
) -> DataFrame | None:
    """Add unprocessed pages to `manifest` and return their rows, or None if there are none.

    Only page keys are joined to the manifest. The full rows are joined only if some page must be
    excluded, and that join is salted so that a large page does not end up in a single task.
    """
    salted_df = with_salt(df, KEY)
    pages_df, metrics = materialize_with_metrics(
        aggregate(salted_df, PAGE_KEY, **SALT_SET_AGGREGATE),
        temp_folder,
        n="count(*)",
        days=f"collect_set({RUN_DAY})",
    )
    new_pages_df = pages_df.join(
        manifest.read(snapshot, metrics["days"]), list(PAGE_KEY), "left_anti"
    )
    if excluded_runs_df is not None:
        new_pages_df = new_pages_df.join(
            excluded_runs_df.select("run_id"), "run_id", "left_anti"
        )
    new_pages_df, n_new_pages = materialize_with_count(new_pages_df, temp_folder)
    if not n_new_pages:
        return None
    manifest.append(snapshot, new_pages_df.select(*PAGE_KEY))
    return (
        df
        if n_new_pages == metrics["n"]
        else join_salted(salted_df, new_pages_df, PAGE_KEY)
    )
