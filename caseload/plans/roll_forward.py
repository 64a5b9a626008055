"""Roll a warehouse forward through daily runs that were delivered but never loaded."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.frames import aggregate, run_concurrently
from caseload.plans.extract import ExtractResult
from caseload.plans.maintenance import prune, replay
from caseload.positions import WINDOW_DAYS, midnight_before, utc_now
from caseload.storage.run_log import Run
from caseload.storage.warehouse import Warehouse


def roll_forward(
    warehouse: Warehouse, pages: DataFrame, window_days: int = WINDOW_DAYS
) -> Iterator[ExtractResult]:
    """Replay each run in `pages` as a scheduled load at its original time and yield its result.

    The rolling window advances to a run's date only after its pages are landed, merged and
    committed, so an interrupted load prunes nothing. On restart, the job skips successful runs
    and previously merged pages.
    """
    successful_runs = (
        warehouse.runs.read().filter("status = 'success'").select("run_id")
    )
    runs = aggregate(
        pages,
        ["run_id"],
        at="min(loaded_at)",
        pages="count(DISTINCT page_no)",
        rows="count(*)",
    )
    pending_runs = runs.join(successful_runs, "run_id", "left_anti").orderBy("run_id")
    for run_id, loaded_at, n_pages, n_rows in pending_runs.collect():
        run = Run(
            run_id,
            "api",
            "incremental",
            loaded_at,
            loaded_at,
            midnight_before(loaded_at, window_days),
        )
        warehouse.runs.record(run)
        try:
            run.status = "failed"
            _load_run(
                warehouse, run, pages.filter(F.col("run_id") == run_id), n_pages, n_rows
            )
            run.rows_pruned, rows_stored = prune(warehouse, window_days, loaded_at)
            warehouse.expire_landing(loaded_at)
            run.status = "success"
        finally:
            run.finished_at = max(loaded_at, utc_now())
            warehouse.runs.record(run)
        yield ExtractResult(run, rows_stored)


def _load_run(
    warehouse: Warehouse, run: Run, pages: DataFrame, n_pages: int, n_rows: int
) -> None:
    _, merge_counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.landing.land(pages),
        lambda: replay(warehouse, pages),
    )
    run.pages, run.rows_fetched = n_pages, n_rows
    if merge_counts is not None:
        run.rows_duplicate_in_run = n_rows - merge_counts.run_keys
        run.rows_inserted = merge_counts.inserted
        run.rows_updated = merge_counts.page_keys - merge_counts.inserted
