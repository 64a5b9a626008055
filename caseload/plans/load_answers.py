"""Load previously captured API responses for any number of runs in one batch."""

from pyspark.sql import DataFrame

from caseload.operators.counters import compute_run_counters
from caseload.operators.frames import aggregate, run_concurrently
from caseload.operators.merge import deduplicate_pages
from caseload.positions import WINDOW_DAYS
from caseload.schemas import KEY, PAGE_KEY, PAGE_SCHEMA
from caseload.sources.answers import (
    get_accepted_rows,
    make_bundle_name,
    classify_pages,
    summarize_run_outcomes,
    summarize_pages,
)
from caseload.storage import request_table, scratch
from caseload.storage.page_lists import MERGED_PAGES
from caseload.storage.warehouse import Warehouse

_QUARANTINE_TABLE = "rows_without_key"
_MERGE_COUNTERS = ("rows_duplicate_in_run", "rows_inserted", "rows_updated")


def read_quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """Return the null-key rows from accepted pages, each with its row number within the page."""
    return warehouse.snapshot().read(_QUARANTINE_TABLE, f"{PAGE_SCHEMA}, row_no int")


def load_answers(
    warehouse: Warehouse, responses: DataFrame, window_days: int = WINDOW_DAYS
) -> None:
    """Land and merge each run's pages up to its first stale or invalid page, and log the runs.

    Rows with a null key cannot be merged and are quarantined. The watermark is unchanged and
    nothing is pruned; `window_days` is only used to log the window that the runs requested.
    Previously merged pages are skipped, so the load is idempotent.
    """
    snapshot = warehouse.snapshot()
    with scratch.working_folder(warehouse.spark, "answers") as scratch_dir:
        summaries = scratch.materialize(summarize_pages(responses), scratch_dir)
        classified_pages = classify_pages(summaries)
        merged_pages = MERGED_PAGES.read(snapshot, MERGED_PAGES.days_of(summaries))
        new_pages = classified_pages.filter("outcome = 'accepted'").join(
            merged_pages, list(PAGE_KEY), "left_anti"
        )
        new_pages = scratch.materialize(new_pages, scratch_dir)
        accepted_rows = get_accepted_rows(responses, new_pages)
        if bundle_name := make_bundle_name(new_pages):
            accepted_rows = warehouse.landing.land_bundle(accepted_rows, bundle_name)

        valid_rows = accepted_rows.filter(f"{KEY} IS NOT NULL")
        counters = compute_run_counters(
            valid_rows, request_table.read_requests(snapshot)
        )
        log_entries = _build_log_entries(
            summarize_run_outcomes(classified_pages),
            counters,
            warehouse.runs.read(),
            window_days,
        )
        write_tasks = (
            lambda: snapshot.append(
                _QUARANTINE_TABLE, accepted_rows.filter(f"{KEY} IS NULL")
            ),
            lambda: MERGED_PAGES.append(snapshot, new_pages.select(*PAGE_KEY)),
            lambda: request_table.merge(snapshot, deduplicate_pages(valid_rows)),
        )
        log_entries, *_ = run_concurrently(
            warehouse.spark,
            lambda: scratch.materialize(log_entries, scratch_dir),
            *(write_tasks if bundle_name else ()),
        )
        snapshot.commit()
        warehouse.runs.record_all(log_entries)


def _build_log_entries(
    outcomes: DataFrame, counters: DataFrame, logged_runs: DataFrame, window_days: int
) -> DataFrame:
    """Build a log entry for each new or updated run, adding its counters to the logged totals."""
    logged_finish_times = logged_runs.selectExpr(
        "run_id", "finished_at AS logged_until"
    )
    changed_runs = outcomes.join(logged_finish_times, "run_id", "left").filter(
        "logged_until IS NULL OR finished_at > logged_until"
    )
    counter_dfs = (
        df.select("run_id", *_MERGE_COUNTERS) for df in (counters, logged_runs)
    )
    totals = aggregate(
        DataFrame.union(*counter_dfs),
        ["run_id"],
        **{name: f"sum({name})" for name in _MERGE_COUNTERS},
    )
    runs_with_totals = changed_runs.join(totals, "run_id", "left")
    return runs_with_totals.fillna(0, subset=_MERGE_COUNTERS).selectExpr(
        "*",
        "'api' AS source",
        "'incremental' AS mode",
        "started_at AS source_as_of",
        f"concat(cast(started_at AS date) - {window_days:d}, 'T00:00:00') AS window_start",
        "cast(NULL AS string) AS watermark_before",
        "0L AS rows_pruned",
    )
