"""Load counters computed in one batch, matching the results of loading pages sequentially."""

from pyspark.sql import DataFrame

from caseload.operators.frames import aggregate, with_scalars
from caseload.schemas import KEY, PAGE_KEY

_PAGES_PER_CHUNK = 4_096


def compute_page_counters(pages: DataFrame, target: DataFrame) -> DataFrame:
    """Count the rows fetched and the keys inserted and updated per page when merged into `target`.

    A key counts as an insert on the first page containing it, unless it is already in `target`.
    """
    key_counts = aggregate(pages, [*PAGE_KEY, KEY], deliveries="count(*)")
    page_sizes = aggregate(
        key_counts, PAGE_KEY, rows_fetched="sum(deliveries)", n_keys="count(*)"
    )
    first_pages = aggregate(pages, [KEY], first_page="min(struct(run_id, page_no))")
    new_keys = first_pages.join(target.select(KEY), KEY, "left_anti").select(
        "first_page.*"
    )
    inserts = aggregate(new_keys, PAGE_KEY, n_new="count(*)")
    return page_sizes.join(inserts, list(PAGE_KEY), "left").selectExpr(
        *PAGE_KEY,
        "rows_fetched",
        "coalesce(n_new, 0) AS rows_inserted",
        "n_keys - coalesce(n_new, 0) AS rows_updated",
    )


def with_table_size(counters: DataFrame, target: DataFrame) -> DataFrame:
    """Add `rows_stored`, the table's row count after each page, to `compute_page_counters` output.

    The running total is computed within chunks of a run's pages, then offset using one summary
    row per chunk, so even a long run is distributed across many tasks.
    """
    chunk_keys = ["run_id", "stretch"]
    chunked = counters.selectExpr("*", f"page_no DIV {_PAGES_PER_CHUNK} AS stretch")
    offsets = aggregate(chunked, chunk_keys, inserted="sum(rows_inserted)").selectExpr(
        *chunk_keys,
        "sum(inserted) OVER (ORDER BY run_id, stretch) - inserted AS earlier",
    )
    initial_count = aggregate(target, [], at_start="count(*)")
    running_total = (
        "sum(rows_inserted) OVER (PARTITION BY run_id, stretch ORDER BY page_no)"
    )
    return with_scalars(chunked.join(offsets, chunk_keys), initial_count).selectExpr(
        *counters.columns, f"at_start + earlier + {running_total} AS rows_stored"
    )


def count_fetched_by_run(pages: DataFrame) -> DataFrame:
    """Count the pages, fetched rows and duplicate-key rows within each run."""
    key_counts = aggregate(pages, ["run_id", KEY], deliveries="count(*)")
    row_counts = aggregate(
        key_counts,
        ["run_id"],
        rows_fetched="sum(deliveries)",
        rows_duplicate_in_run="sum(deliveries - 1)",
    )
    return aggregate(pages, ["run_id"], pages="count(DISTINCT page_no)").join(
        row_counts, "run_id"
    )


def compute_run_counters(pages: DataFrame, target: DataFrame) -> DataFrame:
    """Extend `count_fetched_by_run` with each run's inserts and updates against `target`."""
    merge_counts = aggregate(
        compute_page_counters(pages, target),
        ["run_id"],
        rows_inserted="sum(rows_inserted)",
        rows_updated="sum(rows_updated)",
    )
    return count_fetched_by_run(pages).join(merge_counts, "run_id")
