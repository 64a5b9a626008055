"""Upsert pages of changed requests into the request table.

The result matches loading pages sequentially. Within a page, the row with the latest update
timestamp is kept for each key. Across pages, the last page takes precedence even if its timestamp
is older. The selected row overwrites every source column, including with nulls. These rules are
associative, so any number of pages can be merged with a single join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.functions.times import readable_time
from caseload.operators.frames import aggregate
from caseload.operators.ordering import first_per_group
from caseload.schemas import (
    KEY,
    LOAD_METADATA_COLUMNS,
    PAGE_KEY,
    SOURCE_COLUMNS,
    UPDATED_AT,
)


def _latest_first_order(pages: DataFrame) -> list[str]:
    """Return the latest-first sort order within a page, breaking ties by `row_no` if present."""
    return [
        f"{column} DESC NULLS LAST"
        for column in (UPDATED_AT, "row_no")
        if column in pages.columns
    ]


def deduplicate_within_pages(pages: DataFrame) -> DataFrame:
    """Keep the latest version of each request within each page, leaving all columns unchanged."""
    return first_per_group(pages, [*PAGE_KEY, KEY], _latest_first_order(pages))


def count_loads_per_key(pages: DataFrame) -> DataFrame:
    """Return each key's first load timestamp and the number of pages containing it."""
    return aggregate(
        deduplicate_within_pages(pages),
        [KEY],
        _first_loaded_at="min_by(loaded_at, struct(run_id, page_no))",
        _load_count="cast(count(*) AS int)",
    )


def deduplicate_pages(
    pages: DataFrame, load_counts: DataFrame | None = None
) -> DataFrame:
    """Deduplicate `pages` to one row per key with load metadata, as if loading an empty table.

    Wide rows are shuffled once to select the latest record. Pages are counted on a narrow
    projection, unless `load_counts` supplies a precomputed `count_loads_per_key` result. Any extra
    columns in `load_counts` are preserved.
    """
    last_page_first = [f"{column} DESC" for column in PAGE_KEY]
    latest_rows = first_per_group(
        pages, [KEY], last_page_first + _latest_first_order(pages)
    )
    load_counts = count_loads_per_key(pages) if load_counts is None else load_counts
    extra_columns = [
        column
        for column in load_counts.columns
        if column not in (KEY, *LOAD_METADATA_COLUMNS)
    ]
    joined = latest_rows.join(load_counts, KEY, "left")
    return with_load_metadata(joined, "_first_loaded_at", "_load_count", extra_columns)


def deduplicate_feed_run(pages: DataFrame) -> DataFrame:
    """Deduplicate the pages of one feed run like `deduplicate_pages`, but in a single shuffle.

    A key only repeats in the feed if it is updated during the run, so there are no hot keys.
    """
    window_spec = f"PARTITION BY {KEY} ORDER BY page_no DESC, row_no DESC"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    ranked = pages.selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) AS turn",
        f"collect_set(page_no) OVER ({window_spec} {unbounded_frame}) AS on_pages",
    )
    return with_load_metadata(ranked.filter("turn = 1"), n_pages="size(on_pages)")


def with_load_metadata(
    df: DataFrame,
    first_loaded_at: str = "loaded_at",
    n_pages: str = "1",
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select the source columns of deduplicated rows and add load metadata as for new inserts."""
    return df.selectExpr(
        *SOURCE_COLUMNS,
        f"{first_loaded_at} AS _first_loaded_at",
        "loaded_at AS _last_loaded_at",
        "run_id AS _last_run_id",
        f"{n_pages} AS _load_count",
        *extra_columns,
    )


def build_upserted_rows(joined: DataFrame) -> DataFrame:
    """Build upserted rows from changes joined to the existing load metadata (prefixed `old_`)."""
    return joined.selectExpr(
        *SOURCE_COLUMNS,
        "coalesce(old__first_loaded_at, _first_loaded_at) AS _first_loaded_at",
        "_last_loaded_at",
        "_last_run_id",
        "coalesce(old__load_count, 0) + _load_count AS _load_count",
    )


def is_before_window(
    window_start: str | None, created_expr: str = "created_date"
) -> Column:
    """Whether a request was created before the window, if there is one.

    An unreadable date never was. Nor was one that comes later as text, so few have to be parsed.
    """
    if window_start is None:
        return F.lit(False)
    is_earlier = F.expr(readable_time(created_expr)) < F.lit(window_start).cast(
        "timestamp_ntz"
    )
    return F.coalesce((F.expr(created_expr) < window_start) & is_earlier, F.lit(False))
