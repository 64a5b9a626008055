"""Derived tables that are updated incrementally in the same commit as the request table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.models import increments
from caseload.models.marts import BACKLOG, MARTS, VOLUME
from caseload.models.staging import with_parsed_timestamps
from caseload.operators.frames import (
    aggregate,
    create_local_df,
    collect_single_row,
    run_concurrently,
)
from caseload.operators.merge import deduplicate_within_pages
from caseload.quality.lateness import is_late_update
from caseload.schemas import KEY, PAGE_KEY, UPDATED_AT
from caseload.storage.daily_table import DayPartitionedTable
from caseload.storage.page_lists import RUN_DAY
from caseload.storage.warehouse import Snapshot
from caseload.streaming.merge import MergeBatch

_BACKLOG_BY_SECOND = DayPartitionedTable(
    "backlog_seconds", increments.BACKLOG_COUNTS_SCHEMA, increments.BACKLOG_DAY_EXPR
)
_BACKLOG_BY_DAY = "backlog_days"
_BACKLOG_AS_OF = "backlog_clock"

PAGE_METRICS = DayPartitionedTable(
    "page_metrics",
    "run_id string, page_no int, n_keys bigint, n_updates bigint, n_late_updates bigint, "
    "n_backward bigint",
    RUN_DAY,
)


def follow_daily_volume(snapshot: Snapshot, merge: MergeBatch) -> list[str]:
    """Update the volume mart to match a full rebuild, recomputing if another job left it stale."""
    if VOLUME in merge.in_step:
        counts_df = snapshot.read(VOLUME, MARTS[VOLUME].schema)
    else:
        counts_df = increments.count_groups(merge.table, increments.volume_groups)
    snapshot.replace(
        VOLUME, _counts_after_merge(counts_df, merge, increments.volume_groups)
    )
    return [VOLUME]


def follow_backlog(snapshot: Snapshot, merge: MergeBatch) -> list[str]:
    """Update the backlog mart to match a full rebuild, also aging requests not in the batch.

    Open requests are counted by creation second and rolled up by day. A batch rewrites only the
    affected day partitions, and aging needs per-second counts only for days with an age bucket
    boundary. All other requests affect only the as-of time, which is stored as a single value.
    """
    spark = snapshot.warehouse.spark
    daily_df, as_of = run_concurrently(
        spark,
        lambda: _update_open_counts(snapshot, merge),
        lambda: _max_created_after_merge(snapshot, merge),
    )
    snapshot.replace(
        _BACKLOG_AS_OF,
        create_local_df(spark, [{"clock": as_of}], increments.AS_OF_SCHEMA),
    )

    boundary_days = increments.get_bucket_boundary_days(as_of or 0)
    non_boundary_df = daily_df.filter(
        ~F.expr(increments.BACKLOG_DAY_EXPR).isin(boundary_days)
    )
    counts_df = non_boundary_df.union(
        _BACKLOG_BY_SECOND.read(snapshot, [str(day) for day in boundary_days])
    )
    snapshot.replace(
        BACKLOG, increments.build_backlog_from_counts(counts_df, as_of or 0)
    )
    return [_BACKLOG_BY_DAY, _BACKLOG_AS_OF, BACKLOG]


def _update_open_counts(snapshot: Snapshot, merge: MergeBatch) -> DataFrame:
    """Update the open request counts and return the daily rollup."""
    grouping = increments.backlog_groups
    day_col = F.expr(increments.BACKLOG_DAY_EXPR)
    if _BACKLOG_AS_OF in merge.in_step:
        affected_days = _BACKLOG_BY_SECOND.days_of(
            grouping(merge.old_rows).union(grouping(merge.new_rows))
        )
        counts_df = _BACKLOG_BY_SECOND.read(snapshot, affected_days)
        _BACKLOG_BY_SECOND.replace(
            snapshot, affected_days, _counts_after_merge(counts_df, merge, grouping)
        )
        daily_df = snapshot.read(_BACKLOG_BY_DAY, increments.BACKLOG_COUNTS_SCHEMA)
        daily_df = daily_df.filter(~day_col.isin([int(day) for day in affected_days]))
        daily_df = daily_df.union(
            increments.backlog_days(_BACKLOG_BY_SECOND.read(snapshot, affected_days))
        )
    else:
        snapshot.forget(_BACKLOG_BY_SECOND.name)
        # Few requests share a second, so skip pre-aggregation and aggregate once with the changes.
        counts_df = grouping(merge.table).selectExpr("*", "1L AS n_requests")
        _BACKLOG_BY_SECOND.append(
            snapshot, _counts_after_merge(counts_df, merge, grouping)
        )
        daily_df = increments.backlog_days(_BACKLOG_BY_SECOND.read(snapshot))
    snapshot.replace(_BACKLOG_BY_DAY, daily_df)
    return snapshot.read(_BACKLOG_BY_DAY, increments.BACKLOG_COUNTS_SCHEMA)


def _max_created_after_merge(snapshot: Snapshot, merge: MergeBatch) -> int | None:
    """Return the latest creation time after a merge.

    Rescans the table if the request with the previous maximum was backdated.
    """

    def get_max_created(requests_df: DataFrame, since: int | None = None) -> int | None:
        return collect_single_row(
            increments.get_latest_creation_time(requests_df, since)
        )["clock"]

    if _BACKLOG_AS_OF in merge.in_step:
        previous_max = collect_single_row(
            snapshot.read(_BACKLOG_AS_OF, increments.AS_OF_SCHEMA)
        )["clock"]
        batch_max = get_max_created(merge.new_rows, since=previous_max)
    else:
        batch_max = get_max_created(merge.new_rows)
        previous_max = get_max_created(merge.table, since=batch_max)
    if previous_max is None or (batch_max is not None and batch_max >= previous_max):
        return batch_max
    if get_max_created(merge.old_rows, since=previous_max) != previous_max:
        return previous_max
    unchanged_df = merge.table.join(merge.old_rows.select(KEY), KEY, "left_anti")
    return get_max_created(unchanged_df.unionByName(merge.new_rows))


def _counts_after_merge(
    counts_df: DataFrame, merge: MergeBatch, grouping: increments.Grouping
) -> DataFrame:
    adjusted_df = increments.apply_count_deltas(
        counts_df, merge.old_rows, merge.new_rows, grouping
    )
    return increments.get_updated_counts(adjusted_df)


def follow_late_updates(snapshot: Snapshot, merge: MergeBatch) -> list[str]:
    """Append per-page counts of updates, late updates and out-of-order updates."""
    PAGE_METRICS.append(snapshot, page_metrics(merge.pages, merge.old_rows))
    return []


ALL = (follow_daily_volume, follow_backlog, follow_late_updates)


def page_metrics(pages_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Compute per-page update metrics by comparing each row with its previous version.

    The previous version comes from an earlier page, falling back to `existing_df`. Pages are
    deduplicated first, so the window function sees at most one row per key and page.
    """
    lag_expr = f"lag(struct({UPDATED_AT} AS stamp)) OVER (PARTITION BY {KEY} ORDER BY run_id, page_no)"
    versions_df = (
        deduplicate_within_pages(pages_df)
        .selectExpr("*", f"{lag_expr} AS in_earlier_page")
        .join(
            existing_df.selectExpr(KEY, f"struct({UPDATED_AT} AS stamp) AS in_table"),
            KEY,
            "left",
        )
        .selectExpr("*", "coalesce(in_earlier_page, in_table) AS predecessor")
    )
    return aggregate(
        with_parsed_timestamps(versions_df),
        PAGE_KEY,
        n_keys="count(*)",
        n_updates="count(predecessor)",
        n_late_updates=f"count_if(predecessor IS NOT NULL AND {is_late_update('loaded_at')})",
        n_backward=f"count_if({UPDATED_AT} < predecessor.stamp)",
    )
