"""Incremental mart maintenance from the rows changed by a merge, without a full table scan.

Requests are updated in place, so summing incoming rows would double-count them. Instead, each
update is applied as a retraction of the old row and an insertion of the new one.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from caseload.functions.times import SECONDS_PER_DAY, epoch_seconds
from caseload.models.enrichment import IS_OPEN
from caseload.models.marts import AGE_BUCKETS, count_by_age_bucket
from caseload.models.staging import stage
from caseload.operators.frames import aggregate

BACKLOG_COUNTS_SCHEMA = (
    "agency string, complaint_type string, created_second bigint, n_requests bigint"
)
AS_OF_SCHEMA = "clock bigint"
BACKLOG_DAY_EXPR = f"floor(created_second / {SECONDS_PER_DAY})"

# Projects request rows to the grouping columns of a stored count.
Grouping = Callable[[DataFrame], DataFrame]


def volume_groups(requests: DataFrame) -> DataFrame:
    """Project requests to the grouping columns of the volume mart."""
    return stage(requests).selectExpr(
        "cast(created_at AS date) AS created_day", "borough", "complaint_type"
    )


def backlog_groups(requests: DataFrame) -> DataFrame:
    """Project open requests to the grouping columns needed to age the backlog as of any time."""
    created_second_expr = f"{epoch_seconds('created_at_utc')} AS created_second"
    # Pre-filter on the raw status to avoid staging rows that cannot be open.
    staged = stage(requests.filter(IS_OPEN))
    return staged.filter(IS_OPEN).selectExpr(
        "agency", "complaint_type", created_second_expr
    )


def get_latest_creation_time(
    requests: DataFrame, since: int | None = None
) -> DataFrame:
    """Return one row with `clock`, the as-of time for ages: the latest creation in epoch seconds.

    Requests created before `since` (epoch seconds) may be skipped to reduce timestamp parsing.
    """
    if since is not None:
        # Local time is less than a day behind UTC, and leading whitespace sorts before any digit.
        day = date.fromordinal(
            max(date(1970, 1, 1).toordinal() + since // SECONDS_PER_DAY - 1, 1)
        )
        requests = requests.filter(
            f"created_date >= '{day.isoformat()}' OR created_date < '0'"
        )
    return aggregate(stage(requests), [], clock=epoch_seconds("max(created_at_utc)"))


def count_groups(requests: DataFrame, grouping: Grouping) -> DataFrame:
    """Count the requests in each group as `n_requests`."""
    group_keys = grouping(requests)
    return aggregate(group_keys, group_keys.columns, n_requests="count(*)")


def apply_count_deltas(
    counts: DataFrame, old_df: DataFrame, new_df: DataFrame, grouping: Grouping
) -> DataFrame:
    """Compute `n_before`, `n_after` and `n_change` per group when `new_df` replaces `old_df`."""
    added = grouping(new_df)
    removed = grouping(old_df)
    counts_and_deltas = (
        counts.selectExpr(*added.columns, "n_requests AS stored", "0 AS moved")
        .union(added.selectExpr("*", "0", "1"))
        .union(removed.selectExpr("*", "0", "-1"))
    )
    return aggregate(
        counts_and_deltas,
        added.columns,
        n_before="sum(stored)",
        n_after="sum(stored + moved)",
        n_change="sum(moved)",
    )


def get_updated_counts(count_changes: DataFrame) -> DataFrame:
    """Return the counts to store after `apply_count_deltas`, dropping empty groups."""
    non_empty = count_changes.filter("n_after != 0")
    return non_empty.selectExpr(
        "* EXCEPT (n_before, n_after, n_change)", "n_after AS n_requests"
    )


def backlog_days(counts: DataFrame) -> DataFrame:
    """Roll up `backlog_groups` counts by UTC day, keeping each group's minimum `created_second`."""
    return aggregate(
        counts.selectExpr("*", f"{BACKLOG_DAY_EXPR} AS day"),
        ["day", "agency", "complaint_type"],
        created_second="min(created_second)",
        n_requests="sum(n_requests)",
    ).drop("day")


def get_bucket_boundary_days(as_of: int) -> list[int]:
    """Return the epoch days containing an age bucket boundary. Other days fit in one bucket."""
    return [as_of // SECONDS_PER_DAY - age for age in AGE_BUCKETS.values() if age]


def build_backlog_from_counts(counts: DataFrame, as_of: int) -> DataFrame:
    """Build the backlog mart at `as_of` (epoch seconds) from `backlog_groups` counts."""
    age_expr = f"({as_of:d} - created_second) / {SECONDS_PER_DAY} AS open_age_days"
    return count_by_age_bucket(counts.selectExpr("*", age_expr), weight="n_requests")
