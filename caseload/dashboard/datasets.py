"""Dashboard export datasets. These read only the marts and totals, never request-level rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.numbers import round_double
from caseload.models.model_set import Models
from caseload.operators.frames import aggregate
from caseload.operators.ordering import with_rank

TOP_COMPLAINT_TYPES = 10
TOP_RESOLUTION_TYPES = 15
# The p90 of a smaller group is mostly noise.
MIN_GROUP_SIZE = 30


def meta(models: Models) -> DataFrame:
    """Return dashboard metadata: data freshness, window start and request counts."""
    return models.totals.selectExpr(
        "data_as_of",
        "window_start",
        "source_updated_at_utc",
        "n_requests",
        "nullif(n_open, 0) AS n_open",
    )


def daily_by_borough(models: Models) -> DataFrame:
    """Count requests per local day and borough."""
    return aggregate(
        models.daily_volume, ["created_day", "borough"], n="sum(n_requests)"
    )


def top_complaint_types(models: Models, top: int = TOP_COMPLAINT_TYPES) -> DataFrame:
    """Return the top complaint types by request count."""
    type_counts_df = aggregate(
        models.daily_volume, ["complaint_type"], n="sum(n_requests)"
    )
    return with_rank(type_counts_df, [F.desc("n"), "complaint_type"], top)


def _filter_large_groups(resolution_df: DataFrame, *group_cols: str) -> DataFrame:
    return resolution_df.filter(f"n_requests >= {MIN_GROUP_SIZE}").selectExpr(
        *group_cols,
        "n_requests",
        "n_closed",
        f"{round_double('share_open', 4)} AS share_open",
        f"{round_double('median_hours', 2)} AS median_hours",
        f"{round_double('p90_hours', 2)} AS p90_hours",
    )


def resolution_by_agency(models: Models) -> DataFrame:
    """Rank agencies that meet `MIN_GROUP_SIZE` by ascending median resolution time, nulls last."""
    agencies_df = _filter_large_groups(
        models.resolution_time.filter("is_rollup"), "agency"
    )
    return with_rank(agencies_df, [F.asc_nulls_last("median_hours"), "agency"])


def resolution_top_types(models: Models, top: int = TOP_RESOLUTION_TYPES) -> DataFrame:
    """Return resolution quantiles for the top (agency, complaint type) pairs by request count."""
    group_cols = ("agency", "complaint_type")
    groups_df = _filter_large_groups(
        models.resolution_time.filter("NOT is_rollup"), *group_cols
    )
    return with_rank(groups_df, [F.desc("n_requests"), *group_cols], top)


def cohort_totals(models: Models) -> DataFrame:
    """Return one row of resolution cohort totals, including small agencies; nulls if empty."""
    totals_df = aggregate(
        models.cohort_by_agency,
        [],
        n_requests="sum(n_requests)",
        n_closed="sum(n_closed)",
    )
    return totals_df.selectExpr(
        "*", f"{round_double('1 - n_closed / n_requests', 4)} AS share_open"
    )


def backlog_by_agency(models: Models) -> DataFrame:
    """Count open requests per agency and age bucket."""
    return aggregate(
        models.backlog_aging, ["agency", "bucket_order", "age_bucket"], n="sum(n_open)"
    )
