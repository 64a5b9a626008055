"""Reshape the exported datasets for charts and KPI tiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.dashboard import datasets
from caseload.functions.text import is_in
from caseload.models.model_set import Models
from caseload.models.staging import BOROUGHS
from caseload.operators.frames import aggregate, filter_without_pushdown, with_scalars
from caseload.operators.ordering import with_rank

MAX_CHART_AGENCIES = 12


def daily_chart(models: Models) -> DataFrame:
    """Return the five boroughs' daily counts. Omit the latest day, which would look like a drop."""
    daily_df = datasets.daily_by_borough(models)
    with_latest_df = with_scalars(
        daily_df, daily_df.selectExpr("max(created_day) AS latest_day")
    )
    predicate = f"created_day < latest_day AND {is_in('borough', BOROUGHS)}"
    return filter_without_pushdown(with_latest_df, predicate).drop("latest_day")


def resolution_chart(models: Models) -> DataFrame:
    """Return a row per agency and positive quantile (for a log scale), with the agency's range."""
    quantiles_df = datasets.resolution_by_agency(models).selectExpr(
        "*",
        "if(median_hours > 0, median_hours, NULL) AS median",
        "if(p90_hours > 0, p90_hours, NULL) AS p90",
    )
    return (
        quantiles_df.selectExpr(
            "*", "stack(2, 'median', median, 'p90', p90) AS (stat, hours)"
        )
        .filter("hours IS NOT NULL")
        .selectExpr(
            "agency",
            "stat",
            "rank_no",
            "concat(agency, ' (', int(round(100 * share_open)), '% open)') AS label",
            "n_requests",
            "hours",
            "least(median, p90) AS min_hours",
            "greatest(median, p90) AS max_hours",
        )
    )


def backlog_chart(models: Models, top: int = MAX_CHART_AGENCIES) -> DataFrame:
    """Return the age buckets of the agencies with the most open requests.

    Each agency's buckets (at most six) are collected into an array before ranking to avoid a join.
    """
    agencies_df = aggregate(
        datasets.backlog_by_agency(models),
        ["agency"],
        agency_total="sum(n)",
        buckets="collect_list(struct(bucket_order, age_bucket, n))",
    )
    top_agencies_df = with_rank(agencies_df, [F.desc("agency_total"), "agency"], top)
    return top_agencies_df.selectExpr(
        "agency", "inline(buckets)", "agency_total", "rank_no"
    )


def kpi_tiles(models: Models) -> DataFrame:
    """Return the four KPI tiles. `percent_open` covers only agencies that meet `MIN_GROUP_SIZE`."""
    eligible_df = models.cohort_by_agency.filter(
        f"n_requests >= {datasets.MIN_GROUP_SIZE}"
    )
    cohort_df = aggregate(
        eligible_df,
        [],
        cohort_requests="coalesce(sum(n_requests), 0)",
        cohort_closed="coalesce(sum(n_closed), 0)",
    )
    meta_df = datasets.meta(models).selectExpr("n_requests", "n_open", "window_start")
    return with_scalars(meta_df, cohort_df).selectExpr(
        "*", "100 * (1 - try_divide(cohort_closed, cohort_requests)) AS percent_open"
    )
