"""The three marts: daily volume, resolution time and open backlog."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from caseload.functions.text import quoted
from caseload.functions.times import SECONDS_PER_HOUR
from caseload.models.enrichment import OUTCOME_KNOWN
from caseload.operators.frames import aggregate, named, filter_without_pushdown
from caseload.operators.quantiles import nearest_rank, order_statistics

VOLUME = "daily_volume"
RESOLUTION = "resolution_time"
BACKLOG = "backlog_aging"

ALL = "(all)"
COHORT_MIN_AGE_DAYS = 14

# Label and lower bound, in days, of each age bucket.
AGE_BUCKETS = {"<1d": 0, "1-3d": 1, "3-7d": 3, "7-14d": 7, "14-30d": 14, "30d+": 30}


class MartSpec(NamedTuple):
    """A mart's grain (the columns that uniquely identify a row) and DDL schema."""

    grain: tuple[str, ...]
    schema: str


MARTS = {
    VOLUME: MartSpec(
        ("created_day", "borough", "complaint_type"),
        "created_day date, borough string, complaint_type string, n_requests bigint",
    ),
    RESOLUTION: MartSpec(
        ("agency", "complaint_type", "is_rollup"),
        "agency string, complaint_type string, is_rollup boolean, n_requests bigint, "
        "n_closed bigint, share_open double, median_hours double, p90_hours double",
    ),
    BACKLOG: MartSpec(
        ("agency", "complaint_type", "bucket_order"),
        "agency string, complaint_type string, bucket_order int, age_bucket string, "
        "n_open bigint, max_age_days double",
    ),
}
VOLUME_GRAIN = MARTS[VOLUME].grain
RESOLUTION_GRAIN = MARTS[RESOLUTION].grain


def daily_volume(enriched: DataFrame) -> DataFrame:
    """Count requests by local creation date, borough and complaint type."""
    return aggregate(enriched, VOLUME_GRAIN, n_requests="count(*)")


def in_cohort(min_age_days: int = COHORT_MIN_AGE_DAYS) -> str:
    """Build a predicate for enriched requests at least `min_age_days` old with a known outcome."""
    meets_min_age = (
        f"created_at_utc <= snapshot_at_utc - make_dt_interval({min_age_days:d})"
    )
    return f"({meets_min_age} AND {OUTCOME_KNOWN})"


def cohort(enriched: DataFrame, min_age_days: int = COHORT_MIN_AGE_DAYS) -> DataFrame:
    """Filter to the requests used to measure resolution time."""
    return filter_without_pushdown(enriched, in_cohort(min_age_days))


def cohort_by_agency(
    enriched: DataFrame, min_age_days: int = COHORT_MIN_AGE_DAYS
) -> DataFrame:
    """Count total and closed cohort requests per agency."""
    cohort_df = cohort(enriched, min_age_days)
    return aggregate(
        cohort_df, ["agency"], n_requests="count(*)", n_closed="count_if(NOT is_open)"
    )


def aggregate_with_agency_rollup(
    requests: DataFrame, agg_exprs: Mapping[str, str], also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by agency and complaint type, with an agency-level rollup in the same pass.

    `is_rollup` distinguishes a rollup row from an actual complaint type named `(all)`.
    """
    detail_keys = ["agency", "complaint_type", *also_by]
    rollup_keys = ["agency", *also_by]
    grouped = requests.groupingSets([detail_keys, rollup_keys], *detail_keys).agg(
        *named({"is_rollup": "grouping(complaint_type) = 1", **agg_exprs})
    )
    return grouped.selectExpr(
        "agency",
        f"coalesce(complaint_type, '{ALL}') AS complaint_type",
        "is_rollup",
        *also_by,
        *agg_exprs,
    )


def resolution_time(
    enriched: DataFrame, min_age_days: int = COHORT_MIN_AGE_DAYS
) -> DataFrame:
    """Compute exact median and p90 resolution hours by agency and type, with agency rollups.

    Ranking only closed requests would bias the results low, because slow requests are still open.
    Open requests are treated as censored and rank last; a quantile that falls on one is null.
    """
    durations = cohort(enriched, min_age_days).withColumnRenamed(
        "resolution_seconds", "value"
    )
    return order_statistics(
        aggregate_with_agency_rollup(
            durations, {"frequency": "count(*)"}, also_by=["value"]
        ),
        RESOLUTION_GRAIN,
        ranks={"median": nearest_rank(50), "p90": nearest_rank(90)},
        counts={"n_closed": "value IS NOT NULL"},
    ).selectExpr(
        *RESOLUTION_GRAIN,
        "n AS n_requests",
        "n_closed",
        "(n - n_closed) / n AS share_open",
        f"median / {SECONDS_PER_HOUR} AS median_hours",
        f"p90 / {SECONDS_PER_HOUR} AS p90_hours",
    )


def count_by_age_bucket(open_requests: DataFrame, weight: str = "1") -> DataFrame:
    """Bucket rows by `open_age_days` and sum `weight` per agency, complaint type and bucket."""
    bucket_expr = " + ".join(
        f"int(open_age_days >= {days})" for days in AGE_BUCKETS.values()
    )
    labels = ", ".join(map(quoted, AGE_BUCKETS))
    grain = MARTS[BACKLOG].grain
    return aggregate(
        open_requests.selectExpr("*", f"{bucket_expr} AS bucket_order"),
        grain,
        age_bucket=f"elt(bucket_order, {labels})",
        n_open=f"sum({weight})",
        max_age_days="max(open_age_days)",
    )


def backlog_aging(enriched: DataFrame) -> DataFrame:
    """Compute the open request count and maximum age per agency, complaint type and age bucket."""
    return count_by_age_bucket(enriched.filter("is_open"))
