"""Metrics for source publication lag and late-arriving updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_ntz_literal,
    whole_seconds_between,
)
from caseload.operators.frames import aggregate, filter_without_pushdown, with_scalars
from caseload.operators.quantiles import interpolated_quantiles
from caseload.storage.run_log import Run

LATE_PUBLICATION_HOURS = 72
LATE_UPDATE_DAYS = 7

LAG_SCHEMA = "n_rows bigint, p50_hours double, p90_hours double, share_late double"


def with_publication_lag(requests: DataFrame) -> DataFrame:
    """Add `lag_seconds` from creation to first publication, dropping rows where it is null."""
    lag_expr = whole_seconds_between("created_at_utc", "published_at_utc")
    return filter_without_pushdown(
        requests.selectExpr("*", f"{lag_expr} AS lag_seconds"),
        "lag_seconds IS NOT NULL",
    )


def is_late_update(updated_at: str) -> str:
    """Return a SQL predicate for requests older than `LATE_UPDATE_DAYS` at `updated_at`."""
    return f"created_at_utc < {updated_at} - INTERVAL {LATE_UPDATE_DAYS} DAYS"


def compute_publication_lag(staged: DataFrame) -> DataFrame:
    """Return one row with the exact median and p90 publication lag and the share published late."""
    lags = with_publication_lag(staged).selectExpr("lag_seconds AS value")
    return interpolated_quantiles(
        aggregate(lags, ["value"], frequency="count(*)"),
        groups=[],
        percents={"p50": 50, "p90": 90},
        counts={"n_late": f"value > {LATE_PUBLICATION_HOURS * SECONDS_PER_HOUR}"},
    ).selectExpr(
        "n AS n_rows",
        f"p50 / {SECONDS_PER_HOUR} AS p50_hours",
        f"p90 / {SECONDS_PER_HOUR} AS p90_hours",
        "try_divide(n_late, n) AS share_late",
    )


def check_late_arriving(
    staged: DataFrame, lag_stats: DataFrame, run: Run | None
) -> DataFrame:
    """Add the total and late update counts for `run` to the `compute_publication_lag` result.

    The counts are null unless the run is incremental, because other modes also load unchanged rows.
    """
    count_columns = ("n_updates", "n_late_updates")
    if run is None or run.mode != "incremental":
        return lag_stats.selectExpr(
            "*", *(f"bigint(NULL) AS {column}" for column in count_columns)
        )
    updated = staged.filter(
        (F.col("_last_run_id") == run.run_id) & F.expr("_load_count > 1")
    )
    is_late = is_late_update(timestamp_ntz_literal(run.source_as_of))
    update_counts = aggregate(
        updated, [], n_updates="count(*)", n_late_updates=f"count_if({is_late})"
    )
    return with_scalars(lag_stats, update_counts).selectExpr(
        *lag_stats.columns,
        *(f"if(n_rows > 0, {column}, NULL) AS {column}" for column in count_columns),
    )


def publication_completeness(staged: DataFrame) -> DataFrame:
    """Return the cumulative count and share of requests published, by creation day and lag days."""
    lags = staged.selectExpr(
        "cast(created_at AS date) AS created_day",
        "datediff(cast(published_at_utc AS date), created_day) AS lag_days",
    )
    published = filter_without_pushdown(lags, "lag_days IS NOT NULL")
    return aggregate(published, lags.columns, n_published="count(*)").selectExpr(
        "*",
        "sum(n_published) OVER (PARTITION BY created_day ORDER BY lag_days) AS n_so_far",
        "n_so_far / sum(n_published) OVER (PARTITION BY created_day) AS share_so_far",
    )
