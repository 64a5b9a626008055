"""Derived columns and table-level totals for staged requests."""

from pyspark.sql import DataFrame

from caseload.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    whole_seconds_between,
)
from caseload.models.staging import UNSPECIFIED
from caseload.operators.frames import aggregate, with_scalars

IS_CLOSED = "status = 'Closed'"
IS_OPEN = f"status NOT IN ('Closed', '{UNSPECIFIED}')"
# Requests with no status, or closed without a valid close timestamp, have no duration.
OUTCOME_KNOWN = "(is_open OR resolution_seconds IS NOT NULL)"

TOTALS_SCHEMA = (
    "data_as_of timestamp_ntz, snapshot_at_utc timestamp_ntz, window_start date, "
    "source_updated_at_utc timestamp_ntz, n_requests bigint, n_open bigint, n_invalid bigint"
)
TOTALS_AGGREGATES = {
    "data_as_of": "max(created_at)",
    "snapshot_at_utc": "max(created_at_utc)",
    "window_start": "cast(min(created_at) AS date)",
    "source_updated_at_utc": "max(source_updated_at_utc)",
    "n_requests": "count(*)",
    "n_open": f"count_if({IS_OPEN})",
    "n_invalid": "count_if(has_invalid_closed_date)",
}


def compute_request_totals(staged: DataFrame) -> DataFrame:
    """Aggregate the staged requests into one row of min/max timestamps and counts."""
    return aggregate(staged, [], **TOTALS_AGGREGATES)


def enrich(staged: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the local creation date, open and closed flags, resolution time and open age.

    Ages are relative to the latest creation timestamp in the data rather than the current time,
    so the results do not depend on when the job runs.
    """
    resolution_expr = whole_seconds_between("created_at_utc", "closed_at_utc")
    age_expr = whole_seconds_between("created_at_utc", "snapshot_at_utc")
    return with_scalars(staged, totals.select("snapshot_at_utc")).selectExpr(
        "*",
        "cast(created_at AS date) AS created_day",
        f"{IS_CLOSED} AS is_closed",
        f"{IS_OPEN} AS is_open",
        f"if(is_closed, {resolution_expr}, NULL) AS resolution_seconds",
        f"resolution_seconds / {SECONDS_PER_HOUR} AS resolution_hours",
        f"if(is_open, {age_expr} / {SECONDS_PER_DAY}, NULL) AS open_age_days",
    )
