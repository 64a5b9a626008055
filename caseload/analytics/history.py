"""Status history reconstructed from the landed record versions that a merge would overwrite."""

from pyspark.sql import DataFrame

from caseload.functions.times import hours_between, readable_stamp
from caseload.models.staging import clean_label
from caseload.operators.frames import aggregate
from caseload.operators.spells import build_validity_intervals
from caseload.schemas import KEY, UPDATED_AT

_TIMESTAMP_HOUR = f"left(at, {len('yyyy-MM-ddTHH')})"


def build_status_history(stored_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Build each request's status validity intervals in timestamp order, with their `next_status`.

    Versions are deduplicated by key and update timestamp, keeping the most recently ingested
    record. The stored row is treated as the earliest ingested.
    """
    columns = (f"{KEY} AS key", f"{UPDATED_AT} AS at", "status")
    records_df = stored_df.selectExpr(
        *columns, "NULL AS run_id", "NULL AS page_no"
    ).union(pages_df.selectExpr(*columns, "run_id", "page_no"))
    versions_df = aggregate(
        records_df.filter("key IS NOT NULL AND at IS NOT NULL"),
        ["key", "at"],
        status="max_by(status, struct(run_id, page_no))",
    ).selectExpr("key", "at", f"{clean_label('status')} AS value")
    return build_validity_intervals(versions_df, _TIMESTAMP_HOUR).withColumnsRenamed(
        {"key": KEY, "value": "status", "next_value": "next_status"}
    )


def aggregate_status_transitions(history_df: DataFrame) -> DataFrame:
    """Return counts and mean hours spent in the previous status for each status transition."""
    duration_expr = hours_between(
        readable_stamp("valid_from"), readable_stamp("valid_to")
    )
    transitions_df = history_df.filter("next_status IS NOT NULL").selectExpr(
        KEY,
        "status AS from_status",
        "next_status AS to_status",
        f"{duration_expr} AS hours",
    )
    return aggregate(
        transitions_df,
        ["from_status", "to_status"],
        n_transitions="count(*)",
        n_requests=f"count(DISTINCT {KEY})",
        mean_hours="avg(hours)",
    )
