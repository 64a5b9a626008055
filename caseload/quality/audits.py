"""Audits of load results and of data issues masked by lenient cleaning."""

from pyspark.sql import DataFrame

from caseload.functions.numbers import readable_number
from caseload.functions.text import is_in, zip_code
from caseload.functions.times import readable_stamp, readable_time, seconds_between
from caseload.models.marts import ALL
from caseload.models.staging import STATUSES, clean_borough, clean_label
from caseload.operators.frames import aggregate, create_local_df, with_scalars
from caseload.schemas import KEY, PAGE_KEY
from caseload.storage.run_log import latest_run

# The parser that staging applies to each typed column.
_COLUMN_PARSERS = {
    "created_date": readable_time,
    "closed_date": readable_time,
    "resolution_action_updated_date": readable_time,
    "_sys_created_at": readable_stamp,
    "_sys_updated_at": readable_stamp,
    "latitude": readable_number,
    "longitude": readable_number,
    "incident_zip": zip_code,
}


def closed_before_created(staged: DataFrame) -> DataFrame:
    """Count requests closed before they were created, per agency and in an `(all)` total row."""
    agency_counts = aggregate(
        staged,
        ["agency"],
        n_requests="count(*)",
        n_invalid="count_if(has_invalid_closed_date)",
    )
    totals = agency_counts.selectExpr(
        f"'{ALL}'", "coalesce(sum(n_requests), 0)", "coalesce(sum(n_invalid), 0)"
    )
    return agency_counts.union(totals)


def audit_borough_mapping(requests: DataFrame) -> DataFrame:
    """List each raw borough value with its normalized form and count, to expose unmapped values."""
    return aggregate(requests, ["borough"], n_requests="count(*)").selectExpr(
        "borough AS raw_borough", f"{clean_borough('borough')} AS borough", "n_requests"
    )


def profile_parse_failures(requests: DataFrame) -> DataFrame:
    """Count null, valid and unparseable values per typed column, with the most common failure.

    Valid values are set to null before aggregating, so only distinct unparseable values are
    shuffled.
    """
    stack_args = ", ".join(
        f"'{column}', {column}, {parse(column)} IS NOT NULL"
        for column, parse in _COLUMN_PARSERS.items()
    )
    unpivoted = requests.selectExpr(
        f"stack({len(_COLUMN_PARSERS)}, {stack_args}) AS (column_name, value, usable)"
    ).selectExpr("column_name", "usable", "if(usable, NULL, value) AS lost")
    zero_counts = create_local_df(
        requests.sparkSession,
        [
            {"column_name": column, "usable": False, "n": 0}
            for column in _COLUMN_PARSERS
        ],
        "column_name string, usable boolean, lost string, n bigint",
    )
    return aggregate(
        aggregate(unpivoted, unpivoted.columns, n="count(*)").union(zero_counts),
        ["column_name"],
        n_null="sum(if(usable OR lost IS NOT NULL, 0, n))",
        n_usable="sum(if(usable, n, 0))",
        n_lost="sum(if(lost IS NULL, 0, n))",
        commonest_lost="min(if(lost IS NULL, NULL, struct(-n, lost))).lost",
    )


def find_landed_violations(pages: DataFrame) -> DataFrame:
    """Count landed rows that fail data tests before the merge, per page, key and test."""
    is_known_status = is_in(clean_label("status"), STATUSES)
    tests = (
        ("created_date_not_null", "error", "count_if(created_date IS NULL)"),
        ("unique_key_unique", "error", "if(count(*) > 1, count(*), 0)"),
        ("status_accepted", "warn", f"count_if(NOT {is_known_status})"),
    )
    result_structs = ", ".join(
        f"struct('{test}' AS test, '{severity}' AS severity, {count_expr} AS n_rows)"
        for test, severity, count_expr in tests
    )
    per_key = aggregate(pages, [*PAGE_KEY, KEY], results=f"array({result_structs})")
    return per_key.selectExpr(*PAGE_KEY, KEY, "inline(results)").filter("n_rows > 0")


def build_run_history(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each logged run with its duration and counts of the requests last written by it."""
    request_counts = aggregate(
        requests.withColumnRenamed("_last_run_id", "run_id"),
        ["run_id"],
        n_requests="count(*)",
        n_updated="count_if(_load_count > 1)",
    )
    latest = latest_run(runs).selectExpr("run_id AS latest_run_id")
    return with_scalars(runs.join(request_counts, "run_id", "left"), latest).selectExpr(
        "run_id",
        "source",
        "mode",
        "started_at",
        "status",
        f"{seconds_between('started_at', 'finished_at')} AS seconds",
        "run_id = latest_run_id AS is_latest",
        "coalesce(n_requests, 0) AS n_requests",
        "coalesce(n_updated, 0) AS n_updated",
    )
