"""Data quality checks for a load: freshness, duplicate rate and source row count.

The checks use the time at which a run read the source rather than the current time, so results
for an old warehouse are reproducible.
"""

import logging
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from caseload.functions.times import hours_between, timestamp_ntz_literal
from caseload.operators.frames import create_local_df, with_scalars
from caseload.sources.feed import Source, SourceError
from caseload.storage.run_log import Run

log = logging.getLogger(__name__)

# The source publishes once a day.
FRESHNESS_WARN_HOURS = 36
FRESHNESS_FAIL_HOURS = 72
DUPLICATE_WARN_RATE = 0.01
SOURCE_COUNT_WARN_RATE = 0.001

SOURCE_COUNT_SCHEMA = "run_id string, status string, warehouse_rows bigint, source_rows bigint, difference bigint"


def check_freshness(totals_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the latest source update's lag at `as_of`. A null lag fails the check."""
    return totals_df.selectExpr(
        f"{timestamp_ntz_literal(as_of)} AS as_of",
        "source_updated_at_utc AS max_source_updated_at",
        f"{hours_between('source_updated_at_utc', 'as_of')} AS lag_hours",
        f"""CASE WHEN lag_hours <= {FRESHNESS_WARN_HOURS} THEN 'pass'
                 WHEN lag_hours <= {FRESHNESS_FAIL_HOURS} THEN 'warn'
                 ELSE 'fail' END AS status""",
    )


def check_duplicates(runs_df: DataFrame) -> DataFrame:
    """Add the duplicate key rate and a check status to each run's counters."""
    return runs_df.selectExpr(
        "*",
        "coalesce(try_divide(rows_duplicate_in_run, rows_fetched), 0D) AS duplicate_rate",
        f"if(duplicate_rate > {DUPLICATE_WARN_RATE}D, 'warn', 'pass') AS status",
    )


def check_source_count(
    requests_df: DataFrame, run: Run, source: Source | None
) -> DataFrame:
    """Return one row comparing the warehouse row count with the source's for the run's window.

    This catches changes an incremental load cannot detect, such as upstream deletes. The status
    is `info` without a source or after a fixture run. An unreadable source is not a data quality
    failure, so it only produces a warning.
    """
    spark = requests_df.sparkSession

    def build_status_only_df(status: str) -> DataFrame:
        return create_local_df(
            spark, [{"run_id": run.run_id, "status": status}], SOURCE_COUNT_SCHEMA
        )

    if source is None or run.source != "api":
        return build_status_only_df("info")
    try:
        source_count = source.count(run.window_start)
    except (SourceError, PySparkException, Py4JJavaError) as error:
        log.warning("cannot count the rows of %s: %s", source.name, error)
        return build_status_only_df("warn")

    source_count_row = {"run_id": run.run_id, "source_rows": source_count}
    counts_df = with_scalars(
        create_local_df(spark, [source_count_row], "run_id string, source_rows bigint"),
        requests_df.selectExpr("count(*) AS warehouse_rows"),
    )
    exceeds_tolerance = (
        f"abs(warehouse_rows - source_rows) > {SOURCE_COUNT_WARN_RATE}BD * source_rows"
    )
    return counts_df.selectExpr(
        "run_id",
        f"if({exceeds_tolerance}, 'warn', 'pass') AS status",
        "warehouse_rows",
        "source_rows",
        "warehouse_rows - source_rows AS difference",
    )
