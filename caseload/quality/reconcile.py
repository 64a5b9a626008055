"""Warehouse-to-source reconciliation. This module reports drift; `plans.repair` fixes it.

Matching row counts are not sufficient, since a request skipped during pagination can be offset by
one deleted upstream. Keys, daily counts and row versions are therefore compared individually.
Join keys are unique on both sides, so these joins are not skewed.
"""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.frames import aggregate, collect_single_row, with_scalars
from caseload.positions import Watermark, utc_now, format_utc
from caseload.schemas import KEY, UPDATED_AT, VALUE_COLUMNS
from caseload.sources.feed import Source, after_watermark
from caseload.storage import scratch
from caseload.storage.files import Location
from caseload.storage.request_table import read_requests
from caseload.storage.run_log import Run, find_latest_run
from caseload.storage.warehouse import Warehouse

SAMPLE_SIZE = 10
REPORT_SCHEMA = (
    "latest_run_id string, window_start string, source_keys bigint, warehouse_rows bigint, "
    "missing_in_warehouse bigint, missing_sample array<string>, extra_in_warehouse bigint, "
    "extra_sample array<string>, days_compared bigint, days_different bigint"
)


def get_latest_feed_run(runs_df: DataFrame) -> Run | None:
    """Return the latest API run, whose window the warehouse should match."""
    return find_latest_run(runs_df.filter("source = 'api'"))


def compare_keys(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Full outer join both sides on the key. `finding` is missing, extra, outdated or null."""
    joined_df = stored_df.alias("stored").join(source_df.alias("source"), KEY, "full")
    return joined_df.selectExpr(
        KEY,
        f"""CASE WHEN stored.{KEY} IS NULL THEN 'missing'
                 WHEN source.{KEY} IS NULL THEN 'extra'
                 WHEN stored.{UPDATED_AT} IS DISTINCT FROM source.{UPDATED_AT} THEN 'outdated'
            END AS finding""",
        "coalesce(stored.created_date, source.created_date) AS created_date",
        f"stored.{UPDATED_AT} AS stored_stamp",
        f"source.{UPDATED_AT} AS source_stamp",
    )


def find_unmatched_keys(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return requests present on only one side, with their creation date and update timestamp."""
    return (
        compare_keys(stored_df, source_df)
        .filter("finding IN ('missing', 'extra')")
        .selectExpr(
            KEY,
            "finding",
            "created_date",
            f"coalesce(stored_stamp, source_stamp) AS {UPDATED_AT}",
        )
    )


def compare_daily_counts(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Compare row counts per creation day (the first ten characters of `created_date`, or null)."""
    day_expr = "left(created_date, 10) AS day_text"
    combined_df = stored_df.selectExpr(day_expr, "true AS is_stored").union(
        source_df.selectExpr(day_expr, "false")
    )
    counts_df = aggregate(
        combined_df,
        ["day_text"],
        warehouse_rows="count_if(is_stored)",
        source_rows="count_if(NOT is_stored)",
    )
    return counts_df.selectExpr("*", "warehouse_rows - source_rows AS difference")


def compare_versions(
    stored_df: DataFrame, source_df: DataFrame, watermark: Watermark | None
) -> DataFrame:
    """Return requests present on both sides whose values differ, with the changed column names.

    A change after the watermark is pending and will be fetched by the next run. Any other change
    was missed.
    """
    changed_column_exprs = (
        f"if(stored.{column} IS DISTINCT FROM source.{column}, '{column}', NULL)"
        for column in sorted(VALUE_COLUMNS)
    )
    all_values_equal = " AND ".join(
        f"stored.{column} <=> source.{column}" for column in VALUE_COLUMNS
    )
    return (
        stored_df.alias("stored")
        .join(source_df.alias("source"), KEY)
        .filter(f"NOT ({all_values_equal})")
        .selectExpr(
            KEY,
            f"array_compact(array({', '.join(changed_column_exprs)})) AS changed_columns",
            f"stored.{UPDATED_AT} AS stored_stamp",
            f"source.{UPDATED_AT} AS source_stamp",
        )
        .withColumn("is_pending", after_watermark(watermark, stamp="source_stamp"))
    )


def changed_column_counts(version_diff_df: DataFrame) -> DataFrame:
    """Count pending and missed changes per column in the output of `compare_versions`."""
    return aggregate(
        version_diff_df.selectExpr(
            "explode_outer(changed_columns) AS column_name", "is_pending"
        ),
        ["column_name"],
        n_pending="count_if(is_pending)",
        n_missed="count_if(NOT is_pending)",
    )


def summarize_reconciliation(stored_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return one row with row totals, unmatched key counts and samples, and daily mismatches."""
    unmatched_df = scratch.materialize(
        find_unmatched_keys(stored_df, source_df).selectExpr(KEY, "finding")
    )

    def get_sample_keys(finding: str) -> DataFrame:
        smallest_keys_df = (
            unmatched_df.filter(F.col("finding") == finding)
            .orderBy(KEY)
            .limit(SAMPLE_SIZE)
        )
        return smallest_keys_df.selectExpr(
            f"sort_array(collect_list({KEY})) AS {finding}_sample"
        )

    key_counts_df = aggregate(
        unmatched_df,
        [],
        missing_in_warehouse="count_if(finding = 'missing')",
        extra_in_warehouse="count_if(finding = 'extra')",
    )
    day_struct = "struct(day_text, warehouse_rows, source_rows, difference)"
    daily_summary_df = aggregate(
        compare_daily_counts(stored_df, source_df),
        [],
        source_keys="coalesce(sum(source_rows), 0)",
        warehouse_rows="coalesce(sum(warehouse_rows), 0)",
        days_compared="count(*)",
        days_different="count_if(difference != 0)",
        differing_days=f"sort_array(collect_list(if(difference != 0, {day_struct}, NULL)))",
    )
    return with_scalars(
        daily_summary_df,
        key_counts_df,
        get_sample_keys("missing"),
        get_sample_keys("extra"),
    )


def write_reconciliation(
    stored_df: DataFrame, runs_df: DataFrame, source: Source, output_file: Location
) -> dict[str, Any] | None:
    """Write and return the report for the latest feed run's window. Return None if no such run."""
    run = get_latest_feed_run(runs_df)
    if run is None:
        return None
    source_df = source.window(
        run.window_start, columns=(KEY, UPDATED_AT, "created_date")
    )
    report = {
        "checked_at_utc": format_utc(utc_now()),
        "latest_run_id": run.run_id,
        "window_start": run.window_start,
        # Multiple versions mean that the source changed while it was being read.
        "source_versions": sorted(source.versions_seen),
        **collect_single_row(summarize_reconciliation(stored_df, source_df)),
    }
    output_file.write_json(report)
    return report


def reconcile_warehouse(
    warehouse: Warehouse, source: Source, output_file: Location
) -> dict[str, Any] | None:
    """Run `write_reconciliation` on a warehouse. Rows published since its load count as missing."""
    stored_df = read_requests(warehouse.snapshot())
    return write_reconciliation(stored_df, warehouse.runs.read(), source, output_file)
