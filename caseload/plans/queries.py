"""Predefined queries that run a job on a temporary warehouse and return the stored results."""

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import asdict
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.dashboard import datasets
from caseload.models.model_set import Models
from caseload.operators.frames import (
    aggregate,
    create_local_df,
    collect_single_row,
    with_scalars,
)
from caseload.plans import maintenance, refresh, repair
from caseload.plans.extract import (
    ExtractRun,
    ExtractResult,
    preview_extract,
    run_extract,
)
from caseload.plans.load_answers import load_answers
from caseload.plans.load_fixtures import (
    fixture_name_expr,
    load_fixtures,
    read_rejected_files,
)
from caseload.plans.roll_forward import roll_forward
from caseload.quality.reconcile import compare_keys
from caseload.schemas import KEY, SOURCE_COLUMNS
from caseload.sources.queries import SMALL_PAGE_SIZE
from caseload.sources.saved_tables import (
    AS_OF,
    WINDOW_START,
    SavedTables,
    deterministic_run_id,
)
from caseload.storage import request_table, scratch
from caseload.storage.request_table import read_requests
from caseload.storage.warehouse import Warehouse

_LOAD_COUNTERS = (
    "pages",
    "rows_fetched",
    "rows_duplicate_in_run",
    "rows_inserted",
    "rows_updated",
)


class _SimulatedFailure(Exception):
    """Raised to interrupt the first run in the failure recovery scenario."""


def _nth_run_options(run_no: int) -> dict[str, Any]:
    """Return the start time and ID of the nth run, with runs spaced 30 minutes apart."""
    now = AS_OF + (run_no - 1) * timedelta(minutes=30)
    return {"now": now, "run_id": deterministic_run_id(now, run_no)}


def _read_stored_requests(warehouse: Warehouse) -> DataFrame:
    return read_requests(warehouse.snapshot())


def _run_daily_load(tables: SavedTables) -> tuple[Warehouse, ExtractResult]:
    warehouse = tables.restore(state=True)
    return warehouse, run_extract(warehouse, tables.source(), **_nth_run_options(1))


def extract_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the daily load's mode and the rows it would insert, update and prune."""
    tables = SavedTables(spark, sf_dir)
    return preview_extract(
        tables.restore(state=True).snapshot(), tables.source(), now=AS_OF
    )


def extract_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the rolling window into an empty warehouse and return the request table."""
    tables = SavedTables(spark, sf_dir)
    warehouse = tables.empty_warehouse()
    run_extract(warehouse, tables.source(), **_nth_run_options(1))
    return _read_stored_requests(warehouse)


def extract_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the request table after the daily load upserts changes and prunes expired rows."""
    warehouse, _ = _run_daily_load(SavedTables(spark, sf_dir))
    return _read_stored_requests(warehouse)


def extract_run_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily load and read back its run log entry, extract state and table row count."""
    warehouse, result = _run_daily_load(SavedTables(spark, sf_dir))
    result.write(scratch.create_temp_folder(spark, "audit") / "extract_run.json")
    row_count = _read_stored_requests(warehouse).selectExpr("count(*) AS rows_stored")
    log_entry = warehouse.runs.read().withColumn(
        "covered_from", F.lit(warehouse.snapshot().state.covered_from)
    )
    return with_scalars(log_entry, row_count).selectExpr(
        "run_id",
        "mode",
        "status",
        "window_start",
        "covered_from",
        "watermark_before",
        "watermark_after",
        *_LOAD_COUNTERS,
        "rows_pruned",
        "rows_stored",
    )


def extract_resume_after_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Simulate a mid-load failure, resume with a second run and return the request table.

    The first run commits half of its pages and lands one more before failing. The second run
    shares no state with it other than the warehouse folder.
    """
    tables = SavedTables(spark, sf_dir)
    warehouse = tables.restore(state=True)
    source = tables.source()
    first_run = ExtractRun(
        warehouse, source, page_size=SMALL_PAGE_SIZE, **_nth_run_options(1)
    )
    with suppress(_SimulatedFailure), first_run:
        middle_page = first_run.fetch() // 2
        first_run.commit_through(middle_page)
        first_run.land_through(middle_page + 1)
        raise _SimulatedFailure

    reopened = Warehouse(spark, warehouse.root)
    run_extract(reopened, source, page_size=SMALL_PAGE_SIZE, **_nth_run_options(2))
    return _read_stored_requests(reopened)


def extract_window_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return metrics for runs with 30-, 7- and 30-day windows. Widening forces a backfill."""
    tables = SavedTables(spark, sf_dir)
    warehouse, runs = tables.restore(state=True), []
    for run_no, days in enumerate((30, 7, 30), start=1):
        result = run_extract(
            warehouse, tables.source(), window_days=days, **_nth_run_options(run_no)
        )
        runs.append(
            {"run_no": run_no, **asdict(result.run), "rows_stored": result.rows_stored}
        )
    return create_local_df(
        spark,
        runs,
        "run_no int, window_start string, mode string, rows_fetched bigint, rows_inserted bigint, "
        "rows_updated bigint, rows_pruned bigint, rows_stored bigint, watermark_after string",
    )


def reconcile_after_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the drift after the daily load: requests deleted upstream, missing or stale."""
    tables = SavedTables(spark, sf_dir)
    warehouse, _ = _run_daily_load(tables)
    compared = compare_keys(
        _read_stored_requests(warehouse), tables.source().window(WINDOW_START)
    )
    return compared.filter("finding IS NOT NULL").drop("created_date")


def extract_from_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the accepted pages from captured API responses and return the request table."""
    tables = SavedTables(spark, sf_dir)
    warehouse = tables.restore()
    load_answers(warehouse, tables.answers())
    return _read_stored_requests(warehouse)


def replay_landed_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the entire landing zone in a single merge and return the request table."""
    tables = SavedTables(spark, sf_dir)
    warehouse = tables.restore()
    maintenance.replay(warehouse, tables.landed_pages())
    return _read_stored_requests(warehouse)


def prune_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete requests older than the 30-day window and return the request table."""
    warehouse = SavedTables(spark, sf_dir).restore()
    maintenance.prune(warehouse, now=AS_OF)
    return _read_stored_requests(warehouse)


def roll_warehouse_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed runs in order, rebuild the dashboard and return per-run metrics."""
    tables = SavedTables(spark, sf_dir)
    warehouse = tables.restore()
    runs = [
        {
            **collect_single_row(
                datasets.meta(Models(_read_stored_requests(warehouse))).select(
                    "n_requests", "n_open"
                )
            ),
            **asdict(result.run),
            "rows_stored": result.rows_stored,
        }
        for result in roll_forward(warehouse, tables.landed_pages())
    ]
    refresh.rebuild_dashboard(warehouse, scratch.create_temp_folder(spark, "refresh"))
    return create_local_df(
        spark,
        runs,
        "run_id string, window_start string, rows_fetched bigint, rows_inserted bigint, "
        "rows_updated bigint, rows_pruned bigint, rows_stored bigint, n_requests bigint, "
        "n_open bigint",
    )


def reclaim_storage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge, prune and vacuum an isolated warehouse, then count the rows left on disk per run."""
    tables = SavedTables(spark, sf_dir)
    warehouse = tables.restore()
    snapshot = warehouse.snapshot()
    request_table.compact(snapshot)
    snapshot.commit()
    warehouse.landing.land(tables.landed_pages())
    maintenance.replay(warehouse, warehouse.landing.read())
    maintenance.prune(warehouse, now=AS_OF)
    maintenance.vacuum_warehouse(warehouse, AS_OF)

    def read_keys_on_disk(area: str, folder: str, run_id_col: str) -> DataFrame:
        reader = spark.read.schema(f"{KEY} string, {run_id_col} string")
        path = (warehouse.root / folder).make_folder().path
        rows = reader.parquet(path, recursiveFileLookup=area == "requests").dropna(
            subset=KEY
        )
        return rows.selectExpr(
            f"'{area}' AS area", f"coalesce({run_id_col}, '') AS run_id", KEY
        )

    remaining = read_keys_on_disk("requests", "tables", "_last_run_id")
    remaining = remaining.union(read_keys_on_disk("landing", "landing/runs", "run_id"))
    return aggregate(
        remaining,
        ["area", "run_id"],
        n_rows="count(*)",
        n_keys=f"count(DISTINCT {KEY})",
    )


def repair_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply upstream deletes and missed changes, then return the request table."""
    tables = SavedTables(spark, sf_dir)
    warehouse = tables.restore(state=True)
    repair.repair_drift(warehouse, tables.source(), **_nth_run_options(1))
    return _read_stored_requests(warehouse)


def _load_fixture_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    tables = SavedTables(spark, sf_dir)
    warehouse = tables.empty_warehouse()
    load_fixtures(warehouse, tables.fixture_files())
    return warehouse


def load_fixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests loaded from fixtures, each with its most recent source file."""
    warehouse = _load_fixture_warehouse(spark, sf_dir)
    files = warehouse.runs.read().selectExpr(
        "run_id AS _last_run_id",
        f"{fixture_name_expr('run_id')} AS last_file",
        "source_as_of",
    )
    requests = _read_stored_requests(warehouse).join(files, "_last_run_id")
    return requests.selectExpr(
        *SOURCE_COLUMNS, "last_file", "source_as_of", "_load_count"
    )


def fixture_run_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each fixture file's run log entry, or a `refused` status if it was rejected."""
    warehouse = _load_fixture_warehouse(spark, sf_dir)
    loaded = warehouse.runs.read().selectExpr(
        f"{fixture_name_expr('run_id')} AS file_name",
        "status",
        "source_as_of",
        "window_start",
        *_LOAD_COUNTERS,
        "watermark_after",
    )
    rejected = read_rejected_files(warehouse).selectExpr(
        "file_name", "'refused' AS status"
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)


def _describe(
    result: refresh.RefreshResult, extra_fields: Mapping[str, Any], schema: str
) -> DataFrame:
    """Summarize a refresh in one row: `extra_fields`, request and cohort counts, and statuses."""
    models = result.build.models
    checks = result.report.checks
    cohort = datasets.cohort_totals(models).selectExpr(
        "n_requests AS cohort_requests", "n_closed AS cohort_closed"
    )
    record = {
        **extra_fields,
        **collect_single_row(datasets.meta(models)),
        **collect_single_row(cohort),
        "build_status": result.build.status,
        "freshness_status": checks["freshness"].status,
        "volume_status": checks["volume_anomaly"].status,
        "duplicate_status": checks["duplicate_rate"].status,
        "source_count_status": checks["source_count"].status,
        "overall": result.report.overall,
    }
    return create_local_df(models.spark, [record], schema)


_REFRESH_SUMMARY_SCHEMA = (
    "data_as_of timestamp_ntz, n_requests bigint, n_open bigint, cohort_requests bigint, "
    "cohort_closed bigint, build_status string, freshness_status string, volume_status string, "
    "duplicate_status string, source_count_status string, overall string"
)


def daily_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the scheduled job from load to export and summarize the resulting warehouse."""
    tables = SavedTables(spark, sf_dir)
    out = scratch.create_temp_folder(spark, "refresh")
    result = refresh.daily_refresh(
        tables.restore(state=True), tables.source(), out, **_nth_run_options(1)
    )
    extra_fields = {
        **asdict(result.report.run),
        **result.report.checks["late_arriving"].metrics,
        "source_difference": result.report.checks["source_count"].metric,
    }
    return _describe(
        result,
        extra_fields,
        f"run_id string, rows_fetched bigint, rows_pruned bigint, {_REFRESH_SUMMARY_SCHEMA}, "
        "source_difference bigint, n_updates bigint, n_late_updates bigint",
    )


def offline_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full job on fixture files and summarize the resulting warehouse."""
    schema = f"last_file string, source_as_of timestamp_ntz, n_files bigint, {_REFRESH_SUMMARY_SCHEMA}"
    tables = SavedTables(spark, sf_dir)
    warehouse = tables.empty_warehouse()
    out = scratch.create_temp_folder(spark, "refresh")
    result = refresh.offline_refresh(warehouse, tables.fixture_files(), out)
    if result is None:
        return create_local_df(spark, [], schema)
    file_stats = aggregate(
        warehouse.runs.read(),
        [],
        n_files="count(*)",
        last_file=fixture_name_expr("max(run_id)"),
    )
    extra_fields = {
        **collect_single_row(file_stats),
        "source_as_of": result.report.run.source_as_of,
    }
    return _describe(result, extra_fields, schema)
