"""Predefined queries for the dashboard's datasets, charts and exports."""

from pyspark.sql import DataFrame, SparkSession

from caseload.dashboard import charts, datasets, export
from caseload.models.queries import load_models
from caseload.sources.saved_tables import SavedTables
from caseload.storage import scratch

_SUMMARY_SCHEMA = (
    "runs array<struct<run_id: string>>, "
    "meta struct<data_as_of: timestamp_ntz, n_requests: bigint, n_open: bigint>, "
    "resolution_cohort struct<n_requests: bigint, n_closed: bigint, share_open: double>, "
    "resolution_by_agency array<struct<agency: string>>, "
    "top_complaint_types array<struct<complaint_type: string>>"
)


def dashboard_meta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the header metadata: data freshness, window start and request counts."""
    return datasets.meta(load_models(spark, sf_dir))


def daily_by_borough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count requests by local date and borough."""
    return datasets.daily_by_borough(load_models(spark, sf_dir))


def top_complaint_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most common complaint types."""
    return datasets.top_complaint_types(load_models(spark, sf_dir))


def resolution_by_agency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return resolution quantiles for agencies with at least 30 cohort requests, fastest first."""
    return datasets.resolution_by_agency(load_models(spark, sf_dir))


def resolution_top_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return resolution quantiles for the top 15 (agency, complaint type) pairs by volume."""
    return datasets.resolution_top_types(load_models(spark, sf_dir))


def backlog_by_agency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count open requests by agency and age bucket."""
    return datasets.backlog_by_agency(load_models(spark, sf_dir))


def daily_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily series for the five boroughs, excluding the latest, incomplete day."""
    return charts.daily_chart(load_models(spark, sf_dir))


def resolution_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return agency quantiles in long format for a dot plot, with labels and ranges."""
    return charts.resolution_chart(load_models(spark, sf_dir))


def backlog_chart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the age buckets for the twelve agencies with the most open requests."""
    return charts.backlog_chart(load_models(spark, sf_dir))


def dashboard_tiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the KPI tiles: requests, open now, share open after 14 days, and window start."""
    return charts.kpi_tiles(load_models(spark, sf_dir).staged_once())


def export_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the six datasets as JSON, then read back and summarize each file."""
    output_dir = scratch.create_temp_folder(spark, "dashboard")
    export.export_dashboard(load_models(spark, sf_dir).staged_once(), output_dir)
    return export.describe_export(output_dir)


def headline_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the warehouse's headline metrics as JSON and return them as a single row."""
    summary_file = scratch.create_temp_folder(spark, "summary") / "summary.json"
    models = load_models(spark, sf_dir).staged_once()
    export.write_summary(models, SavedTables(spark, sf_dir).runs(), summary_file)
    return spark.read.json(
        summary_file.path, _SUMMARY_SCHEMA, multiLine=True
    ).selectExpr(
        "runs.run_id AS run_ids",
        "meta.*",
        "resolution_cohort.n_requests AS cohort_requests",
        "resolution_cohort.n_closed AS cohort_closed",
        "resolution_cohort.share_open AS cohort_share_open",
        "resolution_by_agency.agency AS agencies",
        "top_complaint_types.complaint_type AS top_types",
    )
