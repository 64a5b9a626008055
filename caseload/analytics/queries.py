"""Query entry points for the analytics package."""

from pyspark.sql import DataFrame, SparkSession

from caseload.analytics import history, incidents, previews, resolution
from caseload.models.queries import load_models
from caseload.models.staging import with_parsed_timestamps
from caseload.sources.saved_tables import SavedTables


def _load_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = SavedTables(spark, sf_dir)
    return history.build_status_history(tables.requests(), tables.landed_pages())


def request_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's status intervals, built from its stored row and landed versions."""
    return _load_status_history(spark, sf_dir).drop("next_status")


def status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return status transition counts, including reopenings, and the mean time to transition."""
    return history.aggregate_status_transitions(_load_status_history(spark, sf_dir))


def backlog_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily inflow, outflow and open backlog per agency."""
    return resolution.backlog_by_day(load_models(spark, sf_dir).enriched)


def closed_only_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much using only closed requests understates each agency's median."""
    return resolution.closed_only_bias(load_models(spark, sf_dir).enriched)


def resolution_survival_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the share of requests still unresolved by agency and age in days."""
    return resolution.survival_curve(load_models(spark, sf_dir).enriched)


def incident_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster requests into incidents by transitively linking reports close in space and time."""
    return incidents.cluster_incidents(load_models(spark, sf_dir).staged)


def resolution_time_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the resolution mart in a single pass."""
    return previews.approx_resolution_time(load_models(spark, sf_dir).enriched)


def publication_lag_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate publication-lag quantiles per creation day and over the source's history."""
    return previews.approx_publication_lag(
        with_parsed_timestamps(SavedTables(spark, sf_dir).source().read())
    )


def distinct_requests_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct requests to merge, per landed run and cumulatively."""
    return previews.approx_distinct_keys(SavedTables(spark, sf_dir).landed_pages())
