"""Query entry points for the models and their data tests."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from caseload.models import data_tests
from caseload.models.build import build, write_model
from caseload.models.marts import (
    BACKLOG,
    COHORT_MIN_AGE_DAYS,
    MARTS,
    RESOLUTION,
    VOLUME,
)
from caseload.models.model_set import Models
from caseload.operators.frames import run_concurrently
from caseload.sources.saved_tables import SavedTables

# SQL aggregate for the number of requests that each model represents.
_REQUEST_COUNT_EXPRS = {
    data_tests.STAGED: "count(*)",
    data_tests.ENRICHED: "count(*)",
    VOLUME: "sum(n_requests)",
    RESOLUTION: "sum(n_requests) FILTER (WHERE is_rollup)",
    BACKLOG: "sum(n_open)",
}


def load_models(
    spark: SparkSession, sf_dir: str, min_age_days: int = COHORT_MIN_AGE_DAYS
) -> Models:
    """Load the models as lazy views of the saved request table."""
    return Models(SavedTables(spark, sf_dir).requests(), min_age_days)


def _materialize_mart(models: Models, sf_dir: str, mart: str) -> DataFrame:
    snapshot = SavedTables(models.spark, sf_dir).empty_warehouse().snapshot()
    mart_df = write_model(snapshot, models, mart)
    snapshot.commit()
    return mart_df


def stage_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return requests with local and UTC timestamps and clean labels, ZIP codes and coordinates."""
    return load_models(spark, sf_dir).staged


def enrich_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each request's local creation date, status flags, resolution hours and open age."""
    return load_models(spark, sf_dir).enriched.selectExpr(
        "unique_key",
        "agency",
        "complaint_type",
        "borough",
        "status",
        "created_at_utc",
        "snapshot_at_utc",
        "created_day",
        "is_closed",
        "is_open",
        "resolution_hours",
        "open_age_days",
    )


def daily_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the volume mart: requests per local day, borough and complaint type."""
    return _materialize_mart(load_models(spark, sf_dir), sf_dir, VOLUME)


def resolution_time(
    spark: SparkSession, sf_dir: str, min_age_days: int = COHORT_MIN_AGE_DAYS
) -> DataFrame:
    """Publish the resolution mart: exact median and p90 hours, with open requests ranked last."""
    return _materialize_mart(
        load_models(spark, sf_dir, min_age_days), sf_dir, RESOLUTION
    )


def backlog_aging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the backlog mart: open requests per agency, complaint type and age bucket."""
    return _materialize_mart(load_models(spark, sf_dir), sf_dir, BACKLOG)


def model_column_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the 21 not-null, unique and accepted-values tests on the request table and its models."""
    models = load_models(spark, sf_dir).staged_once()
    results = data_tests.run_tests(models, data_tests.COLUMN_TESTS)
    return results.withColumnRenamed("n_checked", "n_rows")


def mart_consistency_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the marts, read them back and test totals, grain, censoring and quantile order."""
    models = load_models(spark, sf_dir).staged_once()
    snapshot = SavedTables(spark, sf_dir).empty_warehouse().snapshot()
    mart_dfs = run_concurrently(
        spark, *(partial(write_model, snapshot, models, mart) for mart in MARTS)
    )
    stored_models = models.using(**dict(zip(MARTS, mart_dfs, strict=True)))
    return data_tests.aggregate_by_test(
        data_tests.run_tests(stored_models, data_tests.CONSISTENCY_TESTS)
    )


def build_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full build and return each model's row and request counts with the build status."""
    build_result = build(SavedTables(spark, sf_dir).restore())
    summaries = (
        data_tests.get_model_df(build_result.models, model).selectExpr(
            f"'{model}' AS model",
            "count(*) AS n_rows",
            f"coalesce({count_expr}, 0) AS n_requests",
            f"'{build_result.status}' AS build_status",
        )
        for model, count_expr in _REQUEST_COUNT_EXPRS.items()
    )
    return reduce(DataFrame.union, summaries)
