"""Predefined queries for data quality checks, audits and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from caseload.functions.times import whole_seconds_between
from caseload.models.queries import load_models
from caseload.models.staging import with_parsed_timestamps
from caseload.operators.counters import count_fetched_by_run
from caseload.operators.frames import create_local_df
from caseload.quality import (
    audits,
    lateness,
    load_checks,
    reconcile,
    source_profile,
    volume,
)
from caseload.quality.report import run_checks
from caseload.sources.saved_tables import AS_OF, SavedTables
from caseload.storage import scratch
from caseload.storage.run_log import find_latest_run, require_latest_run


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the six checks for the latest load, write the report, and return the results."""
    tables = SavedTables(spark, sf_dir)
    run = require_latest_run(tables.runs())
    report = run_checks(load_models(spark, sf_dir).staged_once(), run, tables.source())
    report.write(scratch.create_temp_folder(spark, "quality"))
    return report.to_frame(spark)


def check_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the lag between the warehouse's latest source update and the latest run."""
    as_of = require_latest_run(SavedTables(spark, sf_dir).runs()).source_as_of
    return load_checks.check_freshness(load_models(spark, sf_dir).totals, as_of)


def check_late_arriving(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the publication lag and the number of late-arriving updates in the latest run."""
    staged_df = load_models(spark, sf_dir).staged
    run = find_latest_run(SavedTables(spark, sf_dir).runs())
    return lateness.check_late_arriving(
        staged_df, lateness.compute_publication_lag(staged_df), run
    )


def publication_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each creation day's publication completeness over the following days."""
    return lateness.publication_completeness(load_models(spark, sf_dir).staged)


def complete_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return request counts for the days expected to be fully published."""
    models = load_models(spark, sf_dir).staged_once()
    return volume.get_complete_day_counts(
        models, lateness.compute_publication_lag(models.staged)
    )


def volume_anomaly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each complete day's volume with the same weekday in up to four prior weeks."""
    return volume.detect_volume_anomalies(complete_days(spark, sf_dir))


def check_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the volume check status for the latest evaluated day, along with all flagged days."""
    return volume.check_volume(complete_days(spark, sf_dir)).drop(
        "baseline_mean", "baseline_weeks"
    )


def volume_anomaly_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare daily volume with its same-weekday baseline per borough and complaint type."""
    models = load_models(spark, sf_dir).staged_once()
    lag_df = lateness.compute_publication_lag(models.staged)
    counts_df = volume.filter_complete_days(models.daily_volume, models.totals, lag_df)
    return volume.detect_volume_anomalies(counts_df, ["borough", "complaint_type"])


def duplicate_rate_by_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the duplicate key rate for each landed run."""
    return load_checks.check_duplicates(
        count_fetched_by_run(SavedTables(spark, sf_dir).landed_pages())
    )


def check_source_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the warehouse row count with the source's for the latest run's window."""
    tables = SavedTables(spark, sf_dir)
    run = find_latest_run(tables.runs())
    if run is None:
        return create_local_df(spark, [], load_checks.SOURCE_COUNT_SCHEMA)
    return load_checks.check_source_count(tables.requests(), run, tables.source())


def closed_before_created(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize requests closed before their creation time, per agency and overall."""
    return audits.closed_before_created(load_models(spark, sf_dir).staged)


def parse_times_to_utc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source row's local and UTC timestamps and the seconds from creation to close."""
    return with_parsed_timestamps(
        SavedTables(spark, sf_dir).source().read()
    ).selectExpr(
        "unique_key",
        "created_at",
        "closed_at",
        "created_at_utc",
        "closed_at_utc",
        "published_at_utc",
        "source_updated_at_utc",
        f"{whole_seconds_between('created_at_utc', 'closed_at_utc')} AS elapsed_seconds",
    )


def borough_mapping_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Show how each raw borough value in the source is normalized."""
    return audits.audit_borough_mapping(SavedTables(spark, sf_dir).source().read())


def parse_loss_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the stored values that fail to parse and become null, per typed column."""
    return audits.profile_parse_failures(SavedTables(spark, sf_dir).requests())


def validate_landed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return landed requests that violate the not-null, unique or accepted-values expectation."""
    return audits.find_landed_violations(SavedTables(spark, sf_dir).landed_pages())


def run_log_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the run log, flagging the latest run and counting the requests each run last wrote."""
    tables = SavedTables(spark, sf_dir)
    return audits.build_run_history(tables.runs(), tables.requests())


def profile_update_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten largest source update batches of the last ten days and write them as JSON."""
    output_file = scratch.create_temp_folder(spark, "profile") / "update_batches.json"
    return source_profile.write_profile(
        SavedTables(spark, sf_dir).source(), output_file, now=AS_OF
    )


def replica_staleness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hour by hour, the share of the source's answers that came from a stale replica."""
    return source_profile.replica_staleness(SavedTables(spark, sf_dir).answers())


def last_change_ages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of request age at last update, for sizing the rolling window."""
    return source_profile.last_change_ages(
        with_parsed_timestamps(SavedTables(spark, sf_dir).source().read())
    )


def _load_warehouse_and_source(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the warehouse and the latest feed run's source window. Both are empty if no such run."""
    tables = SavedTables(spark, sf_dir)
    run = reconcile.get_latest_feed_run(tables.runs())
    if run is None:
        return tables.requests().limit(0), tables.source().read().limit(0)
    return tables.requests(), tables.source().window(run.window_start)


def reconcile_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return requests that exist only in the source or only in the warehouse."""
    return reconcile.find_unmatched_keys(*_load_warehouse_and_source(spark, sf_dir))


def reconcile_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the creation days on which warehouse and source row counts differ."""
    return reconcile.compare_daily_counts(
        *_load_warehouse_and_source(spark, sf_dir)
    ).filter("difference != 0")


def reconcile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile keys and daily counts, write the summary as JSON, and return it as one row."""
    tables = SavedTables(spark, sf_dir)
    output_file = scratch.create_temp_folder(spark, "reconcile") / "reconciliation.json"
    report = reconcile.write_reconciliation(
        tables.requests(), tables.runs(), tables.source(), output_file
    )
    return create_local_df(spark, [report] if report else [], reconcile.REPORT_SCHEMA)


def reconcile_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored requests that differ from the source, flagging changes that are pending."""
    tables = SavedTables(spark, sf_dir)
    state = tables.state()
    watermark = state.watermark if state else None
    return reconcile.compare_versions(
        tables.requests(), tables.source().read(), watermark
    )


def changed_column_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count pending and missed source changes to stored requests, per column."""
    return reconcile.changed_column_counts(reconcile_versions(spark, sf_dir))
