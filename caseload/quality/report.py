"""Data quality report: six checks on the latest load, written as JSON and Markdown.

Spark aggregates each check to one row; this module formats those rows and writes the report.
"""

from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from caseload.models.model_set import Models
from caseload.operators.frames import (
    create_local_df,
    collect_single_row,
    run_concurrently,
)
from caseload.quality import lateness, load_checks, volume
from caseload.sources.feed import Source
from caseload.storage.files import Location
from caseload.storage.request_table import read_requests
from caseload.storage.run_log import Run, require_latest_run
from caseload.storage.warehouse import Warehouse

Record = dict[str, Any]

_ROW_SCHEMA = "check_name string, status string, metric double, detail string, run_id string, overall string"
# Decimal places for the metrics that are rounded in the JSON report.
_DECIMALS = {
    "lag_hours": 2,
    "p50_hours": 2,
    "p90_hours": 2,
    "baseline_mean": 1,
    "ratio": 3,
    "share_late": 4,
}


@dataclass(frozen=True)
class CheckResult:
    """A check's status (pass, warn, fail or info), primary metric, message and full metrics."""

    name: str
    status: str
    metric: float | None
    detail: str
    metrics: Record = field(default_factory=dict)

    def to_json(self) -> Record:
        """Return this check's entry in the JSON report."""
        metrics = {
            name: (
                value
                if value is None or name not in _DECIMALS
                else round(value, _DECIMALS[name])
            )
            for name, value in self.metrics.items()
            if name not in ("status", "run_id")
        }
        return {
            "name": self.name,
            "status": self.status,
            "detail": self.detail,
            "metrics": metrics,
        }


@dataclass(frozen=True)
class QualityReport:
    """Check results for one run, keyed by check name."""

    run: Run
    checks: dict[str, CheckResult]

    @property
    def overall(self) -> str:
        """Return `fail` if any check fails, otherwise `pass`. Warnings are not failures."""
        return (
            "fail"
            if any(check.status == "fail" for check in self.checks.values())
            else "pass"
        )

    def to_json(self) -> Record:
        """Return the report as a dict for JSON serialization."""
        return {
            "run_id": self.run.run_id,
            "source": self.run.source,
            "mode": self.run.mode,
            "status": self.run.status,
            "source_as_of_utc": self.run.source_as_of,
            "overall": self.overall,
            "checks": [check.to_json() for check in self.checks.values()],
        }

    def to_markdown(self) -> str:
        """Render the report as Markdown."""
        run = self.run
        rows = "".join(
            f"| {c.name} | {c.status} | {c.detail} |\n" for c in self.checks.values()
        )
        return (
            f"# Data quality: {self.overall}\n\n"
            f"- Run: `{run.run_id}`, a {run.mode} load from {run.source}, logged as {run.status}\n"
            f"- Source seen at: {run.source_as_of} UTC\n\n"
            f"| Check | Status | Detail |\n| --- | --- | --- |\n{rows}"
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with its primary metric unrounded."""
        run_fields = {"run_id": self.run.run_id, "overall": self.overall}
        rows = [
            {"check_name": name, **asdict(c), **run_fields}
            for name, c in self.checks.items()
        ]
        return create_local_df(spark, rows, _ROW_SCHEMA)

    def write(self, output_dir: Location) -> None:
        """Write `quality_report.json` and `quality_report.md`."""
        (output_dir / "quality_report.json").write_json(self.to_json())
        (output_dir / "quality_report.md").write_text([self.to_markdown()])


def check_warehouse(warehouse: Warehouse, source: Source | None) -> QualityReport:
    """Check the current warehouse snapshot against its latest run, offline if `source` is None."""
    run = require_latest_run(warehouse.runs.read())
    return run_checks(
        Models(read_requests(warehouse.snapshot())).staged_once(), run, source
    )


def run_checks(models: Models, run: Run, source: Source | None) -> QualityReport:
    """Run the six checks concurrently. Two share the publication lag, which is computed once."""
    spark = models.spark
    counters_df = create_local_df(
        spark, [asdict(run)], "rows_fetched bigint, rows_duplicate_in_run bigint"
    )
    lag_row, freshness_row, duplicates_row, source_count_row, totals_row = (
        run_concurrently(
            spark,
            lambda: collect_single_row(lateness.compute_publication_lag(models.staged)),
            lambda: collect_single_row(
                load_checks.check_freshness(models.totals, run.source_as_of)
            ),
            lambda: collect_single_row(load_checks.check_duplicates(counters_df)),
            lambda: collect_single_row(
                load_checks.check_source_count(models.requests, run, source)
            ),
            lambda: collect_single_row(
                models.totals.selectExpr("n_invalid", "n_requests")
            ),
        )
    )
    lag_df = create_local_df(spark, [lag_row], lateness.LAG_SCHEMA)
    volume_row, late_arriving_row = run_concurrently(
        spark,
        lambda: collect_single_row(
            volume.check_volume(volume.get_complete_day_counts(models, lag_df))
        ),
        lambda: collect_single_row(
            lateness.check_late_arriving(models.staged, lag_df, run)
        ),
    )
    checks = (
        _build_freshness_result(freshness_row),
        _build_volume_result({**volume_row, "lag_hours": lag_row["p90_hours"]}),
        _build_duplicates_result(duplicates_row),
        _build_source_count_result(source_count_row),
        _build_late_arriving_result(late_arriving_row, run),
        _build_closed_before_created_result(totals_row),
    )
    return QualityReport(run, {check.name: check for check in checks})


def _build_freshness_result(row: Record) -> CheckResult:
    if row["lag_hours"] is None:
        detail = "No request has a readable update time."
    else:
        detail = (
            f"The newest source update was {row['lag_hours']:.1f} h old at the run; more than "
            f"{load_checks.FRESHNESS_WARN_HOURS} h warns, more than "
            f"{load_checks.FRESHNESS_FAIL_HOURS} h fails."
        )
    return CheckResult("freshness", row["status"], row["lag_hours"], detail, row)


def _build_volume_result(row: Record) -> CheckResult:
    if row["latest_day"] is None:
        detail = f"None of the {row['n_complete_days']} complete days has enough history yet."
    else:
        detail = (
            f"{row['latest_day']} had {row['n_requests']} requests, {row['ratio']:.2f} times "
            f"its weekday's mean over {row['baseline_weeks']} earlier weeks; "
            f"{len(row['flagged_days'])} of {row['n_evaluated']} days are more than "
            f"{volume.ANOMALY_TOLERANCE:.0%} off."
        )
    return CheckResult("volume_anomaly", row["status"], row["ratio"], detail, row)


def _build_duplicates_result(row: Record) -> CheckResult:
    detail = (
        f"{row['rows_duplicate_in_run']} of the run's {row['rows_fetched']} rows "
        f"({row['duplicate_rate']:.2%}) repeated a key; "
        f"more than {load_checks.DUPLICATE_WARN_RATE:.0%} warns."
    )
    return CheckResult(
        "duplicate_rate", row["status"], row["duplicate_rate"], detail, row
    )


def _build_source_count_result(row: Record) -> CheckResult:
    if row["status"] == "info":
        detail = "Not compared: the check ran offline or after a fixture load."
    elif row["difference"] is None:
        detail = "Not compared: the source could not be read."
    else:
        detail = (
            f"The warehouse holds {row['warehouse_rows']} rows and the source's window "
            f"{row['source_rows']}; a gap above {load_checks.SOURCE_COUNT_WARN_RATE:.1%} warns."
        )
    return CheckResult("source_count", row["status"], row["difference"], detail, row)


def _build_late_arriving_result(row: Record, run: Run) -> CheckResult:
    if not row["n_rows"]:
        return CheckResult(
            "late_arriving", "info", None, "No request has a publication time.", row
        )
    if row["n_updates"] is None:
        updates_detail = f"a {run.mode} run says nothing about late changes"
    else:
        updates_detail = (
            f"the run changed {row['n_updates']} known requests, {row['n_late_updates']} of "
            f"them over {lateness.LATE_UPDATE_DAYS} days old"
        )
    detail = (
        f"Half of all requests were published within {row['p50_hours']:.1f} h, nine in ten "
        f"within {row['p90_hours']:.1f} h, and {row['share_late']:.1%} only after "
        f"{lateness.LATE_PUBLICATION_HOURS} h; {updates_detail}."
    )
    return CheckResult("late_arriving", "info", row["p90_hours"], detail, row)


def _build_closed_before_created_result(row: Record) -> CheckResult:
    detail = (
        f"{row['n_invalid']} of {row['n_requests']} requests close before they were created, "
        "and so have no resolution time."
    )
    return CheckResult("closed_before_created", "info", row["n_invalid"], detail, row)
