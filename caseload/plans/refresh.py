"""End-to-end scheduled refresh: load, build and test models, run quality checks, export.

Each stage is idempotent and commits before the next begins. Loaded rows therefore survive a
failure, and rerunning the job completes the remaining work.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from caseload.dashboard.export import export_dashboard
from caseload.models.build import BuildResult, build
from caseload.plans.extract import run_extract
from caseload.plans.load_fixtures import load_fixtures
from caseload.quality.report import QualityReport, run_checks
from caseload.sources.feed import Source
from caseload.storage.files import Location
from caseload.storage.run_log import Run, require_latest_run
from caseload.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The build result, quality report and dashboard output location of a refresh."""

    build: BuildResult
    report: QualityReport
    dashboard: Location

    @property
    def failed(self) -> bool:
        """Whether a data test or a quality check failed."""
        return "fail" in (self.build.status, self.report.overall)


def daily_refresh(
    warehouse: Warehouse, source: Source, out: Location, **extract_options: Any
) -> RefreshResult:
    """Load changes from the source and publish all downstream outputs under `out`.

    `extract_options` are passed to `run_extract`.
    """
    extract_result = run_extract(warehouse, source, **extract_options)
    extract_result.write(out / "extract_run.json")
    return _publish(warehouse, extract_result.run, source, out)


def offline_refresh(
    warehouse: Warehouse, files: DataFrame, out: Location
) -> RefreshResult | None:
    """Refresh from fixture files instead of the source. Return None if no file is loaded."""
    if not load_fixtures(warehouse, files)["loaded"]:
        return None
    return _publish(warehouse, require_latest_run(warehouse.runs.read()), None, out)


def rebuild_dashboard(warehouse: Warehouse, out: Location) -> BuildResult:
    """Build, test and export models from stored data, without a load or a quality report."""
    build_result = _build_models(warehouse, out)
    _export_dashboard(build_result, None, out)
    return build_result


def _publish(
    warehouse: Warehouse, run: Run, source: Source | None, out: Location
) -> RefreshResult:
    build_result = _build_models(warehouse, out)
    report = run_checks(build_result.models, run, source)
    report.write(out)
    return RefreshResult(
        build_result, report, _export_dashboard(build_result, report, out)
    )


def _build_models(warehouse: Warehouse, out: Location) -> BuildResult:
    build_result = build(warehouse)
    (out / "data_tests.json").write_json(build_result.results)
    return build_result


def _export_dashboard(
    build_result: BuildResult, report: QualityReport | None, out: Location
) -> Location:
    # Marts that failed their tests must not be exported to the live dashboard.
    dashboard_dir = out / (
        "dashboard_held_back" if build_result.held_back else "dashboard"
    )
    export_dashboard(build_result.models, dashboard_dir, report and report.to_json())
    return dashboard_dir
