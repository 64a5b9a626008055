"""Command-line interface with one subcommand per job.

Every command exits with 0 on success, 1 on a data error (a failed test or check, or a
rejected load), and 2 if the job itself could not finish.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from caseload.dashboard.export import export_dashboard, write_summary
from caseload.models.build import build, published_models
from caseload.models.marts import COHORT_MIN_AGE_DAYS
from caseload.operators.frames import collect_single_row
from caseload.plans import maintenance, refresh
from caseload.plans.extract import preview_extract, run_extract
from caseload.plans.load_answers import load_answers
from caseload.plans.load_fixtures import (
    FeedWarehouse,
    load_fixtures,
    read_rejected_files,
)
from caseload.plans.repair import repair_drift
from caseload.plans.roll_forward import roll_forward
from caseload.positions import WINDOW_DAYS, midnight_before, parse_utc, utc_now
from caseload.quality.reconcile import reconcile_warehouse
from caseload.quality.report import check_warehouse
from caseload.quality.source_profile import PROFILE_DAYS, write_profile
from caseload.schemas import RESPONSE_SCHEMA
from caseload.session import get_session
from caseload.sources.feed import PAGE_SIZE, Source, TableSource
from caseload.sources.fixtures import (
    ROWS_PER_FILE,
    SampleTooLarge,
    read_fixture_files,
    save_sample,
)
from caseload.sources.http import HttpEndpoint
from caseload.sources.remote import RemoteSource
from caseload.sources.saved_tables import SavedTables
from caseload.storage.files import Location, to_json_text
from caseload.storage.landing import LandingZone
from caseload.storage.warehouse import Warehouse
from caseload.streaming import followers
from caseload.streaming.ingest import start_ingesting
from caseload.streaming.merge import start_merging
from caseload.streaming.update_batches import start_profiling
from caseload.streaming.version_log import start_version_log

log = logging.getLogger(__name__)

OK, BAD_DATA, CRASHED = 0, 1, 2
TOKEN_ENV_VAR = "CASELOAD_APP_TOKEN"

_OPTIONS: dict[str, dict[str, Any]] = {
    "warehouse": {"required": True, "help": "the warehouse folder"},
    "source": {
        "required": True,
        "help": "the source's http(s) URL, or its Parquet table",
    },
    "input": {"required": True, "help": "the file or folder to read"},
    "out": {"required": True, "help": "the file or folder to write"},
    "window-days": {
        "type": int,
        "default": WINDOW_DAYS,
        "help": "length of the rolling window",
    },
    "page-size": {"type": int, "default": PAGE_SIZE, "help": "rows per landed page"},
    "pages-per-commit": {
        "type": int,
        "help": "save progress this often, not only at the end",
    },
    "slice-digits": {
        "type": int,
        "default": 1,
        "help": "read a URL in 10**n slices at once",
    },
    "now": {"type": parse_utc, "help": "run as if at this ISO time, by default in UTC"},
    "stats-out": {"help": "also write the run's counters to this file"},
    "row-limit": {"type": int, "help": "fail if the sample reaches this many rows"},
    "rows-per-file": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "size of a sample's files",
    },
    "min-age-days": {
        "type": int,
        "default": COHORT_MIN_AGE_DAYS,
        "help": "age of the cohort",
    },
    "quality": {"help": "a quality_report.json to export as well, if it is there"},
    "days": {"type": int, "default": PROFILE_DAYS, "help": "how far back to look"},
    "every": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "keep-commits": {
        "type": int,
        "default": 2,
        "help": "recent commits that must stay readable",
    },
}


class Commands:
    """Subcommand handlers that run with parsed options. Returning None indicates success."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options

    def _path(self, option: str) -> Location:
        return Location(self.spark, getattr(self.options, option))

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    def _loaded_warehouse(self) -> Warehouse:
        """Return a loaded warehouse or raise, so a mistyped path is not treated as an empty one."""
        warehouse = self._warehouse()
        if not warehouse.snapshot().version:
            raise FileNotFoundError(f"nothing has been loaded into {warehouse.root}")
        return warehouse

    def _source(self) -> Source:
        source_uri = self.options.source
        if not source_uri.startswith(("http://", "https://")):
            return TableSource(self.spark, source_uri)
        endpoint = HttpEndpoint(source_uri, os.environ.get(TOKEN_ENV_VAR))
        return RemoteSource(self.spark, endpoint, self.options.slice_digits)

    def _landed_pages(self) -> DataFrame:
        landing_dir = self._path("input")
        if not landing_dir.exists():
            raise FileNotFoundError(f"there is no landing zone at {landing_dir}")
        return LandingZone(landing_dir).read()

    def _extract_options(self) -> dict[str, Any]:
        names = ("window_days", "page_size", "pages_per_commit", "now")
        return {name: getattr(self.options, name) for name in names}

    def extract(self) -> None:
        """Load the source's changes, and prune the rolling window."""
        result = run_extract(
            self._warehouse(), self._source(), **self._extract_options()
        )
        if self.options.stats_out:
            result.write(self._path("stats_out"))
        print(to_json_text(asdict(result.run)))

    def dry_run(self) -> int:
        """Preview an extract without changing the warehouse."""
        snapshot = self._warehouse().snapshot()
        options = self.options
        preview_df = preview_extract(
            snapshot, self._source(), options.window_days, options.now
        )
        plan = collect_single_row(preview_df)
        print(to_json_text(plan))
        return {"success": OK, "stale_source": BAD_DATA, "failed": CRASHED}[
            plan["status"]
        ]

    def build(self) -> int:
        """Build the models, run the data tests, and publish the marts that pass."""
        build_result = build(self._loaded_warehouse(), self.options.min_age_days)
        for result in build_result.results:
            print(to_json_text(result))
        return BAD_DATA if build_result.status == "fail" else OK

    def quality(self) -> int:
        """Run the six quality checks on the latest load, and write the report."""
        source = None if self.options.offline else self._source()
        report = check_warehouse(self._loaded_warehouse(), source)
        report.write(self._path("out"))
        print(report.to_markdown())
        return BAD_DATA if report.overall == "fail" else OK

    def export(self) -> None:
        """Export the dashboard's datasets from the published marts."""
        report = None
        if self.options.quality and self._path("quality").exists():
            report = self._path("quality").read_json()
        elif self.options.quality:
            log.warning(
                "there is no %s; exporting without a report", self.options.quality
            )
        export_dashboard(
            published_models(self._loaded_warehouse()), self._path("out"), report
        )

    def refresh(self) -> int:
        """Run extract, build, quality and export as one job."""
        result = refresh.daily_refresh(
            self._warehouse(),
            self._source(),
            self._path("out"),
            **self._extract_options(),
        )
        print(result.report.to_markdown())
        return BAD_DATA if result.failed else OK

    def summary(self) -> None:
        """Write the warehouse's summary metrics."""
        warehouse = self._loaded_warehouse()
        write_summary(
            published_models(warehouse), warehouse.runs.read(), self._path("out")
        )

    def reconcile(self) -> int:
        """Reconcile the warehouse against the source by key and by day."""
        report = reconcile_warehouse(
            self._loaded_warehouse(), self._source(), self._path("out")
        )
        print(to_json_text(report) if report else "No run has read the source yet.")
        return OK if report else BAD_DATA

    def repair(self) -> None:
        """Remove requests deleted upstream and backfill records the feed skipped."""
        result = repair_drift(
            self._loaded_warehouse(), self._source(), self.options.now
        )
        print(to_json_text(result._asdict()))

    def profile(self) -> None:
        """Profile the source's largest update batches."""
        write_profile(
            self._source(), self._path("out"), self.options.days, self.options.now
        )

    def make_fixture(self) -> None:
        """Save a deterministic 1 in 100 sample of the source's window."""
        now = self.options.now or utc_now()
        window_start = midnight_before(now, self.options.window_days)
        size_limits = self.options.row_limit, self.options.rows_per_file
        row_count = save_sample(
            self._source(), self._path("out"), window_start, now, *size_limits
        )
        print(to_json_text({"rows": row_count}))

    def load_fixture(self) -> int:
        """Load saved samples into a dedicated warehouse."""
        warehouse = self._warehouse()
        load_summary = load_fixtures(warehouse, read_fixture_files(self._path("input")))
        for rejected_file in read_rejected_files(warehouse).toLocalIterator():
            log.warning("%s %s", rejected_file.file_name, rejected_file.refusal)
        print(to_json_text(load_summary))
        return OK if load_summary["loaded"] else BAD_DATA

    def offline_refresh(self) -> int:
        """Run load-fixture, build, quality and export as one job."""
        files = read_fixture_files(self._path("input"))
        result = refresh.offline_refresh(self._warehouse(), files, self._path("out"))
        print(result.report.to_markdown() if result else "No file could be loaded.")
        return OK if result and not result.failed else BAD_DATA

    def load_answers(self) -> None:
        """Merge captured API responses into the warehouse."""
        responses_df = self.spark.read.schema(RESPONSE_SCHEMA).parquet(
            self.options.input
        )
        load_answers(self._warehouse(), responses_df, self.options.window_days)

    def restore(self) -> None:
        """Initialize a warehouse from saved raw_requests, extract_state and extract_runs tables."""
        SavedTables(self.spark, self.options.input).restore(
            self._warehouse(), state=True, runs=True
        )

    def replay(self) -> None:
        """Merge a whole landing zone into a restored warehouse."""
        counts = maintenance.replay(self._warehouse(), self._landed_pages())
        print(
            to_json_text(counts._asdict()) if counts else "No page was left to merge."
        )

    def roll_forward(self) -> int:
        """Load a landing zone's runs day by day, advancing the window, then build and export."""
        warehouse = self._warehouse()
        for result in roll_forward(
            warehouse, self._landed_pages(), self.options.window_days
        ):
            print(to_json_text(asdict(result.run)))
        build_result = refresh.rebuild_dashboard(warehouse, self._path("out"))
        return BAD_DATA if build_result.status == "fail" else OK

    def prune(self) -> None:
        """Delete requests that have aged out of the rolling window."""
        size = maintenance.prune(
            self._loaded_warehouse(), self.options.window_days, self.options.now
        )
        print(to_json_text(size._asdict()))

    def compact(self) -> None:
        """Rewrite the request table without obsolete rows; list the folders now safe to delete."""
        warehouse = self._loaded_warehouse()
        options = self.options
        for folder in maintenance.vacuum_warehouse(
            warehouse, options.now, options.keep_commits
        ):
            print(folder)

    def reclaimable(self) -> None:
        """List the superseded and expired folders that are safe to delete."""
        for folder in self._loaded_warehouse().reclaimable(self.options.keep_commits):
            print(folder)

    def stream_answers(self) -> None:
        """Ingest API responses into the landing zone as they arrive in a folder."""
        start_ingesting(
            self._warehouse(), self._path("input"), self.options.every
        ).awaitTermination()

    def stream_merge(self) -> None:
        """Merge pages as they land, keeping volume, backlog and page metrics current."""
        start_merging(
            self._warehouse(), followers.ALL, self.options.every
        ).awaitTermination()

    def stream_versions(self) -> None:
        """Log each version of each request as it lands."""
        start_version_log(self._warehouse(), self.options.every).awaitTermination()

    def stream_batches(self) -> None:
        """Profile the source's update batches as pages land."""
        start_profiling(self._warehouse(), self.options.every).awaitTermination()


_SOURCE_OPTIONS = "source slice-digits"
_EXTRACT_OPTIONS = (
    f"warehouse {_SOURCE_OPTIONS} window-days page-size pages-per-commit now"
)
_COMMAND_OPTIONS: dict[Callable[[Commands], int | None], str] = {
    Commands.extract: f"{_EXTRACT_OPTIONS} stats-out",
    Commands.dry_run: f"warehouse {_SOURCE_OPTIONS} window-days now",
    Commands.build: "warehouse min-age-days",
    Commands.quality: "warehouse out slice-digits",
    Commands.export: "warehouse out quality",
    Commands.refresh: f"{_EXTRACT_OPTIONS} out",
    Commands.summary: "warehouse out",
    Commands.reconcile: f"warehouse {_SOURCE_OPTIONS} out",
    Commands.repair: f"warehouse {_SOURCE_OPTIONS} now",
    Commands.profile: f"{_SOURCE_OPTIONS} out days now",
    Commands.make_fixture: f"{_SOURCE_OPTIONS} out window-days row-limit rows-per-file now",
    Commands.load_fixture: "warehouse input",
    Commands.offline_refresh: "warehouse input out",
    Commands.load_answers: "warehouse input window-days",
    Commands.restore: "warehouse input",
    Commands.replay: "warehouse input",
    Commands.roll_forward: "warehouse input window-days out",
    Commands.prune: "warehouse window-days now",
    Commands.compact: "warehouse now keep-commits",
    Commands.reclaimable: "warehouse keep-commits",
    Commands.stream_answers: "warehouse input every",
    Commands.stream_merge: "warehouse every",
    Commands.stream_versions: "warehouse every",
    Commands.stream_batches: "warehouse every",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caseload", description=__doc__)
    parser.add_argument("-v", "--verbose", action="store_true", help="log progress")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMAND_OPTIONS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        if command is Commands.quality:
            group = subparser.add_mutually_exclusive_group(required=True)
            group.add_argument("--source", help=_OPTIONS["source"]["help"])
            group.add_argument(
                "--offline", action="store_true", help="do not count the source"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("caseload").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    try:
        return options.command(Commands(get_session(), options)) or OK
    except (FeedWarehouse, SampleTooLarge) as exc:
        log.error("%s", exc)
        return BAD_DATA
    except Exception:
        log.exception("%s did not finish", options.command.__name__)
        return CRASHED
