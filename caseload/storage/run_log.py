"""The run log: one entry per load, written when it starts and again when it ends."""

from dataclasses import asdict, dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.frames import create_local_df, collect_single_row
from caseload.operators.ordering import first_per_group
from caseload.schemas import RUN_SCHEMA
from caseload.storage.files import Location


class EmptyRunLogError(LookupError):
    """Raised when a run is required but the run log is empty."""


@dataclass
class Run:
    """A run log entry.

    `source_as_of` is when the source was read. Data quality checks use it as the current time.
    """

    run_id: str
    source: str
    mode: str
    started_at: datetime
    source_as_of: datetime
    window_start: str
    finished_at: datetime | None = None
    watermark_before: str | None = None
    watermark_after: str | None = None
    pages: int = 0
    rows_fetched: int = 0
    rows_duplicate_in_run: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_pruned: int = 0
    status: str = "running"


def read_log_files(location: Location) -> DataFrame:
    """Read run log files. Files that predate the `status` column contain only successful runs."""
    return (
        location.spark.read.schema(RUN_SCHEMA)
        .parquet(location.path)
        .fillna({"status": "success"})
    )


def latest_run(runs_df: DataFrame) -> DataFrame:
    """Return the most recently started run of any status, or an empty DataFrame if none exists."""
    return runs_df.orderBy(F.desc("started_at"), F.desc("run_id")).limit(1)


def find_latest_run(runs_df: DataFrame) -> Run | None:
    """Return the latest run as a `Run`, or None if there are no runs."""
    entry = collect_single_row(latest_run(runs_df))
    return Run(**entry) if entry else None


def require_latest_run(runs_df: DataFrame) -> Run:
    """Return the latest run, raising `EmptyRunLogError` if there are no runs."""
    run = find_latest_run(runs_df)
    if run is None:
        raise EmptyRunLogError("the run log is empty: load the warehouse first")
    return run


class RunLog:
    """An append-only Parquet log, written outside commits so that crashed runs are recorded."""

    def __init__(self, folder: Location):
        self._folder = folder

    def record(self, run: Run) -> None:
        """Append the current state of a run to the log."""
        self.record_all(create_local_df(self._folder.spark, [asdict(run)], RUN_SCHEMA))

    def record_all(self, runs_df: DataFrame) -> None:
        """Append all entries in `runs_df` to the log."""
        columns = (field.name for field in fields(Run))
        runs_df.selectExpr(*columns).write.parquet(self._folder.path, mode="append")

    def read(self) -> DataFrame:
        """Return one row per run: its final entry, or its start entry if it has not finished."""
        if not self._folder.exists():
            return create_local_df(self._folder.spark, [], RUN_SCHEMA)
        entries_df = read_log_files(self._folder)
        return first_per_group(entries_df, ["run_id"], ["finished_at DESC NULLS LAST"])
