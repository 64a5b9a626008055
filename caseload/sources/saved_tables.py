"""Access to a folder of Parquet tables holding a saved warehouse and its captured source data.

The predefined queries in every package take such a folder. Queries that run a job first restore
the saved warehouse into scratch space, so the folder itself is never modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseload import schemas
from caseload.operators.frames import collect_single_row
from caseload.positions import (
    WINDOW_DAYS,
    ExtractState,
    Watermark,
    midnight_before,
    run_id_prefix,
)
from caseload.sources.feed import TableSource
from caseload.storage import scratch
from caseload.storage.files import Location
from caseload.storage.request_table import REQUESTS
from caseload.storage.run_log import read_log_files
from caseload.storage.warehouse import Warehouse

# The predefined queries run their jobs as of this fixed time, so their results are reproducible.
AS_OF = datetime(2025, 11, 30, 7, 30)
WINDOW_START = midnight_before(AS_OF, WINDOW_DAYS)


def deterministic_run_id(now: datetime = AS_OF, sequence_no: int = 1) -> str:
    """Return a reproducible feed run ID, with a sequence number instead of the random suffix."""
    return f"{run_id_prefix(now)}Z-api-{sequence_no:06d}"


class SavedTables:
    """Readers for the tables in `folder`, each with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Location(spark, folder)

    def source(self) -> TableSource:
        """Return the upstream dataset as a `TableSource`."""
        return TableSource(self.spark, self._table("source_requests"))

    def requests(self) -> DataFrame:
        """Read the warehouse's request table."""
        return self._read("raw_requests", schemas.REQUEST_SCHEMA)

    def landed_pages(self) -> DataFrame:
        """Read the pages that have landed but are not yet merged."""
        return self._read("landed_pages", schemas.PAGE_SCHEMA)

    def answers(self) -> DataFrame:
        """Read the raw API responses, one row per page and attempt."""
        return self._read("api_responses", schemas.RESPONSE_SCHEMA)

    def fixture_files(self) -> DataFrame:
        """Read the names and bytes of the saved fixture files."""
        return self._read("fixture_files", schemas.FIXTURE_FILE_SCHEMA)

    def runs(self) -> DataFrame:
        """Read the warehouse's run log."""
        return read_log_files(self._table("extract_runs"))

    def state(self) -> ExtractState | None:
        """Read the extract state that the next run resumes from, using the lowest-ID row."""
        row = collect_single_row(
            self._read("extract_state", schemas.STATE_SCHEMA).orderBy("id").limit(1)
        )
        if row is None:
            return None
        position = (row["watermark_updated_at"], row["watermark_unique_key"])
        return ExtractState(
            None if None in position else Watermark(*position), row["covered_from"]
        )

    def empty_warehouse(self) -> Warehouse:
        """Create an empty warehouse in scratch space."""
        return Warehouse(
            self.spark, scratch.create_temp_folder(self.spark, "warehouse")
        )

    def restore(
        self,
        warehouse: Warehouse | None = None,
        *,
        state: bool = False,
        runs: bool = False,
    ) -> Warehouse:
        """Restore the saved requests, and optionally the state and run log, to an empty warehouse.

        The request table is linked, not copied; the first merge or prune writes a new version.
        """
        warehouse = warehouse or self.empty_warehouse()
        snapshot = warehouse.snapshot()
        if snapshot.version:
            raise FileExistsError(f"{warehouse.root} already holds a warehouse")
        snapshot.link(REQUESTS, self._table("raw_requests"))
        snapshot.state = self.state() if state else None
        if runs:
            warehouse.runs.record_all(self.runs())
        snapshot.commit()
        return warehouse

    def _table(self, name: str) -> Location:
        return self._folder / f"{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._table(name).path)
