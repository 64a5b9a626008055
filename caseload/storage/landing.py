"""Landing zone that stores every raw page so that merges can be audited or replayed.

    runs/run_id=<id>/page_no=<n>/    one partition per page, for feed runs with large pages
    bundles/bundle=<name>/           many small runs together, files sorted by run and page number

Captured responses and saved samples arrive as many runs of a few rows each. Partitioning them by
page would cause a small-files problem, so each batch is written as a single bundle.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.frames import create_local_df
from caseload.positions import run_id_prefix
from caseload.schemas import PAGE_KEY, SOURCE_COLUMNS, SOURCE_SCHEMA
from caseload.storage import scratch
from caseload.storage.files import Location

RETENTION_DAYS = 7

# `row_no` is the row's position within its page, or null if unknown.
_COLUMNS = (*PAGE_KEY, "row_no", "loaded_at", *SOURCE_COLUMNS)
_RUN_SCHEMA = (
    f"row_no int, loaded_at timestamp_ntz, {SOURCE_SCHEMA}, run_id string, page_no int"
)
_BUNDLE_SCHEMA = f"{_RUN_SCHEMA}, bundle string"

# Filters a DataFrame of page keys to the pages that must not expire yet.
PageFilter = Callable[[DataFrame], DataFrame]


class LandingZone:
    """Raw page storage under a root directory, which need not exist yet."""

    def __init__(self, root: Location):
        self.spark = root.spark
        self._runs = root / "runs"
        self._bundles = root / "bundles"
        self._expired_file = root / "expired.json"

    def land(self, pages_df: DataFrame, in_page_order: bool = False) -> None:
        """Write complete pages, overwriting only the partitions of those pages.

        Set `in_page_order` to skip the shuffle when the rows are already ordered by page.
        """
        # Unlike a repartition, a rebalance splits a page that is too large for one task.
        clustered_df = (
            pages_df if in_page_order else pages_df.hint("rebalance", *PAGE_KEY)
        )
        self._write(self._landed_columns(clustered_df), self._runs, *PAGE_KEY)

    def land_run(self, pages_df: DataFrame, run_id: str) -> None:
        """Write the ordered pages of one run, publishing its first write with a single rename."""
        catalog_utils = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        run_folder = self._runs / catalog_utils.getPartitionPathString("run_id", run_id)
        if run_folder.exists():
            self.land(pages_df, in_page_order=True)
            return
        staging_folder = self._runs / f".{uuid4().hex}"
        sorted_df = (
            self._landed_columns(pages_df)
            .drop("run_id")
            .sortWithinPartitions("page_no", "row_no")
        )
        sorted_df.write.partitionBy("page_no").parquet(staging_folder.path)
        staging_folder.move_to(run_folder)

    def land_bundle(self, pages_df: DataFrame, name: str) -> DataFrame:
        """Write the pages of many runs as one bundle, unless it already exists, and read it back.

        Expiry is based on the bundle name, so `name` should follow the run ID format.
        """
        folder = self._bundles / f"bundle={name}"
        if not folder.exists():
            bundle_df = self._landed_columns(pages_df).withColumn("bundle", F.lit(name))
            self._write(bundle_df, self._bundles, "bundle")
        landed_df = self.spark.read.schema(_RUN_SCHEMA).parquet(
            folder.make_folder().path
        )
        return landed_df.selectExpr(*_COLUMNS)

    def read(self) -> DataFrame:
        """Read all landed rows that have not expired."""
        df = self._open(lambda: self.spark.read)
        return df.filter(~F.col("folder").isin(self._expired_names())).drop("folder")

    def stream(self) -> DataFrame:
        """Read the landed rows as a stream, ignoring expiry.

        Pages are published atomically, so the stream never sees a partial page.
        """
        self._runs.make_folder()
        self._bundles.make_folder()
        return self._open(lambda: self.spark.readStream).drop("folder")

    def expire(
        self,
        now: datetime,
        retention_days: int = RETENTION_DAYS,
        needed: PageFilter | None = None,
    ) -> list[Location]:
        """Expire runs and bundles started over `retention_days` ago and return their directories.

        `read` excludes them immediately. Their files are deleted only if this process created the
        zone as scratch space; otherwise `expired_folders` lists them for manual cleanup.
        """
        cutoff = run_id_prefix(now - timedelta(days=retention_days))
        folders = self._folders()
        already_expired = set(self._expired_names())
        candidates = {
            name
            for name in folders.keys() - already_expired
            if name.partition("=")[2] < cutoff
        }
        expired = sorted(
            self._not_needed(candidates, needed) | already_expired & folders.keys()
        )
        if expired or already_expired:
            self._expired_file.write_json(expired)
        for name in expired:
            scratch.delete_if_temporary(folders[name])
        return [folders[name] for name in expired]

    def expired_folders(self, needed: PageFilter | None = None) -> list[Location]:
        """List the directories of expired runs and bundles that have not been deleted yet."""
        folders = self._folders()
        expired = self._not_needed(folders.keys() & self._expired_names(), needed)
        return [folders[name] for name in sorted(expired)]

    def _folders(self) -> dict[str, Location]:
        folders = self._runs.children() + self._bundles.children()
        return {
            unquote(folder.name): folder for folder in folders if "=" in folder.name
        }

    def _expired_names(self) -> list[str]:
        return self._expired_file.read_json() if self._expired_file.exists() else []

    def _not_needed(self, names: set[str], needed: PageFilter | None) -> set[str]:
        if not names or needed is None:
            return names
        df = self._open(lambda: self.spark.read).filter(
            F.col("folder").isin(sorted(names))
        )
        retained_df = (
            needed(df.select("folder", *PAGE_KEY).distinct())
            .select("folder")
            .distinct()
        )
        return names - {row.folder for row in retained_df.collect()}

    def _open(self, reader_factory: Callable) -> DataFrame:
        """Read all stored rows, adding a `folder` column with the run or bundle partition name."""

        def read_partitions(
            folder: Location, schema: str, partition_column: str
        ) -> DataFrame:
            if folder.exists():
                # Partition paths encode empty and null run IDs alike, and run IDs are never null.
                df = (
                    reader_factory()
                    .schema(schema)
                    .parquet(folder.path)
                    .fillna("", partition_column)
                )
            else:
                df = create_local_df(self.spark, [], schema)
            return df.selectExpr(
                *_COLUMNS,
                f"concat('{partition_column}=', {partition_column}) AS folder",
            )

        runs_df = read_partitions(self._runs, _RUN_SCHEMA, "run_id")
        return runs_df.union(read_partitions(self._bundles, _BUNDLE_SCHEMA, "bundle"))

    @staticmethod
    def _landed_columns(pages_df: DataFrame) -> DataFrame:
        if "row_no" not in pages_df.columns:
            pages_df = pages_df.selectExpr("*", "cast(NULL AS int) AS row_no")
        return pages_df.selectExpr(*_COLUMNS)

    @staticmethod
    def _write(pages_df: DataFrame, folder: Location, *partition_columns: str) -> None:
        sort_columns = dict.fromkeys((*partition_columns, *PAGE_KEY, "row_no"))
        (
            pages_df.sortWithinPartitions(*sort_columns)
            .write.partitionBy(*partition_columns)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(folder.path, mode="overwrite")
        )
