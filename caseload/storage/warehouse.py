"""A warehouse directory of Parquet tables, versioned by numbered commit files.

    tables/<name>/<id>/    immutable table data
    commits/<n>.json       each table's directories, and the extract state
    landing/               raw pages
    runs/                  the run log

Plain Parquet cannot update rows and the watermark atomically. A job therefore writes new
directories alongside the old ones, then publishes a single small commit file, so readers never see
a partial commit. Only one writer is supported at a time: a commit fails if another job has
committed since its snapshot was opened.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from os import PathLike
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from caseload.operators.frames import create_local_df
from caseload.positions import ExtractState, Watermark
from caseload.schemas import PAGE_KEY
from caseload.storage.files import Location, to_json_text
from caseload.storage.landing import RETENTION_DAYS, LandingZone
from caseload.storage.page_lists import MERGED_PAGES
from caseload.storage.run_log import RunLog

_COMMIT_FIELDS = ("state", "tables", "buckets", "in_step", "kept_from")


class CommitConflictError(RuntimeError):
    """Another job committed after this snapshot was opened."""


class BucketSpec(NamedTuple):
    """The bucketing column and bucket count of a hash-bucketed table."""

    column: str
    count: int


@dataclass
class Snapshot:
    """The warehouse as of one commit. Changes are not visible to other readers until `commit`.

    `in_step` lists the derived tables that are in sync with the request table. `kept_from` maps
    each pruned directory of the request table to its retention cutoff.
    """

    warehouse: Warehouse
    version: int = 0
    state: ExtractState | None = None
    tables: dict[str, list[str]] = field(default_factory=dict)
    buckets: dict[str, BucketSpec] = field(default_factory=dict)
    in_step: list[str] = field(default_factory=list)
    kept_from: dict[str, str] = field(default_factory=dict)

    def folders(self, name: str) -> list[Location]:
        """Return a table's data directories, or an empty list if it has never been written."""
        spark = self.warehouse.spark
        root = self.warehouse.root
        paths = self.tables.get(name, [])
        return [
            root / path if path.startswith("tables/") else Location(spark, path)
            for path in paths
        ]

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written."""
        spark = self.warehouse.spark
        folders = self.folders(name)
        if not folders:
            return create_local_df(spark, [], schema)
        if name not in self.buckets:
            return spark.read.schema(schema).parquet(*map(str, folders))

        # Spark gets bucketing metadata only from the catalog; the entry is just needed for planning.
        catalog_table, (bucket_column, n_buckets) = (
            _unique_catalog_name(),
            self.buckets[name],
        )
        spark.sql(
            f"CREATE TABLE {catalog_table} ({schema}) USING parquet "
            f"CLUSTERED BY ({bucket_column}) INTO {n_buckets} BUCKETS LOCATION :folder",
            args={"folder": folders[0].path},
        )
        try:
            return spark.table(catalog_table)
        finally:
            spark.sql(f"DROP TABLE {catalog_table}")

    def replace(
        self, name: str, df: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> None:
        """Replace a table's entire contents with `df`."""
        folder = self.write(name, df, bucket_spec)
        self.forget(name)
        self.tables[name] = [folder]
        if bucket_spec is not None:
            self.buckets[name] = bucket_spec

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to a table."""
        self.tables[name] = [*self.tables.get(name, []), self.write(name, df)]
        self.buckets.pop(name, None)

    def link(self, name: str, location: Location) -> None:
        """Register external Parquet data as a table, without copying or ever modifying it."""
        self.forget(name)
        self.tables[name] = [location.qualified().path]

    def forget(self, name: str) -> None:
        """Drop a table from the next commit, keeping its files for readers of earlier commits."""
        for folder in self.tables.pop(name, ()):
            self.kept_from.pop(folder, None)
        self.buckets.pop(name, None)

    def commit(self) -> None:
        """Atomically publish all tables and the extract state."""
        commits_folder = self.warehouse.root / "commits"
        temp_file = commits_folder / f"_{uuid4().hex}.json"
        metadata = {
            field_name: getattr(self, field_name) for field_name in _COMMIT_FIELDS
        }
        temp_file.write_bytes([to_json_text(metadata, indent=2).encode()])
        try:
            temp_file.move_to(commits_folder / f"{self.version + 1:010d}.json")
        except FileExistsError as exc:
            raise CommitConflictError(
                f"{self.warehouse.root} has moved past commit {self.version}"
            ) from exc
        self.version += 1

    def write(
        self,
        name: str,
        df: DataFrame,
        bucket_spec: BucketSpec | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Write a new data directory and return its relative path, without adding it to the table."""
        folder = f"tables/{name}/{self.version + 1:010d}-{uuid4().hex}"
        writer = df.write.format("parquet").option(
            "path", (self.warehouse.root / folder).path
        )
        if bucket_spec is None:
            writer.partitionBy(*partition_by).save()
        else:
            # An explicit path makes the table external, so dropping it keeps the files.
            catalog_table = _unique_catalog_name()
            writer.bucketBy(bucket_spec.count, bucket_spec.column).saveAsTable(
                catalog_table
            )
            df.sparkSession.sql(f"DROP TABLE {catalog_table}")
        return folder


def _unique_catalog_name() -> str:
    return f"caseload_{uuid4().hex}"


class Warehouse:
    """The tables, landing zone and run log under a root directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str | PathLike | Location):
        self.spark = spark
        self.root = Location(spark, folder).qualified()
        self.landing = LandingZone(self.root / "landing")
        self.runs = RunLog(self.root / "runs")

    def snapshot(self) -> Snapshot:
        """Open a snapshot of the latest commit."""
        commits = (self.root / "commits").children()
        return self._open(commits[-1]) if commits else Snapshot(self)

    def expire_landing(
        self, now: datetime, retention_days: int = RETENTION_DAYS
    ) -> list[Location]:
        """Expire landed runs older than `retention_days`, except those not yet merged."""
        return self.landing.expire(now, retention_days, needed=self._unmerged)

    def reclaimable(self, keep_commits: int = 2) -> list[Location]:
        """List the directories that are safe to delete. Deleting them is left to the operator.

        Includes expired landing zone directories and table directories not referenced by the last
        `keep_commits` commits. Excludes the uncommitted output of a running job and landed runs
        with unmerged pages.
        """
        if keep_commits < 1:
            raise ValueError("the latest commit must be kept")
        retained = [
            self._open(commit)
            for commit in (self.root / "commits").children()[-keep_commits:]
        ]
        latest_version = retained[-1].version if retained else 0
        referenced = {
            f.path
            for snapshot in retained
            for name in snapshot.tables
            for f in snapshot.folders(name)
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        superseded = [
            candidate
            for table in (self.root / "tables").children()
            for folder in table.children()
            if int(folder.name.partition("-")[0]) <= latest_version
            for candidate in (
                folder.children() if folder.path in referenced_parents else [folder]
            )
            if candidate.path not in referenced
        ]
        return superseded + self.landing.expired_folders(needed=self._unmerged)

    def _unmerged(self, pages_df: DataFrame) -> DataFrame:
        """Return the pages that still need to be merged.

        Logged runs are excluded because their pages were either merged or left to be refetched.
        """
        pending_df = pages_df.join(
            MERGED_PAGES.read(self.snapshot()), list(PAGE_KEY), "left_anti"
        )
        return pending_df.join(self.runs.read().select("run_id"), "run_id", "left_anti")

    def _open(self, commit_file: Location) -> Snapshot:
        metadata = commit_file.read_json()
        state = None
        if metadata["state"] is not None:
            watermark, covered_from = metadata["state"]
            state = ExtractState(
                Watermark(*watermark) if watermark else None, covered_from
            )
        buckets = {
            name: BucketSpec(*spec) for name, spec in metadata["buckets"].items()
        }
        version = int(commit_file.name.removesuffix(".json"))
        extra_fields = metadata["in_step"], metadata.get("kept_from", {})
        return Snapshot(
            self, version, state, metadata["tables"], buckets, *extra_fields
        )
