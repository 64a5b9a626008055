"""Warehouse tables partitioned by day, so a batch reads and writes only the affected partitions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from caseload.operators.frames import create_local_df

if TYPE_CHECKING:
    from caseload.storage.warehouse import Snapshot

_MAX_FOLDERS_PER_DAY = 16


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table partitioned by the SQL expression `day`; nulls go to the `none` partition."""

    name: str
    schema: str
    day: str

    def days_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct day partitions that `rows` belong to."""
        return {
            row.filed for row in self._dated(rows).select("filed").distinct().collect()
        }

    def read(
        self, snapshot: Snapshot, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the whole table, or only the partitions for `days`."""
        spark = snapshot.warehouse.spark
        paths = [folder.path for folder in snapshot.folders(self.name)]
        read_paths = [
            path for path in paths if days is None or _partition_day(path) in days
        ]
        if not read_paths:
            return create_local_df(spark, [], self.schema)
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*read_paths)
        )

    def replace(
        self, snapshot: Snapshot, days: Collection[str], rows: DataFrame
    ) -> None:
        """Write `rows`, replacing the existing partitions for `days`."""
        rebalanced = self._dated(rows).hint("rebalance", "filed")
        out_dir = snapshot.write(self.name, rebalanced, partition_by=["filed"])
        added = (
            f"{out_dir}/{day.name}"
            for day in (snapshot.warehouse.root / out_dir).children()
        )
        retained = (
            path
            for path in snapshot.tables.get(self.name, ())
            if _partition_day(path) not in days
        )
        snapshot.tables[self.name] = [*retained, *added]

    def append(self, snapshot: Snapshot, rows: DataFrame) -> None:
        """Append rows, compacting any day partition that has reached the folder limit."""
        folder_counts = Counter(map(_partition_day, snapshot.tables.get(self.name, ())))
        days_to_compact = {
            day for day, count in folder_counts.items() if count >= _MAX_FOLDERS_PER_DAY
        }
        self.replace(
            snapshot,
            days_to_compact,
            self.read(snapshot, days_to_compact).unionByName(rows),
        )

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", f"coalesce(string({self.day}), 'none') AS filed")


def _partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]
