"""The change feed: source requests ordered by update timestamp and key, then paginated.

Dates, timestamps and keys are compared as strings, exactly as the source compares them.
"""

from collections.abc import Sequence
from datetime import datetime
from os import PathLike
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.times import timestamp_ntz_literal
from caseload.operators.frames import aggregate, collect_single_row
from caseload.operators.ordering import NumberedRows
from caseload.positions import Watermark
from caseload.schemas import (
    FEED_ORDER,
    KEY,
    PAGE_KEY,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
    UPDATED_AT,
)
from caseload.storage.files import Location

PAGE_SIZE = 20_000


class SourceError(RuntimeError):
    """The source did not return a complete, up-to-date response."""


class ChangeBatch(NamedTuple):
    """A contiguous range of the feed and the status of the read.

    `status` is `success` if the batch reaches the end of the feed, `paused` if there is more to
    fetch, and otherwise `stale_source` or `failed`.
    """

    rows: DataFrame
    status: str = "success"


class Source(Protocol):
    """The interface that jobs use to read the upstream dataset.

    `versions_seen` holds the dataset versions observed so far, if the source reports them.
    """

    name: str
    versions_seen: set[str]

    def changes(
        self, window_start: str, after: Watermark | None, target_rows: int | None = None
    ) -> ChangeBatch:
        """Return the requests in the window that are strictly after a watermark in feed order.

        A slow source pauses after roughly `target_rows` rows so that they can be committed.
        """

    def window(
        self, window_start: str, columns: Sequence[str] = SOURCE_COLUMNS
    ) -> DataFrame:
        """Return all requests created at or after `window_start`.

        `columns` must include the key and the update timestamp.
        """

    def count(self, window_start: str) -> int:
        """Return the number of rows in `window`."""

    def updated_since(self, stamp: str) -> DataFrame:
        """Return all requests updated at or after `stamp`, regardless of creation date."""


def after_watermark(watermark: Watermark | None, stamp: str = UPDATED_AT) -> Column:
    """Build a predicate matching rows strictly after the watermark, or all rows if it is None.

    Avoids a struct comparison so that the predicate is pushed down to the Parquet scan.
    """
    if watermark is None:
        return F.lit(True)
    return (F.col(stamp) > watermark.stamp) | (
        (F.col(stamp) == watermark.stamp) & (F.col(KEY) > watermark.key)
    )


class TableSource:
    """A `Source` backed by a Parquet table with the current version of every request."""

    def __init__(self, spark: SparkSession, path: str | PathLike | Location):
        self._spark = spark
        self.name = str(path)
        self.versions_seen: set[str] = set()

    def read(self) -> DataFrame:
        """Read the full table, projected to the 17 columns that the warehouse stores."""
        return self._spark.read.schema(SOURCE_SCHEMA).parquet(self.name)

    def changes(
        self, window_start: str, after: Watermark | None, target_rows: int | None = None
    ) -> ChangeBatch:
        return ChangeBatch(self.window(window_start).filter(after_watermark(after)))

    def window(
        self, window_start: str, columns: Sequence[str] = SOURCE_COLUMNS
    ) -> DataFrame:
        return (
            self.read()
            .filter(F.col("created_date") >= window_start)
            .selectExpr(*columns)
        )

    def count(self, window_start: str) -> int:
        return self.window(window_start).count()

    def updated_since(self, stamp: str) -> DataFrame:
        return self.read().filter(F.col(UPDATED_AT) >= stamp)


class PagedChanges:
    """Changed rows, sorted once in feed order and split into `count` pages totaling `n_rows`."""

    def __init__(
        self, changes: DataFrame, size: int = PAGE_SIZE, within: Location | None = None
    ):
        if size < 1:
            raise ValueError(f"page size must be positive, not {size}")
        self._size = size
        self._numbered = NumberedRows(changes, FEED_ORDER, "feed_no", within)
        self.n_rows = self._numbered.total
        self.count = (self.n_rows + size - 1) // size

    def rows_through(self, page_no: int) -> int:
        """Return the cumulative row count up to and including page `page_no`."""
        return min(page_no * self._size, self.n_rows)

    def watermark(self, page_no: int) -> Watermark:
        """Return the watermark of a page's last row."""
        feed_no = self.rows_through(page_no)
        row = collect_single_row(
            self._numbered.between(feed_no, feed_no).selectExpr(*FEED_ORDER)
        )
        return Watermark(row[UPDATED_AT], row[KEY])

    def read(self, first: int = 1, last: int | None = None) -> DataFrame:
        """Read pages `first` through `last`, with each row's position in the feed and its page."""
        last = self.count if last is None else last
        df = self._numbered.between(
            self.rows_through(first - 1) + 1, self.rows_through(last)
        )
        return df.selectExpr(
            "*",
            f"cast((feed_no - 1) DIV {self._size:d} + 1 AS int) AS page_no",
            f"cast((feed_no - 1) % {self._size:d} + 1 AS int) AS row_no",
        )


def with_run_metadata(pages: DataFrame, run_id: str, started_at: datetime) -> DataFrame:
    """Add the `run_id` and `loaded_at` columns of the run that fetched the pages."""
    return pages.withColumns(
        {
            "run_id": F.lit(run_id),
            "loaded_at": F.expr(timestamp_ntz_literal(started_at)),
        }
    )


def compute_page_watermarks(pages: DataFrame) -> DataFrame:
    """Return each page's row count and the timestamp and key of its last row in feed order."""
    last_row_expr = f"max(struct({UPDATED_AT}, {KEY}))"
    return aggregate(
        pages,
        PAGE_KEY,
        n_rows="count(*)",
        watermark_updated_at=f"{last_row_expr}.{UPDATED_AT}",
        watermark_unique_key=f"{last_row_expr}.{KEY}",
    )
