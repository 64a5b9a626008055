"""Parallel reads from the live source, which may change during the read.

Keyset pagination is sequential, since each request needs the last row of the previous page. The
feed is therefore split by key suffix, which spreads even one huge update batch evenly, and each
task paginates its own slice. Two rules ensure that the slices form a contiguous range of the feed:

- All slices stop at the high watermark taken when the read starts. Otherwise a slice that finishes
  early could miss a change while a slower one advances the watermark past it.
- If a slice pauses or fails, all slices are truncated to that slice's last watermark.

Responses are written to scratch space as they arrive, so later steps and retries never refetch.
"""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, islice, product
from math import ceil
from string import digits

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.operators.frames import aggregate, create_local_df, collect_single_row
from caseload.operators.ordering import first_per_group
from caseload.positions import Watermark, utc_now
from caseload.schemas import (
    RESPONSE_SCHEMA,
    FEED_FIELDS,
    FEED_ORDER,
    KEY,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
    UPDATED_AT,
)
from caseload.shipping import ship_package
from caseload.sources import answers
from caseload.sources.feed import PAGE_SIZE, ChangeBatch, SourceError, after_watermark
from caseload.sources.http import NO_CONNECTION, FeedResponse, FeedQuery
from caseload.storage.scratch import materialize

Endpoint = Callable[[FeedQuery], FeedResponse]

# Rate limiting, transient server errors and connection failures.
_RETRYABLE_STATUSES = frozenset({429, 500, 502, 503, 504, NO_CONNECTION})


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: exponential backoff after a failure, a fixed delay after a stale response.

    A source that still has new changes after `catch_ups` catch-up reads is treated as stale.
    """

    retries: int = 5
    catch_ups: int = 50
    first_retry_seconds: float = 2.0
    stale_wait_seconds: float = 10.0

    def attempts(self, endpoint: Endpoint, query: FeedQuery) -> Iterator[FeedResponse]:
        """Yield the response to each attempt at a query, stopping after the first non-stale one."""
        for attempt in range(answers.MAX_ATTEMPTS):
            time.sleep(self.stale_wait_seconds if attempt else 0)
            response = endpoint(query)
            for retry in range(self.retries):
                if response.status not in _RETRYABLE_STATUSES:
                    break
                time.sleep(response.retry_after or self.first_retry_seconds * 2**retry)
                response = endpoint(query)
            yield response
            if not _is_stale(response):
                return


class _FetchError(SourceError):
    """The source returned no usable response; `status` is the run status to log."""

    def __init__(self, status: str, answer: FeedResponse):
        super().__init__(f"{status}: the last answer had HTTP status {answer.status}")
        self.status = status


class RemoteSource:
    """A `Source` backed by an API endpoint, read in `10 ** slice_digits` parallel slices."""

    def __init__(
        self,
        spark: SparkSession,
        endpoint: Endpoint,
        slice_digits: int = 1,
        rows_per_request: int = PAGE_SIZE,
        patience: RetryPolicy = RetryPolicy(),
    ):
        self.name = str(endpoint)
        self.versions_seen: set[str] = set()
        self._spark = spark
        self._endpoint = endpoint
        self._slice_digits = slice_digits
        self._rows_per_request = rows_per_request
        self._patience = patience

    def changes(
        self, window_start: str, after: Watermark | None, target_rows: int | None = None
    ) -> ChangeBatch:
        rows_per_round = self._rows_per_request * 10**self._slice_digits
        pause_after = target_rows and ceil(target_rows / rows_per_round)
        return self._follow(
            FeedQuery(created_from=window_start, after=after), pause_after
        )

    def window(
        self, window_start: str, columns: Sequence[str] = SOURCE_COLUMNS
    ) -> DataFrame:
        query = FeedQuery(created_from=window_start, columns=tuple(columns))
        return self._current_rows(query).selectExpr(*columns)

    def updated_since(self, stamp: str) -> DataFrame:
        return self._current_rows(FeedQuery(updated_from=stamp))

    def count(self, window_start: str) -> int:
        match self._ask(FeedQuery(created_from=window_start)):
            case [{"n": str(row_count)}] if row_count.isdecimal():
                return int(row_count)
        raise SourceError(f"{self.name} answered with something other than a count")

    def _current_rows(self, query: FeedQuery) -> DataFrame:
        df, status = self._follow(query)
        if status != "success":
            raise SourceError(f"{self.name} could not be read to the end: {status}")
        return first_per_group(df, [KEY], [f"{UPDATED_AT} DESC"])

    def _follow(self, query: FeedQuery, pause_after: int | None = None) -> ChangeBatch:
        """Repeatedly read up to the current high watermark until there are no newer rows."""
        df = create_local_df(self._spark, [], SOURCE_SCHEMA)
        for n_reads in count():
            try:
                high_watermark = self._newest(query)
            except _FetchError as error:
                return ChangeBatch(df, error.status)
            if high_watermark is None:
                return ChangeBatch(df, "success")
            if n_reads == self._patience.catch_ups:
                return ChangeBatch(df, "stale_source")
            batch_df, status = self._read(
                replace(query, through=high_watermark), pause_after
            )
            df = df.union(batch_df)
            if status != "success":
                return ChangeBatch(df, status)
            query = replace(query, after=high_watermark)

    def _ask(self, query: FeedQuery) -> list[dict]:
        *_, response = self._patience.attempts(self._endpoint, query)
        records = _parse_records(response)
        if records is None:
            raise _FetchError(
                "stale_source" if _is_stale(response) else "failed", response
            )
        return records

    def _newest(self, query: FeedQuery) -> Watermark | None:
        return _last_watermark(self._ask(replace(query, limit=1, newest_first=True)))

    def _read(self, query: FeedQuery, pause_after: int | None) -> ChangeBatch:
        """Fetch each slice in full or up to `pause_after` pages; return the contiguous range."""
        ship_package(self._spark)
        slices = split_by_key_suffix(
            replace(query, limit=self._rows_per_request), self._slice_digits
        )
        fetch = partial(
            _paginate_slices, self._endpoint, self._patience, slices, pause_after
        )
        tasks = self._spark.range(len(slices), numPartitions=len(slices))
        responses = materialize(
            tasks.mapInPandas(fetch, RESPONSE_SCHEMA), large_rows=True
        )

        classified_pages = answers.classify_pages(
            materialize(answers.summarize_pages(responses))
        )
        df = answers.get_accepted_rows(responses, classified_pages).dropna(
            subset=FEED_ORDER
        )
        incomplete_filter = "FILTER (WHERE status != 'success')"
        slice_row_limit = (
            pause_after * self._rows_per_request if pause_after else "NULL"
        )
        status_expr = f"if(rows_fetched >= {slice_row_limit}, 'paused', status)"
        worst_status_expr = "min_by(status, struct(status = 'paused', status))"
        outcome = aggregate(
            answers.summarize_run_outcomes(classified_pages).withColumn(
                "status", F.expr(status_expr)
            ),
            [],
            status=f"coalesce({worst_status_expr} {incomplete_filter}, 'success')",
            # Wrap in a struct so that a slice with no rows (null last_row) counts as the minimum.
            reached=f"(min(struct(last_row)) {incomplete_filter}).last_row",
            versions="array_distinct(flatten(collect_set(source_versions)))",
        )
        status, cutoff_row, versions = collect_single_row(outcome).values()
        self.versions_seen.update(versions)
        if status != "success":
            cutoff = (
                Watermark(cutoff_row[UPDATED_AT], cutoff_row[KEY])
                if cutoff_row
                else None
            )
            df = df.where(~after_watermark(cutoff))
        return ChangeBatch(df.selectExpr(*SOURCE_COLUMNS), status)


def split_by_key_suffix(query: FeedQuery, n_digits: int) -> list[FeedQuery]:
    """Split a query by the key's last digits, with catch-all slices for non-numeric suffixes."""
    return [
        replace(
            query,
            key_ending=suffix,
            other_endings=(
                () if length == n_digits else tuple(digit + suffix for digit in digits)
            ),
        )
        for length in range(n_digits + 1)
        for suffix in map("".join, product(digits, repeat=length))
    ]


def _paginate_slices(
    endpoint: Endpoint,
    patience: RetryPolicy,
    slices: list[FeedQuery],
    pause_after: int | None,
    tasks: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Paginate each slice as a separate run, yielding every response before the next request."""
    for slice_no in (slice_no for task in tasks for slice_no in task["id"]):
        query = slices[slice_no]
        for page_no in islice(count(1), pause_after):
            for attempt, response in enumerate(
                patience.attempts(endpoint, query), start=1
            ):
                request_fields = (f"slice-{slice_no}", page_no, attempt, utc_now())
                response_fields = (
                    response.out_of_date,
                    response.source_version,
                    response.body,
                )
                yield pd.DataFrame([request_fields + response_fields])
            records = _parse_records(response)
            if records is None or len(records) < query.limit:
                break
            watermark = _last_watermark(records)
            if watermark is None or watermark == query.after:
                raise SourceError(
                    f"page {page_no} of slice {slice_no} does not advance the feed"
                )
            query = replace(query, after=watermark)


def _is_stale(answer: FeedResponse) -> bool:
    return (answer.out_of_date or "").lower() == "true"


def _parse_records(answer: FeedResponse) -> list[dict] | None:
    """Parse a response's records, keeping numbers as strings; return None if stale or malformed."""
    if answer.body is None or _is_stale(answer):
        return None
    try:
        records = json.loads(answer.body, parse_int=str, parse_float=str)
    except ValueError:
        return None
    well_formed = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return records if well_formed else None


def _last_watermark(records: list[dict]) -> Watermark | None:
    sort_keys = (
        [record.get(FEED_FIELDS[name]) for name in FEED_ORDER]
        for record in reversed(records)
    )
    return next(
        (Watermark(*sort_key) for sort_key in sort_keys if None not in sort_key), None
    )
