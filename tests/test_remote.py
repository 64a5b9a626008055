"""Test the remote source with a fake URL, token and responses. No network requests are made."""

import io
import json
from dataclasses import dataclass, field
from email.message import Message
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from caseload.plans.extract import run_extract
from caseload.positions import Watermark
from caseload.sources import http, remote
from caseload.sources.feed import SourceError
from caseload.sources.http import FeedResponse, FeedQuery, HttpEndpoint
from caseload.sources.remote import RetryPolicy, RemoteSource, split_by_key_suffix
from caseload.storage.request_table import read_requests
from tests.made_up import NOW, make_request, to_api_record, stamp

WINDOW_START = "2025-10-31T00:00:00"
STALE_RESPONSE = FeedResponse(200, "[]", out_of_date="true")


def position(row: dict) -> Watermark:
    return Watermark(row["_sys_updated_at"], row["unique_key"])


def in_slice(key: str, query: FeedQuery) -> bool:
    return key.endswith(query.key_ending) and not key.endswith(query.other_endings)


@dataclass
class FakeEndpoint:
    """In-memory endpoint that serves `rows` and upserts `update` after the first query."""

    rows: list[dict]
    update: list[dict] = field(default_factory=list)
    trouble_after_key: dict[str, FeedResponse] = field(default_factory=dict)

    def __call__(self, query: FeedQuery) -> FeedResponse:
        if query.after and query.after.key in self.trouble_after_key:
            return self.trouble_after_key[query.after.key]
        matching_rows = [
            row
            for row in sorted(self.rows, key=position, reverse=query.newest_first)
            if in_slice(row["unique_key"], query)
            and (not query.after or position(row) > query.after)
            and (not query.through or position(row) <= query.through)
        ]
        self.rows = list(
            {row["unique_key"]: row for row in self.rows + self.update}.values()
        )
        if query.limit is None:
            return FeedResponse(200, json.dumps([{"n": str(len(matching_rows))}]))
        body = json.dumps([to_api_record(row) for row in matching_rows[: query.limit]])
        return FeedResponse(200, body, source_version=f"{len(self.rows)} rows")


@dataclass
class MutatingEndpoint(FakeEndpoint):
    """Endpoint that updates its first row after each high-watermark lookup, `changes` times."""

    changes: int = 5

    def __call__(self, query: FeedQuery) -> FeedResponse:
        response = super().__call__(query)
        if query.newest_first and self.changes:
            self.changes -= 1
            self.rows[0]["_sys_updated_at"] = stamp(29 - self.changes)
        return response


def make_remote_source(spark, endpoint, **limits) -> RemoteSource:
    retry_policy = RetryPolicy(
        retries=1, first_retry_seconds=0, stale_wait_seconds=0, **limits
    )
    return RemoteSource(spark, endpoint, rows_per_request=2, patience=retry_policy)


@pytest.mark.parametrize("n_digits", [0, 1, 2])
def test_each_key_belongs_to_exactly_one_slice(n_digits):
    slices = split_by_key_suffix(FeedQuery(), n_digits)
    for key in ("", "7", "x", "x7", "7x", "123", "100", "١"):
        assert sum(in_slice(key, query) for query in slices) == 1


def test_loads_latest_version_of_rows_updated_mid_run(spark, warehouse):
    updates = [
        make_request(key, _sys_updated_at=stamp(20), status="Closed")
        for key in (13, "new")
    ]
    source = make_remote_source(
        spark, FakeEndpoint([make_request(key) for key in range(10, 60)], updates)
    )
    result = run_extract(warehouse, source, now=NOW)

    closed_df = read_requests(warehouse.snapshot()).filter("status = 'Closed'")
    assert (result.run.status, result.rows_stored, source.count(WINDOW_START)) == (
        "success",
        51,
        51,
    )
    assert sorted(row.unique_key for row in closed_df.collect()) == ["13", "new"]


@pytest.mark.parametrize(
    ("trouble", "status"),
    [
        (STALE_RESPONSE, "stale_source"),
        (FeedResponse(503), "failed"),
        (FeedResponse(200, "<html>"), "failed"),
    ],
)
def test_failed_slice_truncates_all_slices_at_its_watermark(spark, trouble, status):
    rows = [make_request(key) for key in range(10, 60)]
    source = make_remote_source(
        spark, FakeEndpoint(rows, trouble_after_key={"23": trouble})
    )
    changes = source.changes(WINDOW_START, None)

    assert changes.status == status
    assert sorted(int(row.unique_key) for row in changes.rows.collect()) == list(
        range(10, 24)
    )


def test_window_deduplicates_requests_and_records_source_version(spark):
    updates = [make_request(1, _sys_updated_at=stamp(20))]
    source = make_remote_source(
        spark, FakeEndpoint([make_request(1), make_request(2)], updates)
    )
    window_df = source.window(WINDOW_START, columns=("unique_key", "_sys_updated_at"))

    assert sorted(window_df.collect()) == [("1", stamp(20)), ("2", stamp(19))]
    assert source.versions_seen == {"2 rows"}


def test_mutating_source_is_fully_read_or_raises(spark):
    def make_source(**limits) -> RemoteSource:
        return make_remote_source(
            spark, MutatingEndpoint([make_request(key) for key in "123"]), **limits
        )

    assert sorted(
        row.unique_key for row in make_source().window(WINDOW_START).collect()
    ) == [*"123"]
    with pytest.raises(SourceError):
        make_source(catch_ups=1).window(WINDOW_START)


def test_pages_fetched_before_crash_are_committed(spark, warehouse):
    endpoint = FakeEndpoint([make_request(key) for key in range(10, 60)])

    def failing_endpoint(query: FeedQuery) -> FeedResponse:
        if query.newest_first and query.after and query.after.key > "30":
            raise OSError("the network is gone")
        return endpoint(query)

    options = {"page_size": 20, "pages_per_commit": 1, "now": NOW}
    with pytest.raises(OSError, match="gone"):
        run_extract(warehouse, make_remote_source(spark, failing_endpoint), **options)
    assert warehouse.snapshot().state.watermark.key == "31"

    resumed = run_extract(
        warehouse, make_remote_source(spark, endpoint), **options | {"page_size": 40}
    )
    assert (resumed.run.status, resumed.run.rows_inserted) == ("success", 28)
    assert warehouse.landing.read().count() == resumed.rows_stored == 50


def test_stale_replica_is_not_treated_as_empty_result(spark):
    source = make_remote_source(spark, lambda query: STALE_RESPONSE)
    assert source.changes(WINDOW_START, None).status == "stale_source"
    for read in (source.window, source.count):
        with pytest.raises(SourceError):
            read(WINDOW_START)


def test_malformed_count_response_raises_source_error(spark):
    with pytest.raises(SourceError):
        make_remote_source(spark, lambda query: FeedResponse(200, "[]")).count(
            WINDOW_START
        )


def test_retries_use_exponential_backoff_and_respect_retry_after(monkeypatch):
    delays = []
    monkeypatch.setattr(remote.time, "sleep", delays.append)
    responses = iter(
        [
            FeedResponse(503),
            FeedResponse(0),
            FeedResponse(429, retry_after=7),
            STALE_RESPONSE,
            FeedResponse(404),
        ]
    )

    assert list(RetryPolicy().attempts(lambda query: next(responses), FeedQuery())) == [
        STALE_RESPONSE,
        FeedResponse(404),
    ]
    assert [delay for delay in delays if delay] == [2, 4, 7, 10]
    assert (
        len(list(RetryPolicy().attempts(lambda query: STALE_RESPONSE, FeedQuery())))
        == 6
    )


def test_http_request_includes_keyset_filter_and_app_token(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        headers = Message()
        headers["x-soda2-data-out-of-date"] = "true"
        return addinfourl(io.BytesIO(b"[]"), headers, request.full_url, 200)

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    endpoint = HttpEndpoint("https://requests.example/feed.json", "made-up-token")
    query = FeedQuery(
        WINDOW_START, after=Watermark("s", "o'k"), key_ending="7", limit=5
    )
    assert endpoint(query) == STALE_RESPONSE

    query_params = parse_qs(urlsplit(sent_requests[0].full_url).query)
    assert query_params["$where"] == [
        f"created_date >= '{WINDOW_START}' AND "
        "(:updated_at > 's' OR (:updated_at = 's' AND unique_key > 'o''k')) "
        "AND unique_key LIKE '%7'"
    ]
    assert (query_params["$order"], query_params["$limit"]) == (
        [":updated_at, unique_key"],
        ["5"],
    )
    assert sent_requests[0].get_header("X-app-token") == "made-up-token"
    assert "made-up-token" not in f"{endpoint} {endpoint!r}"


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (
            HTTPError("", 429, "slow down", {"Retry-After": "3"}, None),
            FeedResponse(429, retry_after=3.0),
        ),
        (URLError("no route"), FeedResponse(http.NO_CONNECTION)),
    ],
)
def test_request_errors_are_returned_as_responses(monkeypatch, error, expected):
    def fake_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    assert HttpEndpoint("https://requests.example/feed.json")(FeedQuery()) == expected
