"""HTTP client for the source API, with its query and response types."""

from dataclasses import dataclass, field
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from caseload.positions import Watermark
from caseload.schemas import FEED_FIELDS, KEY, SOURCE_COLUMNS, UPDATED_AT

# The source's HTTP headers: the replica's lag flag, its dataset version, and the caller's token.
_OUT_OF_DATE_HEADER = "X-SODA2-Data-Out-Of-Date"
_VERSION_HEADER = "X-SODA2-Truth-Last-Modified"
_TOKEN_HEADER = "X-App-Token"

NO_CONNECTION = 0
_STAMP_FIELD = FEED_FIELDS[UPDATED_AT]


@dataclass(frozen=True)
class FeedQuery:
    """A query for the first `limit` rows matching all filters, or their count if `limit` is None."""

    created_from: str | None = None
    updated_from: str | None = None
    after: Watermark | None = None
    through: Watermark | None = None
    key_ending: str = ""
    other_endings: tuple[str, ...] = ()
    limit: int | None = None
    newest_first: bool = False
    columns: tuple[str, ...] = SOURCE_COLUMNS


class FeedResponse(NamedTuple):
    """An API response: the HTTP status, the body if the status is 200, and header metadata."""

    status: int
    body: str | None = None
    out_of_date: str | None = None
    source_version: str | None = None
    retry_after: float | None = None


def build_query_params(query: FeedQuery) -> dict[str, str]:
    """Translate a query into the source's SoQL request parameters."""

    def quote(value: str) -> str:
        return "'" + value.replace("'", "''") + "'"

    def build_keyset_predicate(watermark: Watermark) -> str:
        timestamp, key = map(quote, watermark)
        return f"({_STAMP_FIELD} > {timestamp} OR ({_STAMP_FIELD} = {timestamp} AND {KEY} > {key}))"

    conditions = [
        query.created_from and f"created_date >= {quote(query.created_from)}",
        query.updated_from and f"{_STAMP_FIELD} >= {quote(query.updated_from)}",
        query.after and build_keyset_predicate(query.after),
        query.through and f"NOT {build_keyset_predicate(query.through)}",
        query.key_ending and f"{KEY} LIKE {quote('%' + query.key_ending)}",
        *(f"{KEY} NOT LIKE {quote('%' + suffix)}" for suffix in query.other_endings),
    ]
    where = (
        {"$where": " AND ".join(filter(None, conditions))} if any(conditions) else {}
    )
    if query.limit is None:
        return {"$select": "count(*) AS n", **where}
    direction = " DESC" if query.newest_first else ""
    return {
        "$select": ",".join(FEED_FIELDS[column] for column in query.columns),
        **where,
        "$order": f"{_STAMP_FIELD}{direction}, {KEY}{direction}",
        "$limit": str(query.limit),
    }


@dataclass(frozen=True)
class HttpEndpoint:
    """Client for the dataset at `url`. Each call sends one request and never raises if it fails."""

    url: str
    app_token: str | None = field(default=None, repr=False)
    timeout_seconds: float = 180.0

    def __str__(self) -> str:
        return self.url

    def __call__(self, query: FeedQuery) -> FeedResponse:
        request = Request(f"{self.url}?{urlencode(build_query_params(query))}")
        if self.app_token:
            request.add_unredirected_header(_TOKEN_HEADER, self.app_token)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return FeedResponse(
                    response.status,
                    response.read().decode(),
                    response.headers.get(_OUT_OF_DATE_HEADER),
                    response.headers.get(_VERSION_HEADER),
                )
        except HTTPError as error:
            delay = error.headers.get("Retry-After", "")
            return FeedResponse(
                error.code, retry_after=float(delay) if delay.isdecimal() else None
            )
        except (OSError, HTTPException, UnicodeDecodeError):
            return FeedResponse(NO_CONNECTION)
