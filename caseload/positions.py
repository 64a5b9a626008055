"""Watermarks, rolling window boundaries and run IDs for tracking load progress."""

import secrets
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from caseload.schemas import KEY, UPDATED_AT

WINDOW_DAYS = 30


class Watermark(NamedTuple):
    """A row's update timestamp and key. Watermarks sort in feed order."""

    stamp: str
    key: str


class ExtractState(NamedTuple):
    """The last loaded row's watermark, and the creation time from which the data is complete."""

    watermark: Watermark | None
    covered_from: str


def get_resume_watermark(
    state: ExtractState | None, window_start: str
) -> Watermark | None:
    """Return the watermark to resume from, or None if a backfill is required.

    A window that starts before the covered range includes requests that were pruned or never
    fetched, and their last update may precede the watermark.
    """
    if state is None or window_start < state.covered_from:
        return None
    return state.watermark


def format_watermark(watermark: Watermark | None) -> str | None:
    """Format a watermark as `timestamp|key` for the run log."""
    return None if watermark is None else "|".join(watermark)


def format_watermark_expr(struct_expr: str) -> str:
    """Return the SQL equivalent of `format_watermark` for a struct of update timestamp and key."""
    return f"concat({struct_expr}.{UPDATED_AT}, '|', {struct_expr}.{KEY})"


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the convention throughout this library."""
    return datetime.now(UTC).replace(tzinfo=None)


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def format_utc(timestamp: datetime) -> str:
    """Format a UTC timestamp with second precision for reports and fixtures."""
    return f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"


def midnight_before(now: datetime, days: int) -> str:
    """Return midnight UTC `days` days before `now`, in the source's timestamp format."""
    return f"{now - timedelta(days=days):%Y-%m-%d}T00:00:00"


def run_id_prefix(timestamp: datetime) -> str:
    """Return the timestamp prefix that makes run IDs sort chronologically."""
    return f"{timestamp:%Y%m%dT%H%M%S}"


def make_run_id(now: datetime, source: str) -> str:
    """Generate a time-sortable run ID, with a random suffix to avoid same-second collisions."""
    return f"{run_id_prefix(now)}Z-{source}-{secrets.token_hex(3)}"
