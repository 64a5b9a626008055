"""Error-tolerant parsing and arithmetic for the feed's timestamps.

All timestamps are `timestamp_ntz`. They are never cast to Spark's zone-aware `timestamp`, even
implicitly by `timestampdiff` or `date_trunc`, since that would depend on the session time zone.
"""

from datetime import datetime

CITY_TIMEZONE = "America/New_York"
# The local hour that occurs twice when daylight saving time (DST) ends.
_DST_AMBIGUOUS_HOUR = 1

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Spark's cast alone would also accept `2025`, `2025-11`, `2025-11-03T08`, time zones and year 0.
_TIMESTAMP_PATTERN = (
    r"^\s*+(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?+)?+)?+\s*+\z"
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_YEAR_ZERO = "TIMESTAMP_NTZ '0000-01-01'"
_YEAR_ZERO_TO_EPOCH = 719_528 * SECONDS_PER_DAY


def timestamp_ntz_literal(timestamp: datetime) -> str:
    """Build a `timestamp_ntz` literal; `functions.lit` would apply the system time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def readable_time(text: str) -> str:
    """Parse a date with optional `HH:mm[:ss[.ffffff]]` as a timestamp; null if invalid."""
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text} AS timestamp_ntz) END"


def readable_stamp(text: str) -> str:
    """Parse the source's UTC timestamps like `readable_time`, ignoring their usual `Z` suffix."""
    return readable_time(f"replace({text}, 'Z', '')")


def epoch_seconds(timestamp: str) -> str:
    """Return seconds since the Unix epoch, rounded down.

    Casting an interval truncates toward zero, so measure from year 0, before any valid timestamp.
    """
    return f"(cast({timestamp} - {_YEAR_ZERO} AS bigint) - {_YEAR_ZERO_TO_EPOCH})"


def epoch_micros(timestamp: str) -> str:
    """Return microseconds since the Unix epoch."""
    return f"cast(cast({timestamp} - {_EPOCH} AS decimal(18, 6)) * 1000000 AS bigint)"


def whole_seconds_between(start: str, end: str) -> str:
    """Return the seconds from `start` to `end`, truncating each to whole seconds first."""
    return f"({epoch_seconds(end)} - {epoch_seconds(start)})"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds from `start` to `end` as a double."""
    return f"cast(cast({end} - {start} AS decimal(18, 6)) AS double)"


def hours_between(start: str, end: str) -> str:
    """Return the hours from `start` to `end` as a double, with sub-second precision."""
    return f"({seconds_between(start, end)} / {SECONDS_PER_HOUR})"


def local_to_utc(timestamp: str) -> str:
    """Convert city local time to UTC, treating ambiguous and nonexistent times as standard time.

    Spark resolves the ambiguous autumn hour as DST, so that hour always uses the next hour's
    offset, which has no effect on other days. `to_utc_timestamp` resolves a literal time zone
    once, whereas `convert_timezone` resolves it for every row at ten times the cost.
    """
    local_seconds = epoch_seconds(timestamp)
    lookup_seconds = f"({local_seconds} + {SECONDS_PER_HOUR} * int(pmod({local_seconds}, {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR} = {_DST_AMBIGUOUS_HOUR}))"
    utc_seconds = f"unix_seconds(to_utc_timestamp(timestamp_seconds({lookup_seconds}), '{CITY_TIMEZONE}'))"
    return f"({timestamp} + ({utc_seconds} - {lookup_seconds}) * INTERVAL 1 SECOND)"
