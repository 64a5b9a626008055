"""DuckDB equivalents of the row-level transformations, used in the tests' reference queries."""

_WHITESPACE_PATTERN = r"[\t\n\x0b\f\r ]"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?"
)
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def trim_sql(text: str) -> str:
    """Trim leading and trailing Unicode space separators."""
    return rf"regexp_replace({text}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"


def label_sql(text: str) -> str:
    """Trim a label, defaulting to `Unspecified` if it is null or empty."""
    return f"coalesce(nullif({trim_sql(text)}, ''), 'Unspecified')"


def zip_sql(text: str) -> str:
    """Extract the leading five digits of the trimmed string."""
    return f"nullif(regexp_extract({trim_sql(text)}, '^[0-9]{{5}}'), '')"


def time_sql(text: str) -> str:
    """Parse a string as a timestamp, returning null if it is invalid."""
    extracted = f"regexp_extract({text}, '^{_WHITESPACE_PATTERN}*(?:0000.*|({_TIMESTAMP_PATTERN})){_WHITESPACE_PATTERN}*$', 1)"
    return f"try_cast({extracted} AS timestamp)"


def stamp_sql(text: str) -> str:
    """Parse a string as a timestamp after removing any `Z`, returning null if it is invalid."""
    return time_sql(f"replace({text}, 'Z', '')")


def number_sql(text: str) -> str:
    """Parse a string as a double, returning null if it is invalid."""
    return f"try_cast(regexp_extract({text}, '^{_WHITESPACE_PATTERN}*({_NUMBER_PATTERN}){_WHITESPACE_PATTERN}*$', 1) AS double)"


def utc_sql(timestamp: str) -> str:
    """Convert a timestamp from the city's local time to UTC."""
    return f"(({timestamp}) AT TIME ZONE 'America/New_York' AT TIME ZONE 'UTC')"


def whole_seconds_sql(start: str, end: str) -> str:
    """Return the seconds between two timestamps, truncating each to whole seconds first."""
    return f"(floor(epoch({end})) - floor(epoch({start})))::bigint"


def hours_sql(start: str, end: str) -> str:
    """Return the fractional hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3.6e9)"


def substitute_tables(query: str, **tables: str) -> str:
    """Wrap a query in CTEs that replace the named tables with the results of other queries."""
    input_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({sql})" for name, sql in tables.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in tables)
    return f"WITH {input_ctes} FROM (WITH {alias_ctes} FROM ({query}))"
