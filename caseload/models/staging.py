"""Type casting and cleaning of the raw request table's string columns."""

from pyspark.sql import DataFrame

from caseload.functions.numbers import readable_number
from caseload.functions.text import (
    map_with_default,
    default_if_empty,
    trim_spaces,
    trim_upper,
    zip_code,
)
from caseload.functions.times import readable_stamp, readable_time, local_to_utc
from caseload.operators.frames import filter_without_pushdown
from caseload.schemas import KEY, LOAD_METADATA_COLUMNS

UNSPECIFIED = "Unspecified"
UNSPECIFIED_BOROUGH = "UNSPECIFIED"

# Spellings of the five boroughs found in the feed, county names included.
BOROUGH_MAPPING = {
    "MANHATTAN": "MANHATTAN",
    "NEW YORK": "MANHATTAN",
    "BROOKLYN": "BROOKLYN",
    "KINGS": "BROOKLYN",
    "QUEENS": "QUEENS",
    "BRONX": "BRONX",
    "THE BRONX": "BRONX",
    "STATEN ISLAND": "STATEN ISLAND",
    "RICHMOND": "STATEN ISLAND",
}
BOROUGHS = tuple(dict.fromkeys(BOROUGH_MAPPING.values()))

# The status labels that the source is known to use.
STATUSES = (
    "Open",
    "Assigned",
    "In Progress",
    "Pending",
    "Started",
    "Closed",
    UNSPECIFIED,
)


def clean_label(expr: str) -> str:
    """Build SQL to trim a status or complaint type, keeping case; blanks become `Unspecified`."""
    return default_if_empty(trim_spaces(expr), UNSPECIFIED)


def clean_borough(expr: str) -> str:
    """Build SQL to normalize a value to one of the five boroughs, or `UNSPECIFIED`."""
    return map_with_default(trim_upper(expr), BOROUGH_MAPPING, UNSPECIFIED_BOROUGH)


def with_parsed_timestamps(requests: DataFrame) -> DataFrame:
    """Add the created, closed, published and updated timestamps, or null where parsing fails.

    Created and closed timestamps are in local time. Calendar dates use the local values, while
    durations use their UTC equivalents.
    """
    return requests.selectExpr(
        "*",
        f"{readable_time('created_date')} AS created_at",
        f"{readable_time('closed_date')} AS closed_at",
        f"{readable_stamp('_sys_created_at')} AS published_at_utc",
        f"{readable_stamp('_sys_updated_at')} AS source_updated_at_utc",
    ).selectExpr(
        "*",
        f"{local_to_utc('created_at')} AS created_at_utc",
        f"{local_to_utc('closed_at')} AS closed_at_utc",
    )


def stage(requests: DataFrame) -> DataFrame:
    """Cast and clean requests, dropping those without a parseable creation timestamp.

    A close timestamp earlier than the creation timestamp is set to null and flagged as invalid.
    """
    parsed = filter_without_pushdown(
        with_parsed_timestamps(requests), "created_at IS NOT NULL"
    )
    closed_before_created = "coalesce(closed_at_utc < created_at_utc, false)"
    return parsed.selectExpr(
        KEY,
        "created_at",
        "created_at_utc",
        f"if({closed_before_created}, NULL, closed_at) AS closed_at",
        f"if({closed_before_created}, NULL, closed_at_utc) AS closed_at_utc",
        f"{closed_before_created} AS has_invalid_closed_date",
        f"{readable_time('resolution_action_updated_date')} AS resolution_updated_at",
        f"{default_if_empty(trim_upper('agency'), 'UNKNOWN')} AS agency",
        f"{trim_spaces('agency_name')} AS agency_name",
        f"{clean_label('complaint_type')} AS complaint_type",
        f"nullif({trim_spaces('descriptor')}, '') AS descriptor",
        f"{clean_label('status')} AS status",
        f"{clean_borough('borough')} AS borough",
        f"{zip_code('incident_zip')} AS incident_zip",
        f"{trim_upper('open_data_channel_type')} AS channel",
        f"{readable_number('latitude')} AS latitude",
        f"{readable_number('longitude')} AS longitude",
        "published_at_utc",
        "source_updated_at_utc",
        *LOAD_METADATA_COLUMNS,
    )
