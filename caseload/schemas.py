"""Column names and explicit schemas for all data read from or written to storage.

Source columns remain strings until staging, so a malformed value cannot fail a load.
"""

KEY = "unique_key"
UPDATED_AT = "_sys_updated_at"

SOURCE_COLUMNS = (
    "unique_key",
    "_sys_id",
    "_sys_created_at",
    "_sys_updated_at",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "status",
    "resolution_action_updated_date",
    "borough",
    "incident_zip",
    "open_data_channel_type",
    "latitude",
    "longitude",
)
VALUE_COLUMNS = tuple(column for column in SOURCE_COLUMNS if column != KEY)
LOAD_METADATA_COLUMNS = (
    "_first_loaded_at",
    "_last_loaded_at",
    "_last_run_id",
    "_load_count",
)

# Maps each column to its source field name. System fields are prefixed with a colon.
FEED_FIELDS = {column: column.replace("_sys_", ":") for column in SOURCE_COLUMNS}

# Many rows share an update timestamp, so the key is needed as a tiebreaker.
FEED_ORDER = (UPDATED_AT, KEY)
# Composite key of a page. Sorting by these columns gives the page load order.
PAGE_KEY = ("run_id", "page_no")

SOURCE_SCHEMA = ", ".join(f"{column} string" for column in SOURCE_COLUMNS)
REQUEST_SCHEMA = (
    f"{SOURCE_SCHEMA}, _first_loaded_at timestamp_ntz, _last_loaded_at timestamp_ntz, "
    "_last_run_id string, _load_count int"
)
PAGE_SCHEMA = f"run_id string, page_no int, loaded_at timestamp_ntz, {SOURCE_SCHEMA}"
RESPONSE_SCHEMA = (
    "run_id string, page_no int, attempt int, requested_at timestamp_ntz, "
    "out_of_date string, source_version string, body string"
)
FIXTURE_FILE_SCHEMA = "file_name string, file_bytes binary"
STATE_SCHEMA = "id bigint, watermark_updated_at string, watermark_unique_key string, covered_from string"
RUN_SCHEMA = (
    "run_id string, source string, mode string, started_at timestamp_ntz, "
    "finished_at timestamp_ntz, source_as_of timestamp_ntz, window_start string, "
    "watermark_before string, watermark_after string, pages bigint, rows_fetched bigint, "
    "rows_duplicate_in_run bigint, rows_inserted bigint, rows_updated bigint, "
    "rows_pruned bigint, status string"
)
