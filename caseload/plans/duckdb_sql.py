"""DuckDB reference queries that the tests compare with the output of this package's jobs."""

from caseload.dashboard.duckdb_sql import COHORT_TOTALS_SQL, DASHBOARD_META_SQL
from caseload.functions.duckdb_sql import substitute_tables, time_sql
from caseload.models.duckdb_sql import BUILD_STATUS_SQL
from caseload.quality.duckdb_sql import (
    CHECK_LATE_ARRIVING_SQL,
    CHECK_SOURCE_COUNT_SQL,
    QUALITY_VERDICTS_SQL,
)
from caseload.sources.duckdb_sql import (
    ACCEPTED_ROWS_SQL,
    DEDUPE_LATEST_SQL,
    SOURCE_COLUMN_LIST,
    SOURCE_WINDOW_SQL,
    STATE_SQL,
)

_WINDOW_START = "2025-10-31T00:00:00"
_NOW = "TIMESTAMP '2025-11-30 07:30:00'"
_RUN_ID = "'20251130T073000Z-api-000001'"


def _merged(target_table: str, pages_sql: str) -> str:
    """Build SQL to upsert pages with unique keys per page; the stored row is the first version."""
    return f"""
    SELECT {SOURCE_COLUMN_LIST},
           first_value(first_at) OVER (PARTITION BY unique_key ORDER BY place) AS _first_loaded_at,
           last_at AS _last_loaded_at, last_run AS _last_run_id,
           sum(loads) OVER (PARTITION BY unique_key)::int AS _load_count
    FROM (SELECT {SOURCE_COLUMN_LIST}, _first_loaded_at AS first_at, _last_loaded_at AS last_at,
                 _last_run_id AS last_run, _load_count AS loads, 0 AS place
          FROM {target_table}
          UNION ALL
          SELECT {SOURCE_COLUMN_LIST}, loaded_at, loaded_at, run_id, 1,
                 dense_rank() OVER (ORDER BY run_id, page_no)
          FROM ({pages_sql}))
    QUALIFY place = max(place) OVER (PARTITION BY unique_key)
    """


def prune_sql(query: str, window_start: str = _WINDOW_START) -> str:
    """Build SQL that filters out the rows of `query` created before `window_start`."""
    return f"FROM ({query}) WHERE ({time_sql('created_date')} < TIMESTAMP '{window_start}') IS NOT true"


def _extract_run_ctes(run_no: int, window_start: str) -> str:
    """Build the CTEs that apply one extract run to `table_<run_no - 1>` and its state."""
    previous_table = f"table_{run_no - 1}"
    pages_sql = f"""SELECT *, {_RUN_ID} AS run_id, 1 AS page_no, {_NOW} AS loaded_at
                FROM fetched_{run_no}"""
    return f"""
    resume_{run_no} AS (
        SELECT max(watermark) AS used FROM state_{run_no - 1} WHERE covered_from <= '{window_start}'),
    fetched_{run_no} AS (
        FROM source_requests WHERE created_date >= '{window_start}'
        AND coalesce([_sys_updated_at, unique_key] > (FROM resume_{run_no}), true)),
    merged_{run_no} AS ({_merged(previous_table, pages_sql)}),
    table_{run_no} AS ({prune_sql(f"FROM merged_{run_no}", window_start)}),
    state_{run_no} AS (
        SELECT '{window_start}' AS covered_from,
               coalesce(max([_sys_updated_at, unique_key]), (FROM resume_{run_no})) AS watermark
        FROM fetched_{run_no}),
    counts_{run_no} AS (
        SELECT (SELECT count(*) FROM fetched_{run_no}) AS rows_fetched,
               count(*) - (SELECT count(*) FROM {previous_table}) AS rows_inserted,
               count(*) - (SELECT count(*) FROM table_{run_no}) AS rows_pruned,
               (SELECT count(*) FROM table_{run_no}) AS rows_stored
        FROM merged_{run_no}),
    run_{run_no} AS (
        SELECT {run_no} AS run_no, covered_from AS window_start,
               if(used IS NULL, 'backfill', 'incremental') AS mode,
               rows_fetched, rows_inserted, rows_fetched - rows_inserted AS rows_updated,
               rows_pruned, rows_stored, used[1] || '|' || used[2] AS watermark_before,
               watermark[1] || '|' || watermark[2] AS watermark_after
        FROM resume_{run_no} POSITIONAL JOIN state_{run_no} POSITIONAL JOIN counts_{run_no})
    """


_DAILY_LOAD = f"WITH table_0 AS (FROM raw_requests), state_0 AS ({STATE_SQL}), {_extract_run_ctes(1, _WINDOW_START)}"

EXTRACT_BACKFILL_SQL = f"""
SELECT {SOURCE_COLUMN_LIST}, {_NOW} AS _first_loaded_at, {_NOW} AS _last_loaded_at,
       {_RUN_ID} AS _last_run_id, 1 AS _load_count
{SOURCE_WINDOW_SQL}
"""

EXTRACT_INCREMENTAL_SQL = f"{_DAILY_LOAD} FROM table_1"

EXTRACT_RUN_AUDIT_SQL = f"""{_DAILY_LOAD}
SELECT {_RUN_ID} AS run_id, mode, 'success' AS status, window_start, window_start AS covered_from,
       watermark_before, watermark_after, ceil(rows_fetched / 20000)::bigint AS pages, rows_fetched,
       rows_fetched - (SELECT count(DISTINCT unique_key) FROM fetched_1) AS rows_duplicate_in_run,
       rows_inserted, rows_updated, rows_pruned, rows_stored
FROM run_1
"""

EXTRACT_DRY_RUN_SQL = f"""{_DAILY_LOAD}
SELECT mode, 'success' AS status, window_start, watermark_before, rows_inserted AS rows_to_insert,
       rows_updated AS rows_to_update, rows_pruned AS rows_to_prune, rows_stored AS rows_after
FROM run_1
"""

_TWO_RUNS = f"""
SELECT *, if(in_first, {_RUN_ID}, '20251130T080000Z-api-000002') AS run_id,
       if(in_first, {_NOW}, TIMESTAMP '2025-11-30 08:00:00') AS loaded_at
FROM (SELECT *, ceil(row_number() OVER (ORDER BY _sys_updated_at, unique_key) / 1000) AS page_no,
             2 * page_no <= ceil(count(*) OVER () / 1000) AS in_first
      FROM fetched_1)
"""

EXTRACT_RESUME_AFTER_FAILURE_SQL = (
    f"{_DAILY_LOAD} {prune_sql(_merged('table_0', _TWO_RUNS))}"
)

EXTRACT_WINDOW_CHANGE_SQL = f"""{_DAILY_LOAD}, {_extract_run_ctes(2, "2025-11-23T00:00:00")}, {_extract_run_ctes(3, _WINDOW_START)}
SELECT * EXCLUDE (watermark_before) FROM (FROM run_1 UNION ALL FROM run_2 UNION ALL FROM run_3)
"""

RECONCILE_AFTER_EXTRACT_SQL = f"""{_DAILY_LOAD}
SELECT unique_key,
       if(_load_count IS NULL, 'missing', if(theirs._sys_id IS NULL, 'extra', 'outdated'))
           AS finding,
       ours._sys_updated_at AS stored_stamp, theirs._sys_updated_at AS source_stamp
FROM table_1 ours FULL JOIN ({SOURCE_WINDOW_SQL}) theirs USING (unique_key)
WHERE (stored_stamp = source_stamp) IS NOT true
"""

_RESPONSE_PAGES = f"""
SELECT DISTINCT ON (run_id, page_no, unique_key) *
FROM ({ACCEPTED_ROWS_SQL})
JOIN (SELECT run_id, min(requested_at) AS loaded_at FROM api_responses GROUP BY ALL) USING (run_id)
WHERE unique_key IS NOT NULL
ORDER BY _sys_updated_at DESC NULLS LAST, row_no DESC
"""

EXTRACT_FROM_RESPONSES_SQL = _merged("raw_requests", _RESPONSE_PAGES)

REPLAY_LANDED_PAGES_SQL = _merged("raw_requests", DEDUPE_LATEST_SQL)

PRUNE_WINDOW_SQL = prune_sql("FROM raw_requests")

RECLAIM_STORAGE_SQL = f"""
SELECT area, run_id, count(*) AS n_rows, count(DISTINCT unique_key) AS n_keys
FROM (SELECT 'requests' AS area, _last_run_id AS run_id, unique_key
      FROM ({prune_sql(REPLAY_LANDED_PAGES_SQL)})
      UNION ALL
      SELECT 'landing', run_id, unique_key FROM landed_pages WHERE run_id >= '20251123T073000')
GROUP BY ALL
"""

_SKIPPED_ROWS = f"""
SELECT *, {_RUN_ID} AS run_id, 1 AS page_no, {_NOW} AS loaded_at
FROM (SELECT {SOURCE_COLUMN_LIST} FROM source_requests EXCEPT SELECT {SOURCE_COLUMN_LIST} FROM raw_requests)
WHERE [_sys_updated_at, unique_key] <= (SELECT watermark FROM ({STATE_SQL}))
AND (unique_key IN (SELECT unique_key FROM raw_requests)
     OR created_date >= (SELECT covered_from FROM ({STATE_SQL})))
"""

REPAIR_DRIFT_SQL = _merged(
    "(FROM raw_requests SEMI JOIN source_requests USING (unique_key))", _SKIPPED_ROWS
)

_CHECK_STATUSES = f"""
SELECT max(status) FILTER (check_name = 'freshness') AS freshness_status,
       max(status) FILTER (check_name = 'volume_anomaly') AS volume_status,
       max(status) FILTER (check_name = 'duplicate_rate') AS duplicate_status,
       max(status) FILTER (check_name = 'source_count') AS source_count_status,
       max(overall) AS overall
FROM ({QUALITY_VERDICTS_SQL})
"""

REFRESHED_WAREHOUSE_SQL = f"""
SELECT data_as_of, n_requests, n_open, cohort.*, ({BUILD_STATUS_SQL}) AS build_status, verdicts.*
FROM ({DASHBOARD_META_SQL})
POSITIONAL JOIN ({COHORT_TOTALS_SQL}) cohort
POSITIONAL JOIN ({_CHECK_STATUSES}) verdicts
"""

DAILY_REFRESH_SQL = substitute_tables(
    f"""
    SELECT run_id, rows_fetched, rows_pruned, refreshed.*,
           (SELECT difference FROM ({CHECK_SOURCE_COUNT_SQL})) AS source_difference,
           n_updates, n_late_updates
    FROM extract_runs
    POSITIONAL JOIN ({REFRESHED_WAREHOUSE_SQL}) refreshed
    POSITIONAL JOIN ({CHECK_LATE_ARRIVING_SQL})
    """,
    raw_requests=EXTRACT_INCREMENTAL_SQL,
    extract_runs=f"""SELECT *, 'api' AS source, {_NOW} AS started_at, {_NOW} AS source_as_of
                     FROM ({EXTRACT_RUN_AUDIT_SQL})""",
)
