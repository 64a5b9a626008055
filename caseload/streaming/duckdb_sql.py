"""DuckDB batch SQL equivalents of the streaming outputs, used as reference results in tests."""

from caseload.functions.duckdb_sql import (
    hours_sql,
    substitute_tables,
    stamp_sql,
    time_sql,
    utc_sql,
)
from caseload.models.duckdb_sql import BACKLOG_AGING_SQL, DAILY_VOLUME_SQL
from caseload.plans.duckdb_sql import REPLAY_LANDED_PAGES_SQL, prune_sql
from caseload.sources.duckdb_sql import (
    ACCEPTED_ROWS_SQL,
    DEDUPE_LATEST_SQL,
    SOURCE_COLUMN_LIST,
)

STREAM_MERGE_PAGES_SQL = prune_sql(REPLAY_LANDED_PAGES_SQL)

STREAM_INGEST_RESPONSES_SQL = ACCEPTED_ROWS_SQL

STREAM_DAILY_VOLUME_SQL = substitute_tables(
    DAILY_VOLUME_SQL, raw_requests=REPLAY_LANDED_PAGES_SQL
)

STREAM_OPEN_BACKLOG_SQL = substitute_tables(
    BACKLOG_AGING_SQL, raw_requests=REPLAY_LANDED_PAGES_SQL
)

DAILY_VOLUME_INCREMENT_SQL = f"""
SELECT created_day, borough, complaint_type, coalesce(was.n_requests, 0) AS n_before,
       coalesce(now.n_requests, 0) AS n_after, n_after - n_before AS n_change
FROM ({DAILY_VOLUME_SQL}) was
FULL JOIN ({STREAM_DAILY_VOLUME_SQL}) now USING (created_day, borough, complaint_type)
WHERE n_change != 0
"""

STREAM_LATE_UPDATES_SQL = f"""
WITH versions AS (
    SELECT run_id, page_no, loaded_at, unique_key, _sys_updated_at, created_date
    FROM ({DEDUPE_LATEST_SQL})
    UNION ALL SELECT NULL, NULL, NULL, unique_key, _sys_updated_at, created_date FROM raw_requests
),
followed AS (
    SELECT *, row_number() OVER history > 1 AS is_update,
           _sys_updated_at < lag(_sys_updated_at) OVER history AS is_backward,
           {utc_sql(time_sql("created_date"))} + INTERVAL 7 DAY < loaded_at AS is_old
    FROM versions
    WINDOW history AS (PARTITION BY unique_key ORDER BY run_id NULLS FIRST, page_no)
)
SELECT run_id, page_no, count(*) AS n_keys, count(*) FILTER (is_update) AS n_updates,
       count(*) FILTER (is_update AND is_old) AS n_late_updates,
       count(*) FILTER (is_backward) AS n_backward
FROM followed WHERE run_id IS NOT NULL GROUP BY ALL
"""

STREAM_VERSION_LOG_SQL = f"""
SELECT DISTINCT ON (unique_key, _sys_updated_at) run_id, page_no, loaded_at, {SOURCE_COLUMN_LIST}
FROM landed_pages ORDER BY run_id, page_no
"""

STREAM_UPDATE_BATCHES_SQL = f"""
SELECT *, {hours_sql(stamp_sql("updated_at"), "first_loaded_at")} AS pickup_hours
FROM (SELECT _sys_updated_at AS updated_at, count(*) AS n_rows,
             min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM landed_pages GROUP BY ALL)
"""
