"""DuckDB SQL equivalents of this package's queries, used as reference results in tests."""

from caseload.functions.duckdb_sql import (
    hours_sql,
    label_sql,
    number_sql,
    stamp_sql,
    time_sql,
    utc_sql,
    whole_seconds_sql,
    zip_sql,
)
from caseload.models.duckdb_sql import BOROUGH_SQL, DAILY_VOLUME_SQL, STAGE_REQUESTS_SQL
from caseload.schemas import VALUE_COLUMNS
from caseload.sources.duckdb_sql import STATE_SQL

_ORDER_BY_LATEST = "ORDER BY started_at DESC, run_id DESC LIMIT 1"
_LATEST_RUN = f"FROM extract_runs {_ORDER_BY_LATEST}"
_LATEST_FEED_RUN = f"FROM extract_runs WHERE source = 'api' {_ORDER_BY_LATEST}"
_LAG_HOURS = f"({whole_seconds_sql('created_at_utc', 'published_at_utc')} / 3600)"

CHECK_FRESHNESS_SQL = f"""
SELECT *, {hours_sql("max_source_updated_at", "as_of")} AS lag_hours,
       CASE WHEN lag_hours IS NULL OR lag_hours > 72 THEN 'fail'
            WHEN lag_hours > 36 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT (SELECT source_as_of {_LATEST_RUN}) AS as_of,
             max(source_updated_at_utc) AS max_source_updated_at
      FROM ({STAGE_REQUESTS_SQL}))
"""

CHECK_LATE_ARRIVING_SQL = f"""
WITH run AS ({_LATEST_RUN}),
marked AS (
    SELECT {_LAG_HOURS} AS hours, run_id IS NOT NULL AND _load_count > 1 AS updated,
           created_at_utc + INTERVAL 7 DAY < source_as_of AS is_old,
           (SELECT mode = 'incremental' FROM run) AS incremental
    FROM ({STAGE_REQUESTS_SQL}) LEFT JOIN run ON _last_run_id = run_id
)
SELECT count(hours) AS n_rows,
       quantile_cont(hours, 0.5) AS p50_hours,
       quantile_cont(hours, 0.9) AS p90_hours,
       avg((hours > 72)::int) AS share_late,
       if(n_rows > 0 AND bool_or(incremental), count(*) FILTER (updated), NULL) AS n_updates,
       if(n_updates IS NULL, NULL, count(*) FILTER (updated AND is_old)) AS n_late_updates
FROM marked
"""

PUBLICATION_COMPLETENESS_SQL = f"""
SELECT *, sum(n_published) OVER (PARTITION BY created_day ORDER BY lag_days)::bigint AS n_so_far,
       n_so_far / sum(n_published) OVER (PARTITION BY created_day) AS share_so_far
FROM (SELECT created_at::date AS created_day,
             (published_at_utc::date - created_day)::int AS lag_days, count(*) AS n_published
      FROM ({STAGE_REQUESTS_SQL}) WHERE published_at_utc IS NOT NULL GROUP BY ALL)
"""

COMPLETE_DAYS_SQL = f"""
SELECT created_at::date AS created_day, count(*) AS n_requests, day_end_utc, lag_hours
FROM (SELECT *, {utc_sql("created_at::date + INTERVAL 1 DAY")} AS day_end_utc,
             quantile_cont({_LAG_HOURS}, 0.9) OVER () AS lag_hours,
             max(source_updated_at_utc) OVER () AS newest
      FROM ({STAGE_REQUESTS_SQL}))
WHERE epoch(newest) - epoch(day_end_utc) >= round(lag_hours * 3600)
GROUP BY ALL
"""


def _weekday_baseline_sql(counts_sql: str, *segment_columns: str) -> str:
    return f"""
    WITH counts AS ({counts_sql})
    SELECT *, n_requests / baseline_mean AS ratio, ratio < 0.75 OR ratio > 1.25 AS flagged
    FROM (SELECT today.*, count(*)::int AS baseline_weeks, avg(past.n_requests) AS baseline_mean
          FROM counts today JOIN counts past
            ON today.created_day - past.created_day IN (7, 14, 21, 28)
               {"".join(f" AND today.{column} = past.{column}" for column in segment_columns)}
          GROUP BY ALL)
    WHERE baseline_weeks >= 2
    """


VOLUME_ANOMALY_SQL = _weekday_baseline_sql(
    f"SELECT created_day, n_requests FROM ({COMPLETE_DAYS_SQL})"
)

VOLUME_ANOMALY_BY_SEGMENT_SQL = _weekday_baseline_sql(
    f"FROM ({DAILY_VOLUME_SQL}) SEMI JOIN ({COMPLETE_DAYS_SQL}) USING (created_day)",
    "borough",
    "complaint_type",
)

CHECK_VOLUME_SQL = f"""
SELECT CASE arg_max(flagged, created_day) WHEN true THEN 'warn' WHEN false THEN 'pass' ELSE 'info'
           END AS status,
       count(*) AS n_complete_days, max(created_day) AS last_complete_day,
       count(flagged) AS n_evaluated,
       coalesce(list(created_day ORDER BY created_day) FILTER (flagged), []) AS flagged_days,
       max(evaluated.created_day) AS latest_day,
       arg_max(evaluated.n_requests, created_day) AS n_requests,
       arg_max(evaluated.ratio, created_day) AS ratio
FROM ({COMPLETE_DAYS_SQL}) LEFT JOIN ({VOLUME_ANOMALY_SQL}) evaluated USING (created_day)
"""

DUPLICATE_RATE_BY_RUN_SQL = """
SELECT run_id, count(DISTINCT page_no) AS pages, count(*) AS rows_fetched,
       rows_fetched - count(DISTINCT unique_key) AS rows_duplicate_in_run,
       rows_duplicate_in_run / rows_fetched AS duplicate_rate,
       if(100 * rows_duplicate_in_run > rows_fetched, 'warn', 'pass') AS status
FROM landed_pages GROUP BY run_id
"""

CHECK_SOURCE_COUNT_SQL = f"""
SELECT run_id,
       CASE WHEN source_rows IS NULL THEN 'info'
            WHEN 1000 * abs(warehouse_rows - source_rows) > source_rows THEN 'warn'
            ELSE 'pass' END AS status,
       warehouse_rows, source_rows, warehouse_rows - source_rows AS difference
FROM (SELECT run_id,
             if(source = 'api', (SELECT count(*) FROM raw_requests), NULL) AS warehouse_rows,
             if(source = 'api',
                (SELECT count(*) FROM source_requests WHERE created_date >= window_start),
                NULL) AS source_rows
      FROM ({_LATEST_RUN}))
"""

CLOSED_BEFORE_CREATED_SQL = f"""
SELECT coalesce(agency, '(all)') AS agency, count(*) AS n_requests,
       count(*) FILTER (has_invalid_closed_date) AS n_invalid
FROM ({STAGE_REQUESTS_SQL}) staged GROUP BY ROLLUP (staged.agency)
"""

# The quality report, excluding the free-text `detail` column.
QUALITY_VERDICTS_SQL = f"""
WITH checks(check_name, status, metric) AS (
    SELECT 'freshness', status, lag_hours FROM ({CHECK_FRESHNESS_SQL})
    UNION ALL SELECT 'volume_anomaly', status, ratio FROM ({CHECK_VOLUME_SQL})
    UNION ALL SELECT 'duplicate_rate', if(rate > 0.01, 'warn', 'pass'), rate
              FROM (SELECT if(rows_fetched = 0, 0, rows_duplicate_in_run / rows_fetched) AS rate
                    {_LATEST_RUN})
    UNION ALL SELECT 'source_count', status, difference FROM ({CHECK_SOURCE_COUNT_SQL})
    UNION ALL SELECT 'late_arriving', 'info', p90_hours FROM ({CHECK_LATE_ARRIVING_SQL})
    UNION ALL SELECT 'closed_before_created', 'info', n_invalid
              FROM ({CLOSED_BEFORE_CREATED_SQL}) WHERE agency = '(all)'
)
SELECT *, (SELECT run_id {_LATEST_RUN}) AS run_id,
       if(bool_or(status = 'fail') OVER (), 'fail', 'pass') AS overall
FROM checks
"""

PARSE_TIMES_TO_UTC_SQL = f"""
SELECT unique_key,
       {time_sql("created_date")} AS created_at, {time_sql("closed_date")} AS closed_at,
       {utc_sql("created_at")} AS created_at_utc, {utc_sql("closed_at")} AS closed_at_utc,
       {stamp_sql("_sys_created_at")} AS published_at_utc,
       {stamp_sql("_sys_updated_at")} AS source_updated_at_utc,
       {whole_seconds_sql("created_at_utc", "closed_at_utc")} AS elapsed_seconds
FROM source_requests
"""

BOROUGH_MAPPING_AUDIT_SQL = f"""
SELECT borough AS raw_borough, {BOROUGH_SQL} AS borough, n_requests
FROM (SELECT borough, count(*) AS n_requests FROM source_requests GROUP BY borough)
"""

_PARSE_PROFILES = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) - count({column}) AS n_null,
               count({parse(column)}) AS n_usable, count({column}) - n_usable AS n_lost,
               (SELECT {column} FROM raw_requests
                WHERE {column} IS NOT NULL AND {parse(column)} IS NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS commonest_lost
        FROM raw_requests"""
    for parse, columns in (
        (time_sql, ("created_date", "closed_date", "resolution_action_updated_date")),
        (stamp_sql, ("_sys_created_at", "_sys_updated_at")),
        (number_sql, ("latitude", "longitude")),
        (zip_sql, ("incident_zip",)),
    )
    for column in columns
)
PARSE_LOSS_PROFILE_SQL = f"FROM ({_PARSE_PROFILES})"

VALIDATE_LANDED_ROWS_SQL = f"""
WITH offending AS (
    SELECT *, 'created_date_not_null' AS test, 'error' AS severity
    FROM landed_pages WHERE created_date IS NULL
    UNION ALL SELECT *, 'unique_key_unique', 'error'
    FROM landed_pages QUALIFY count(*) OVER (PARTITION BY run_id, page_no, unique_key) > 1
    UNION ALL SELECT *, 'status_accepted', 'warn'
    FROM landed_pages WHERE {label_sql("status")}
        NOT IN ('Open', 'Assigned', 'In Progress', 'Pending', 'Started', 'Closed', 'Unspecified')
)
SELECT run_id, page_no, unique_key, test, severity, count(*) AS n_rows FROM offending GROUP BY ALL
"""

RUN_LOG_HISTORY_SQL = f"""
SELECT run_id, source, mode, started_at, coalesce(runs.status, 'success') AS status,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS seconds,
       run_id = (SELECT run_id {_LATEST_RUN}) AS is_latest,
       (SELECT count(*) FROM raw_requests WHERE _last_run_id = run_id) AS n_requests,
       (SELECT count(*) FROM raw_requests WHERE _last_run_id = run_id AND _load_count > 1)
           AS n_updated
FROM extract_runs runs
"""

PROFILE_UPDATE_BATCHES_SQL = """
SELECT *, round(sum(n_rows) OVER () / rows_updated, 4) AS share_in_largest
FROM (SELECT row_number() OVER (ORDER BY count(*) DESC, _sys_updated_at)::int AS rank_no,
             _sys_updated_at AS updated_at, count(*) AS n_rows, count(*) OVER () AS n_batches,
             sum(count(*)) OVER ()::bigint AS rows_updated
      FROM source_requests WHERE _sys_updated_at >= '2025-11-20T00:00:00' GROUP BY _sys_updated_at)
WHERE rank_no <= 10
"""

_WAREHOUSE_AND_SOURCE = f"""
SELECT unique_key, created_date, _sys_updated_at, 1 AS side
FROM raw_requests WHERE EXISTS ({_LATEST_FEED_RUN})
UNION ALL
SELECT unique_key, created_date, _sys_updated_at, -1
FROM source_requests WHERE created_date >= (SELECT window_start {_LATEST_FEED_RUN})
"""

RECONCILE_KEYS_SQL = f"""
SELECT unique_key, if(side = 1, 'extra', 'missing') AS finding, created_date, _sys_updated_at
FROM ({_WAREHOUSE_AND_SOURCE}) QUALIFY count(*) OVER (PARTITION BY unique_key) = 1
"""

_DAILY_COUNTS = f"""
SELECT left(created_date, 10) AS day_text, count(*) FILTER (side = 1) AS warehouse_rows,
       count(*) FILTER (side = -1) AS source_rows, sum(side)::bigint AS difference
FROM ({_WAREHOUSE_AND_SOURCE}) GROUP BY day_text
"""

RECONCILE_DAILY_SQL = f"FROM ({_DAILY_COUNTS}) WHERE difference != 0"

RECONCILE_REPORT_SQL = f"""
WITH findings AS ({RECONCILE_KEYS_SQL}), days AS ({_DAILY_COUNTS}),
missing AS (SELECT unique_key FROM findings WHERE finding = 'missing'),
extra AS (SELECT unique_key FROM findings WHERE finding = 'extra')
SELECT run_id AS latest_run_id, window_start,
       (SELECT count(*) FROM source_requests WHERE created_date >= window_start) AS source_keys,
       (SELECT count(*) FROM raw_requests) AS warehouse_rows,
       (SELECT count(*) FROM missing) AS missing_in_warehouse,
       (SELECT coalesce(list_sort(list(unique_key))[:10], []) FROM missing) AS missing_sample,
       (SELECT count(*) FROM extra) AS extra_in_warehouse,
       (SELECT coalesce(list_sort(list(unique_key))[:10], []) FROM extra) AS extra_sample,
       (SELECT count(*) FROM days) AS days_compared,
       (SELECT count(*) FROM days WHERE difference != 0) AS days_different
FROM ({_LATEST_FEED_RUN})
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN ours.{column} IS DISTINCT FROM theirs.{column} THEN '{column}' END"
    for column in VALUE_COLUMNS
)

RECONCILE_VERSIONS_SQL = f"""
SELECT unique_key, list_sort(list_distinct([{_CHANGED_COLUMNS}])) AS changed_columns,
       ours._sys_updated_at AS stored_stamp, theirs._sys_updated_at AS source_stamp,
       coalesce([source_stamp, unique_key] > (SELECT watermark FROM ({STATE_SQL})), true)
           AS is_pending
FROM raw_requests ours JOIN source_requests theirs USING (unique_key)
WHERE changed_columns != []
"""

CHANGED_COLUMN_COUNTS_SQL = f"""
SELECT column_name, count(*) FILTER (is_pending) AS n_pending, count(*) - n_pending AS n_missed
FROM (SELECT unnest(changed_columns) AS column_name, is_pending FROM ({RECONCILE_VERSIONS_SQL}))
GROUP BY column_name
"""

REPLICA_STALENESS_SQL = """
SELECT requested_at::date AS day, hour(requested_at)::int AS hour, count(*) AS n_answers,
       count(*) FILTER (out_of_date ILIKE 'true') AS n_stale, n_stale / n_answers AS share_stale
FROM api_responses GROUP BY 1, 2
"""

LAST_CHANGE_AGES_SQL = f"""
SELECT age_days, count(*) AS n_requests, max(share) AS share_so_far
FROM (SELECT floor({whole_seconds_sql("created_at_utc", "source_updated_at_utc")} / 86400)::int
                 AS age_days,
             cume_dist() OVER (ORDER BY age_days) AS share
      FROM ({PARSE_TIMES_TO_UTC_SQL}) WHERE age_days IS NOT NULL)
GROUP BY age_days
"""
