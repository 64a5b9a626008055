"""The models restated as plain DuckDB SQL over the saved tables; the tests compare the two."""

from caseload.functions.duckdb_sql import (
    label_sql,
    number_sql,
    stamp_sql,
    time_sql,
    trim_sql,
    utc_sql,
    whole_seconds_sql,
    zip_sql,
)

BOROUGH_SQL = f"""
    CASE WHEN upper({trim_sql("borough")}) IN ('MANHATTAN', 'NEW YORK') THEN 'MANHATTAN'
         WHEN upper({trim_sql("borough")}) IN ('BROOKLYN', 'KINGS') THEN 'BROOKLYN'
         WHEN upper({trim_sql("borough")}) = 'QUEENS' THEN 'QUEENS'
         WHEN upper({trim_sql("borough")}) IN ('BRONX', 'THE BRONX') THEN 'BRONX'
         WHEN upper({trim_sql("borough")}) IN ('STATEN ISLAND', 'RICHMOND') THEN 'STATEN ISLAND'
         ELSE 'UNSPECIFIED' END"""

STAGE_REQUESTS_SQL = f"""
WITH timed AS (
    SELECT *, {time_sql("created_date")} AS created, {time_sql("closed_date")} AS closed
    FROM raw_requests
)
SELECT unique_key,
       created AS created_at,
       {utc_sql("created")} AS created_at_utc,
       CASE WHEN {utc_sql("closed")} >= created_at_utc THEN closed END AS closed_at,
       {utc_sql("closed_at")} AS closed_at_utc,
       closed IS NOT NULL AND closed_at IS NULL AS has_invalid_closed_date,
       {time_sql("resolution_action_updated_date")} AS resolution_updated_at,
       coalesce(nullif(upper({trim_sql("agency")}), ''), 'UNKNOWN') AS agency,
       {trim_sql("agency_name")} AS agency_name,
       {label_sql("complaint_type")} AS complaint_type,
       nullif({trim_sql("descriptor")}, '') AS descriptor,
       {label_sql("status")} AS status,
       {BOROUGH_SQL} AS borough,
       {zip_sql("incident_zip")} AS incident_zip,
       upper({trim_sql("open_data_channel_type")}) AS channel,
       {number_sql("latitude")} AS latitude,
       {number_sql("longitude")} AS longitude,
       {stamp_sql("_sys_created_at")} AS published_at_utc,
       {stamp_sql("_sys_updated_at")} AS source_updated_at_utc,
       _first_loaded_at, _last_loaded_at, _last_run_id, _load_count
FROM timed
WHERE created IS NOT NULL
"""

ENRICH_REQUESTS_SQL = f"""
SELECT unique_key, agency, complaint_type, borough, status, created_at_utc,
       max(created_at_utc) OVER () AS snapshot_at_utc,
       created_at::date AS created_day,
       status = 'Closed' AS is_closed,
       NOT is_closed AND status != 'Unspecified' AS is_open,
       if(is_closed, {whole_seconds_sql("created_at_utc", "closed_at_utc")} / 3600, NULL)
           AS resolution_hours,
       if(is_open, {whole_seconds_sql("created_at_utc", "snapshot_at_utc")} / 86400, NULL)
           AS open_age_days
FROM ({STAGE_REQUESTS_SQL})
"""

KNOWN_OUTCOMES_SQL = (
    f"FROM ({ENRICH_REQUESTS_SQL}) WHERE is_open OR resolution_hours IS NOT NULL"
)

COHORT_SQL = f"""
FROM ({KNOWN_OUTCOMES_SQL}) WHERE created_at_utc + INTERVAL 14 DAY <= snapshot_at_utc
"""

DAILY_VOLUME_SQL = f"""
SELECT created_at::date AS created_day, borough, complaint_type, count(*) AS n_requests
FROM ({STAGE_REQUESTS_SQL})
GROUP BY ALL
"""

RANKED_HOURS_SQL = f"""
SELECT agency, if(is_rollup, '(all)', complaint_type) AS complaint_type, is_rollup,
       list(resolution_hours ORDER BY resolution_hours NULLS LAST) AS hours
FROM (SELECT *, unnest([false, true]) AS is_rollup FROM ({COHORT_SQL}))
GROUP BY ALL
"""

RESOLUTION_TIME_SQL = f"""
SELECT agency, complaint_type, is_rollup,
       len(hours) AS n_requests,
       list_count(hours)::bigint AS n_closed,
       (n_requests - n_closed) / n_requests AS share_open,
       hours[(n_requests + 1) // 2] AS median_hours,
       hours[(9 * n_requests + 9) // 10] AS p90_hours
FROM ({RANKED_HOURS_SQL})
"""

BACKLOG_AGING_SQL = f"""
SELECT agency, complaint_type, bucket_order, age_bucket,
       count(*) AS n_open, max(open_age_days) AS max_age_days
FROM ({ENRICH_REQUESTS_SQL})
JOIN (VALUES (1, '<1d', 0, 1), (2, '1-3d', 1, 3), (3, '3-7d', 3, 7), (4, '7-14d', 7, 14),
             (5, '14-30d', 14, 30), (6, '30d+', 30, 1e9))
    AS buckets(bucket_order, age_bucket, low, high)
    ON open_age_days >= low AND open_age_days < high
GROUP BY ALL
"""

_MODEL_CTES = f"""
WITH stage_requests AS ({STAGE_REQUESTS_SQL}),
     enrich_requests AS ({ENRICH_REQUESTS_SQL}),
     daily_volume AS ({DAILY_VOLUME_SQL}),
     resolution_time AS ({RESOLUTION_TIME_SQL}),
     backlog_aging AS ({BACKLOG_AGING_SQL})
"""

_NOT_NULL_COLUMNS = {
    "raw_requests": "unique_key created_date",
    "stage_requests": "unique_key created_at created_at_utc complaint_type",
    "enrich_requests": "unique_key created_day",
    "daily_volume": "created_day borough n_requests",
    "resolution_time": "agency complaint_type n_requests share_open",
    "backlog_aging": "n_open",
}
_ACCEPTED_VALUES = {
    (
        "stage_requests",
        "borough",
    ): "MANHATTAN,BROOKLYN,QUEENS,BRONX,STATEN ISLAND,UNSPECIFIED",
    (
        "stage_requests",
        "status",
    ): "Open,Assigned,In Progress,Pending,Started,Closed,Unspecified",
    ("backlog_aging", "age_bucket"): "<1d,1-3d,3-7d,7-14d,14-30d,30d+",
}


def _column_test_sql(model: str, test: str, column: str, offending: str) -> str:
    return f"""
    SELECT '{model}' AS model, '{test}' AS test, '{column}' AS column_name,
           if(column_name = 'status', 'warn', 'error') AS severity,
           (SELECT count(*) FROM {model}) AS n_rows,
           (SELECT count(*) FROM (SELECT {column} FROM {model} {offending})) AS n_failures"""


_COLUMN_TESTS = [
    *(
        _column_test_sql(model, "not_null", column, f"WHERE {column} IS NULL")
        for model, columns in _NOT_NULL_COLUMNS.items()
        for column in columns.split()
    ),
    *(
        _column_test_sql(
            model, "unique", "unique_key", "GROUP BY 1 HAVING count(*) > 1"
        )
        for model in ("stage_requests", "enrich_requests")
    ),
    *(
        _column_test_sql(
            model,
            "accepted_values",
            column,
            f"WHERE {column} NOT IN split('{values}', ',') GROUP BY 1",
        )
        for (model, column), values in _ACCEPTED_VALUES.items()
    ),
]

MODEL_COLUMN_TESTS_SQL = f"""{_MODEL_CTES}
SELECT *, if(n_failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
FROM ({" UNION ALL ".join(_COLUMN_TESTS)})
"""

MART_CONSISTENCY_TESTS_SQL = f"""{_MODEL_CTES},
grains AS (
    SELECT count(*) AS n FROM daily_volume GROUP BY created_day, borough, complaint_type
    UNION ALL SELECT count(*) FROM resolution_time GROUP BY agency, complaint_type, is_rollup
    UNION ALL SELECT count(*) FROM backlog_aging GROUP BY agency, complaint_type, bucket_order
),
results(test, n_checked, n_failures) AS (
    SELECT 'daily_volume_reconciles', coalesce(sum(n_requests), 0) AS n,
           (n != (SELECT count(*) FROM stage_requests))::int
    FROM daily_volume
    UNION ALL
    SELECT 'backlog_reconciles', coalesce(sum(n_open), 0) AS n,
           (n != (SELECT count(*) FROM enrich_requests WHERE is_open))::int
    FROM backlog_aging
    UNION ALL
    SELECT 'mart_grains_unique', coalesce(sum(n), 0), count(*) FILTER (n > 1) FROM grains
    UNION ALL
    SELECT 'resolution_median_censoring', count(*),
           count(*) FILTER ((median_hours IS NULL) = (share_open <= 0.5))
    FROM resolution_time
    UNION ALL
    SELECT 'resolution_quantiles_ordered', count(*),
           count(*) FILTER (median_hours NOT BETWEEN 0 AND p90_hours)
    FROM resolution_time
)
SELECT test, n_checked::bigint AS n_checked, n_failures::bigint AS n_failures,
       if(n_failures = 0, 'pass', 'fail') AS status
FROM results
"""

BUILD_STATUS_SQL = f"""
SELECT if(bool_or(status = 'fail'), 'fail', if(bool_or(status = 'warn'), 'warn', 'pass'))
FROM (SELECT status FROM ({MODEL_COLUMN_TESTS_SQL})
      UNION ALL SELECT status FROM ({MART_CONSISTENCY_TESTS_SQL}))
"""

BUILD_MODELS_SQL = f"""{_MODEL_CTES},
sizes(model, n_rows, n_requests) AS (
    SELECT 'stage_requests', count(*), count(*) FROM stage_requests
    UNION ALL SELECT 'enrich_requests', count(*), count(*) FROM enrich_requests
    UNION ALL SELECT 'daily_volume', count(*), sum(n_requests) FROM daily_volume
    UNION ALL SELECT 'resolution_time', count(*), sum(n_requests) FILTER (is_rollup)
              FROM resolution_time
    UNION ALL SELECT 'backlog_aging', count(*), sum(n_open) FROM backlog_aging
)
SELECT model, n_rows, coalesce(n_requests, 0)::bigint AS n_requests,
       ({BUILD_STATUS_SQL}) AS build_status
FROM sizes
"""
