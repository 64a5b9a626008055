"""This package's queries restated as plain DuckDB SQL; the tests compare the two."""

from caseload.models.duckdb_sql import (
    BACKLOG_AGING_SQL,
    RESOLUTION_TIME_SQL,
    STAGE_REQUESTS_SQL,
)

DASHBOARD_META_SQL = f"""
SELECT max(created_at) AS data_as_of, min(created_at)::date AS window_start,
       max(source_updated_at_utc) AS source_updated_at_utc, count(*) AS n_requests,
       sum(1) FILTER (status NOT IN ('Closed', 'Unspecified'))::bigint AS n_open
FROM ({STAGE_REQUESTS_SQL})
"""

DAILY_BY_BOROUGH_SQL = f"""
SELECT created_at::date AS created_day, borough, count(*) AS n
FROM ({STAGE_REQUESTS_SQL}) GROUP BY ALL
"""

TOP_COMPLAINT_TYPES_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, complaint_type)::int AS rank_no,
       complaint_type, count(*) AS n
FROM ({STAGE_REQUESTS_SQL}) GROUP BY complaint_type QUALIFY rank_no <= 10
"""

_LARGE_GROUPS_SQL = f"""
SELECT * REPLACE (round(share_open * 1e4) / 1e4 AS share_open,
                  round(median_hours * 100) / 100 AS median_hours,
                  round(p90_hours * 100) / 100 AS p90_hours)
FROM ({RESOLUTION_TIME_SQL}) WHERE n_requests >= 30
"""

RESOLUTION_BY_AGENCY_SQL = f"""
SELECT row_number() OVER (ORDER BY median_hours NULLS LAST, agency)::int AS rank_no,
       * EXCLUDE (complaint_type, is_rollup)
FROM ({_LARGE_GROUPS_SQL}) WHERE is_rollup
"""

RESOLUTION_TOP_TYPES_SQL = f"""
SELECT row_number() OVER (ORDER BY n_requests DESC, agency, complaint_type)::int AS rank_no,
       * EXCLUDE (is_rollup)
FROM ({_LARGE_GROUPS_SQL}) WHERE NOT is_rollup QUALIFY rank_no <= 15
"""

BACKLOG_BY_AGENCY_SQL = f"""
SELECT agency, bucket_order, age_bucket, sum(n_open)::bigint AS n
FROM ({BACKLOG_AGING_SQL}) GROUP BY ALL
"""

DAILY_CHART_SQL = f"""
FROM ({DAILY_BY_BOROUGH_SQL})
QUALIFY created_day < max(created_day) OVER () AND borough != 'UNSPECIFIED'
"""

RESOLUTION_CHART_SQL = f"""
SELECT agency, stat, rank_no,
       agency || ' (' || round(100 * share_open)::int || '% open)' AS label, n_requests, hours,
       min(hours) OVER (PARTITION BY agency) AS min_hours,
       max(hours) OVER (PARTITION BY agency) AS max_hours
FROM (SELECT *, unnest(['median', 'p90']) AS stat, unnest([median_hours, p90_hours]) AS hours
      FROM ({RESOLUTION_BY_AGENCY_SQL}))
WHERE hours > 0
"""

BACKLOG_CHART_SQL = f"""
SELECT *, dense_rank() OVER (ORDER BY agency_total DESC, agency)::int AS rank_no
FROM (SELECT *, sum(n) OVER (PARTITION BY agency)::bigint AS agency_total
      FROM ({BACKLOG_BY_AGENCY_SQL}))
QUALIFY rank_no <= 12
"""

DASHBOARD_TILES_SQL = f"""
SELECT n_requests, n_open, window_start, cohort_requests, cohort_closed,
       100 * (1 - cohort_closed / nullif(cohort_requests, 0)) AS percent_open
FROM ({DASHBOARD_META_SQL})
POSITIONAL JOIN (SELECT coalesce(sum(n_requests), 0)::bigint AS cohort_requests,
                        coalesce(sum(n_closed), 0)::bigint AS cohort_closed
                 FROM ({RESOLUTION_BY_AGENCY_SQL}))
"""

_NULL_QUANTILE_COUNT_SQL = "2 * count(*) - count(median_hours) - count(p90_hours)"

EXPORT_DASHBOARD_SQL = f"""
WITH files(dataset, n_rows, total, n_nulls) AS (
    SELECT 'meta', count(*), sum(n_requests),
           4 - count(data_as_of) - count(window_start)
             - count(source_updated_at_utc) - count(n_open)
    FROM ({DASHBOARD_META_SQL})
    UNION ALL SELECT 'daily_by_borough', count(*), sum(n), 0 FROM ({DAILY_BY_BOROUGH_SQL})
    UNION ALL SELECT 'top_complaint_types', count(*), sum(n), 0 FROM ({TOP_COMPLAINT_TYPES_SQL})
    UNION ALL SELECT 'resolution_by_agency', count(*), sum(n_requests), {_NULL_QUANTILE_COUNT_SQL}
              FROM ({RESOLUTION_BY_AGENCY_SQL})
    UNION ALL SELECT 'resolution_top_types', count(*), sum(n_requests), {_NULL_QUANTILE_COUNT_SQL}
              FROM ({RESOLUTION_TOP_TYPES_SQL})
    UNION ALL SELECT 'backlog_by_agency', count(*), sum(n), 0 FROM ({BACKLOG_BY_AGENCY_SQL})
)
SELECT * REPLACE (coalesce(total, 0)::bigint AS total) FROM files
"""

COHORT_TOTALS_SQL = f"""
SELECT sum(n_requests)::bigint AS cohort_requests, sum(n_closed)::bigint AS cohort_closed
FROM ({RESOLUTION_TIME_SQL}) WHERE is_rollup
"""

HEADLINE_SUMMARY_SQL = f"""
SELECT (SELECT coalesce(list(run_id ORDER BY started_at, run_id), []) FROM extract_runs) AS run_ids,
       data_as_of, n_requests, n_open, cohort_requests, cohort_closed,
       round((1 - cohort_closed / cohort_requests) * 1e4) / 1e4 AS cohort_share_open,
       (SELECT coalesce(list(agency ORDER BY rank_no), []) FROM ({RESOLUTION_BY_AGENCY_SQL}))
           AS agencies,
       (SELECT coalesce(list(complaint_type ORDER BY rank_no)[:5], [])
        FROM ({TOP_COMPLAINT_TYPES_SQL})) AS top_types
FROM ({DASHBOARD_META_SQL}) POSITIONAL JOIN ({COHORT_TOTALS_SQL})
"""
