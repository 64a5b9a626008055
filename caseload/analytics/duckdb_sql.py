"""This package's exact queries restated as plain DuckDB SQL; the tests compare the two."""

from caseload.functions.duckdb_sql import (
    hours_sql,
    label_sql,
    stamp_sql,
    whole_seconds_sql,
)
from caseload.models.duckdb_sql import (
    ENRICH_REQUESTS_SQL,
    KNOWN_OUTCOMES_SQL,
    RESOLUTION_TIME_SQL,
    STAGE_REQUESTS_SQL,
)
from caseload.quality.duckdb_sql import PARSE_TIMES_TO_UTC_SQL

REQUEST_STATUS_HISTORY_SQL = f"""
WITH versions AS (
    SELECT DISTINCT ON (unique_key, _sys_updated_at)
           unique_key, _sys_updated_at AS stamp, {label_sql("status")} AS status
    FROM (FROM raw_requests UNION ALL BY NAME FROM landed_pages)
    WHERE _sys_updated_at IS NOT NULL
    ORDER BY run_id DESC NULLS LAST, page_no DESC
),
islands AS (
    SELECT unique_key, status, min(stamp) AS valid_from, count(*) AS n_versions
    FROM (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY stamp)
                    - row_number() OVER (PARTITION BY unique_key, status ORDER BY stamp) AS island
          FROM versions)
    GROUP BY unique_key, status, island
)
SELECT unique_key, row_number() OVER history::int AS spell_no, status, valid_from,
       lead(valid_from) OVER history AS valid_to, n_versions
FROM islands WINDOW history AS (PARTITION BY unique_key ORDER BY valid_from)
"""

STATUS_TRANSITIONS_SQL = f"""
WITH spells AS ({REQUEST_STATUS_HISTORY_SQL})
SELECT a.status AS from_status, b.status AS to_status, count(*) AS n_transitions,
       count(DISTINCT a.unique_key) AS n_requests,
       avg({hours_sql(stamp_sql("a.valid_from"), stamp_sql("a.valid_to"))}) AS mean_hours
FROM spells a JOIN spells b ON a.unique_key = b.unique_key AND a.spell_no + 1 = b.spell_no
GROUP BY ALL
"""

BACKLOG_BY_DAY_SQL = f"""
WITH stays AS (
    SELECT known.agency, created_day, if(is_open, NULL, closed_at::date) AS closed_day
    FROM ({KNOWN_OUTCOMES_SQL}) known JOIN ({STAGE_REQUESTS_SQL}) USING (unique_key)
),
days AS (SELECT DISTINCT agency, unnest([created_day, closed_day]) AS calendar_day FROM stays)
SELECT agency, calendar_day,
       count(*) FILTER (created_day = calendar_day) AS n_created,
       count(*) FILTER (closed_day = calendar_day) AS n_closed,
       count(*) FILTER (closed_day IS NULL OR closed_day > calendar_day) AS n_open
FROM days JOIN stays USING (agency) WHERE created_day <= calendar_day GROUP BY ALL
"""

CLOSED_ONLY_BIAS_SQL = f"""
SELECT agency, n_requests, share_open, median_hours, n_closed_all, closed_only_median_hours,
       1 - closed_only_median_hours / nullif(median_hours, 0) AS understated_share
FROM ({RESOLUTION_TIME_SQL})
JOIN (SELECT agency, count(resolution_hours) AS n_closed_all,
             quantile_disc(resolution_hours, 0.5) AS closed_only_median_hours
      FROM ({ENRICH_REQUESTS_SQL}) GROUP BY agency) USING (agency)
WHERE is_rollup
"""

RESOLUTION_SURVIVAL_CURVE_SQL = f"""
WITH ages AS (
    SELECT agency, is_open, floor(coalesce(open_age_days, resolution_hours / 24))::int AS age
    FROM ({KNOWN_OUTCOMES_SQL})
),
steps AS (
    SELECT agency, age_days, count(*) AS n_at_risk,
           count(*) FILTER (age = age_days AND NOT is_open) AS n_closed,
           count(*) FILTER (age = age_days AND is_open) AS n_censored
    FROM (SELECT DISTINCT agency, age AS age_days FROM ages) JOIN ages USING (agency)
    WHERE age >= age_days GROUP BY ALL
)
SELECT *, product(1 - n_closed / n_at_risk) OVER (PARTITION BY agency ORDER BY age_days)
          AS share_unresolved
FROM steps
"""

# Below: the exact figures that incidents and previews are tested against.

INCIDENT_LINKS_SQL = f"""
WITH reports AS (
    FROM ({STAGE_REQUESTS_SQL})
    WHERE latitude != 0 AND longitude != 0 AND complaint_type != 'Unspecified'
)
SELECT a.unique_key AS one, b.unique_key AS other
FROM reports a JOIN reports b USING (complaint_type)
WHERE abs(a.latitude - b.latitude) <= 5e-4 AND abs(a.longitude - b.longitude) <= 5e-4
  AND b.created_at_utc BETWEEN a.created_at_utc AND a.created_at_utc + INTERVAL 60 MINUTE
"""

PUBLICATION_LAGS_SQL = f"""
SELECT period, list(lag ORDER BY lag) AS hours
FROM (SELECT unnest([created_at::date::varchar, '(all)']) AS period,
             {whole_seconds_sql("created_at_utc", "published_at_utc")} / 3600 AS lag
      FROM ({PARSE_TIMES_TO_UTC_SQL}))
WHERE lag IS NOT NULL GROUP BY period
"""

KEYS_PER_RUN_SQL = """
SELECT run_id, count(*) AS n_rows, count(DISTINCT unique_key) AS n_keys,
       (SELECT count(DISTINCT unique_key) FROM landed_pages WHERE run_id <= this.run_id)
           AS n_keys_so_far
FROM landed_pages this GROUP BY run_id ORDER BY run_id
"""
