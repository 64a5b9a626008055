"""DuckDB SQL equivalents of this package's queries, used as reference results in the tests."""

from caseload.schemas import FEED_FIELDS, SOURCE_COLUMNS

SOURCE_COLUMN_LIST = ", ".join(SOURCE_COLUMNS)
SOURCE_WINDOW_SQL = "FROM source_requests WHERE created_date >= '2025-10-31T00:00:00'"

STATE_SQL = """
SELECT covered_from,
       CASE WHEN watermark_updated_at || watermark_unique_key IS NOT NULL
            THEN [watermark_updated_at, watermark_unique_key] END AS watermark
FROM extract_state ORDER BY id LIMIT 1
"""

KEYSET_DELTA_SQL = f"""
SELECT {SOURCE_COLUMN_LIST}
FROM source_requests JOIN ({STATE_SQL}) ON created_date >= covered_from
WHERE watermark IS NULL OR [_sys_updated_at, unique_key] > watermark
"""

_FEED_NO = "row_number() OVER (ORDER BY _sys_updated_at, unique_key)"

PAGE_ASSIGN_SQL = f"""
SELECT unique_key, _sys_updated_at, {_FEED_NO} AS feed_no, ceil(feed_no / 1000)::int AS page_no
FROM source_requests
"""

LAND_PAGES_SQL = f"""
SELECT '20251130T073000Z-api-000001' AS run_id, ceil(feed_no / 1000)::int AS page_no,
       count(*) AS n_rows,
       arg_max(_sys_updated_at, feed_no) AS watermark_updated_at,
       arg_max(unique_key, feed_no) AS watermark_unique_key
FROM (SELECT *, {_FEED_NO} AS feed_no {SOURCE_WINDOW_SQL})
GROUP BY ALL
"""

LANDED_PAGE_WATERMARKS_SQL = """
SELECT DISTINCT ON (run_id, page_no) run_id, page_no,
       count(*) OVER (PARTITION BY run_id, page_no) AS n_rows,
       _sys_updated_at AS watermark_updated_at, unique_key AS watermark_unique_key
FROM landed_pages ORDER BY _sys_updated_at DESC NULLS LAST, unique_key DESC
"""

LANDING_RETENTION_SQL = """
SELECT run_id, count(DISTINCT page_no) AS n_pages, count(*) AS n_rows,
       left(run_id, 15) < '20251123T073000' AS dropped, if(dropped, 0, n_rows) AS n_rows_left
FROM landed_pages GROUP BY run_id
"""

DEDUPE_LATEST_SQL = f"""
SELECT DISTINCT ON (run_id, page_no, unique_key) run_id, page_no, loaded_at, {SOURCE_COLUMN_LIST}
FROM landed_pages ORDER BY _sys_updated_at DESC NULLS LAST
"""

UPSERT_COUNTS_SQL = """
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY run_id, page_no) = 1
              AND unique_key NOT IN (SELECT unique_key FROM raw_requests) AS inserts
    FROM landed_pages
),
counted AS (
    SELECT run_id, page_no, count(*) AS rows_fetched, count(*) FILTER (inserts) AS rows_inserted,
           count(DISTINCT unique_key) - rows_inserted AS rows_updated
    FROM marked GROUP BY run_id, page_no
)
SELECT *, (SELECT count(*) FROM raw_requests)
          + sum(rows_inserted) OVER (ORDER BY run_id, page_no)::bigint AS rows_stored
FROM counted
"""

_RESPONSES = """
SELECT *, coalesce(out_of_date ILIKE 'true', false) AS stale,
       CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS elements,
       coalesce(len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0,
                false) AS well_formed
FROM api_responses
"""

FRESH_PAGE_PREFIX_SQL = f"""
WITH answered AS (
    SELECT run_id, page_no,
           min(attempt) FILTER (NOT stale AND attempt <= 6) AS first_fresh,
           arg_min(well_formed, attempt) FILTER (NOT stale AND attempt <= 6) AS usable
    FROM ({_RESPONSES}) GROUP BY ALL
)
SELECT run_id, page_no, first_fresh AS attempt,
       CASE WHEN bool_or(usable IS NOT true) OVER earlier THEN 'skipped'
            WHEN usable THEN 'accepted' WHEN NOT usable THEN 'broken' ELSE 'stale' END AS outcome
FROM answered
WINDOW earlier AS (PARTITION BY run_id ORDER BY page_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

_FIELDS = ", ".join(
    f"""element ->> '$."{field}"' AS {name}""" for name, field in FEED_FIELDS.items()
)

PARSE_RESPONSE_ROWS_SQL = f"""
SELECT run_id, page_no, attempt, row_no, {_FIELDS}
FROM (SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1)::int AS row_no
      FROM ({_RESPONSES}) WHERE well_formed)
"""

_ACCEPTED_PAGES = f"FROM ({FRESH_PAGE_PREFIX_SQL}) WHERE outcome = 'accepted'"

ACCEPTED_ROWS_SQL = f"""
SELECT * EXCLUDE (attempt)
FROM ({PARSE_RESPONSE_ROWS_SQL}) SEMI JOIN ({_ACCEPTED_PAGES}) USING (run_id, page_no, attempt)
"""

RESPONSE_RUN_STATUS_SQL = f"""
WITH asked AS (
    SELECT run_id, min(requested_at) AS started_at, count(*) FILTER (stale) AS stale_answers
    FROM ({_RESPONSES}) GROUP BY run_id
),
stops AS (FROM ({FRESH_PAGE_PREFIX_SQL}) WHERE outcome IN ('stale', 'broken')),
taken AS (
    SELECT run_id, count(DISTINCT page_no) AS n_pages, count(*) AS n, count(unique_key) AS keyed,
           arg_max(_sys_updated_at || '|' || unique_key, [page_no, row_no]) AS watermark_after
    FROM ({ACCEPTED_ROWS_SQL}) GROUP BY run_id
),
seen AS (
    SELECT run_id, list_sort(list(DISTINCT coalesce(source_version, 'unknown'))) AS versions
    FROM api_responses SEMI JOIN ({_ACCEPTED_PAGES}) USING (run_id, page_no, attempt)
    GROUP BY run_id
)
SELECT run_id,
       CASE outcome WHEN 'stale' THEN 'stale_source' WHEN 'broken' THEN 'failed' ELSE 'success' END
           AS status,
       started_at, stale_answers, coalesce(n_pages, 0) AS pages, coalesce(n, 0) AS rows_fetched,
       coalesce(n - keyed, 0) AS rows_rejected, watermark_after,
       coalesce(versions, []) AS source_versions
FROM asked LEFT JOIN stops USING (run_id) LEFT JOIN taken USING (run_id)
LEFT JOIN seen USING (run_id)
"""

MAKE_FIXTURE_SQL = f"""
SELECT {_FEED_NO} AS row_no, TIMESTAMP '2025-11-30 07:30:00' AS fetched_at, {SOURCE_COLUMN_LIST}
{SOURCE_WINDOW_SQL} AND right(unique_key, 2) = '00'
"""
