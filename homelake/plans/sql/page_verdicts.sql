-- A verdict per landed fetch: the latest usable fetch of each page is used,
-- other usable fetches are superseded; non-200 fetches have a bad status and
-- 200 fetches whose body is not an envelope (an object with a props array and
-- four integer counters) a bad body.  A search is complete when every page
-- from 1 to the total of its used page 1 has a used fetch.  DuckDB dialect.
WITH f AS (
  SELECT *,
    CASE WHEN json_valid(body) THEN
      json_type(body) = 'OBJECT' AND json_type(body, '$.props') = 'ARRAY'
      AND json_type(body, '$.resultsPerPage') IN ('BIGINT', 'UBIGINT')
      AND json_type(body, '$.totalPages') IN ('BIGINT', 'UBIGINT')
      AND json_type(body, '$.totalResultCount') IN ('BIGINT', 'UBIGINT')
      AND json_type(body, '$.currentPage') IN ('BIGINT', 'UBIGINT')
    END AS readable,
    CASE WHEN json_valid(body) AND json_type(body, '$.totalPages') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(body, '$.totalPages') AS BIGINT) END AS total_pages,
    CASE WHEN json_valid(body) AND json_type(body, '$.currentPage') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(body, '$.currentPage') AS BIGINT) END AS current_page
  FROM listing_pages
),
u AS (SELECT *, http_status = 200 AND coalesce(readable, false) AS usable FROM f),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, search_id, page_num
                               ORDER BY usable DESC, fetched_at DESC, fetch_id DESC) AS rk
  FROM u
),
v AS (
  SELECT *, CASE WHEN http_status <> 200 THEN 'bad_status' WHEN NOT usable THEN 'bad_body'
                 WHEN rk = 1 THEN 'used' ELSE 'superseded' END AS verdict
  FROM ranked
),
expected AS (
  SELECT snapshot_date, search_id,
    max(CASE WHEN verdict = 'used' AND page_num = 1 THEN total_pages END) AS search_total_pages
  FROM v GROUP BY snapshot_date, search_id
),
have AS (
  SELECT v.snapshot_date, v.search_id, count(DISTINCT v.page_num) AS n
  FROM v JOIN expected e USING (snapshot_date, search_id)
  WHERE v.verdict = 'used' AND v.page_num BETWEEN 1 AND e.search_total_pages
  GROUP BY v.snapshot_date, v.search_id
)
SELECT v.fetch_id, v.snapshot_date, v.search_id, v.page_num, v.verdict, v.total_pages,
  v.current_page,
  coalesce(e.search_total_pages IS NOT NULL AND h.n = e.search_total_pages, false) AS complete,
  e.search_total_pages, v.body
FROM v JOIN expected e USING (snapshot_date, search_id)
LEFT JOIN have h USING (snapshot_date, search_id)
