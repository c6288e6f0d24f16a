-- The used fetch of every page 1..total of every complete search.  DuckDB dialect.
SELECT snapshot_date, search_id, page_num, fetch_id, search_total_pages AS total_pages, body
FROM ({{page_verdicts}})
WHERE verdict = 'used' AND complete AND page_num BETWEEN 1 AND search_total_pages
