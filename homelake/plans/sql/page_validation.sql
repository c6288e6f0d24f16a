-- One verdict row per landed fetch.  DuckDB dialect.
SELECT fetch_id, snapshot_date, search_id, page_num, verdict, total_pages, current_page, complete
FROM ({{page_verdicts}})
