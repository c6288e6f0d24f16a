-- One row per listing element of every page read, with its 1-based
-- position, the element's JSON and the page's counters.  DuckDB dialect.
WITH pages AS (
  SELECT *, CAST(json_extract(body, '$.props') AS JSON[]) AS items FROM ({{landed_pages_read}})
)
SELECT snapshot_date, search_id, page_num,
  CAST(json_extract(body, '$.resultsPerPage') AS BIGINT) AS results_per_page,
  CAST(json_extract(body, '$.totalPages') AS BIGINT) AS total_pages,
  CAST(json_extract(body, '$.totalResultCount') AS BIGINT) AS total_result_count,
  CAST(json_extract(body, '$.currentPage') AS BIGINT) AS current_page,
  unnest(items) AS e, generate_subscripts(items, 1) AS item_index
FROM pages
