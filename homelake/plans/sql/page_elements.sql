-- Key, listing id and counters of every listing element.  DuckDB dialect.
SELECT snapshot_date, search_id, page_num, CAST(item_index AS BIGINT) AS item_index,
  CAST(json_extract(e, '$.zpid') AS BIGINT) AS zpid,
  results_per_page, total_pages, total_result_count, current_page
FROM ({{page_items}})
