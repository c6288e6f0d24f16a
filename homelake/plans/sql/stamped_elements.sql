-- Listing elements stamped with their fetch day.  DuckDB dialect.
SELECT snapshot_date, search_id, page_num, CAST(item_index AS BIGINT) AS item_index,
  CAST(json_extract(e, '$.zpid') AS BIGINT) AS zpid, snapshot_date AS as_of_date
FROM ({{page_items}})
