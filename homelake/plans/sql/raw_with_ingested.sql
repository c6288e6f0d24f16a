-- Stored raw rows and the rows ingested from the landed pages, united by
-- column name.  DuckDB dialect.
SELECT * FROM raw_listings
UNION ALL BY NAME
SELECT * FROM ({{ingested_rows}})
