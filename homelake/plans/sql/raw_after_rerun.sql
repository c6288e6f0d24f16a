-- The raw table after ingesting the landed pages: stored days not in the
-- pages unchanged, ingested days replaced.  DuckDB dialect.
SELECT * FROM raw_listings
WHERE as_of_date NOT IN (SELECT DISTINCT snapshot_date FROM listing_pages)
UNION ALL BY NAME
SELECT * FROM ({{ingested_rows}})
