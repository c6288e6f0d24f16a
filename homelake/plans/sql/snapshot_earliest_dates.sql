-- Earliest listing date per raw snapshot.  DuckDB dialect.
SELECT as_of_date AS snapshot_date,
  min(CAST(as_of_date - CAST(daysonzillow AS INTEGER) AS DATE)) AS earliest_listing_date
FROM raw_listings GROUP BY as_of_date
