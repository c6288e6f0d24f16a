-- Every day each snapshot covers, from its earliest listing date.  DuckDB dialect.
WITH earliest AS ({{snapshot_earliest_dates}})
SELECT snapshot_date,
  CAST(unnest(generate_series(earliest_listing_date, snapshot_date, INTERVAL 1 DAY)) AS DATE) AS as_of_date
FROM earliest WHERE earliest_listing_date <= snapshot_date
