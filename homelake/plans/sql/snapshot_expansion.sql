-- Each snapshot's distinct rows repeated for every day from listing date to
-- snapshot, with no ownership between snapshots.  DuckDB dialect.
WITH d AS (
  SELECT *, CAST(as_of_date - CAST(days_on_zillow AS INTEGER) AS DATE) AS listing_date
  FROM ({{distinct_conformed}})
)
SELECT as_of_date AS snapshot_date,
  CAST(unnest(generate_series(listing_date, as_of_date, INTERVAL 1 DAY)) AS DATE) AS as_of_date,
  zpid, listing_date, price, city, zip_code
FROM d WHERE listing_date <= as_of_date
