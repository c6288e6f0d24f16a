-- Listing date of every raw row.  DuckDB dialect.
SELECT zpid, as_of_date, daysonzillow,
  CAST(as_of_date - CAST(daysonzillow AS INTEGER) AS DATE) AS listing_date
FROM raw_listings
