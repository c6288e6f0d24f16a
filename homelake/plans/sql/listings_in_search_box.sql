-- Raw rows inside the search bounding box, bounds included.  DuckDB dialect.
SELECT zpid, as_of_date, latitude, longitude, city, zipcode
FROM raw_listings
WHERE latitude BETWEEN 40.216172776295814 AND 41.86092787686419
  AND longitude BETWEEN -82.14587411328125 AND -79.45971688671875
